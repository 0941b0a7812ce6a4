"""Named input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``):

* ``session_events``      - history dump, ``session, events array<struct<aid, ts, type>>``
* ``session_lines``       - raw JSON-lines export of test sessions, ``line_id, line``
* ``offline_predictions`` - a model's ranked lists, ``line_id, session, predictions``
* ``event_log``           - events collected by the serving API
* ``prediction_events``   - the serving log, one row per answered request
* ``event_messages``      - raw records of the event topic
* ``item_vectors``        - item embeddings of the sequence model
* ``model_weights``       - tensors of the sequence encoder
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "session_events",
    "session_lines",
    "offline_predictions",
    "event_log",
    "prediction_events",
    "event_messages",
    "item_vectors",
    "model_weights",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))
