"""Loaders shared by the named queries: each reads one table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators.events import flatten_sessions, normalize_events
from sessionflow.runtime import configure
from sessionflow.tables import read_table


def history_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "session_events")


def history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat events of the history dump: ``session, aid, ts, type, seq``."""
    return flatten_sessions(history_sessions(spark, data_dir))


def collected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised events of the serving API's event log."""
    configure(spark)
    return normalize_events(read_table(spark, data_dir, "event_log"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)
