"""Readers of the JSON-lines session export and of offline prediction files.

Lines are parsed JVM-side with a fixed schema (``from_json``), never by schema
inference: a malformed line becomes a row of nulls, a field of the wrong JSON
type becomes null while its neighbours are kept. Lines arrive as a frame of
``line_id, line``; ``read_jsonl_lines`` builds that frame from text files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionflow.functions.events import EVENT_TYPES
from sessionflow.functions.json import one_json_value
from sessionflow.sources.sinks import replace_table

EVENT_TYPE = T.StructType([
    T.StructField("aid", T.LongType()),
    T.StructField("ts", T.LongType()),
    T.StructField("type", T.StringType()),
])
#: ``type`` stays a variant while parsing, since a string field would take numbers as text.
SESSION_SCHEMA = "session bigint, events array<struct<aid bigint, ts bigint, type variant>>"
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNumericLeadingZeros": "false"}


def read_jsonl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``line_id, line``; ids increase with the position in the export."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def is_blank(line_col: str = "line") -> F.Column:
    """True for a null line or one holding only white space (a trailing CR included)."""
    return F.coalesce(F.length(F.regexp_replace(F.col(line_col), r"\s+", "")) == 0, F.lit(True))


def read_sessions_jsonl(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: ``line_id, session, events`` under the fixed session schema."""
    session = F.from_json(F.col("line"), SESSION_SCHEMA, PARSE_OPTIONS)
    parsed = lines.filter(~is_blank("line")).select(
        "line_id", F.when(one_json_value(F.col("line")).isNotNull(), session).alias("j")
    )
    text = lambda v: F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    events = F.transform("j.events", lambda e: F.when(e.isNotNull(), F.struct(
        e["aid"].alias("aid"), e["ts"].alias("ts"), text(e["type"]).alias("type"))))
    return parsed.select("line_id", F.col("j.session").alias("session"), events.cast(T.ArrayType(EVENT_TYPE)).alias("events"))


def jsonl_to_parquet(parsed: DataFrame, root: str, compression: str = "zstd") -> DataFrame:
    """Write parsed sessions with a session id as a zstd Parquet table (a new current version)."""
    sessions = parsed.filter(F.col("session").isNotNull()).select("session", "events")
    return replace_table(sessions, root, compression=compression)


def _vtype(v: F.Column, path: str) -> F.Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def validate_session_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not clean sessions, each with the first failing reason.

    Reasons, in order: ``blank``; ``not_json`` (not one JSON object);
    ``bad_session`` (missing or not a JSON integer); ``bad_events`` (missing,
    not an array, or an event without an integer ``aid`` and ``ts`` and a type
    of exactly clicks, carts or orders). Extra fields are allowed.
    """
    v = one_json_value(F.col("line"))
    staged = lines.select("line_id", "line", is_blank("line").alias("_blank"), v.alias("_v"))
    vv = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(vv).startswith("OBJECT"), F.lit(False))
    good_session = F.coalesce(_vtype(vv, "$.session") == "BIGINT", F.lit(False))
    events_is_array = F.coalesce(_vtype(vv, "$.events").startswith("ARRAY"), F.lit(False))
    evs = F.variant_get(vv, "$.events", "array<variant>")

    def good_event(e):
        return (
            (F.schema_of_variant(F.variant_get(e, "$.aid", "variant")) == "BIGINT")
            & (F.schema_of_variant(F.variant_get(e, "$.ts", "variant")) == "BIGINT")
            & (F.schema_of_variant(F.variant_get(e, "$.type", "variant")) == "STRING")
            & F.variant_get(e, "$.type", "string").isin(list(EVENT_TYPES))
        )

    good_events = events_is_array & F.coalesce(F.forall(evs, lambda e: F.coalesce(good_event(e), F.lit(False))),
                                               F.lit(False))
    reason = (F.when(F.col("_blank"), F.lit("blank"))
              .when(~is_object, F.lit("not_json"))
              .when(~good_session, F.lit("bad_session"))
              .when(~good_events, F.lit("bad_events")))
    return staged.select("line_id", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def read_ground_truth(parsed: DataFrame) -> DataFrame:
    """One ground-truth item list per session; the row with the largest ``line_id`` wins.

    ``truth`` keeps list order and repeats and skips null items; ``truth_types``
    holds the same events' type values.
    """
    latest = parsed.filter(F.col("session").isNotNull()).groupBy("session").agg(
        F.max_by(F.struct(F.col("events").alias("events")), F.col("line_id")).alias("w")
    )
    kept = F.coalesce(F.filter("w.events", lambda e: e["aid"].isNotNull()), F.array().cast(T.ArrayType(EVENT_TYPE)))
    return latest.select(
        "session",
        F.transform(kept, lambda e: e["aid"]).alias("truth"),
        F.transform(kept, lambda e: e["type"]).alias("truth_types"),
    )


def read_predictions(predictions: DataFrame) -> DataFrame:
    """One ranked list per session; the line with the largest ``line_id`` wins, a null list is empty."""
    latest = predictions.filter(F.col("session").isNotNull()).groupBy("session").agg(
        F.max_by(F.struct(F.col("predictions").alias("p")), F.col("line_id")).alias("w")
    )
    return latest.select(
        "session", F.coalesce(F.col("w.p"), F.array().cast("array<bigint>")).alias("predictions")
    )


def histories_from_truth(truth: DataFrame) -> DataFrame:
    """Recommendation input from ground truth: ``session, items``."""
    return truth.select("session", F.col("truth").alias("items"))
