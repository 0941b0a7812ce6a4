"""Event messages of the ``user-events`` topic: decode, encode and subscribe.

Two message shapes exist: ``{"session_id": N, ...}`` from the serving API and
``{"session": N, ...}`` from replay tools. Both are accepted when the id is a
JSON integer; anything else (non-JSON, truncated text, string ids such as
``"sim_5"``) goes to a reject output with its raw value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.json import one_json_value

RAW_COLUMNS = ("msg_partition", "msg_offset", "msg_key", "msg_value", "broker_ts")


#: Timestamps hold microseconds in 64 bits; event times beyond that are null.
MAX_MILLIS = (2**63 - 1) // 1000


def _field(v: F.Column, name: str) -> F.Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _typed(v: F.Column, name: str, schema: str, spark_type: str) -> F.Column:
    field = _field(v, name)
    return F.when(F.schema_of_variant(field) == schema, F.variant_get(v, f"$.{name}", spark_type))


def _event_fields(v: F.Column) -> F.Column:
    """The event in one parsed message: ``_ok`` tells whether it is accepted."""
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    sid = _field(v, "session_id")
    sid_ok = F.schema_of_variant(sid) == "BIGINT"
    alt_ok = sid.isNull() & (F.schema_of_variant(_field(v, "session")) == "BIGINT")
    session = (F.when(sid_ok, F.variant_get(v, "$.session_id", "bigint"))
               .when(alt_ok, F.variant_get(v, "$.session", "bigint")))
    return F.struct(
        (is_object & F.coalesce(sid_ok | alt_ok, F.lit(False))).alias("_ok"),
        session.alias("session"),
        _typed(v, "aid", "BIGINT", "bigint").alias("aid"),
        _typed(v, "ts", "BIGINT", "bigint").alias("ts"),
        _typed(v, "type", "STRING", "string").alias("type"),
    )


def _parse(raw: DataFrame) -> DataFrame:
    """Raw rows with their event's fields.

    The fields come out of a generator, which the optimizer neither merges with
    later projections nor copies into filters, so each message is parsed once.
    """
    return raw.select("*", F.inline(F.transform(F.array(one_json_value(F.col("msg_value"))), _event_fields)))


def decode_event_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted events and rejected records of raw topic rows.

    Accepted: ``msg_partition, msg_offset, session, aid, ts, type, event_time,
    broker_ts``, one row per record (re-deliveries kept). Rejected: the raw
    columns of every other record.
    """
    parsed = _parse(raw)
    accepted = parsed.filter(F.col("_ok")).select(
        "msg_partition", "msg_offset", "session", "aid", "ts", "type",
        F.when(F.col("ts").between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(F.col("ts"))).alias("event_time"),
        "broker_ts",
    )
    rejected = parsed.filter(~F.col("_ok")).select(*RAW_COLUMNS)
    return accepted, rejected


def encode_event_messages(event_log: DataFrame) -> DataFrame:
    """One message per collected event: ``key`` = session id, ``value`` = JSON event."""
    value = F.to_json(
        F.struct(
            F.col("session_id").alias("session_id"),
            F.col("aid").alias("aid"),
            F.col("event_type").alias("type"),
            F.col("ts").alias("ts"),
        ),
        {"ignoreNullFields": "false"},
    )
    return event_log.select("event_id", F.col("session_id").cast("string").alias("key"), value.alias("value"))


def write_messages(messages: DataFrame, path: str) -> None:
    """Write encoded messages to a file sink as JSON lines of ``key`` and ``value``."""
    messages.select("key", "value").write.mode("errorifexists").json(path)


def write_messages_kafka(messages: DataFrame, servers: str, topic: str = "user-events") -> None:
    """Publish encoded messages to a topic (needs the Kafka connector on the classpath)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def read_event_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                      schema=None, **options) -> DataFrame:
    """Subscribe to the raw event topic as a stream.

    ``fmt='kafka'`` reads ``options`` such as ``kafka.bootstrap.servers`` and
    ``subscribe`` from the latest offset by default and maps the record to the
    raw columns; a file format (``parquet``, ``json``) reads a folder that
    receives files with the raw columns.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        options.setdefault("subscribe", "user-events")
        options.setdefault("startingOffsets", "latest")
        raw = reader.options(**options).load()
        return raw.select(
            F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
            F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"),
            F.col("timestamp").alias("broker_ts"),
        )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(stream_path(spark, path))


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a glob of itself."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path
