"""Event-level reshaping: flatten, nest, normalise and order session events.

The canonical flat event table is ``session, aid, ts, type, seq`` where ``seq``
breaks ties in time order (the position in the exported list, or the arrival
id of a collected event).
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import epoch_millis, event_time

EVENT_STRUCT = "struct<aid:bigint,ts:bigint,type:string>"


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """One row per element of every ``events`` list; empty and null lists vanish.

    ``seq`` is the zero-based position of the event in its list. Null fields are
    kept; repeated session rows give their events again.
    """
    exploded = sessions.select("session", F.posexplode("events").alias("seq", "e"))
    return exploded.select(
        "session",
        F.col("e.aid").alias("aid"),
        F.col("e.ts").alias("ts"),
        F.col("e.type").alias("type"),
        F.col("seq").cast("bigint").alias("seq"),
    )


def ordered_events(flat: DataFrame) -> DataFrame:
    """Events that take part in time order: those with a non-null item and time."""
    return flat.filter(F.col("aid").isNotNull() & F.col("ts").isNotNull())


def time_order(prefix: str = "") -> list[Column]:
    """Sort key of a session's events: ``(ts, seq, aid, type)``."""
    return [F.col(prefix + c) for c in ("ts", "seq", "aid", "type")]


def with_event_time(events: DataFrame, ts_col: str = "ts", name: str = "event_time") -> DataFrame:
    """Add the event time as a timestamp from epoch milliseconds."""
    return events.withColumn(name, event_time(ts_col))


def filter_event_types(events: DataFrame, types: Iterable[str], type_col: str = "type") -> DataFrame:
    """Keep events whose type is exactly one of ``types``."""
    return events.filter(F.col(type_col).isin(list(types)))


def normalize_events(event_log: DataFrame) -> DataFrame:
    """API events in canonical form.

    Rows need a session, an item and a type. A client ``ts`` that is null or 0
    is replaced by the server insert time (epoch ms, microseconds truncated).
    ``seq`` is the insert id, so ``(ts, seq)`` orders a session.
    """
    ts = F.when(F.col("ts").isNull() | (F.col("ts") == 0), epoch_millis("created_at")).otherwise(F.col("ts"))
    return event_log.filter(
        F.col("session_id").isNotNull() & F.col("aid").isNotNull() & F.col("event_type").isNotNull()
    ).select(
        "event_id",
        F.col("session_id").alias("session"),
        "aid",
        F.col("event_type").alias("type"),
        ts.alias("ts"),
        F.col("event_id").alias("seq"),
    )


def nest_sessions(events: DataFrame, min_events: int = 2, order: tuple[str, ...] = ("ts", "seq")) -> DataFrame:
    """Regroup flat events into one time-sorted list per session.

    Sessions with fewer than ``min_events`` events are dropped; repeats are kept.
    The sort key is carried inside the collected structs and removed afterwards.
    """
    key = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)],
                   F.col("aid"), F.col("ts").alias("_ts"), F.col("type"))
    grouped = events.groupBy("session").agg(F.sort_array(F.collect_list(key)).alias("_evs"))
    nested = grouped.select(
        "session",
        F.transform(
            "_evs", lambda e: F.struct(e["aid"].alias("aid"), e["_ts"].alias("ts"), e["type"].alias("type"))
        ).alias("events"),
    )
    return nested.filter(F.size("events") >= min_events)


def session_history(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Ordered item history and length of each requested session.

    ``sessions`` holds the requested ids in column ``session``; an id with no
    events gets an empty list and length 0.
    """
    nested = nest_sessions(events, min_events=1)
    items = nested.select("session", F.transform("events", lambda e: e["aid"]).alias("items"))
    requested = sessions.select("session").distinct()
    joined = requested.join(items, "session", "left")
    items_col = F.coalesce(F.col("items"), F.array().cast("array<bigint>"))
    return joined.select("session", items_col.alias("items"), F.size(items_col).cast("bigint").alias("length"))


def merge_histories(*parts: DataFrame) -> DataFrame:
    """One row per session with the events of all ``parts``, each event once.

    Events equal in session, item, time and type are one event, null equal to
    null. They are listed by time, then item, then type (null first), so merging
    the same events again, in any order, gives the same rows.
    """
    events = reduce(DataFrame.unionByName, [part.select("session", "aid", "ts", "type") for part in parts]).distinct()
    merged = events.groupBy("session").agg(F.sort_array(F.collect_list(F.struct("ts", "aid", "type"))).alias("events"))
    return merged.select("session", F.transform("events", lambda e: F.struct(
        e["aid"].alias("aid"), e["ts"].alias("ts"), e["type"].alias("type"))).alias("events"))
