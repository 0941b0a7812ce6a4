"""Anomalies in collected events: cart hoarding, click fraud, odd session durations and traffic spikes.

Each finder returns ``anomaly_type, session_id, detected_at, value``. Sessions
are summed up before anything is compared. The order of a session's events only
matters for click runs; there a session is cut into time buckets, so a session
that holds a large part of all events is still sorted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, CLICKS, DAY_MS, event_time, is_type

MINUTE_MS, HOUR_MS = 60_000, 3_600_000
EXACT = "decimal(38,0)"


def without_reposts(events: DataFrame) -> DataFrame:
    """Events that differ in session, item, type or time; of equal ones the first stays."""
    return events.groupBy("session", "aid", "type", "ts").agg(F.min("seq").alias("seq"))


def _anomalies(found: DataFrame, kind: str, at: Column, value: Column, session: Column | None = None) -> DataFrame:
    session = F.col("session") if session is None else session
    return found.select(F.lit(kind).alias("anomaly_type"), session.cast("bigint").alias("session_id"),
                        event_time(at).alias("detected_at"), value.cast("bigint").alias("value"))


def unusual_carts(events: DataFrame, most: int = 50) -> DataFrame:
    """Sessions with more than ``most`` distinct carted items."""
    items = events.groupBy("session", "aid").agg(F.min("ts").alias("first"), F.bool_or(is_type("type", CARTS)).alias("carted"))
    sessions = items.groupBy("session").agg(F.min("first").alias("first"), F.count_if("carted").alias("n"))
    return _anomalies(sessions.filter(F.col("n") > most), "UNUSUAL_CART", F.col("first"), F.col("n"))


def longest_click_runs(events: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Per session: its first time and ``longest``, the most successive events that all click one item.

    Runs are counted per time bucket. The last event of the bucket before tells
    whether a bucket's first run goes on from there; such pieces, at most two
    per bucket, are then added up.
    """
    clicked = F.when(is_type("type", CLICKS), F.col("aid"))
    rows = events.select("session", "ts", "seq", clicked.alias("item"), F.floor(F.col("ts") / F.lit(bucket_ms)).alias("b"))
    ends = rows.groupBy("session", "b").agg(F.max(F.struct("ts", "seq", "item"))["item"].alias("end"))
    before = ends.select("session", "b", F.lag("end").over(Window.partitionBy("session").orderBy("b")).alias("before"))
    order = Window.partitionBy("session", "b").orderBy("ts", "seq")
    previous = F.when(F.row_number().over(order) == 1, F.col("before")).otherwise(F.lag("item").over(order))
    starts = rows.join(before, ["session", "b"]).select(
        "session", "b", "ts", "seq", "item", F.when(F.col("item") == previous, F.lit(0)).otherwise(F.lit(1)).alias("start"))
    runs = starts.withColumn("run", F.sum("start").over(order)).groupBy("session", "b", "run").agg(
        F.count("item").alias("n"), F.min("ts").alias("first"))
    buckets = runs.groupBy("session", "b").agg(
        F.min("first").alias("first"), F.max("n").alias("longest"),
        F.coalesce(F.max(F.when(F.col("run") == 0, F.col("n"))), F.lit(0)).alias("went_on"),
        F.max(F.struct("run", "n")).alias("last"))
    went_on = F.struct(F.lit(0).alias("start"), F.col("went_on").alias("n"))
    anew = F.struct(F.lit(1).alias("start"), F.col("last.n").alias("n"))
    pieces = buckets.select("session", "b", F.inline(
        F.when(F.col("last.run") == 0, F.array(went_on)).otherwise(F.array(went_on, anew))))
    joined = pieces.withColumn("run", F.sum("start").over(Window.partitionBy("session").orderBy("b", "start")))
    across = joined.groupBy("session", "run").agg(F.sum("n").alias("longest"))
    return (buckets.select("session", "first", "longest").unionByName(across.select("session", "longest"), allowMissingColumns=True)
            .groupBy("session").agg(F.min("first").alias("first"), F.max("longest").alias("longest")))


def click_fraud(events: DataFrame, least: int = 5, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Sessions with ``least`` or more successive clicks on one item."""
    runs = longest_click_runs(events, bucket_ms).filter(F.col("longest") >= least)
    return _anomalies(runs, "CLICK_FRAUD", F.col("first"), F.col("longest"))


def outlier_durations(events: DataFrame, shortest_ms: int = 1000, longest_ms: int = DAY_MS) -> DataFrame:
    """Sessions of two events or more that last less than ``shortest_ms`` or more than ``longest_ms``."""
    sessions = events.groupBy("session").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), (F.max("ts") - F.min("ts")).alias("ms"))
    odd = sessions.filter((F.col("n") >= 2) & ((F.col("ms") > longest_ms) | (F.col("ms") < shortest_ms)))
    return _anomalies(odd, "OUTLIER_DURATION", F.col("first"), F.col("ms"))


def traffic_spikes(events: DataFrame, deviations: int = 3) -> DataFrame:
    """Minutes whose events exceed the mean by more than ``deviations`` population standard deviations.

    Minutes without events between the first and the last one count as 0; they
    change the sums' divisor only. The comparison is in whole numbers: with S the
    sum, Q the sum of squares and m the number of minutes, a count c exceeds the
    bound if c m - S > 0 and (c m - S)^2 > deviations^2 (m Q - S^2).
    """
    minutes = events.groupBy(F.floor(F.col("ts") / F.lit(MINUTE_MS)).alias("minute")).agg(F.count(F.lit(1)).alias("c"))
    c = F.col("c").cast(EXACT)
    whole = minutes.agg(F.struct((F.max("minute") - F.min("minute") + 1).cast(EXACT).alias("m"),
                                 F.sum("c").cast(EXACT).alias("s"), F.sum((c * c).cast(EXACT)).cast(EXACT).alias("q"))).scalar()
    above = (c * whole["m"]).cast(EXACT) - whole["s"]
    spread = (whole["m"] * whole["q"]).cast(EXACT) - (whole["s"] * whole["s"]).cast(EXACT)
    spikes = minutes.filter((above > 0) & ((above * above).cast(EXACT) > (F.lit(deviations**2).cast(EXACT) * spread).cast(EXACT)))
    return _anomalies(spikes, "TRAFFIC_SPIKE", F.col("minute") * MINUTE_MS, F.col("c"), F.lit(None))


def scan_anomalies(events: DataFrame) -> DataFrame:
    """All anomalies of events without reposts."""
    return (unusual_carts(events).unionByName(click_fraud(events))
            .unionByName(outlier_durations(events)).unionByName(traffic_spikes(events)))
