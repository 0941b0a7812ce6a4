"""Traffic analytics: type counts, dataset statistics, funnels, segments, profiles.

All operators aggregate with partial (map-side) aggregation before any shuffle,
so a hot item or session does not concentrate raw rows in one task; the few
final rows (per type, per hour, per segment) are combined afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import (
    CARTS,
    CLICKS,
    ORDERS,
    count_type,
    is_type,
    safe_ratio,
)

HOUR_MS = 3_600_000


def _whole(col: str) -> F.Column:
    """Sum of a column over the whole (small, already aggregated) result."""
    return F.sum(col).over(Window.partitionBy())


def event_type_counts(flat: DataFrame) -> DataFrame:
    """Events per type value exactly as written, with the share of all events in percent."""
    counts = flat.groupBy("type").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "type", "count", (F.lit(100.0) * F.col("count") / _whole("count")).alias("pct")
    )


def dataset_stats(sessions: DataFrame, flat: DataFrame, name: str = "train") -> DataFrame:
    """One row: sessions, distinct items, events, exact-type counts and density.

    ``sessions`` counts distinct ids of the session table (empty lists too);
    ``density = 100 * events / (sessions * items)``, 0 when either is 0.
    """
    n_sessions = sessions.agg(F.count_distinct("session").alias("sessions"))
    event_side = flat.agg(
        F.count_distinct("aid").alias("items"),
        F.count(F.lit(1)).alias("events"),
        count_type("type", CLICKS).alias("clicks"),
        count_type("type", CARTS).alias("carts"),
        count_type("type", ORDERS).alias("orders"),
    )
    row = event_side.select("*", n_sessions.scalar().alias("sessions"))
    cells = F.col("sessions").cast("double") * F.col("items").cast("double")
    density = F.when(cells > 0, F.lit(100.0) * F.col("events") / cells).otherwise(F.lit(0.0))
    return row.select(
        F.lit(name).alias("name"),
        "sessions", "items", "events", "clicks", "carts", "orders",
        density.alias("density"),
    )


def session_lengths(sessions: DataFrame) -> DataFrame:
    """Total events per distinct session id over all its rows (null lists count 0)."""
    size = F.when(F.col("events").isNull(), F.lit(0)).otherwise(F.size("events"))
    return sessions.groupBy("session").agg(F.sum(size).cast("bigint").alias("length"))


def session_length_stats(sessions: DataFrame, name: str = "train",
                         quantiles=(0.5, 0.75, 0.9, 0.95)) -> DataFrame:
    """Mean, sample deviation, nearest-rank quantiles, extremes and empty sessions.

    Quantile q is the sorted length at zero-based index ``floor((n - 1) q + 0.5)``.
    The work runs on a histogram of lengths, whose size is bounded by the longest
    session, so no step sorts the sessions themselves.
    """
    hist = session_lengths(sessions).groupBy("length").agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("length").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dec = "decimal(38,0)"
    hist = hist.select(
        "length", "c",
        F.sum("c").over(w).alias("cum"),
        _whole("c").alias("n"),
    )
    idx = {q: F.floor((F.col("n") - 1) * F.lit(q) + F.lit(0.5)) for q in quantiles}
    s1 = F.sum((F.col("length") * F.col("c")).cast(dec))
    s2 = F.sum((F.col("length").cast(dec) * F.col("length").cast(dec) * F.col("c").cast(dec)))
    n = F.first("n")
    agg = hist.agg(
        n.alias("n"),
        s1.alias("s1"),
        s2.alias("s2"),
        F.min("length").alias("min"),
        F.max("length").alias("max"),
        *[F.min(F.when(F.col("cum") > idx[q], F.col("length"))).alias(f"p{int(round(q * 100))}") for q in quantiles],
        F.sum(F.when(F.col("length") == 0, F.col("c")).otherwise(F.lit(0))).alias("empty_sessions"),
    )
    nd = F.col("n").cast(dec)
    var = F.try_divide((nd * F.col("s2") - F.col("s1") * F.col("s1")).cast("double"),
                       F.col("n").cast("double") * (F.col("n") - 1).cast("double"))
    return agg.select(
        F.lit(name).alias("name"),
        F.try_divide(F.col("s1").cast("double"), F.col("n").cast("double")).alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("std"),
        F.col("min").cast("bigint").alias("min"),
        *[F.col(f"p{int(round(q * 100))}").cast("bigint") for q in quantiles],
        F.col("max").cast("bigint").alias("max"),
        F.coalesce(F.col("empty_sessions"), F.lit(0)).cast("bigint").alias("empty_sessions"),
    )


def _utc_hour(ts_col: str = "ts") -> F.Column:
    return F.pmod(F.floor(F.col(ts_col) / F.lit(HOUR_MS)), F.lit(24)).cast("int")


def _hour(ts_col: str, tz: str) -> F.Column:
    if tz.upper() in ("UTC", "GMT", "Z"):
        return _utc_hour(ts_col)
    return F.hour(F.from_utc_timestamp(F.timestamp_millis(F.col(ts_col)), tz)).cast("int")


def hour_of_day_counts(flat: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events with a time per hour of day (0 to 23) in zone ``tz``."""
    return (flat.filter(F.col("ts").isNotNull())
            .groupBy(_hour("ts", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("count")))


def hour_type_counts(flat: DataFrame, tz: str = "UTC") -> DataFrame:
    """Events with a time per hour of day and type value."""
    return (flat.filter(F.col("ts").isNotNull())
            .groupBy(_hour("ts", tz).alias("hour"), "type")
            .agg(F.count(F.lit(1)).alias("count")))


def tumbling_window(ts_col: str, size_ms: int) -> tuple[F.Column, F.Column]:
    """Start and end timestamps of the epoch-aligned window holding ``ts_col``."""
    start_ms = F.floor(F.col(ts_col) / F.lit(size_ms)) * F.lit(size_ms)
    return F.timestamp_millis(start_ms), F.timestamp_millis(start_ms + F.lit(size_ms))


def hourly_stats(events: DataFrame, size_ms: int = HOUR_MS, distinct: bool = True) -> DataFrame:
    """Per tumbling window: events, exact-type counts and (optionally) distinct sessions and items.

    Empty windows are absent. Windows are aligned to whole UTC periods.
    """
    start, end = tumbling_window("ts", size_ms)
    aggs = [
        F.count(F.lit(1)).alias("total_events"),
        count_type("type", CLICKS).alias("total_clicks"),
        count_type("type", CARTS).alias("total_carts"),
        count_type("type", ORDERS).alias("total_orders"),
    ]
    if distinct:
        aggs += [F.count_distinct("session").alias("unique_sessions"),
                 F.count_distinct("aid").alias("unique_items")]
    return (events.filter(F.col("ts").isNotNull())
            .groupBy(start.alias("window_start"), end.alias("window_end"))
            .agg(*aggs))


def session_summary(flat: DataFrame, with_times: bool = False) -> DataFrame:
    """Per session with events: length, cart and order counts, has-type flags.

    ``with_times`` adds ``min_ts``, ``max_ts``, the number of timed events
    ``n_ts`` and the click count, used by segments and the traffic profile.
    """
    aggs = [
        F.count(F.lit(1)).alias("length"),
        count_type("type", CARTS).alias("carts"),
        count_type("type", ORDERS).alias("orders"),
        F.bool_or(is_type("type", CLICKS)).alias("has_clicks"),
        F.bool_or(is_type("type", CARTS)).alias("has_carts"),
        F.bool_or(is_type("type", ORDERS)).alias("has_orders"),
    ]
    if with_times:
        aggs += [
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
            F.count("ts").alias("n_ts"),
            count_type("type", CLICKS).alias("clicks"),
        ]
    return flat.groupBy("session").agg(*aggs)


def _funnel_row(total, clicks, carts, orders) -> list:
    return [
        total.alias("total_sessions"),
        clicks.alias("sessions_with_clicks"),
        carts.alias("sessions_with_carts"),
        orders.alias("sessions_with_orders"),
    ]


def _funnel_rates(df: DataFrame) -> DataFrame:
    return df.select(
        "total_sessions", "sessions_with_clicks", "sessions_with_carts", "sessions_with_orders",
        safe_ratio(F.col("sessions_with_carts"), F.col("sessions_with_clicks")).alias("click_to_cart_rate"),
        safe_ratio(F.col("sessions_with_orders"), F.col("sessions_with_carts")).alias("cart_to_order_rate"),
        safe_ratio(F.col("sessions_with_orders"), F.col("sessions_with_clicks")).alias("click_to_order_rate"),
    )


def session_funnel(summary: DataFrame) -> DataFrame:
    """Default funnel over ``session_summary``: stage counts and stage-to-stage rates."""
    row = summary.agg(*_funnel_row(
        F.count(F.lit(1)),
        F.count_if("has_clicks"),
        F.count_if("has_carts"),
        F.count_if("has_orders"),
    ))
    return _funnel_rates(row)


def session_funnel_all(sessions: DataFrame) -> DataFrame:
    """Second funnel: every session row counts, any non-empty list counts as clicked."""
    non_empty = F.coalesce(F.size("events") > 0, F.lit(False))

    def has(t):
        return F.coalesce(F.exists("events", lambda e: e["type"] == F.lit(t)), F.lit(False))

    row = sessions.agg(*_funnel_row(
        F.count(F.lit(1)),
        F.count_if(non_empty),
        F.count_if(has(CARTS)),
        F.count_if(has(ORDERS)),
    ))
    return _funnel_rates(row)


def _segment() -> F.Column:
    """Segment of a session summary row: buyer, cart abandoner or browser."""
    return (F.when(F.col("has_orders"), F.lit("buyer"))
            .when(F.col("has_carts"), F.lit("cart_abandoner"))
            .otherwise(F.lit("browse_only")))


def session_duration_stats(flat: DataFrame, quantiles=(0.5, 0.9, 0.99), gap_ms: int = 30 * 60 * 1000) -> DataFrame:
    """Distribution of session durations (last minus first event time) per segment.

    Over sessions with a timed event: count, exact mean and maximum in
    seconds, nearest-rank quantiles of the duration in whole seconds (index
    ``floor((n - 1) q + 0.5)`` of the sorted values), and the share of
    sessions shorter than ``gap_ms``, the idle gap that ends a live history.
    Quantiles run on a histogram of whole seconds per segment, whose size is
    bounded by the time span of the data, not by the number of sessions.
    """
    timed = (session_summary(flat, with_times=True).filter(F.col("min_ts").isNotNull())
             .select(_segment().alias("session_type"), (F.col("max_ts") - F.col("min_ts")).alias("ms")))
    exact = timed.groupBy("session_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.avg("ms") / F.lit(1000.0)).alias("mean_duration_sec"),
        (F.max("ms") / F.lit(1000.0)).alias("max_duration_sec"),
        F.avg(F.when(F.col("ms") < F.lit(gap_ms), F.lit(1.0)).otherwise(F.lit(0.0))).alias("share_under_gap"),
    )
    hist = (timed.groupBy("session_type", F.floor(F.col("ms") / F.lit(1000)).alias("sec"))
            .agg(F.count(F.lit(1)).alias("c")))
    upto = Window.partitionBy("session_type").orderBy("sec").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.select("session_type", "sec", F.sum("c").over(upto).alias("cum"),
                       F.sum("c").over(Window.partitionBy("session_type")).alias("n"))
    names = [f"p{int(round(q * 100))}_sec" for q in quantiles]
    picks = hist.groupBy("session_type").agg(*[
        F.min(F.when(F.col("cum") > F.floor((F.col("n") - 1) * F.lit(q) + F.lit(0.5)), F.col("sec"))).alias(name)
        for q, name in zip(quantiles, names)])
    return exact.join(picks, "session_type", "inner").select(
        "session_type", "sessions", "mean_duration_sec", *[F.col(n).cast("bigint") for n in names],
        "max_duration_sec", "share_under_gap")


def session_segments(flat: DataFrame) -> DataFrame:
    """Buyers, cart abandoners and browsers with count, mean length, mean duration and share.

    Duration is ``(max ts - min ts) / 1000`` seconds over a session's timed
    events; sessions without a timed event are left out of that mean.
    """
    summary = session_summary(flat, with_times=True)
    duration = (F.col("max_ts") - F.col("min_ts")).cast("double") / F.lit(1000.0)
    grouped = summary.groupBy(_segment().alias("session_type")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("length").alias("avg_length"),
        F.avg(duration).alias("avg_duration_sec"),
    )
    return grouped.select(
        "session_type", "count", "avg_length", "avg_duration_sec",
        (F.lit(100.0) * F.col("count") / _whole("count")).alias("pct_of_total"),
    )


def item_funnel(flat: DataFrame) -> DataFrame:
    """Distinct (session, item) pairs clicked; clicked and carted; clicked, carted and ordered.

    Order in time is not checked: a cart before the click still counts.
    """
    pairs = flat.filter(F.col("aid").isNotNull()).groupBy("session", "aid").agg(
        F.bool_or(is_type("type", CLICKS)).alias("c"),
        F.bool_or(is_type("type", CARTS)).alias("a"),
        F.bool_or(is_type("type", ORDERS)).alias("o"),
    )
    return pairs.agg(
        F.count_if("c").alias("items_clicked"),
        F.count_if(F.col("c") & F.col("a")).alias("items_clicked_then_carted"),
        F.count_if(F.col("c") & F.col("a") & F.col("o")).alias("items_clicked_carted_ordered"),
    )


def traffic_profile(flat: DataFrame, min_std: float = 2.0) -> DataFrame:
    """Traffic shape over all sessions: length mean and floored deviation, mean gap, type shares."""
    summary = session_summary(flat, with_times=True)
    timed = F.col("n_ts") >= 2
    row = summary.agg(
        F.avg("length").alias("mean_length"),
        F.stddev_pop("length").alias("std_pop"),
        F.sum(F.when(timed, F.col("max_ts") - F.col("min_ts"))).alias("span_ms"),
        F.sum(F.when(timed, F.col("n_ts") - 1)).alias("gaps"),
        F.sum("clicks").alias("clicks"),
        F.sum("carts").alias("carts"),
        F.sum("orders").alias("orders"),
        F.sum("length").alias("events"),
    )
    events = F.col("events").cast("double")
    return row.select(
        "mean_length",
        F.greatest(F.col("std_pop"), F.lit(min_std)).alias("std_length"),
        (F.try_divide(F.col("span_ms").cast("double"), F.col("gaps").cast("double"))
         / F.lit(1000.0)).alias("mean_gap_sec"),
        F.try_divide(F.col("clicks").cast("double"), events).alias("click_share"),
        F.try_divide(F.col("carts").cast("double"), events).alias("cart_share"),
        F.try_divide(F.col("orders").cast("double"), events).alias("order_share"),
    )


def item_stats(flat: DataFrame) -> DataFrame:
    """Per item: clicks, carts, orders and the three conversion rates on event counts."""
    counts = flat.filter(F.col("aid").isNotNull()).groupBy("aid").agg(
        count_type("type", CLICKS).alias("total_clicks"),
        count_type("type", CARTS).alias("total_carts"),
        count_type("type", ORDERS).alias("total_orders"),
    )
    return counts.select(
        "aid", "total_clicks", "total_carts", "total_orders",
        safe_ratio(F.col("total_carts"), F.col("total_clicks")).alias("click_to_cart_rate"),
        safe_ratio(F.col("total_orders"), F.col("total_clicks")).alias("click_to_order_rate"),
        safe_ratio(F.col("total_orders"), F.col("total_carts")).alias("cart_to_order_rate"),
    )
