"""Monitoring reports over the serving logs: one-row aggregates and newest-row views.

Each report is a global or small-group aggregation (partial aggregation, one
final row per group), or a bounded top-n planned as a per-task top-n merged
once. One-row reports are combined as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, CLICKS, EVENT_TYPES, ORDERS, SESSION_TTL_MS
from sessionflow.operators.ranking import top_k_per_group


def prediction_stats(log: DataFrame) -> DataFrame:
    """Predictions, mean latency, distinct sessions and mean session length."""
    return log.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.avg("session_length").alias("avg_session_length"),
    )


def model_usage(log: DataFrame) -> DataFrame:
    """Count and mean latency per model (a null model is its own row)."""
    return log.groupBy("model_used").agg(
        F.count(F.lit(1)).alias("count"), F.avg("latency_ms").alias("avg_latency_ms"))


def hit_rate_stats(hits: DataFrame) -> DataFrame:
    """Actions, hits and hit rate over online hit rows; hits and rate are null on empty input."""
    flag = F.col("is_hit").cast("int")
    return hits.agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.sum(flag).cast("bigint").alias("total_hits"),
        F.avg(flag).cast("double").alias("hit_rate"),
    )


def hit_rate_by_model(hits: DataFrame) -> DataFrame:
    """Actions, hits and hit rate per serving model and action type.

    ``hits`` are online hit rows carrying the ``model_used`` of the live
    prediction they were checked against, so each tier of the routing (cold
    start, co-visitation, sequence model) gets its own online accuracy.
    """
    flag = F.col("is_hit").cast("int")
    return hits.groupBy("model_used", "event_type").agg(
        F.count(F.lit(1)).alias("actions"),
        F.sum(flag).cast("bigint").alias("hits"),
        F.avg(flag).cast("double").alias("hit_rate"),
    )


def recommendation_diversity(log: DataFrame, catalogue_items: DataFrame, top_n: int = 10) -> DataFrame:
    """How widely the served lists spread over the catalogue, per objective.

    For each objective: list entries served, distinct items among them, the
    catalogue size (rows of ``catalogue_items``, one per item), the share of
    the catalogue ever recommended, and the share of all entries taken by the
    ``top_n`` most recommended items (ties by smaller item), a popularity-bias
    check to read beside the hit rate. Per-item counts are aggregated
    partially before the shuffle, so popular items cost one row per task.
    """
    lists = {CLICKS: "predicted_clicks", CARTS: "predicted_carts", ORDERS: "predicted_orders"}
    pairs = F.array(*[F.struct(F.lit(o).alias("objective"), F.col(lists[o]).alias("aids")) for o in EVENT_TYPES])
    per_list = log.select(F.inline(pairs))
    per_item = (per_list.select("objective", F.explode("aids").alias("aid"))
                .groupBy("objective", "aid").agg(F.count(F.lit(1)).alias("n")))
    top = (top_k_per_group(per_item, ["objective"], [F.col("n").desc(), F.col("aid").asc()], top_n, None)
           .groupBy("objective").agg(F.sum("n").alias("top_entries")))
    totals = per_item.groupBy("objective").agg(F.sum("n").alias("entries"), F.count(F.lit(1)).alias("items"))
    size = catalogue_items.agg(F.count(F.lit(1))).scalar()
    objectives = log.sparkSession.createDataFrame([(o,) for o in EVENT_TYPES], "objective string")
    out = objectives.join(totals, "objective", "left").join(top, "objective", "left")
    entries = F.coalesce(F.col("entries"), F.lit(0)).cast("bigint")
    return out.select(
        "objective", entries.alias("list_entries"),
        F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("distinct_items"),
        size.alias("catalogue_items"),
        F.try_divide(F.coalesce(F.col("items"), F.lit(0)).cast("double"), size.cast("double")).alias("catalogue_share"),
        F.try_divide(F.col("top_entries").cast("double"), entries.cast("double")).alias("top_share"),
    )


def latency_stats(matches: DataFrame) -> DataFrame:
    """Mean, min, max and count of prediction-to-event delays; mean 0 on empty input."""
    return matches.agg(
        F.coalesce(F.avg("delay_sec"), F.lit(0.0)).alias("avg_delay_sec"),
        F.min("delay_sec").cast("double").alias("min_delay_sec"),
        F.max("delay_sec").cast("double").alias("max_delay_sec"),
        F.count("delay_sec").alias("count"),
    )


def active_sessions(event_log: DataFrame, as_of=None, ttl_ms: int = SESSION_TTL_MS) -> DataFrame:
    """Distinct sessions with an event whose insert time lies in ``(as_of - ttl, as_of]``.

    ``as_of`` defaults to the newest insert time of the log.
    """
    if as_of is None:
        bound = event_log.agg(F.max("created_at").alias("as_of"))
    else:
        bound = event_log.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("as_of"))
    at = bound.scalar()
    age = F.unix_micros(at) - F.unix_micros(F.col("created_at"))
    inside = event_log.select("session_id", "created_at").filter((age >= 0) & (age < F.lit(ttl_ms * 1000)))
    counted = inside.agg(F.count_distinct("session_id").alias("active_sessions"))
    return counted.select(at.alias("as_of"), "active_sessions")


def latest_rows(table: DataFrame, order, limit: int) -> DataFrame:
    """The newest ``limit`` rows of a log in the given order."""
    return table.orderBy(*order).limit(limit)


def latest_predictions(log: DataFrame, limit: int = 20) -> DataFrame:
    """The newest prediction log rows, ties by larger ``log_id``."""
    return latest_rows(log, [F.col("created_at").desc(), F.col("log_id").desc()], limit)


def anomaly_breakdown(anomalies: DataFrame, limit: int = 50) -> DataFrame:
    """Count per anomaly type among the newest ``limit`` anomaly records."""
    newest = latest_rows(anomalies, [F.col("detected_at").desc(), F.col("session_id").asc(),
                                     F.col("event_count_per_min").desc()], limit)
    return newest.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("count"))


STAGES = ("Sessions", "Clicks", "Carts", "Orders")


def funnel_stages(funnel: DataFrame | None, window_stats: DataFrame | None) -> DataFrame:
    """Four dashboard stages from the newest batch funnel, else the newest stream window."""
    candidates = []
    if funnel is not None:
        src = funnel.select(
            F.lit(0).alias("_prio"),
            F.col("computed_at").cast("timestamp").alias("_at") if "computed_at" in funnel.columns
            else F.lit(None).cast("timestamp").alias("_at"),
            F.col("total_sessions").alias("s0"), F.col("sessions_with_clicks").alias("s1"),
            F.col("sessions_with_carts").alias("s2"), F.col("sessions_with_orders").alias("s3"))
        candidates.append(src)
    if window_stats is not None:
        events_col = "events" if "events" in window_stats.columns else "total_events"
        src = window_stats.select(
            F.lit(1).alias("_prio"), F.col("window_start").alias("_at"),
            F.col(events_col).alias("s0"), F.col("click_sessions").alias("s1"),
            F.col("cart_sessions").alias("s2"), F.col("order_sessions").alias("s3"))
        candidates.append(src)
    if not candidates:
        raise ValueError("funnel_stages needs a funnel or window statistics")
    allsrc = candidates[0]
    for c in candidates[1:]:
        allsrc = allsrc.unionByName(c)
    best = allsrc.orderBy(F.col("_prio").asc(), F.col("_at").desc_nulls_last()).limit(1)
    return best.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("stage"), F.col(f"s{i}").cast("bigint").alias("count"))
        for i, name in enumerate(STAGES)
    ])).alias("r")).select("r.stage", "r.count")


def overview_kpis(event_log: DataFrame, log: DataFrame, hits: DataFrame, as_of=None,
                  ttl_ms: int = SESSION_TTL_MS) -> DataFrame:
    """One row: active sessions, collected events, predictions, mean latency, hit rate in percent."""
    active = active_sessions(event_log, as_of, ttl_ms).select("active_sessions")
    collected = event_log.agg(F.count(F.lit(1)).alias("collected_events"))
    preds = prediction_stats(log).select("total_predictions", "avg_latency_ms")
    rate = hit_rate_stats(hits).select(
        F.coalesce(F.col("hit_rate") * F.lit(100.0), F.lit(0.0)).alias("hit_rate_pct"))
    return preds.select(
        active.scalar().alias("active_sessions"), collected.scalar().alias("collected_events"),
        "total_predictions", "avg_latency_ms", rate.scalar().alias("hit_rate_pct"))
