"""Offline and online evaluation: aligned ranking metrics and prediction matching.

The as-of joins (an event meets its session's latest earlier prediction) are a
union of the two logs ordered by time within each session and a running
``last(..., ignorenulls)``; no range join or per-event lookup is needed.
Sessions are cut into time buckets that are ordered independently, and the
last prediction of earlier buckets is carried over from a per-bucket summary,
so one very active session does not end up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, ORDERS, SESSION_TTL_MS
from sessionflow.functions.metrics import (
    hit_rate_at_k,
    mrr_at_k,
    ndcg_at_k,
    precision_at_k,
    recall_at_k,
    weighted_recall_at_k,
)

KS = (5, 10, 20)
METRICS = ("recall", "mrr", "ndcg", "hit_rate", "precision", "weighted_recall")


def align_predictions(predictions: DataFrame, truth: DataFrame) -> DataFrame:
    """Sessions present on both sides with their lists unchanged."""
    return predictions.join(truth, "session", "inner").select("session", "predictions", "truth", "truth_types")


def evaluate_sessions(aligned: DataFrame, ks: Sequence[int] = KS, pred_col: str = "predictions",
                      truth_col: str = "truth", types_col: str | None = "truth_types",
                      keys: Sequence[str] = ("session",)) -> DataFrame:
    """Per key and k: recall, MRR, NDCG, hit rate, precision and type-weighted recall."""
    keys = list(keys)
    cols = [*keys, F.col(pred_col).alias("_p"), F.col(truth_col).alias("_g")]
    if types_col:
        cols.append(F.col(types_col).alias("_t"))
    staged = aligned.select(*cols)
    per_k = F.explode(F.array(*[
        F.struct(
            F.lit(k).cast("int").alias("k"),
            recall_at_k("_p", "_g", k).alias("recall"),
            mrr_at_k("_p", "_g", k).alias("mrr"),
            ndcg_at_k("_p", "_g", k).alias("ndcg"),
            hit_rate_at_k("_p", "_g", k).alias("hit_rate"),
            precision_at_k("_p", "_g", k).alias("precision"),
            (weighted_recall_at_k("_p", "_g", "_t", k) if types_col else F.lit(None).cast("double"))
            .alias("weighted_recall"),
        )
        for k in ks
    ]))
    return staged.select(*keys, per_k.alias("m")).select(*keys, "m.*")


def evaluate(per_session: DataFrame, metrics: Sequence[str] = METRICS, group: Sequence[str] = (),
             weighted_ok: F.Column | None = None) -> DataFrame:
    """Plain mean of every metric at every k as ``metric_name, metric_value`` rows.

    Weighted recall is reported only where every session has a weighted value.
    No input rows give no output rows.
    """
    group = list(group)
    aggs = [F.avg(m).alias(m) for m in metrics]
    if "weighted_recall" in metrics:
        aggs.append(F.count_if(F.col("weighted_recall").isNull()).alias("_unweighted"))
    means = per_session.groupBy(*group, "k").agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.concat(F.lit(m + "@"), F.col("k").cast("string")).alias("metric_name"),
                 F.col(m).cast("double").alias("metric_value"),
                 (F.col("_unweighted") == 0 if m == "weighted_recall" else F.lit(True)).alias("_ok"))
        for m in metrics
    ]))
    long = means.select(*group, rows.alias("r"))
    return long.filter(F.col("r._ok")).select(*group, "r.metric_name", "r.metric_value")


HOUR_US = 3_600_000_000


def _latest_before(events: DataFrame, predictions: DataFrame, pred_fields: Sequence[str],
                   bucket_us: int = HOUR_US) -> DataFrame:
    """Each event with the latest prediction of its session created strictly before it.

    Union ordered by ``(created_at, kind, log_id)``: at the same instant events
    sort before predictions (strictly earlier only), and among predictions
    the larger ``log_id`` is the later one.

    A session is cut into time buckets so that a very active session is spread
    over many tasks: rows are matched within their ``(session, bucket)``, and
    an event whose bucket has no earlier prediction takes the last prediction
    of the session's earlier buckets, found on a summary with one row per
    bucket.
    """
    ev = events.select(
        "session_id", "created_at", F.lit(0).alias("_kind"), F.lit(None).cast("bigint").alias("log_id"),
        F.struct(*[F.col(c) for c in events.columns if c not in ("session_id", "created_at")]).alias("_ev"),
        F.lit(None).cast(predictions.select(F.struct(*pred_fields)).schema[0].dataType).alias("_pred"),
    )
    pr = predictions.select(
        "session_id", "created_at", F.lit(1).alias("_kind"), "log_id",
        F.lit(None).cast(ev.schema["_ev"].dataType).alias("_ev"),
        F.struct(*pred_fields).alias("_pred"),
    )
    both = ev.unionByName(pr).withColumn("_b", F.floor(F.unix_micros("created_at") / F.lit(bucket_us)))
    within = (Window.partitionBy("session_id", "_b").orderBy("created_at", "_kind", "log_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = both.select(
        "session_id", "_b", "created_at", "_kind", "_ev",
        F.last(F.col("_pred"), ignorenulls=True).over(within).alias("_local"),
    ).filter(F.col("_kind") == 0)
    last_in_bucket = F.max_by(F.col("_pred"), F.when(F.col("_kind") == 1, F.struct("created_at", "log_id")))
    summary = both.groupBy("session_id", "_b").agg(last_in_bucket.alias("_last"))
    earlier = Window.partitionBy("session_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("session_id", "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    merged = local.join(carry, ["session_id", "_b"], "left").select(
        "session_id", "created_at", "_kind", "_ev", F.coalesce("_local", "_carry").alias("_latest"))
    return merged.filter(F.col("_latest").isNotNull())


def _in_lists(aid, lists) -> F.Column:
    empty = F.array().cast("array<bigint>")
    return F.coalesce(F.array_contains(F.concat(*[F.coalesce(c, empty) for c in lists]), aid), F.lit(False))


def match_latest_prediction(event_log: DataFrame, prediction_events: DataFrame,
                            objective: str | None = None, bucket_us: int = HOUR_US) -> DataFrame:
    """As-of join of collected events to their session's latest earlier prediction.

    ``hit``: the item is in any of the three lists (only ``predicted_clicks``
    with ``objective='clicks'``). ``delay_sec``: event minus prediction time.
    Events without an earlier prediction are dropped.
    """
    events = event_log.select("session_id", "created_at", "event_id", "aid", "event_type")
    fields = ["log_id", "created_at", "predicted_clicks", "predicted_carts", "predicted_orders"]
    matched = _latest_before(events, prediction_events, fields, bucket_us)
    lists = ([F.col("_latest.predicted_clicks")] if objective == "clicks" else
             [F.col(f"_latest.predicted_{o}") for o in ("clicks", "carts", "orders")])
    delay = (F.unix_micros("created_at") - F.unix_micros("_latest.created_at")).cast("double") / F.lit(1e6)
    return matched.select(
        F.col("_ev.event_id").alias("event_id"), "session_id", F.col("_ev.aid").alias("aid"),
        F.col("_ev.event_type").alias("event_type"), F.col("_latest.log_id").alias("log_id"),
        _in_lists(F.col("_ev.aid"), lists).alias("hit"), delay.alias("delay_sec"),
    )


ID_BUCKET = 1 << 20


def previous_created_at(event_log: DataFrame, id_bucket: int = ID_BUCKET) -> DataFrame:
    """Each event with ``prev_created_at``, the time of its session's previous event by ``event_id``.

    Event ids are unique, so cutting sessions into id ranges of ``id_bucket``
    bounds the rows one task orders whatever the session; the first event of
    a range takes the last event of the session's nearest earlier range.
    """
    with_b = event_log.withColumn("_b", F.floor(F.col("event_id") / F.lit(id_bucket)))
    within = Window.partitionBy("session_id", "_b").orderBy("event_id")
    local = with_b.withColumn("_prev", F.lag("created_at").over(within))
    last_of = with_b.groupBy("session_id", "_b").agg(F.max_by("created_at", "event_id").alias("_last"))
    carry = last_of.select(
        "session_id", "_b", F.lag("_last").over(Window.partitionBy("session_id").orderBy("_b")).alias("_carry"))
    return (local.join(carry, ["session_id", "_b"], "inner")
            .withColumn("prev_created_at", F.coalesce("_prev", "_carry"))
            .drop("_b", "_prev", "_carry"))


def online_hits(event_log: DataFrame, prediction_events: DataFrame, ttl_ms: int | None = SESSION_TTL_MS,
                types: Sequence[str] = (CARTS, ORDERS), bucket_us: int = HOUR_US,
                id_bucket: int = ID_BUCKET, carry: Sequence[str] = ()) -> DataFrame:
    """Was a cart or order item in the live lists issued after the session's previous event?

    The live list is the latest prediction created at or after the previous
    event (by ``event_id``) and strictly before this one, and less than
    ``ttl_ms`` before this event. No row without a previous event or a live list.
    ``carry`` names prediction columns (such as ``model_used``) to keep beside
    the hit flag.
    """
    cols = event_log.select("session_id", "created_at", "event_id", "aid", "event_type")
    events = previous_created_at(cols, id_bucket).filter(
        F.col("event_type").isin(list(types)) & F.col("prev_created_at").isNotNull())
    fields = ["log_id", "created_at", "predicted_clicks", "predicted_carts", "predicted_orders", *carry]
    matched = _latest_before(events, prediction_events, fields, bucket_us)
    live = F.col("_latest.created_at") >= F.col("_ev.prev_created_at")
    if ttl_ms is not None:
        age = F.unix_micros("created_at") - F.unix_micros("_latest.created_at")
        live = live & (age < F.lit(ttl_ms * 1000))
    lists = [F.col(f"_latest.predicted_{o}") for o in ("clicks", "carts", "orders")]
    return matched.filter(live).select(
        F.col("_ev.event_id").alias("event_id"), "session_id", F.col("_ev.aid").alias("aid"),
        F.col("_ev.event_type").alias("event_type"), _in_lists(F.col("_ev.aid"), lists).alias("is_hit"),
        *[F.col(f"_latest.{c}").alias(c) for c in carry],
    )
