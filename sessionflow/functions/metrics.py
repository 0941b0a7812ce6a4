"""Ranking metrics as column expressions over one row per session.

``P`` is the first ``k`` predictions (repeats kept) and ``G`` the ground-truth
list. An empty ``G`` scores 0 everywhere. All metrics are built from Spark's
array functions, so they run inside generated code without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionflow.functions.events import RECALL_DEFAULT_WEIGHT, RECALL_TYPE_WEIGHTS, type_weight


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _top(pred, k) -> Column:
    return F.slice(F.coalesce(_col(pred), F.array().cast("array<bigint>")), 1, k)


def _truth(truth) -> Column:
    return F.coalesce(_col(truth), F.array().cast("array<bigint>"))


def _hits(pred, truth, k) -> Column:
    return F.size(F.array_intersect(_top(pred, k), _truth(truth)))


def recall_at_k(pred, truth, k) -> Column:
    """Distinct predicted items in the truth over distinct truth items (not capped at k)."""
    g = F.size(F.array_distinct(_truth(truth)))
    return F.when(g > 0, _hits(pred, truth, k) / g).otherwise(F.lit(0.0))


def mrr_at_k(pred, truth, k) -> Column:
    """1 over the 1-based position of the first prediction in the truth, else 0."""
    g = _truth(truth)
    first = F.array_position(F.transform(_top(pred, k), lambda x: F.array_contains(g, x)), True)
    return F.when(first > 0, F.lit(1.0) / first).otherwise(F.lit(0.0))


def ndcg_at_k(pred, truth, k) -> Column:
    """Discounted gain of hits (repeats count again) over the ideal gain of min(len(G), k) hits."""
    g = _truth(truth)
    gains = F.transform(_top(pred, k),
                        lambda x, i: F.when(F.array_contains(g, x), F.lit(1.0) / F.log2(i + 2)).otherwise(F.lit(0.0)))
    dcg = F.aggregate(gains, F.lit(0.0), lambda acc, y: acc + y)
    m = F.least(F.size(g), F.lit(k))
    ideal = F.aggregate(F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
                        F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / F.log2(i + 1))
    return F.when(m > 0, dcg / ideal).otherwise(F.lit(0.0))


def hit_rate_at_k(pred, truth, k) -> Column:
    """1 if any of the first k predictions is in the truth, else 0."""
    return F.when(_hits(pred, truth, k) > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def precision_at_k(pred, truth, k) -> Column:
    """Distinct predicted items in the truth over k (even for a shorter list); 0 if k is 0."""
    if k == 0:
        return F.lit(0.0)
    return F.when(F.size(_truth(truth)) > 0, _hits(pred, truth, k) / F.lit(float(k))).otherwise(F.lit(0.0))


def weighted_recall_at_k(pred, truth, types, k, weights: dict | None = None,
                         default: float = RECALL_DEFAULT_WEIGHT) -> Column:
    """Weight of truth events whose item is predicted over the weight of all truth events.

    Each truth event weighs by its type (clicks 0.1, carts 0.3, orders 0.6,
    anything else 0.1); repeated events count each time. Null types give null.
    """
    weights = weights or RECALL_TYPE_WEIGHTS
    p = _top(pred, k)
    pairs = F.arrays_zip(_truth(truth).alias("g"), _col(types).alias("t"))
    w = F.transform(pairs, lambda e: F.struct(
        type_weight(e["t"], weights, default).cast("double").alias("w"),
        F.array_contains(p, e["g"]).alias("hit")))
    total = F.aggregate(w, F.lit(0.0), lambda acc, e: acc + e["w"])
    hit = F.aggregate(w, F.lit(0.0), lambda acc, e: acc + F.when(e["hit"], e["w"]).otherwise(F.lit(0.0)))
    return F.when(_col(types).isNull(), F.lit(None).cast("double")).when(total > 0, hit / total).otherwise(F.lit(0.0))
