"""Item-to-item co-visitation: session pairs and the three weighted matrices.

Pairs come from a band self-join of each session's last 30 events on the
session id; the tail is taken first, so a session contributes at most
30 * 29 ordered pairs however long (or bot-like) it is, and the join has no
skewed key. Matrices sum pair weights per (aid1, aid2) with partial
aggregation and keep the top neighbours of each aid1 with a per-group limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import (
    CARTS,
    CARTS_ORDERS_TYPE_WEIGHTS,
    DAY_MS,
    ORDERS,
    TWO_WEEKS_MS,
    type_weight,
)
from sessionflow.operators.ranking import session_tail, top_k_neighbors

EXACT = "decimal(38,0)"


def _band_pairs(tail: DataFrame, window_ms: int) -> DataFrame:
    x = tail.select("session", F.col("aid").alias("aid1"), F.col("ts").alias("ts1"))
    y = tail.select("session", F.col("aid").alias("aid2"), F.col("ts").alias("ts2"), F.col("type").alias("type2"))
    cond = (
        (x["session"] == y["session"])
        & (x["aid1"] != y["aid2"])
        & (F.abs(x["ts1"] - y["ts2"]) < F.lit(window_ms))
    )
    return x.join(y, cond, "inner").select(x["session"], "aid1", "aid2", "ts1", "type2")


def covisit_pairs(flat: DataFrame, tail: int = 30, window_ms: int = DAY_MS) -> DataFrame:
    """Ordered pairs of different items among a session's last ``tail`` events,
    less than ``window_ms`` apart (strict); both directions, nothing deduplicated."""
    return _band_pairs(session_tail(flat, tail), window_ms)


def buy2buy_pairs(flat: DataFrame, tail: int = 30, window_ms: int = TWO_WEEKS_MS) -> DataFrame:
    """Distinct (session, aid1, aid2) among the last ``tail`` cart and order events."""
    buys = flat.filter(F.col("type").isin(CARTS, ORDERS))
    pairs = _band_pairs(session_tail(buys, tail), window_ms)
    return pairs.select("session", "aid1", "aid2").distinct()


def carts_orders_matrix(pairs: DataFrame, k: int = 15) -> DataFrame:
    """Sum of pair weights by the second event's type (clicks 1, carts 6, orders 3), top ``k``."""
    w = type_weight("type2", CARTS_ORDERS_TYPE_WEIGHTS, 0).cast("bigint")
    edges = pairs.groupBy("aid1", "aid2").agg(F.sum(w).cast("bigint").alias("weight"))
    return top_k_neighbors(edges, k)


def buy2buy_matrix(b2b_pairs: DataFrame, k: int = 15) -> DataFrame:
    """Number of sessions holding each buy pair, top ``k`` per item."""
    edges = b2b_pairs.groupBy("aid1", "aid2").agg(F.count(F.lit(1)).cast("bigint").alias("weight"))
    return top_k_neighbors(edges, k)


def ts_bounds(flat: DataFrame) -> DataFrame:
    """One row: smallest and largest non-null event time over all events."""
    return flat.agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))


def clicks_edges(pairs: DataFrame, bounds: DataFrame) -> DataFrame:
    """Time-weighted edge sums with an exact rational ranking key.

    Each pair adds ``1 + 3 (ts1 - min_ts) / span``; the sum is carried as the
    integer numerator ``n * span + 3 * sum(ts1 - min_ts)`` (``_rank_key``) and
    divided once, so ties and order never depend on floating-point rounding.
    Every term is 1 when all times are equal. The bounds are a one-row
    frame, attached as a scalar subquery.
    """
    b = bounds.select(F.struct("min_ts", "max_ts").alias("b")).scalar()
    rel = pairs.select(
        "aid1", "aid2", (F.col("ts1") - b["min_ts"]).alias("rel"),
        (b["max_ts"] - b["min_ts"]).alias("span"),
    )
    sums = rel.groupBy("aid1", "aid2").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rel").cast(EXACT).alias("rel_sum"), F.first("span").alias("span")
    )
    return _clicks_weight(sums)


def _clicks_weight(sums: DataFrame) -> DataFrame:
    span = F.col("span")
    num = (F.col("n").cast(EXACT) * span.cast(EXACT) + F.lit(3).cast(EXACT) * F.col("rel_sum")).cast(EXACT)
    key = F.when(span == 0, F.col("n").cast(EXACT)).otherwise(num)
    weight = F.when(span == 0, F.col("n").cast("double")).otherwise(num.cast("double") / span.cast("double"))
    scale = F.when(span == 0, F.lit(1)).otherwise(span).cast("bigint")
    return sums.select("aid1", "aid2", weight.alias("weight"), key.alias("_rank_key"), scale.alias("_scale"))


def clicks_matrix(pairs: DataFrame, bounds: DataFrame, k: int = 20, exact: bool = False) -> DataFrame:
    """Time-weighted matrix over all pairs, favouring recent ones; top ``k`` per item.

    With ``exact`` the integer numerator (``exact``) and the common
    denominator (``scale``) are kept, for exact scoring downstream.
    """
    return top_k_neighbors(clicks_edges(pairs, bounds), k, exact=exact)


def pair_sums(pairs: DataFrame, bounds: DataFrame) -> DataFrame:
    """One aggregation of the 24-hour pairs feeding both the carts-orders and clicks matrices."""
    b = bounds.select(F.struct("min_ts", "max_ts").alias("b")).scalar()
    w = type_weight("type2", CARTS_ORDERS_TYPE_WEIGHTS, 0).cast("bigint")
    staged = pairs.select("aid1", "aid2", w.alias("w"), (F.col("ts1") - b["min_ts"]).alias("rel"),
                          (b["max_ts"] - b["min_ts"]).alias("span"))
    # Offsets are summed as 64-bit integers (fast, exact); with ANSI arithmetic an
    # overflow would fail the job rather than round, and needs billions of pairs
    # on a single edge spanning the whole history.
    return staged.groupBy("aid1", "aid2").agg(
        F.sum("w").cast("bigint").alias("type_weight"),
        F.count(F.lit(1)).alias("n"),
        F.sum("rel").cast(EXACT).alias("rel_sum"),
        F.first("span").alias("span"),
    )


def matrices_from_sums(sums: DataFrame, k_carts_orders: int = 15, k_clicks: int = 20) -> tuple[DataFrame, DataFrame]:
    """Carts-orders and clicks matrices from one shared pair aggregation.

    The clicks matrix keeps its exact numerator and denominator columns.
    """
    co = top_k_neighbors(sums.select("aid1", "aid2", F.col("type_weight").alias("weight")), k_carts_orders)
    clicks = top_k_neighbors(_clicks_weight(sums), k_clicks, exact=True)
    return co, clicks
