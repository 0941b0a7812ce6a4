"""Per-group top-k, tails and newest-row views.

Per-group limits use ``row_number`` followed by a filter on it, which Spark
plans as a ``WindowGroupLimit``: each task keeps at most k rows per key before
the shuffle, so a hot key (an event type) moves only k rows. Sorting for that
limit takes memory for all rows of a task, so the many small groups of sessions
and items are shuffled first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.events import EVENT_TYPES
from sessionflow.operators.events import ordered_events


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; optionally keep the 1-based rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rn", rank_col)
    return ranked.drop("_rn")


def session_tail(flat: DataFrame, n: int = 30) -> DataFrame:
    """The last ``n`` events of each session in ``(ts, seq, aid, type)`` order.

    Events without an item or a time are left out, as in every time-ordered operator.
    Sessions meet before they are sorted, so a task sorts its share of a shuffle, however large the files are.
    """
    events = ordered_events(flat).repartition("session")
    order = [F.col(c).desc() for c in ("ts", "seq", "aid", "type")]
    return top_k_per_group(events, ["session"], order, n, rank_col=None).select(
        "session", "aid", "ts", "type", "seq"
    )


def top_k_neighbors(edges: DataFrame, k: int, exact: bool = False) -> DataFrame:
    """Top ``k`` edges per ``aid1`` by weight, ties by larger ``aid2``; the rank is dropped.

    ``edges`` may carry an exact ranking key in ``_rank_key`` and its
    denominator in ``_scale`` (used when the reported weight is a rounded
    double); otherwise ``weight`` ranks. ``exact`` keeps both as ``exact`` and
    ``scale``. An item's edges meet before they are sorted: they are at most one
    per other item, and a task sorts its share of a shuffle, not of the files.
    """
    key = "_rank_key" if "_rank_key" in edges.columns else "weight"
    kept = top_k_per_group(edges.repartition("aid1"), ["aid1"], [F.col(key).desc(), F.col("aid2").desc()], k, rank_col=None)
    if exact:
        return kept.select("aid1", "aid2", "weight", F.col("_rank_key").alias("exact"), F.col("_scale").alias("scale"))
    return kept.select("aid1", "aid2", "weight")


def popular_items(flat: DataFrame, k: int = 100, time_scope: str = "all_time",
                  types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Top ``k`` items per event type by event count, ties by smaller item, ranked from 1."""
    counts = (flat.filter(F.col("aid").isNotNull() & F.col("type").isin(list(types)))
              .groupBy(F.col("type").alias("event_type"), "aid")
              .agg(F.count(F.lit(1)).alias("count")))
    ranked = top_k_per_group(counts, ["event_type"], [F.col("count").desc(), F.col("aid").asc()], k)
    return ranked.select(
        F.lit(time_scope).alias("time_scope"), "event_type", "aid", "count",
        F.col("rank").cast("int").alias("rank"),
    )


def item_long_tail(flat: DataFrame, n: int = 5000) -> DataFrame:
    """The ``n`` most frequent items with a zero-based global rank.

    ``orderBy().limit()`` is planned as a per-task top-n merged once, so only
    ``n`` rows per task cross the network; the rank is numbered on those rows.
    """
    counts = flat.filter(F.col("aid").isNotNull()).groupBy("aid").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.col("count").desc(), F.col("aid").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("aid").asc())
    return top.select("aid", "count", (F.row_number().over(w) - 1).cast("bigint").alias("rank"))


def popular_lookup(popular: DataFrame, limit: int = 20, time_scope: str = "all_time") -> DataFrame:
    """The first ``limit`` popular items by rank for each event type in one time scope."""
    return popular.filter((F.col("time_scope") == time_scope) & (F.col("rank") <= limit)).select(
        "event_type", "rank", "aid", "count"
    )


def latest_rows(table: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """The newest ``limit`` rows of a log in ``order`` (a per-task top-n, merged once)."""
    return table.orderBy(*order).limit(limit)
