"""Items bought together more often than their popularity explains.

A basket is the set of items that a session carts or orders. Pairs are counted
over whole baskets, without a limit on their size: a large basket is dealt into
blocks of items, and each two blocks are paired in a group of their own, so one
huge basket is spread over many tasks. Items of too few baskets are left out
before pairing, since no pair of theirs can be in enough baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, ORDERS
from sessionflow.runtime import fresh_path
from sessionflow.sources.sinks import replace_table

#: Items of a block; two blocks make at most its square of pairs.
BLOCK = 512


def basket_items(flat: DataFrame, types: tuple[str, ...] = (CARTS, ORDERS)) -> DataFrame:
    """Distinct (session, aid) among events of exactly these types."""
    return flat.filter(F.col("type").isin(*types) & F.col("aid").isNotNull()).select("session", "aid").distinct()


def basket_pairs(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """Rows (aid1, aid2), aid1 < aid2, for each two items of each basket."""
    large = baskets.groupBy("session").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).alias("blocks")).filter("blocks > 1")
    dealt = baskets.join(large, "session", "left").select(
        "session", "aid", F.coalesce("blocks", F.lit(1)).alias("blocks")).withColumn(
            "own", F.pmod(F.xxhash64("aid"), F.col("blocks"))).withColumn(
                "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    met = dealt.groupBy("session", low.alias("low"), high.alias("high")).agg(
        F.collect_list(F.when(F.col("own") == low, F.col("aid"))).alias("lows"),
        F.collect_list(F.when(F.col("own") == high, F.col("aid"))).alias("highs"))
    pairs = (met.select("low", "high", "highs", F.explode("lows").alias("x"))
             .select("low", "high", "x", F.explode("highs").alias("y"))
             .filter((F.col("low") < F.col("high")) | (F.col("x") < F.col("y"))))
    return pairs.select(F.least("x", "y").alias("aid1"), F.greatest("x", "y").alias("aid2"))


def item_affinity(flat: DataFrame, min_baskets: int = 2, block: int = BLOCK) -> DataFrame:
    """Baskets, confidence and lift of each ordered pair of items that share ``min_baskets`` baskets or more.

    ``confidence`` is the share of the first item's baskets that hold the second;
    ``lift`` compares the shared baskets with those expected if the two items
    were bought independently.
    """
    baskets = replace_table(basket_items(flat), fresh_path(flat.sparkSession, "baskets"))
    total = baskets.agg(F.count_distinct("session").alias("n")).scalar().cast("double")
    counts = baskets.groupBy("aid").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_baskets)
    shared = (basket_pairs(baskets.join(counts.select("aid"), "aid", "left_semi"), block)
              .groupBy("aid1", "aid2").agg(F.count(F.lit(1)).alias("baskets")).filter(F.col("baskets") >= min_baskets))
    n = lambda side: counts.select(F.col("aid").alias(f"aid{side}"), F.col("n").cast("double").alias(f"n{side}"))
    known = shared.join(n(1), "aid1").join(n(2), "aid2")
    lift = F.col("baskets") * total / (F.col("n1") * F.col("n2"))
    directions = F.array(F.struct("aid1", "aid2", F.col("n1").alias("n")),
                         F.struct(F.col("aid2").alias("aid1"), F.col("aid1").alias("aid2"), F.col("n2").alias("n")))
    return known.select("baskets", lift.alias("lift"), F.inline(directions)).select(
        "aid1", "aid2", "baskets", (F.col("baskets") / F.col("n")).alias("confidence"), "lift")
