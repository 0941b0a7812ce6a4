"""Behaviour groups of sessions: k-means over standardised session features.

Good starting centres come from a weighted sample that all rows have a chance
to enter: half of it is uniform, half favours rows far from the mean, and each
row's weight undoes its chance ("lightweight coreset"). Rare but extreme rows
are therefore present, and the sample's size does not depend on the data's.

From there on every round runs over all rows: Spark assigns each row to its
nearest centre and returns one row of sums per centre, which give the next
centres. Nothing else reaches the driver.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import safe_ratio
from sessionflow.operators.analytics import session_summary
from sessionflow.runtime import fresh_path
from sessionflow.sources.sinks import replace_table

#: Rows of the sample for starting centres, tries on it, and rounds over all rows at most.
SAMPLE, TRIES, ROUNDS = 20_000, 20, 50
#: Rounds end when at most this share of rows would change their group.
SETTLED = 0.001


def session_behaviour(flat: DataFrame) -> DataFrame:
    """Per session with events: length, duration in seconds, and the shares of carts and orders."""
    summary = session_summary(flat, with_times=True)
    duration = F.coalesce((F.col("max_ts") - F.col("min_ts")).cast("double") / F.lit(1000.0), F.lit(0.0))
    return summary.select(
        "session", "length", duration.alias("duration_sec"),
        safe_ratio(F.col("carts"), F.col("length")).alias("cart_share"),
        safe_ratio(F.col("orders"), F.col("length")).alias("order_share"))


def _squared_distance(features: list[Column], centre: np.ndarray) -> Column:
    return reduce(Column.__add__, [(f - F.lit(float(c))) * (f - F.lit(float(c))) for f, c in zip(features, centre)])


def _nearest(features: list[Column], centres: np.ndarray) -> Column:
    """Squared distance and number of the nearest centre; the smaller number wins a tie."""
    options = [F.struct(_squared_distance(features, c).alias("distance"), F.lit(i).alias("cluster"))
               for i, c in enumerate(centres)]
    return F.least(*options) if len(options) > 1 else options[0]


def starting_centres(points: np.ndarray, weights: np.ndarray, k: int, tries: int = TRIES, seed: int = 42) -> np.ndarray:
    """The best of several weighted k-means runs on a sample; fewer than ``k`` centres if it has fewer distinct rows."""
    random, best, least = np.random.default_rng(seed), points[:1], np.inf
    for _ in range(tries):
        centres, gaps = points[:0], weights.copy()
        while len(centres) < k and gaps.sum() > 0:
            centres = np.vstack([centres, points[random.choice(len(points), p=gaps / gaps.sum())]])
            gaps = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        for _ in range(ROUNDS):
            distances = ((points[:, None] - centres) ** 2).sum(axis=2)
            own = distances.argmin(axis=1)
            moved = np.array([np.average(points[own == i], axis=0, weights=weights[own == i]) if (own == i).any() else c
                              for i, c in enumerate(centres)])
            if np.allclose(moved, centres, atol=1e-6):
                break
            centres = moved
        cost = float((weights * distances.min(axis=1)).sum())
        if cost < least:
            best, least = centres, cost
    return best


def cluster_rows(rows: DataFrame, features: dict[str, Column], key: str, k: int = 3, sample: int = SAMPLE) -> DataFrame:
    """``rows`` with a column ``cluster`` from 0 to ``k - 1``: the nearest of ``k`` centres.

    ``features`` are numeric columns without nulls; each counts minus its mean,
    divided by its population standard deviation (0 if that is 0). ``key`` names
    a column with a distinct value per row. Rows with equal features share a
    group. No group is empty if there are ``k`` distinct rows of features.
    """
    spark = rows.sparkSession
    staged = replace_table(rows.select("*", *(c.cast("double").alias(f"_{n}") for n, c in features.items())),
                           fresh_path(spark, "features"))
    moments = staged.agg(F.count(F.lit(1)).alias("n"), *(f(f"_{n}").alias(f"{tag}_{n}") for n in features
                                                         for tag, f in (("mean", F.avg), ("std", F.stddev_pop)))).first()
    if not moments.n:
        return rows.withColumn("cluster", F.lit(0))
    spread = [n for n in features if moments[f"std_{n}"] > 0]
    scaled = [(F.col(f"_{n}") - F.lit(moments[f"mean_{n}"])) / F.lit(moments[f"std_{n}"]) for n in spread] or [F.lit(0.0)]
    # Squared distances from the mean add up to the number of rows for each feature that varies.
    chance = F.least(F.lit(1.0), F.lit(sample / 2 / moments.n) * (
        F.lit(1.0) + _squared_distance(scaled, np.zeros(len(scaled))) / F.lit(float(len(scaled)))))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) / F.lit(float(1 << 40))
    picked = np.array([tuple(r) for r in staged.where(drawn < chance).select(*scaled, F.lit(1.0) / chance).collect()])
    centres = starting_centres(picked[:, :-1], picked[:, -1], k)

    def sums(centres: np.ndarray, before: np.ndarray) -> list:
        points = staged.select(*(c.alias(f"f{i}") for i, c in enumerate(scaled)))
        own = [F.col(f"f{i}") for i in range(len(scaled))]
        assigned = points.select("*", _nearest(own, centres).alias("now"), _nearest(own, before)["cluster"].alias("before"))
        return assigned.groupBy("now.cluster").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("now.cluster") != F.col("before")).alias("moved"),
            F.max(F.struct(F.col("now.distance").alias("distance"), F.array(*own).alias("point"))).alias("farthest"),
            *(F.avg(f"f{i}").alias(f"f{i}") for i in range(len(scaled)))).collect()

    before = centres
    for turn in range(ROUNDS):
        groups = sums(centres, before)
        whole = len(groups) == len(centres)
        if whole and turn and sum(g.moved for g in groups) <= SETTLED * moments.n:
            break
        before, centres = centres, centres.copy()
        for g in groups:
            centres[g.cluster] = [g[f"f{i}"] for i in range(len(scaled))]
        if not whole:  # an empty group starts anew at the row that fits worst
            empty = min(set(range(len(centres))) - {g.cluster for g in groups})
            centres[empty] = max(g.farthest for g in groups).point
    return staged.select(*rows.columns, _nearest(scaled, centres)["cluster"].alias("cluster"))


def session_clusters(flat: DataFrame, k: int = 3) -> DataFrame:
    """Every session with its behaviour and its group; which number names which group is arbitrary."""
    log = lambda name: F.log(F.lit(1.0) + F.col(name))
    features = {"length": log("length"), "duration": log("duration_sec"), "carts": F.col("cart_share"),
                "orders": F.col("order_share")}
    return cluster_rows(session_behaviour(flat), features, "session", k)


def cluster_profile(clusters: DataFrame) -> DataFrame:
    """Size and mean behaviour of each group, to tell browsers, buyers and window shoppers apart."""
    return clusters.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("sessions"),
        *(F.avg(name).alias(f"mean_{name}") for name in ("length", "duration_sec", "cart_share", "order_share")))
