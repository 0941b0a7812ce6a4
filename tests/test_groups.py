"""Behaviour groups of sessions against every possible grouping, and pairs of huge baskets."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.operators import affinity, clusters
from sessionflow.plans import history
from sessionflow.sources.sinks import read_current

POINTS = {
    "three groups": [(i % 3 * 4 + i / 10, i % 3 * (i % 2)) for i in range(10)],
    "one far row": [(0.0, i / 100) for i in range(8)] + [(50.0, 0.0), (0.0, 1.0)],
    "repeated rows": [(1.0, 1.0)] * 6 + [(2.0, 1.0), (9.0, 5.0)],
    "two distinct rows": [(1.0, 1.0)] * 3 + [(2.0, 1.0)] * 2,
    "equal rows": [(1.0, 7.0)] * 4,
}


def cost(points: np.ndarray, groups) -> float:
    groups = np.array(groups)
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups.tolist()))


@pytest.mark.parametrize("name", POINTS)
def test_groups_are_near_the_best_possible(spark, name):
    rows = POINTS[name]
    table = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(rows)], "id long, x double, y double")
    found = clusters.cluster_rows(table, {"x": F.col("x"), "y": F.col("y")}, "id")
    assert found.columns == ["id", "x", "y", "cluster"]
    groups = [r.cluster for r in found.orderBy("id").collect()]
    points = np.array(rows, dtype=float)
    points = (points - points.mean(axis=0)) / np.where(points.std(axis=0) > 0, points.std(axis=0), 1)
    best = min(cost(points, (0, *g)) for g in product(range(3), repeat=len(rows) - 1))
    assert cost(points, groups) <= 1.2 * best + 1e-9
    assert len(set(groups)) == min(3, len(set(rows)))
    assert all(groups[a] == groups[b] for a, b in combinations(range(len(rows)), 2) if rows[a] == rows[b])


def test_no_sessions_have_no_groups(spark):
    table = spark.createDataFrame([], "id long, x double")
    assert clusters.cluster_rows(table, {"x": F.col("x")}, "id").count() == 0


def test_sessions_are_with_the_nearest_centre(spark, sf001, tmp_path):
    rows = history.session_clusters(spark, sf001, str(tmp_path)).toPandas()
    x = np.column_stack([np.log1p(rows.length), np.log1p(rows.duration_sec), rows.cart_share, rows.order_share])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    centres = np.array([x[rows.cluster == g].mean(axis=0) for g in range(3)])
    distances = ((x[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(x)), rows.cluster]
    assert (own > distances.min(axis=1)).mean() <= 0.01
    best = clusters.starting_centres(x, np.ones(len(x)), 3, tries=60, seed=7)
    assert own.sum() <= 1.02 * ((x[:, None] - best) ** 2).sum(axis=2).min(axis=1).sum()
    profile = {r.cluster: r.sessions for r in read_current(spark, f"{tmp_path}/session_cluster_profile").collect()}
    assert profile == rows.cluster.value_counts().to_dict()


def test_affinity_of_baskets_in_any_number_of_blocks(spark):
    random = np.random.default_rng(1)
    baskets = {s: set(random.integers(0, 60, 3).tolist()) for s in range(40)} | {100: set(range(50)), 101: set(range(30, 70))}
    rows = [(s, a, t) for s, items in baskets.items() for a in items for t in ("carts", "orders")]
    rows += [(1, None, "carts"), (2, 99, "Carts"), (3, 98, "clicks"), (4, 97, None)]
    flat = spark.createDataFrame(rows, "session long, aid long, type string")
    want = {}
    for a, b in product(range(70), repeat=2):
        both = sum(a in items and b in items for items in baskets.values())
        if a != b and both >= 2:
            one, other = (sum(x in items for items in baskets.values()) for x in (a, b))
            want[a, b] = (both, round(both / one, 9), round(both * len(baskets) / one / other, 9))
    for block in (512, 7):
        got = affinity.item_affinity(flat, block=block).collect()
        assert len(got) == len(want)
        assert {(r.aid1, r.aid2): (r.baskets, round(r.confidence, 9), round(r.lift, 9)) for r in got} == want
