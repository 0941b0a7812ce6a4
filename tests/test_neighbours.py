"""Lists from packed neighbours against sums over every edge."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from sessionflow.operators import neighbours

EDGES = "aid1 bigint, aid2 bigint, buys boolean, exact decimal(38,0), scale double"


def expected(items, edges, k, kind):
    sums = {}
    for item in items:
        for aid1, aid2, buys, exact, _ in edges:
            if aid1 == item and buys == kind and aid2 not in items:
                sums[aid2] = sums.get(aid2, 0) + exact
    best = sorted(sums.items(), key=lambda x: (-x[1], x[0]))[:k]
    scale = 1 if kind else 7
    return [a for a, _ in best], [pytest.approx(float(Fraction(s, scale))) for _, s in best]


@pytest.mark.parametrize("most_edges", [1 << 20, 5])
@pytest.mark.parametrize("size", [1, 10**14, 10**24])
def test_growing_histories_share_one_join(spark, size, most_edges):
    random = np.random.default_rng(5)
    edges = [(a, int(b), bool(buys), int(random.integers(1, 4)) * size + int(random.integers(0, 2)), 1.0 if buys else 7.0)
             for a in range(12) for buys in (0, 1) for b in random.choice(20, 6, replace=False) if a != b]
    wholes = [random.integers(0, 14, n).tolist() for n in (1, 5, 9, 3, 7, 9)]
    rows = [(100 * g + n, g, whole[:n]) for g, whole in enumerate(wholes) for n in range(1, len(whole) + 1)]
    histories = spark.createDataFrame(rows + [(1000, 99, []), (1001, 99, None)], "id bigint, grown bigint, items array<bigint>")
    table = spark.createDataFrame(
        [(*e[:3], str(e[3]), e[4]) for e in edges], EDGES.replace("decimal(38,0)", "string")).selectExpr(
        "aid1", "aid2", "buys", "cast(exact as decimal(38,0)) exact", "scale")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        for growing in (["grown"], []):
            found = neighbours.neighbour_lists(histories, table, ["id"], 4, growing, most_edges).collect()
            assert {r.id: r["items"] for r in found} == {i: items for i, _, items in rows}
            for r in found:
                assert (r.clicks, r.click_scores) == expected(r["items"], edges, 4, False)
                assert (r.buys, r.buy_scores) == expected(r["items"], edges, 4, True)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
