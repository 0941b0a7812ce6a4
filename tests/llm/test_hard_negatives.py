"""Hard negatives against a brute-force search, on small vectors made up here."""

from __future__ import annotations

from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<double>, id string, rank int"


def brute_force(rows: list[tuple], is_anchor, positives=5, negatives=3) -> list[tuple]:
    whole = {i: (label, [floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and isfinite(x) for x in v)}
    out = []
    for anchor, (label, vector) in whole.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:negatives]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 5 == 0).collect())


@pytest.mark.parametrize("blocks", [(2048, 8192), (7, 40)])
def test_negatives_match_brute_force(spark, monkeypatch, blocks):
    random = np.random.default_rng(3)
    centres = random.normal(0, 1, (4, 6))
    rows = [(i, i % 4, (centres[i % 4] * (i % 3) + random.normal(0, 1, 6)).round(1).tolist()) for i in range(150)]
    rows += [(200 + i, i % 2, rows[0][2]) for i in range(20)]  # ties
    rows += [(300, None, [1.0]), (305, 1, None), (310, 1, [1.0, None]), (315, 1, [float("nan")]), (320, 1, [float("inf")]),
             (None, 1, [1.0]), (325, 2, []), (330, 2, [3.0, 1.0]), (335, 9, [1.0] * 6)]
    monkeypatch.setattr(mining, "ANCHORS", blocks[0])
    monkeypatch.setattr(mining, "CANDIDATES", blocks[1])
    want = brute_force(rows, lambda i: i % 5 == 0)
    assert len(want) > 100
    assert mined(spark, rows) == want
    assert mined(spark, rows + rows[:30]) == want


def test_empty_table_has_no_negatives(spark):
    assert mined(spark, []) == []


@pytest.mark.parametrize("size", [1, 300, 2**20, 2**40, 2**70])
def test_packed_products_are_exact(size):
    random = np.random.default_rng(1)
    one, other = (np.floor(random.uniform(-size, size, (n, 9))) for n in (4, 23))
    want = [[sum(int(a) * int(b) for a, b in zip(x, y)) for y in other] for x in one]
    assert mining.packed_products(one, other).tolist() == want
