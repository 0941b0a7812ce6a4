"""Ranking metrics on hand-worked rows, and the evaluation means."""

from __future__ import annotations

import pytest

from sessionflow.operators import evaluation

ROWS = [
    (1, [1, 2, 3, 4, 5], [2, 4, 9], ["clicks", "orders", "carts"]),
    (2, [7, 7], [7], ["clicks"]),
    (3, [7], [7, 7], ["clicks", "clicks"]),
    (4, [1], [], []),
    (5, [], [1], ["carts"]),
]
DDL = "session bigint, predictions array<bigint>, truth array<bigint>, truth_types array<string>"

EXPECTED = {
    1: (0.666667, 0.5, 0.498189, 1.0, 0.4, 0.7),
    2: (1.0, 1.0, 1.630930, 1.0, 0.2, 1.0),
    3: (1.0, 1.0, 0.613147, 1.0, 0.2, 1.0),
    4: (0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    5: (0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
}


def test_metrics_at_5(spark):
    df = spark.createDataFrame(ROWS, DDL)
    got = {r.session: r for r in evaluation.evaluate_sessions(df, ks=(5,)).collect()}
    for session, want in EXPECTED.items():
        r = got[session]
        values = (r.recall, r.mrr, r.ndcg, r.hit_rate, r.precision, r.weighted_recall)
        assert values == pytest.approx(want, abs=1e-6), session


def test_evaluate_means_and_weighted_rows(spark):
    df = spark.createDataFrame(ROWS, DDL)
    means = {r.metric_name: r.metric_value for r in evaluation.evaluate(evaluation.evaluate_sessions(df)).collect()}
    assert means["recall@5"] == pytest.approx((0.666667 + 1 + 1) / 5, abs=1e-6)
    assert "weighted_recall@20" in means and len(means) == 18


def test_weighted_rows_need_types_everywhere(spark):
    rows = [(1, [1], [1], None), (2, [2], [2], ["clicks"])]
    df = spark.createDataFrame(rows, DDL)
    names = {r.metric_name for r in evaluation.evaluate(evaluation.evaluate_sessions(df)).collect()}
    assert not any(n.startswith("weighted_recall") for n in names) and "recall@5" in names


def test_no_aligned_session_gives_no_rows(spark):
    df = spark.createDataFrame([], DDL)
    assert evaluation.evaluate(evaluation.evaluate_sessions(df)).count() == 0
