"""Limits per session and per item sort no more than a task's share of a shuffle."""

from __future__ import annotations

import pytest

from sessionflow.operators import ranking

LIMITS = {
    "session_tail": lambda rows: ranking.session_tail(
        rows.selectExpr("id % 9 session", "id aid", "id ts", "'clicks' type", "id seq"), 3),
    "top_k_neighbors": lambda rows: ranking.top_k_neighbors(rows.selectExpr("id % 9 aid1", "id aid2", "id weight"), 3),
}


@pytest.mark.parametrize("name", LIMITS)
def test_rows_are_shuffled_once_and_before_they_are_sorted(spark, name):
    limited = LIMITS[name](spark.range(0, 1000, 1, 4))
    steps = limited._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(steps) == 2
    assert "Sort " in steps[0] and "Sort " not in steps[1]
    assert limited.count() == 27
