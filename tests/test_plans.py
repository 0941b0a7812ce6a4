"""Plan shape: no cartesian or nested-loop joins, Python only in the sequence model,
per-group limits before the shuffle, and results that do not depend on partitioning."""

from __future__ import annotations

import re

import pytest

from sessionflow.operators import covisit, ranking, recommend
from sessionflow.plans import exports, history, serving, validation
from sessionflow.plans.common import history_events
from sessionflow.runtime import configure

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    history.session_funnel, history.item_stats, history.session_tail, history.future_labels,
    history.popular_items, history.item_long_tail, serving.match_latest_prediction, serving.online_hits,
    serving.overview_kpis, serving.active_sessions, exports.evaluate, exports.cold_start_recommend,
    validation.split_sessions, validation.validation_pairs, validation.audit_split,
])
def test_no_pairs_explosion_and_no_python(spark, sf001, fn):
    plan = plan_of(fn(spark, sf001))
    assert not any(b in plan for b in BAD), plan
    assert not any(p in plan for p in PYTHON), plan


def test_top_k_is_limited_before_shuffle(spark, sf001):
    flat = history_events(spark, sf001)
    pairs = covisit.covisit_pairs(flat)
    for df in (ranking.session_tail(flat), ranking.popular_items(flat),
               covisit.carts_orders_matrix(pairs), covisit.clicks_matrix(pairs, covisit.ts_bounds(flat))):
        assert "WindowGroupLimit" in plan_of(df)


def test_sequence_model_is_the_python_step(spark, sf001):
    assert "MapInArrow" in plan_of(exports.score_top_k(spark, sf001))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, exports.covisit_recommend(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, exports.covisit_recommend(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_recommendations_exclude_history_and_repeat_nothing(spark, sf001):
    hist = {r.session: set(r.items) for r in exports.export_histories(spark, sf001).collect()}
    lists = recommend.ranked_lists(exports.cold_start_recommend(spark, sf001), ["session"]).collect()
    for r in lists:
        for lst in (r.clicks, r.carts, r.orders):
            assert len(lst) == len(set(lst)) and len(lst) <= 20
            assert not (set(lst) & hist.get(r.session, set()))


def _toy_recommenders(spark):
    histories = spark.createDataFrame([(1, [1])], "session long, items array<long>")
    edges = spark.createDataFrame([(1, 2, 3)], "aid1 long, aid2 long, weight long")
    return histories, recommend.covisit_recommend(histories, recommend.CovisitModel(None, edges, None))


def test_candidates_are_summed_only_where_a_session_meets(spark):
    _, found = _toy_recommenders(spark)
    plan = plan_of(found)
    assert len(re.findall(r"hashpartitioning\(session#", plan)) == 1, plan
    assert "hashpartitioning(session" not in plan[:plan.index("Generate inline")], plan
    assert [(r.objective, r.aid, r.score) for r in found.collect()] == [("carts", 2, 6.0), ("orders", 2, 6.0)]


def test_a_task_takes_a_bounded_share_of_a_shuffle(spark):
    configure(spark)
    events = spark.createDataFrame([(1, 1, 1, "clicks", 0), (1, 2, 2, "clicks", 1)],
                                   "session long, aid long, ts long, type string, seq long")
    plan = plan_of(covisit.pair_sums(covisit.covisit_pairs(events), covisit.ts_bounds(events)))
    parts = [int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\)", plan)]
    assert parts and min(parts) > int(spark.conf.get("spark.sql.shuffle.partitions")), plan
