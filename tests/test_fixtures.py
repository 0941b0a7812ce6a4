"""Small hand-worked session fixtures: funnels, segments, pairs, matrices, recommenders, labels."""

from __future__ import annotations

import pytest

from sessionflow.operators import analytics, covisit, ranking, recommend, split
from sessionflow.operators.events import flatten_sessions
from sessionflow.operators.recommend import CovisitModel

SESSION_DDL = "session bigint, events array<struct<aid:bigint,ts:bigint,type:string>>"

# Six sessions: a full funnel with a repeated item, an abandoned cart, one event,
# two events exactly 24 hours apart, an order without a click, and an empty list.
SIX_SESSIONS = [
    (1, [(10, 0, "clicks"), (11, 1000, "clicks"), (11, 2000, "carts"), (12, 3000, "carts"), (11, 4000, "orders")]),
    (2, [(10, 5000, "clicks"), (12, 6000, "carts")]),
    (3, [(13, 7000, "clicks")]),
    (4, [(10, 8000, "clicks"), (11, 86408000, "clicks")]),
    (5, [(12, 9000, "orders")]),
    (6, []),
]


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(SIX_SESSIONS, SESSION_DDL)


@pytest.fixture(scope="module")
def flat(sessions):
    return flatten_sessions(sessions)


def test_flatten_and_type_counts(flat):
    assert flat.count() == 11
    counts = {r["type"]: r["count"] for r in analytics.event_type_counts(flat).collect()}
    assert counts == {"clicks": 6, "carts": 3, "orders": 2}


def test_session_funnel(flat):
    r = analytics.session_funnel(analytics.session_summary(flat)).first()
    assert (r.total_sessions, r.sessions_with_clicks, r.sessions_with_carts, r.sessions_with_orders) == (5, 4, 2, 2)
    assert (r.click_to_cart_rate, r.cart_to_order_rate, r.click_to_order_rate) == (0.5, 1.0, 0.5)


def test_session_funnel_all(sessions):
    r = analytics.session_funnel_all(sessions).first()
    assert (r.total_sessions, r.sessions_with_clicks, r.sessions_with_carts, r.sessions_with_orders) == (6, 5, 2, 2)
    assert (r.click_to_cart_rate, r.cart_to_order_rate) == (0.4, 1.0)
    assert r.click_to_order_rate == pytest.approx(0.4)


def test_session_segments(flat):
    rows = {r.session_type: r for r in analytics.session_segments(flat).collect()}
    assert (rows["buyer"]["count"], rows["buyer"].avg_length, rows["buyer"].pct_of_total) == (2, 3.0, 40.0)
    assert (rows["cart_abandoner"]["count"], rows["cart_abandoner"].avg_length) == (1, 2.0)
    assert rows["cart_abandoner"].pct_of_total == pytest.approx(20.0)
    assert (rows["browse_only"]["count"], rows["browse_only"].avg_length) == (2, 1.5)
    assert rows["buyer"].avg_duration_sec == pytest.approx((4.0 + 0.0) / 2)


def test_item_funnel(flat):
    r = analytics.item_funnel(flat).first()
    assert tuple(r) == (6, 1, 1)


def test_popular_items(flat):
    rows = ranking.popular_items(flat, k=100).collect()
    by_type = {}
    for r in sorted(rows, key=lambda r: (r.event_type, r["rank"])):
        by_type.setdefault(r.event_type, []).append(r.aid)
    assert by_type == {"clicks": [10, 11, 13], "carts": [12, 11], "orders": [11, 12]}


def test_pairs_and_matrices(flat):
    pairs = covisit.covisit_pairs(flat)
    assert pairs.count() == 16
    m1 = {(r.aid1, r.aid2): r.weight for r in covisit.carts_orders_matrix(pairs).collect()}
    m2 = {(r.aid1, r.aid2): r.weight for r in covisit.buy2buy_matrix(covisit.buy2buy_pairs(flat)).collect()}
    m3 = {(r.aid1, r.aid2): r.weight for r in covisit.clicks_matrix(pairs, covisit.ts_bounds(flat)).collect()}
    assert m1 == {(10, 11): 10, (10, 12): 12, (11, 10): 3, (11, 12): 18, (12, 10): 2, (12, 11): 10}
    assert m2 == {(11, 12): 1, (12, 11): 1}
    expected = {(10, 11): 3.0, (10, 12): 2.000174, (11, 10): 3.000243, (11, 12): 3.000243,
                (12, 10): 2.000312, (12, 11): 3.000312}
    assert set(m3) == set(expected)
    for key, value in expected.items():
        assert m3[key] == pytest.approx(value, abs=1e-6)


def test_exact_tie_keeps_larger_neighbour(flat):
    pairs = covisit.covisit_pairs(flat)
    top1 = covisit.clicks_matrix(pairs, covisit.ts_bounds(flat), k=1).filter("aid1 = 11").collect()
    assert [r.aid2 for r in top1] == [12]


def _model(flat):
    pairs = covisit.covisit_pairs(flat)
    return CovisitModel(
        carts_orders=covisit.carts_orders_matrix(pairs),
        buy2buy=covisit.buy2buy_matrix(covisit.buy2buy_pairs(flat)),
        clicks=covisit.clicks_matrix(pairs, covisit.ts_bounds(flat), exact=True),
    )


def _hist(spark, rows):
    return spark.createDataFrame(rows, "session bigint, items array<bigint>")


def test_covisit_recommend_carts(spark, flat):
    model = _model(flat)
    one = recommend.covisit_recommend(_hist(spark, [(1, [10])]), model).filter("objective = 'carts'")
    assert [(r.aid, r.score) for r in one.orderBy("rank").collect()] == [(12, 12.0), (11, 10.0)]
    rep = recommend.covisit_recommend(_hist(spark, [(1, [10, 10, 11])]), model).filter("objective = 'carts'")
    assert [(r.aid, r.score) for r in rep.collect()] == [(12, 44.0)]


def test_covisit_coverage_against_brute_force(spark, flat):
    model = _model(flat)
    rows = [(1, [10]), (2, [13]), (3, [13, 99, 10]), (4, [99, 98, 97]), (5, []), (6, None),
            (7, [12] * 12)]
    got = {r.model_used: (r.histories, r.with_click_edges, r.with_buy_edges)
           for r in recommend.covisit_coverage(_hist(spark, rows), model).collect()}
    click_src = {r.aid1 for r in model.clicks.collect()}
    buy_src = {r.aid1 for m in (model.carts_orders, model.buy2buy) for r in m.collect()}
    want = {}
    for _, items in rows:
        items = items or []
        tier = "cold_start" if len(items) < 3 else "covisitation" if len(items) < 10 else "sasrec_deep_learning"
        h, c, b = want.get(tier, (0, 0, 0))
        want[tier] = (h + 1, c + bool(click_src & set(items)), b + bool(buy_src & set(items)))
    assert got == want


def test_cold_start_fill(spark, flat):
    model = _model(flat)
    popular = ranking.popular_items(flat, k=100)
    hist = _hist(spark, [(1, [10])])
    cov = recommend.covisit_recommend(hist, model, k=3)
    lists = recommend.ranked_lists(recommend.cold_start_recommend(hist, cov, popular, k=3), ["session"]).first()
    assert lists.clicks == [11, 12, 13]
    assert lists.carts == [12, 11]
    assert lists.orders == [12, 11]


def test_popular_recommend_for_empty_history(spark, flat):
    popular = ranking.popular_items(flat, k=100)
    out = recommend.popular_recommend(_hist(spark, [(7, [])]), popular, k=2)
    lists = recommend.ranked_lists(out, ["session"]).first()
    assert (lists.clicks, lists.carts, lists.orders) == ([10, 11], [12, 11], [11, 12])


def test_future_labels_of_session_one(flat):
    rows = split.future_labels(flat).filter("session = 1").orderBy("pos").collect()
    got = [(r.next_click, r.later_carts, r.later_orders) for r in rows]
    assert got == [(11, [11, 12], [11]), (None, [11, 12], [11]), (None, [12], [11]), (None, [], [11])]


def test_next_click_on_item_zero(spark):
    s = spark.createDataFrame([(1, [(5, 1, "clicks"), (0, 2, "clicks")])], SESSION_DDL)
    rows = split.future_labels(flatten_sessions(s)).collect()
    assert [r.next_click for r in rows] == [0]


def test_tail_drops_oldest_of_31(spark):
    s = spark.createDataFrame([(1, [(i, i * 10, "clicks") for i in range(31)])], SESSION_DDL)
    tail = ranking.session_tail(flatten_sessions(s), n=30).collect()
    assert len(tail) == 30 and min(r.aid for r in tail) == 1


def test_split_boundary_session_is_train_and_dropped(spark):
    day = 86_400_000
    rows = [
        (1, [(1, 0, "clicks"), (2, 1, "clicks")]),
        (2, [(3, 2 * day + 1, "clicks"), (4, 2 * day + 5, "clicks")]),
        (3, [(5, 9 * day, "clicks"), (6, 9 * day + 1, "clicks")]),
    ]
    flat = flatten_sessions(spark.createDataFrame(rows, SESSION_DDL))
    sp = {r.session: r.split for r in split.split_sessions(flat).collect()}
    assert sp == {1: "train", 2: "train", 3: "valid"}
    train = {r.session for r in split.train_sessions(flat, split.split_sessions(flat)).collect()}
    assert train == {1}
