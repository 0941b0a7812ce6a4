"""Serving replay: routing tiers, live-history gaps, online hits and the as-of match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sessionflow.operators import evaluation, monitor, recommend
from sessionflow.operators.events import normalize_events
from sessionflow.operators.recommend import CovisitModel

LOG_DDL = "event_id bigint, session_id bigint, aid bigint, event_type string, ts bigint, created_at timestamp"
PRED_DDL = ("log_id bigint, session_id bigint, model_used string, session_length int, "
            "predicted_clicks array<bigint>, predicted_carts array<bigint>, predicted_orders array<bigint>, "
            "latency_ms double, created_at timestamp")
T0 = dt.datetime(2026, 4, 7, 12, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_routing_by_length(spark):
    hist = spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3]), (3, list(range(9))), (4, list(range(10)))],
                                 "session bigint, items array<bigint>")
    empty_matrix = spark.createDataFrame([], "aid1 bigint, aid2 bigint, weight bigint")
    clicks = spark.createDataFrame([], "aid1 bigint, aid2 bigint, weight double, exact decimal(38,0), scale bigint")
    popular = spark.createDataFrame([], "time_scope string, event_type string, aid bigint, count bigint, rank int")

    def fake_sequence(h, keys, k):
        return h.select(*keys, F.lit("clicks").alias("objective"), F.lit(1).alias("rank"),
                        F.lit(99).cast("bigint").alias("aid"))

    out = recommend.hybrid_recommend(hist, CovisitModel(empty_matrix, empty_matrix, clicks), popular, fake_sequence)
    got = {r.session: (r.session_length, r.model_used, r.predicted_clicks) for r in out.collect()}
    assert got == {1: (2, "cold_start", []), 2: (3, "covisitation", []), 3: (9, "covisitation", []),
                   4: (10, "sasrec_deep_learning", [99])}


def test_gap_of_31_minutes_starts_a_new_history(spark):
    # Made-up collected events of one session.
    log = spark.createDataFrame([
        (1, 7, 10, "clicks", 1_000_000, at(0)),
        (2, 7, 11, "clicks", 1_000_000 + 31 * 60_000, at(31 * 60)),
        (3, 7, 12, "carts", 1_000_000 + 32 * 60_000, at(32 * 60)),
    ], LOG_DDL)
    rows = {r.event_id: (r.items, r.prev_event_id) for r in recommend.live_histories(normalize_events(log)).collect()}
    assert rows == {1: ([10], None), 2: ([11], None), 3: ([11, 12], 2)}


def test_replayed_hits_use_the_lists_of_the_previous_event(spark):
    # Made-up collected events: a hit, a miss, an order after a long gap, and a click, which is not checked.
    log = spark.createDataFrame([
        (1, 7, 10, "clicks", 1_000_000, at(0)),
        (2, 7, 11, "carts", 1_001_000, at(1)),
        (3, 7, 12, "orders", 1_002_000, at(2)),
        (4, 7, 11, "orders", 1_002_000 + 31 * 60_000, at(31 * 60)),
        (5, 7, 11, "clicks", 1_003_000 + 31 * 60_000, at(32 * 60)),
    ], LOG_DDL)
    lists = spark.createDataFrame([(n, [90], [11], None) for n in range(1, 6)], "event_id bigint, predicted_clicks "
                                  "array<bigint>, predicted_carts array<bigint>, predicted_orders array<bigint>")
    hits = recommend.replay_hits(recommend.live_histories(normalize_events(log)), lists)
    assert {r.event_id: r.is_hit for r in hits.collect()} == {2: True, 3: False}


def test_online_hits_rules(spark):
    # Made-up events and prediction rows: a first-event cart, a hit, a miss, and a stale list.
    log = spark.createDataFrame([
        (1, 7, 10, "carts", 1, at(0)),
        (2, 7, 11, "clicks", 2, at(10)),
        (3, 7, 12, "carts", 3, at(20)),
        (4, 8, 20, "clicks", 4, at(0)),
        (5, 8, 21, "orders", 5, at(3600)),
    ], LOG_DDL)
    preds = spark.createDataFrame([
        (100, 7, "cold_start", 1, [12], [], [], 1.0, at(1)),
        (101, 7, "cold_start", 2, [13], [12], None, 1.0, at(11)),
        (102, 8, "cold_start", 1, [21], [], [], 1.0, at(1)),
    ], PRED_DDL)
    hits = {r.event_id: r.is_hit for r in evaluation.online_hits(log, preds).collect()}
    assert hits == {3: True}
    matches = {r.event_id: (r.log_id, r.hit) for r in evaluation.match_latest_prediction(log, preds).collect()}
    assert matches == {2: (100, False), 3: (101, True), 5: (102, True)}
    only_clicks = {r.event_id: r.hit for r in
                   evaluation.match_latest_prediction(log, preds, objective="clicks").collect()}
    assert only_clicks[3] is False


def test_prediction_at_same_instant_is_not_earlier(spark):
    log = spark.createDataFrame([(1, 7, 10, "clicks", 1, at(5))], LOG_DDL)
    preds = spark.createDataFrame([(100, 7, "x", 1, [10], [], [], 1.0, at(5))], PRED_DDL)
    assert evaluation.match_latest_prediction(log, preds).count() == 0


def test_hit_rate_by_model(spark):
    # Made-up events and predictions: two models, one hit and one miss for carts.
    log = spark.createDataFrame([
        (1, 7, 10, "clicks", 1, at(0)),
        (2, 7, 12, "carts", 2, at(10)),
        (3, 8, 20, "clicks", 3, at(0)),
        (4, 8, 21, "carts", 4, at(10)),
    ], LOG_DDL)
    preds = spark.createDataFrame([
        (100, 7, "cold_start", 1, [12], [], [], 1.0, at(1)),
        (101, 8, "covisitation", 3, [22], [23], [], 1.0, at(1)),
    ], PRED_DDL)
    hits = evaluation.online_hits(log, preds, carry=["model_used"])
    rows = {(r.model_used, r.event_type): (r.actions, r.hits, r.hit_rate)
            for r in monitor.hit_rate_by_model(hits).collect()}
    assert rows == {("cold_start", "carts"): (1, 1, 1.0), ("covisitation", "carts"): (1, 0, 0.0)}


def test_recommendation_diversity(spark):
    # Made-up prediction rows over a five-item catalogue, one with null lists.
    preds = spark.createDataFrame([
        (100, 7, "cold_start", 1, [1, 2], [3], [], 1.0, at(1)),
        (101, 8, "cold_start", 1, [1, 4], [3], None, 1.0, at(2)),
        (102, 9, "cold_start", 1, None, None, None, 1.0, at(3)),
    ], PRED_DDL)
    catalogue = spark.range(1, 6).withColumnRenamed("id", "item_index")
    rows = {r.objective: tuple(r)[1:] for r in
            monitor.recommendation_diversity(preds, catalogue, top_n=1).collect()}
    assert rows == {"clicks": (4, 3, 5, 0.6, 0.5), "carts": (2, 1, 5, 0.2, 1.0), "orders": (0, 0, 5, 0.0, None)}
