"""Operators that cut long sessions into buckets give the same rows whatever the bucket size."""

from __future__ import annotations

import os

import pytest

from sessionflow.operators import evaluation, split
from sessionflow.operators.events import flatten_sessions, normalize_events
from sessionflow.operators.recommend import live_histories
from sessionflow.plans.common import history_events, table
from tests.compare import rows_of_spark

WHOLE = 10**15
SESSION_DDL = "session bigint, events array<struct<aid:bigint,ts:bigint,type:string>>"


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_future_labels_over_buckets(spark, data_dir):
    flat = history_events(spark, data_dir)
    assert rows_of_spark(split.future_labels(flat, bucket_ms=1)) == rows_of_spark(
        split.future_labels(flat, bucket_ms=WHOLE))


def test_future_labels_across_buckets_with_repeats(spark):
    # One session twice (repeated rows) whose events fall in separate one-second buckets,
    # with a cart and an order repeated across buckets and a click only in the last bucket.
    events = [(1, 0, "clicks"), (2, 0, "carts"), (2, 1500, "carts"), (3, 2500, "orders"),
              (2, 3500, "orders"), (4, 4500, "clicks"), (5, 4600, "carts")]
    s = spark.createDataFrame([(7, events), (7, events)], SESSION_DDL)
    flat = flatten_sessions(s)
    small = rows_of_spark(split.future_labels(flat, bucket_ms=1000))
    assert small == rows_of_spark(split.future_labels(flat, bucket_ms=WHOLE))
    first = [r for r in small if r[1] == 0][0]
    assert first[3:] == (1, (2, 5), (2, 3))
    assert len(small) == 2 * len(events) - 1


def test_latest_prediction_over_buckets(spark, data_dir):
    log, preds = table(spark, data_dir, "event_log"), table(spark, data_dir, "prediction_events")
    assert rows_of_spark(evaluation.match_latest_prediction(log, preds, bucket_us=1)) == rows_of_spark(
        evaluation.match_latest_prediction(log, preds, bucket_us=WHOLE))


def test_online_hits_over_buckets(spark, data_dir):
    log, preds = table(spark, data_dir, "event_log"), table(spark, data_dir, "prediction_events")
    small = evaluation.online_hits(log, preds, bucket_us=1, id_bucket=1)
    assert rows_of_spark(small) == rows_of_spark(
        evaluation.online_hits(log, preds, bucket_us=WHOLE, id_bucket=WHOLE))


def test_live_histories_over_buckets(spark, data_dir):
    events = normalize_events(table(spark, data_dir, "event_log"))
    assert rows_of_spark(live_histories(events, seq_bucket=1)) == rows_of_spark(
        live_histories(events, seq_bucket=WHOLE))
