"""Click runs, traffic spikes, middle values and merged histories on small rows made up here."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.operators import anomalies, covisit, purchases
from sessionflow.operators.events import flatten_sessions, merge_histories
from sessionflow.plans import jobs
from sessionflow.sources.sinks import read_current

EVENTS = "session long, aid long, type string, ts long, seq long"


@pytest.mark.parametrize("bucket_ms", [1, 7, 40, 10**9])
def test_click_runs_go_on_across_buckets(spark, bucket_ms):
    random = np.random.default_rng(2)
    rows = [(s, int(random.integers(0, 2)), "clicks" if random.random() < 0.9 else "carts", int(t), i)
            for s in range(12) for i, t in enumerate(np.sort(random.integers(0, 100, 40)))]
    rows += [(50, 1, "clicks", t, t) for t in range(0, 90, 3)] + [(51, 1, "carts", 5, 1)]
    want = {}
    for session, events in groupby(sorted(rows, key=lambda r: (r[0], r[3], r[4])), key=lambda r: r[0]):
        runs = [len(list(run)) if kind == "clicks" else 0 for (kind, _), run in groupby(events, key=lambda r: (r[2], r[1]))]
        want[session] = max(runs)
    runs = anomalies.longest_click_runs(spark.createDataFrame(rows, EVENTS), bucket_ms)
    assert {r.session: r.longest for r in runs.collect()} == want


def test_spikes_count_empty_minutes(spark):
    # One event in each of 20 minutes, 9 in the last of them, and nothing in the 80 minutes before a final event.
    times = [m * 60_000 for m in range(20)] + [19 * 60_000 + i for i in range(1, 9)] + [100 * 60_000]
    events = spark.createDataFrame([(i, 1, "clicks", t, i) for i, t in enumerate(times)], EVENTS)
    assert [(r.detected_at.minute, r.value) for r in anomalies.traffic_spikes(events).collect()] == [(19, 9)]
    assert anomalies.traffic_spikes(events.filter("ts % 60000 = 0")).count() == 0
    assert anomalies.scan_anomalies(events.limit(0)).count() == 0


def test_middle_values(spark):
    random = np.random.default_rng(3)
    values = {k: random.integers(0, 10**(k % 7 + 1), k).tolist() for k in range(1, 40)}
    table = spark.createDataFrame([(k, int(v)) for k, some in values.items() for v in some], "k long, v long")
    got = {r.k: r.middle for r in purchases.middle_values(table, "k", "v").collect()}
    assert got == {k: sorted(some)[len(some) // 2] for k, some in values.items()}


def test_merging_again_changes_nothing(spark):
    rows = [(1, 5, 10, "clicks"), (1, 5, 10, "clicks"), (1, 5, 10, None), (1, 4, 10, "orders"), (2, 1, 3, "carts")]
    part = spark.createDataFrame(rows, "session long, aid long, ts long, type string")
    once = merge_histories(part, part.filter("session = 1"))
    twice = merge_histories(part, flatten_sessions(once))
    assert {r.session: [tuple(e) for e in r.events] for r in once.collect()} == {
        1: [(4, 10, "orders"), (5, 10, None), (5, 10, "clicks")], 2: [(1, 3, "carts")]}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_retraining_twice_leaves_the_same_tables(spark, sf0001, tmp_path):
    tables = ("merged_sessions", "popular_items", "carts_orders_matrix", "buy2buy_matrix", "clicks_matrix")
    read = lambda: {t: sorted(map(str, read_current(spark, f"{tmp_path}/{t}").collect())) for t in tables}
    merged = jobs.retrain_from_collected_job(spark, sf0001, str(tmp_path))
    first, flat = read(), flatten_sessions(merged)
    jobs.retrain_from_collected_job(spark, sf0001, str(tmp_path))
    assert read() == first and all(first.values())
    matrix = covisit.carts_orders_matrix(covisit.covisit_pairs(flat))
    assert sorted(map(str, matrix.collect())) == first["carts_orders_matrix"]
