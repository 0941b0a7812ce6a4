"""The model comparison against means worked out in plain Python, on rows made up here."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from sessionflow.plans import validation
from sessionflow.sources.sinks import read_current

OBJECTIVES = ("clicks", "carts", "orders")


def test_means_per_model_objective_and_length(spark):
    random = np.random.default_rng(6)
    some = lambda n: [int(i) for i in random.permutation(12)[:n]]
    rows = [(s, [(i, i, "clicks") for i in range([1, 3, 4, 10][s % 4])],
             (int(random.integers(0, 12)) if s % 5 else None, some(s % 3), some(s % 2))) for s in range(40)]
    pairs = spark.createDataFrame(rows, "session long, input_events array<struct<aid:long,ts:long,type:string>>, "
                                        "labels struct<clicks:long,carts:array<long>,orders:array<long>>")
    lists = {s: {o: some(7) for o in OBJECTIVES} for s in range(0, 40, 3)}  # the others have none
    model = spark.createDataFrame([(s, *(its[o] for o in OBJECTIVES)) for s, its in lists.items()],
                                  "session long, clicks array<long>, carts array<long>, orders array<long>")
    popular = spark.createDataFrame([("all_time", o, i, 9, r) for o in OBJECTIVES[:2] for r, i in enumerate(some(9), 1)],
                                    "time_scope string, event_type string, aid long, count long, rank int")
    pool = {o: [r.aid for r in popular.orderBy("rank").collect() if r.event_type == o] for o in OBJECTIVES}

    want = defaultdict(list)
    for session, events, (click, carts, orders) in rows:
        truth = {"clicks": [] if click is None else [click], "carts": carts, "orders": orders}
        group = "1-3" if len(events) <= 3 else "4-10"
        for name, of in (("popular", pool), ("own", lists.get(session, {}))):
            for o in OBJECTIVES:
                hits = len(set(of.get(o, [])[:5]) & set(truth[o]))
                for g in (group, "all"):
                    want[name, o, g, "recall@5"].append(hits / len(truth[o]) if truth[o] else 0)
                    want[name, o, g, "hit_rate@5"].append(float(hits > 0))
    got = {(r.model, r.objective, r.length_group, r.metric_name): (r.sessions, round(r.metric_value, 9))
           for r in validation.compare_models(pairs, {"own": model}, popular).collect()}
    assert len(got) == 2 * 3 * 3 * 15
    assert {k: got[k] for k in want} == {k: (len(v), round(sum(v) / len(v), 9)) for k, v in want.items()}


def test_all_models_are_scored_on_the_same_sessions(spark, sf0001, tmp_path):
    rows = validation.model_comparison_job(spark, sf0001, str(tmp_path)).collect()
    assert {r.model for r in rows} == {"popular", "covisitation", "sequence"}
    total = read_current(spark, f"{tmp_path}/validation_pairs").count()
    assert {r.sessions for r in rows if r.length_group == "all"} == {total} and total > 0
    assert read_current(spark, f"{tmp_path}/metric_history").count() == len(rows)
