"""Rules of nesting, histories, the split and its audit, alignment and the fallback, on small rows made up here."""

from __future__ import annotations

from hashlib import md5

import pytest
from pyspark.sql import functions as F

from sessionflow.operators import evaluation, recommend, split
from sessionflow.operators.events import nest_sessions, session_history
from sessionflow.plans import exports
from sessionflow.sources.sinks import read_all

FLAT = "session long, aid long, ts long, type string, seq long"
EVENTS = "array<struct<aid:long,ts:long,type:string>>"
DAY = 86_400_000


def test_sessions_are_nested_in_time_order_and_short_ones_dropped(spark):
    rows = [(1, 7, 30, "carts", 0), (1, 5, 10, "clicks", 2), (1, 6, 10, "clicks", 1), (1, 6, 10, "clicks", 1), (2, 9, 5, "clicks", 0)]
    flat = spark.createDataFrame(rows, FLAT)
    nested = {r.session: [tuple(e) for e in r.events] for r in nest_sessions(flat).collect()}
    assert nested == {1: [(6, 10, "clicks"), (6, 10, "clicks"), (5, 10, "clicks"), (7, 30, "carts")]}
    wanted = spark.createDataFrame([(1,), (1,), (2,), (3,)], "session long")
    histories = sorted((r.session, r.items, r.length) for r in session_history(flat, wanted).collect())
    assert histories == [(1, [6, 6, 5, 7], 4), (2, [9], 1), (3, [], 0)]


def test_split_trims_train_sessions_and_drops_unknown_items_first(spark):
    end = 20 * DAY  # the cut lies 7 days before the last event
    cut = end - 7 * DAY
    rows = [(1, 1, cut - 5, "clicks"), (1, 2, cut - 1, "clicks"), (1, 3, cut, "clicks"),  # the event at the cut goes
            (2, 4, cut - 9, "clicks"), (2, 5, cut + 1, "clicks"),  # one event is left, whose item stays known
            (3, 6, cut, "clicks"),  # starts at the cut: train, but nothing is left
            (4, 1, cut + 1, "clicks"), (4, 99, cut + 2, "clicks"), (4, 4, cut + 3, "carts"),
            (5, 99, cut + 1, "clicks"), (5, 2, end, "clicks")]  # one known item is too short
    flat = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], FLAT)
    sides = split.split_sessions(flat)
    assert {r.session: r.split for r in sides.collect()} == {1: "train", 2: "train", 3: "train", 4: "valid", 5: "valid"}
    train, items = split.train_sessions(flat, sides), split.train_items(flat, sides)
    assert {r.session: [e.aid for e in r.events] for r in train.collect()} == {1: [1, 2]}
    assert sorted(r.aid for r in items.collect()) == [1, 2, 4]
    valid = split.valid_sessions(flat, sides, items)
    assert {r.session: [e.aid for e in r.events] for r in valid.collect()} == {4: [1, 4]}


def test_validation_cuts_follow_a_digest_of_seed_and_session(spark):
    rows = [(s, [(i, i, ("clicks", "carts", "orders")[i % 3]) for i in range(2 + s % 9)]) for s in range(60)]
    rows += [(100, [(1, 1, "clicks"), (2, 2, "other")])]  # no label after any cut
    valid = spark.createDataFrame(rows, f"session long, events {EVENTS}")
    for seed in (42, 7):
        got = {r.session: (len(r.input_events), r.labels) for r in split.validation_pairs(valid, seed).collect()}
        assert set(got) == set(range(60))
        for session, events in rows[:60]:
            at = 1 + int(md5(f"{seed}:{session}".encode()).hexdigest()[:8], 16) % (len(events) - 1)
            after = events[at:]
            labels = (next((a for a, _, t in after if t == "clicks"), None),
                      *(sorted(a for a, _, t in after if t == kind) for kind in ("carts", "orders")))
            assert got[session] == (at, labels)


PAIRS = f"session long, input_events {EVENTS}, labels struct<clicks:long,carts:array<long>,orders:array<long>>"
GOOD = (1, [(5, 1, "clicks"), (6, 2, "clicks")], (5, [], []))


def test_label_coverage_counts_each_kind(spark):
    rows = [GOOD, (2, [], (0, [1], [])), (3, [], (None, [], [4])), (4, [], (None, [], []))]
    got = {r.label: (r.sessions, r.pct) for r in split.label_coverage(spark.createDataFrame(rows, PAIRS)).collect()}
    assert got == {"clicks": (2, 50.0), "carts": (1, 25.0), "orders": (1, 25.0), "none": (1, 25.0)}


@pytest.mark.parametrize("check,train,pair", [
    (None, (9, [(5, 1, "clicks")]), GOOD),
    ("input_label_ids_match", (9, [(5, 1, "clicks")]), (1, GOOD[1], None)),
    ("no_train_overlap", (1, [(5, 1, "clicks")]), GOOD),
    ("no_empty_train", (9, []), GOOD),
    ("no_empty_input", (9, [(5, 1, "clicks")]), (1, [], GOOD[2])),
    ("no_unknown_items", (9, [(5, 1, "clicks")]), (1, [(7, 1, "clicks")], GOOD[2])),
    ("time_ordered", (9, [(5, 1, "clicks")]), (1, GOOD[1][::-1], GOOD[2])),
])
def test_each_audit_check_finds_its_violation(spark, check, train, pair):
    items = spark.createDataFrame([(5,), (6,)], "aid long")
    audit = split.audit_split(spark.createDataFrame([train], f"session long, events {EVENTS}"),
                              spark.createDataFrame([pair], PAIRS), items).collect()
    assert len(audit) == 6
    assert {r.check for r in audit if not r.passed} == ({check} if check else set())
    assert all(r.violations == (r.check == check) for r in audit)


def test_only_sessions_on_both_sides_are_scored(spark):
    predictions = spark.createDataFrame([(1, [1, 2]), (2, [3])], "session long, predictions array<long>")
    truth = spark.createDataFrame([(2, [4], ["clicks"]), (3, [5], ["carts"])],
                                  "session long, truth array<long>, truth_types array<string>")
    assert [tuple(r) for r in evaluation.align_predictions(predictions, truth).collect()] == [(2, [3], [4], ["clicks"])]


def test_successors_follow_the_last_item(spark):
    histories = spark.createDataFrame([(1, [9, 4]), (2, []), (3, None)], "session long, items array<long>")
    rows = recommend.successor_recommend(histories, k=3)
    assert sorted((r.session, r["rank"], r.aid) for r in rows.collect()) == [(1, 1, 5), (1, 2, 6), (1, 3, 7)]


def test_profile_counts_nulls_of_every_column(spark):
    table = spark.createDataFrame([(1, None), (None, None), (3, ["x"])], "`a.b` long, c array<string>")
    got = {tuple(r) for r in split.profile_table(table).collect()}
    assert got == {("a.b", "bigint", 1, 3), ("c", "array<string>", 2, 3)}


def test_metric_history_keeps_every_run(spark, sf0001, tmp_path):
    first = exports.metric_history(spark, sf0001, str(tmp_path), "one")
    runs = first.count()
    newest = exports.metric_history(spark, sf0001, str(tmp_path), "two", limit=runs).collect()
    assert {r.model_name for r in newest} == {"two"} and len(newest) == runs
    assert read_all(spark, f"{tmp_path}/metric_history").groupBy("model_name").agg(F.count("*").alias("n")).filter(
        F.col("n") == runs).count() == 2
