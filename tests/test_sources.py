"""Parsing of the session export, prediction files and topic messages; round trips."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from sessionflow.sources import messages
from sessionflow.sources import sessions as src
from sessionflow.sources.sinks import append_table, read_all, read_current, replace_table
from sessionflow.runtime import fresh_path

# Made-up export lines covering the dirty shapes: quoted ids, truncation, blanks,
# extra non-ASCII fields, reordered keys, missing events and bad types.
LINES = [
    (1, '{"session":1,"events":[{"aid":5,"ts":10,"type":"clicks"}]}'),
    (2, '{"session":"2","events":[{"aid":5,"ts":10,"type":"clicks"}]}'),
    (3, '{"session":3,"events":[{"aid":"5","ts":10,"type":"clicks"},{"aid":6,"ts":11,"type":"carts"}]}'),
    (4, '{"session":4,"events":[{"aid":5,"ts":10,"type":"cli'),
    (5, '  {"events":[{"type":"clicks","ts":1,"aid":2,"src":"é"}],"session":5,"channel":"ü"}\r'),
    (6, "   "),
    (7, '{"session":7}'),
    (8, '{"session":8,"events":[{"aid":1,"ts":2,"type":"Clicks"}]}'),
    (9, '{"session":1,"events":[{"aid":9,"ts":20,"type":"orders"},{"aid":null,"ts":21,"type":"clicks"}]}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id bigint, line string")


def test_read_sessions_jsonl(spark):
    rows = {r.line_id: r for r in src.read_sessions_jsonl(_lines(spark)).collect()}
    assert 6 not in rows
    assert rows[1].session == 1 and rows[1].events[0].aid == 5
    assert rows[2].session is None and rows[2].events[0].aid == 5
    assert rows[3].events[0].aid is None and rows[3].events[0].ts == 10 and rows[3].events[1].aid == 6
    assert rows[4].session is None and rows[4].events is None
    assert rows[5].session == 5 and rows[5].events[0].type == "clicks"
    assert rows[7].events is None and rows[8].events[0].type == "Clicks"


def test_validate_reasons(spark):
    got = {r.line_id: r.reason for r in src.validate_session_lines(_lines(spark)).collect()}
    assert got == {2: "bad_session", 3: "bad_events", 4: "not_json", 6: "blank", 7: "bad_events", 8: "bad_events",
                   9: "bad_events"}


def test_ground_truth_latest_line_wins(spark):
    truth = {r.session: r for r in src.read_ground_truth(src.read_sessions_jsonl(_lines(spark))).collect()}
    assert truth[1].truth == [9] and truth[1].truth_types == ["orders"]
    assert truth[7].truth == [] and truth[7].truth_types == []


def test_read_predictions(spark):
    rows = [(1, 1, [1, 2]), (2, 1, [3]), (3, 2, None)]
    df = spark.createDataFrame(rows, "line_id bigint, session bigint, predictions array<bigint>")
    got = {r.session: r.predictions for r in src.read_predictions(df).collect()}
    assert got == {1: [3], 2: []}


def test_jsonl_to_parquet_round_trip(spark):
    parsed = src.read_sessions_jsonl(_lines(spark))
    root = fresh_path(spark, "export")
    written = src.jsonl_to_parquet(parsed, root)
    again = src.jsonl_to_parquet(parsed, root)
    expected = parsed.filter(F.col("session").isNotNull()).select("session", "events")
    assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))
    assert read_current(spark, root).count() == again.count() == expected.count()


def test_replace_and_append_tables(spark):
    root = fresh_path(spark, "t")
    replace_table(spark.range(3), root)
    replace_table(spark.range(5), root)
    assert read_current(spark, root).count() == 5
    log = fresh_path(spark, "log")
    append_table(spark.range(2), log)
    append_table(spark.range(3), log)
    assert read_all(spark, log).count() == 5


def test_messages_round_trip(spark):
    # Made-up collected events, one with a null client time.
    log = spark.createDataFrame(
        [(1, 70, 5, "clicks", 1000), (2, 71, 6, 'car"ts', None)],
        "event_id bigint, session_id bigint, aid bigint, event_type string, ts bigint")
    enc = messages.encode_event_messages(log).collect()
    assert {r.key for r in enc} == {"70", "71"}
    assert json.loads(enc[1].value) == {"session_id": 71, "aid": 6, "type": 'car"ts', "ts": None}
    raw = spark.createDataFrame(
        [(0, i, r.key, r.value, None) for i, r in enumerate(enc)],
        "msg_partition int, msg_offset bigint, msg_key string, msg_value string, broker_ts timestamp")
    accepted, rejected = messages.decode_event_messages(raw)
    back = sorted((r.session, r.aid, r.type, r.ts) for r in accepted.collect())
    assert back == [(70, 5, "clicks", 1000), (71, 6, 'car"ts', None)] and rejected.count() == 0


def test_decode_both_shapes_and_rejects(spark):
    # Made-up topic records: both id field names, a string id, non-JSON and truncated text.
    values = ['{"session_id": 1, "aid": 2, "type": "clicks", "ts": 3}',
              '{"session": 4, "aid": 5, "ts": 6, "type": "carts"}',
              '{"session": "sim_5", "aid": 5, "ts": 6, "type": "carts"}',
              'ping', '{"session_id": 7, "aid"', '{"session_id": 8, "ts": 9}']
    raw = spark.createDataFrame([(0, i, None, v, None) for i, v in enumerate(values)],
                                "msg_partition int, msg_offset bigint, msg_key string, msg_value string, "
                                "broker_ts timestamp")
    accepted, rejected = messages.decode_event_messages(raw)
    assert sorted(r.session for r in accepted.collect()) == [1, 4, 8]
    assert sorted(r.msg_offset for r in rejected.collect()) == [2, 3, 4]
    row = [r for r in accepted.collect() if r.session == 8][0]
    assert row.aid is None and row.ts == 9 and row.event_time is not None


def test_text_after_a_json_object_is_rejected_everywhere(spark):
    """Export lines and topic messages made up to be almost one JSON object."""
    from sessionflow.sources import messages, sessions

    good = '{"session":1,"events":[{"aid":2,"ts":3,"type":"clicks"}]}'
    lines = spark.createDataFrame([(0, good), (1, good + " xyz"), (2, good + good), (3, f"  {good}\r")],
                                  "line_id long, line string")
    parsed = {r.line_id: r.session for r in src.read_sessions_jsonl(lines).collect()}
    assert parsed == {0: 1, 1: None, 2: None, 3: 1}
    assert {r.line_id for r in sessions.validate_session_lines(lines).collect()} == {1, 2}

    event = '{"session":1,"aid":2,"type":"clicks","ts":%d}'
    texts = [event % 3, event % 3 + "}", event % (2**63 - 1)]
    raw = spark.createDataFrame([(0, i, None, text, None) for i, text in enumerate(texts)],
                                "msg_partition int, msg_offset long, msg_key string, msg_value string, "
                                "broker_ts timestamp")
    accepted, rejected = messages.decode_event_messages(raw)
    times = {r.msg_offset: r.event_time is not None for r in accepted.collect()}
    assert times == {0: True, 2: False}
    assert [r.msg_offset for r in rejected.collect()] == [1]


def test_event_types_that_are_not_strings_are_null(spark):
    # Made-up export lines.
    lines = spark.createDataFrame([
        (1, '{"session":1,"events":[{"aid":1,"ts":2,"type":5},{"aid":3,"ts":4,"type":"carts"},null,{"aid":6}]}'),
        (2, '{"session":2,"events":null}')], "line_id long, line string")
    rows = {r.session: r.events for r in src.read_sessions_jsonl(lines).collect()}
    assert [e and tuple(e) for e in rows[1]] == [(1, 2, None), (3, 4, "carts"), None, (6, None, None)]
    assert rows[2] is None


def test_hit_log_grows_with_every_run(spark, sf001):
    from sessionflow.plans import serving
    from sessionflow.sources.sinks import table_root

    first = serving.online_hits(spark, sf001).count()
    before = read_all(spark, table_root(spark, "online_hits")).count()
    assert serving.online_hits(spark, sf001).count() == first > 0
    assert read_all(spark, table_root(spark, "online_hits")).count() == before + first
