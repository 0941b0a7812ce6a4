"""Streams equal their batch forms over several micro-batches, and survive a restart.

The tests stage a table of a data folder as a stream source folder that
receives the rows in order, a few files at a time.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionflow.operators import evaluation
from sessionflow.operators.events import normalize_events
from sessionflow.operators.recommend import live_histories
from sessionflow.runtime import fresh_path
from sessionflow.sources import messages
from sessionflow.sources.sinks import append_once, latest_per_key, read_all
from sessionflow.streaming import enrich, state
from sessionflow.tables import read_table


def stage(df, order_col, folder, chunks, start=0, stop=None):
    """Append ``df`` to ``folder`` as ``chunks`` files in ``order_col`` order (files start..stop-1)."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order_col)) - 1)
    stop = chunks if stop is None else stop
    for i in range(start, stop):
        ranked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, df, folder):
    return messages.read_event_stream(spark, "parquet", folder, df.schema, maxFilesPerTrigger="1")


@pytest.fixture(scope="module")
def topic(spark, sf001):
    return read_table(spark, sf001, "event_messages")


def test_session_state_stream_equals_batch(spark, sf001):
    log = read_table(spark, sf001, "event_log")
    folder = fresh_path(spark, "event_log")
    stage(log, "event_id", folder, 4)
    root = fresh_path(spark, "state")
    q = (state.stream_session_state(_stream(spark, log, folder)).writeStream.trigger(availableNow=True)
         .option("checkpointLocation", f"{root}/_cp").foreachBatch(append_once(f"{root}/out")).start())
    q.awaitTermination()
    streamed = {r.event_id: (r.session_length, tuple(r.history), r.prev_event_id)
                for r in read_all(spark, f"{root}/out").collect()}
    batch = {r.event_id: (len(r.items), tuple(r.items), r.prev_event_id)
             for r in live_histories(normalize_events(log)).collect()}
    assert streamed == batch


def test_two_stream_evaluation_equals_batch_in_any_order(spark, sf001):
    log = read_table(spark, sf001, "event_log")
    preds = read_table(spark, sf001, "prediction_events")
    ev_folder, pr_folder = fresh_path(spark, "ev"), fresh_path(spark, "pr")
    root = fresh_path(spark, "eval")
    newest_first = F.col("created_at").desc()
    for start, stop in ((0, 2), (2, 4)):  # the second run restarts from the checkpoint
        stage(log, newest_first, ev_folder, 4, start, stop)
        stage(preds, newest_first, pr_folder, 4, start, stop)
        state.stream_evaluate(_stream(spark, log, ev_folder), _stream(spark, preds, pr_folder), root,
                              f"{root}/_cp").awaitTermination()
    streamed = latest_per_key(read_all(spark, f"{root}/matches"), "event_id")
    got = {r.event_id: (r.log_id, r.hit, round(r.delay_sec, 6)) for r in streamed.collect()}
    want = {r.event_id: (r.log_id, r.hit, round(r.delay_sec, 6))
            for r in evaluation.match_latest_prediction(log, preds).collect()}
    assert got == want


def arrival():
    return F.struct("broker_ts", "msg_partition", "msg_offset")


def test_only_events_equal_in_item_type_and_time_are_redeliveries(spark, topic):
    # Made-up messages: the second, fourth and sixth repeat an earlier one of their session.
    events = [(1, 5, "clicks", 10), (1, 5, "clicks", 10), (1, 5, None, 10), (1, 5, None, 10), (1, 5, "carts", 10),
              (1, 5, "clicks", 10), (2, 5, "clicks", 10), (1, 5, "carts", 1_800_010), (1, 6, "clicks", 1_800_000)]
    rows = [(0, i, str(s), f'{{"session_id": {s}, "aid": {a}, "ts": {t}' + (f', "type": "{k}"}}' if k else "}"), 1_000 + i)
            for i, (s, a, k, t) in enumerate(events)]
    made = spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_key string, msg_value string, at long")
    made = made.withColumn("broker_ts", F.timestamp_millis("at")).select(*topic.columns)
    folder, root = fresh_path(spark, "topic"), fresh_path(spark, "enriched")
    stage(made, arrival(), folder, 3)
    decoded, rejected = messages.decode_event_messages(_stream(spark, made, folder))
    for query in enrich.stream_enriched_events(decoded, rejected, root, f"{root}/_cp"):
        query.awaitTermination()
    got = [(r.msg_offset, r.session_length, r.click_to_cart_rate, r.dwell_sec, r.session_duration_sec)
           for r in read_all(spark, f"{root}/enriched_events").orderBy("msg_offset").collect()]
    assert got == [(0, 1, 0.0, None, 0.0), (2, 2, 0.0, 0.0, 0.0), (4, 3, 1.0, 0.0, 0.0), (6, 1, 0.0, None, 0.0),
                   (7, 1, 0.0, None, 0.0), (8, 2, 1.0, -0.01, 0.01)]


def _state_rows(query):
    query.awaitTermination()
    return [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]


def test_sessions_share_state_rows_and_leave_them_when_idle(spark):
    folder, root = fresh_path(spark, "many_sessions"), fresh_path(spark, "shared_state")
    # Made-up log: 3,000 sessions with two events each, then one event of a single session ten days later.
    log = spark.range(6001).select(
        F.col("id").alias("event_id"), (F.col("id") % 3000).alias("session_id"), (F.col("id") + 7).alias("aid"),
        F.lit("clicks").alias("event_type"), F.expr("1700000000000L + id div 6000 * 864000000").alias("ts"),
        F.expr("timestamp_seconds(1700000000 + id div 6000 * 864000)").alias("created_at"))
    for part in (log.filter("event_id < 6000"), log.filter("event_id = 6000")):
        part.coalesce(1).write.mode("append").parquet(folder)
    rows = _state_rows(state.stream_session_state(_stream(spark, log, folder)).writeStream.trigger(availableNow=True)
                       .option("checkpointLocation", f"{root}/_cp").foreachBatch(append_once(f"{root}/out")).start())
    assert 1 < max(rows) <= state.SHARDS and rows[-1] == 1
    out = read_all(spark, f"{root}/out")
    assert {r.session_length: r["count"] for r in out.groupBy("session_length").count().collect()} == {1: 3001, 2: 3000}
    assert out.filter("event_id = 3005").first().history == [12, 3012]


def test_enriched_sessions_share_state_rows(spark):
    folder, root = fresh_path(spark, "many_enriched"), fresh_path(spark, "enriched_state")
    # Made-up events: 3,000 sessions with two clicks each, two seconds apart.
    decoded = spark.range(6000).select(
        F.lit(0).alias("msg_partition"), F.col("id").alias("msg_offset"), (F.col("id") % 3000).alias("session"),
        F.col("id").alias("aid"), F.lit("clicks").alias("type"), F.expr("1700000000000L + id div 3000 * 2000").alias("ts"),
        F.expr("timestamp_seconds(1700000000 + id div 3000 * 2)").alias("broker_ts"))
    decoded.coalesce(1).write.parquet(folder)
    rows = _state_rows(enrich.enriched_events(_stream(spark, decoded, folder)).writeStream.trigger(availableNow=True)
                       .option("checkpointLocation", f"{root}/_cp").foreachBatch(append_once(f"{root}/out")).start())
    assert 1 < max(rows) <= state.SHARDS
    found = read_all(spark, f"{root}/out").groupBy("session_length", "dwell_sec", "session_duration_sec").count()
    assert {tuple(r) for r in found.collect()} == {(1, None, 0.0, 3000), (2, 2.0, 2.0, 3000)}
