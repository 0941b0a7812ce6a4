"""Live session histories as keyed streaming state, streamed recommendation, and
online evaluation over two streams.

Live histories are kept with ``applyInPandasWithState``, many sessions to a
group; rows of a group arrive unsorted within a micro-batch, so each group is
sorted by session and order key first. They expire with an event-time timeout on
the server insert time, so idle sessions never accumulate. The online evaluation keeps no state: it stores
what arrives and matches the sessions of each micro-batch again. Sinks are
idempotent per batch id.

Histories live in state as the list of their items; bot sessions therefore
grow the state with their length until an idle gap clears it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessionflow.functions.events import CARTS, ORDERS, SESSION_TTL_MS
from sessionflow.operators.evaluation import match_latest_prediction
from sessionflow.operators.recommend import CovisitModel, hybrid_recommend
from sessionflow.runtime import ship_package
from sessionflow.sources.sinks import append_once, read_all, read_batch, upsert_once

HISTORY_SCHEMA = ("event_id long, session long, type string, session_length long, history array<long>, "
                  "prev_event_id long, grown_from long")
#: One row per shard: an entry per session in every list but ``items``, which holds their histories in turn.
STATE_SCHEMA = ("session array<long>, last_ts array<long>, last_event_id array<long>, last_created_ms array<long>, "
                "length array<long>, items array<long>")
SHARDS = 1024


def by_shard(events: DataFrame, shards: int = SHARDS) -> GroupedData:
    """Group events so that many sessions share a state row: a call of Python per group costs far more than an event."""
    return events.withColumn("shard", F.pmod(F.xxhash64("session"), F.lit(shards))).groupBy("shard")


def _session_state_fn(ttl_ms: int | None, idle_ms: int):
    def step(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        old = [np.array(x, dtype=np.int64) for x in (state.get if state.exists else [[]] * 6)]
        rows = [p for p in pdfs if len(p)] if not state.hasTimedOut else []
        found, new = _grow(pd.concat(rows), *old, ttl_ms) if rows else (None, [np.zeros(0, np.int64)] * 6)
        # Sessions without new events stay until they have been idle for too long.
        stay = ~np.isin(old[0], new[0]) & (old[3] + idle_ms >= state.getCurrentWatermarkMs())
        kept = [x[stay] for x in old[:5]] + [old[5][np.repeat(stay, old[4])]]
        merged = [np.concatenate(x) for x in zip(kept, new)]
        if len(merged[0]):
            state.update(tuple(x.tolist() for x in merged))
            state.setTimeoutTimestamp(int(merged[3].min()) + idle_ms)
        elif state.exists:
            state.remove()
        if found is not None:
            yield found

    return step


def _grow(rows: pd.DataFrame, known: np.ndarray, last_ts: np.ndarray, last_id: np.ndarray, last_created: np.ndarray,
          length: np.ndarray, items: np.ndarray, ttl_ms: int | None) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """The history at each new event, and the new state of the events' sessions."""
    rows = rows.iloc[np.lexsort((rows["seq"].to_numpy(), rows["session"].to_numpy()))]
    session, ids, ts, aids, created = (rows[c].to_numpy(dtype=np.int64)
                                       for c in ("session", "event_id", "ts", "aid", "created_ms"))
    n = len(rows)
    first = np.flatnonzero(np.concatenate([[True], session[1:] != session[:-1]]))
    last = np.concatenate([first[1:], [n]]) - 1
    by_id = np.argsort(known)
    at = np.searchsorted(known, session[first], sorter=by_id)
    met = np.isin(session[first], known)
    at = by_id[at[met]]  # where the state has the sessions that it knows
    prev_id, prev_ts = np.roll(ids, 1), np.roll(ts, 1)
    prev_id[first[met]], prev_ts[first[met]] = last_id[at], last_ts[at]
    # fresh[i]: event i starts a new history (first ever, or after an idle gap).
    fresh = np.zeros(n, dtype=bool) if ttl_ms is None else ts - prev_ts >= ttl_ms
    fresh[first[~met]] = True
    # All items in one array, each session's going history before its new events; a history is a stretch of it.
    going = np.zeros(len(first), dtype=np.int64)
    going[met] = np.where(fresh[first[met]], 0, length[at])
    place = np.arange(n) + np.repeat(np.cumsum(going), last - first + 1)
    pool, earlier = np.empty(n + going.sum(), dtype=np.int64), np.ones(n + going.sum(), dtype=bool)
    pool[place], earlier[place] = aids, False
    ends = np.cumsum(length)[at]
    pool[earlier] = np.concatenate([items[:0], *(items[e - g:e] for e, g in zip(ends, going[met]))])
    start = np.where(fresh, place, 0)
    start[first] = place[first] - going
    start = np.maximum.accumulate(start)
    fresh_or_first = fresh.copy()
    fresh_or_first[first] = True
    oldest = np.maximum.accumulate(np.where(fresh_or_first, np.arange(n), 0))
    latest = np.maximum.reduceat(created, first)
    latest[met] = np.maximum(latest[met], last_created[at])
    histories = [pool[a:b] for a, b in zip(start, place + 1)]
    found = pd.DataFrame({
        "event_id": ids, "session": session, "type": rows["type"].to_numpy(dtype=object),
        "session_length": place + 1 - start, "history": histories,
        "prev_event_id": pd.arrays.IntegerArray(prev_id, fresh), "grown_from": ids[oldest],
    }, copy=False)
    return found, [session[last], ts[last], ids[last], latest, (place + 1 - start)[last],
                   np.concatenate([histories[i] for i in last])]


def stream_session_state(event_log_stream: DataFrame, ttl_ms: int | None = SESSION_TTL_MS,
                         idle: str = "48 hours", watermark: str = "48 hours") -> DataFrame:
    """Append each collected event to its session's live history and emit the new history.

    A gap of at least ``ttl_ms`` in client time clears the history (the same
    id starts empty). State is dropped once the insert-time watermark passes
    the session's last insert time plus ``idle``, which must exceed the
    longest upload delay for streamed results to equal the batch form. Rows
    delivered more than ``watermark`` behind the newest one are dropped.
    ``grown_from`` is the first event of the same history in the micro-batch.
    """
    ship_package(event_log_stream.sparkSession)
    idle_ms = int(pd.Timedelta(idle).total_seconds() * 1000)
    staged = event_log_stream.withWatermark("created_at", watermark)
    ts = F.when(F.col("ts").isNull() | (F.col("ts") == 0), F.unix_millis("created_at")).otherwise(F.col("ts"))
    events = staged.select(
        "event_id", F.col("session_id").alias("session"), F.col("event_type").alias("type"), "aid", ts.alias("ts"),
        F.col("event_id").alias("seq"), F.unix_millis("created_at").alias("created_ms"), "created_at")
    return by_shard(events).applyInPandasWithState(
        _session_state_fn(ttl_ms, idle_ms), HISTORY_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout)


def hit_checks(histories: DataFrame, served: DataFrame, types=(CARTS, ORDERS)) -> DataFrame:
    """Whether a cart or order item was in the lists served after its session's previous event.

    ``served`` is the prediction log; its lists are looked up by the previous event's id.
    """
    checked = histories.filter(F.col("prev_event_id").isNotNull() & F.col("type").isin(list(types))).select(
        "event_id", "session", "prev_event_id", F.try_element_at("history", F.lit(-1)).alias("aid"))
    lists = served.select(F.col("event_id").alias("prev_event_id"),
                          F.concat("predicted_clicks", "predicted_carts", "predicted_orders").alias("lists"))
    oldest = checked.agg(F.min("prev_event_id")).first()[0]  # lets the scan skip older parts of the log
    if oldest is not None:
        lists = lists.filter(F.col("prev_event_id") >= oldest)
    return checked.join(lists, "prev_event_id").select(
        "event_id", "session", "aid", F.array_contains("lists", F.col("aid")).alias("is_hit"))


def stream_recommend(event_log_stream: DataFrame, model: CovisitModel, popular: DataFrame, sequence_fn,
                     root: str, checkpoint: str, k: int = 20, ttl_ms: int | None = SESSION_TTL_MS,
                     trigger: dict | None = None):
    """Serve every streamed event: live state, routed recommendation, prediction and hit logs."""
    histories = stream_session_state(event_log_stream, ttl_ms)
    staged_sink = append_once(f"{root}/live_histories")
    pred_sink = append_once(f"{root}/prediction_log")
    hit_sink = append_once(f"{root}/online_hits")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is written once, then scored from storage, so the
        # stateful step never runs twice for one batch.
        staged_sink(batch, batch_id)
        spark = batch.sparkSession
        stored = read_batch(spark, f"{root}/live_histories", batch_id)
        preds = hybrid_recommend(stored.select("event_id", "session", F.col("history").alias("items"), "grown_from"),
                                 model, popular, sequence_fn, keys=["event_id", "session"], k=k,
                                 growing=["session", "grown_from"])
        pred_sink(preds.withColumn("created_at", F.current_timestamp()), batch_id)
        hits = hit_checks(stored, read_all(spark, f"{root}/prediction_log"))
        hit_sink(hits.withColumn("created_at", F.current_timestamp()), batch_id)

    return (histories.writeStream.queryName("stream_recommend").trigger(**(trigger or {"availableNow": True}))
            .option("checkpointLocation", checkpoint).foreachBatch(sink).start())


def stream_evaluate(event_stream: DataFrame, prediction_stream: DataFrame, root: str, checkpoint: str,
                    trigger: dict | None = None):
    """Match every streamed event to its session's latest earlier prediction, over two streams.

    Each micro-batch is added to the log of arrivals, then the sessions it
    touches are matched again on all their rows. The matches, read through
    ``latest_per_key`` by event, are therefore those of the batch form,
    whatever order or batch the rows arrive in.
    """
    events = event_stream.select("session_id", "created_at", "event_id", "aid", "event_type",
                                 F.lit(True).alias("is_event"))
    predictions = prediction_stream.select("session_id", "created_at", "log_id", "predicted_clicks",
                                           "predicted_carts", "predicted_orders", F.lit(False).alias("is_event"))
    arrive, store = append_once(f"{root}/arrivals"), upsert_once(f"{root}/matches")

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrive(batch, batch_id)
        touched = read_batch(spark, f"{root}/arrivals", batch_id).select("session_id").distinct()
        rows = read_all(spark, f"{root}/arrivals").join(touched, "session_id", "left_semi")
        store(match_latest_prediction(rows.filter("is_event"), rows.filter("not is_event")), batch_id)

    return (events.unionByName(predictions, allowMissingColumns=True).writeStream.queryName("stream_evaluate")
            .trigger(**(trigger or {"availableNow": True}))
            .option("checkpointLocation", checkpoint).foreachBatch(sink).start())
