"""Enriched events: live session features and calendar fields for every event of the topic.

Each session keeps a small state: the sums of its live part and a 64-bit hash of
each event it has seen, by which re-deliveries are recognised. No history is
kept. Many sessions share one state row. A session's state is dropped when nothing has arrived for it for a week of
broker time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sessionflow.functions.events import CARTS, CLICKS, SESSION_TTL_MS
from sessionflow.runtime import ship_package
from sessionflow.sources.sinks import append_once, read_batch
from sessionflow.streaming.state import by_shard

ENRICHED = ("msg_partition int, msg_offset long, session long, aid long, type string, ts long, session_length long, "
            "click_to_cart_rate double, dwell_sec double, session_duration_sec double")
#: One row per shard: an entry per session in every list but ``seen``, which holds their events' hashes in turn.
STATE = ", ".join(f"{c} array<long>" for c in ("session", "last_ts", "events", "clicks", "carts", "min_ts", "max_ts",
                                              "last_broker_ms", "n_seen", "seen"))
ARRIVAL = ["broker_us", "msg_partition", "msg_offset"]


def _follow_sessions(ttl_ms: int, idle_ms: int) -> Callable:
    def step(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        live, touched, out = {}, set(), None
        if state.exists:
            *columns, seen = state.get
            ends = np.cumsum(columns[-1]).tolist()
            live = {session: (*sums, seen[end - n:end]) for (session, *sums, n), end in zip(zip(*columns), ends)}
        if not state.hasTimedOut:
            out = _add_features(pd.concat(list(frames)).sort_values(ARRIVAL), live, touched, ttl_ms)
        # Sessions without new events stay until they have been idle for too long.
        watermark = state.getCurrentWatermarkMs()
        live = {s: its for s, its in live.items() if s in touched or its[-2] + idle_ms >= watermark}
        if live:
            *sums, seen = zip(*live.values())
            state.update((list(live), *map(list, sums), [len(x) for x in seen], [mark for x in seen for mark in x]))
            state.setTimeoutTimestamp(min(sums[-1]) + idle_ms)
        elif state.exists:
            state.remove()
        if out is not None:
            yield out

    return step


def _add_features(rows: pd.DataFrame, live: dict[int, tuple], touched: set[int], ttl_ms: int) -> pd.DataFrame:
    """The features of new events in order of arrival; ``live`` and ``touched`` are brought up to date."""
    kept, features = np.zeros(len(rows), bool), []
    columns = (rows[c].tolist() for c in ("session", "mark", "ts", "type", "broker_us"))
    for i, (session, mark, ts, kind, broker_us) in enumerate(zip(*columns)):
        last, events, clicks, carts, low, high, broker, known = live.get(session, (None, 0, 0, 0, 0, 0, 0, ()))
        if session not in touched:
            touched.add(session)
            known = set(known)
        broker = max(broker, broker_us // 1000)
        if mark not in known:
            known.add(mark)
            kept[i] = True
            if last is None or ts - last >= ttl_ms:
                last, events, clicks, carts, low, high = None, 0, 0, 0, ts, ts
            dwell = None if last is None else (ts - last) / 1000
            last, events, low, high = ts, events + 1, min(low, ts), max(high, ts)
            clicks, carts = clicks + (kind == CLICKS), carts + (kind == CARTS)
            features.append((events, carts / clicks if clicks else 0.0, dwell, (high - low) / 1000))
        live[session] = last, events, clicks, carts, low, high, broker, known
    out = rows[kept]
    lengths, rates, dwells, durations = zip(*features) if features else ((), (), (), ())
    return pd.DataFrame({
        **{name: out[name].to_numpy() for name in ("msg_partition", "msg_offset", "session", "aid", "type", "ts")},
        "session_length": np.array(lengths, np.int64), "click_to_cart_rate": np.array(rates, np.float64),
        "dwell_sec": pd.array(dwells, "Float64"), "session_duration_sec": np.array(durations, np.float64)})


def enriched_events(decoded: DataFrame, ttl_ms: int = SESSION_TTL_MS, idle: str = "7 days") -> DataFrame:
    """Decoded events of a stream, without re-deliveries, with the features of their session's live part so far.

    Events need an item and a time. An event equal to an earlier one of its
    session in item, type and time is a re-delivery. A live part starts anew at
    an event ``ttl_ms`` or more after the one before it. ``dwell_sec`` is the time
    since that event, null for a part's first one and negative for late ones.
    """
    ship_package(decoded.sparkSession)
    events = decoded.filter(F.col("aid").isNotNull() & F.col("ts").isNotNull()).withWatermark("broker_ts", idle).select(
        "msg_partition", "msg_offset", "session", "aid", "type", "ts", "broker_ts",
        F.unix_micros("broker_ts").alias("broker_us"), F.xxhash64("aid", "ts", F.col("type").isNull(), "type").alias("mark"))
    found = by_shard(events).applyInPandasWithState(
        _follow_sessions(ttl_ms, int(pd.Timedelta(idle).total_seconds() * 1000)), ENRICHED, STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    time = F.timestamp_millis("ts")
    return found.withColumns({"hour_of_day": F.hour(time), "day_of_week": F.weekday(time) + 1})


def enriched_messages(enriched: DataFrame) -> DataFrame:
    """Messages for the output topic: ``key`` = session id, ``value`` = the enriched event as JSON."""
    value = F.to_json(F.struct(*(c for c in enriched.columns if not c.startswith("msg_"))), {"ignoreNullFields": "false"})
    return enriched.select(F.col("session").cast("string").alias("key"), value.alias("value"))


def stream_enriched_events(decoded: DataFrame, rejected: DataFrame, root: str, checkpoint: str,
                           publish: Callable[[DataFrame, int], None] | None = None,
                           trigger: dict | None = None) -> list[StreamingQuery]:
    """Store enriched events and publish them as messages; store rejected records beside.

    ``publish(messages, batch_id)`` sends a batch to the output topic; by default
    it is appended to the table ``enriched_messages``. A batch run again after a
    failure is stored once.
    """
    store, reject = append_once(f"{root}/enriched_events"), append_once(f"{root}/rejected_messages")
    send = publish or append_once(f"{root}/enriched_messages")

    def sink(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        send(enriched_messages(read_batch(batch.sparkSession, f"{root}/enriched_events", batch_id)), batch_id)

    trigger = trigger or {"availableNow": True}
    start = lambda df, name, write: (df.writeStream.queryName(name).trigger(**trigger)
                                     .option("checkpointLocation", f"{checkpoint}/{name}").foreachBatch(write).start())
    return [start(enriched_events(decoded), "enriched_events", sink), start(rejected, "rejected_records", reject)]
