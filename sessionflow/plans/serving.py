"""Named queries over the serving logs (``event_log``, ``prediction_events``) and the
event topic (``event_messages``): normalisation, messages, online evaluation, replay
of the serving endpoint and the monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import analytics, evaluation, monitor, recommend, split
from sessionflow.operators.events import nest_sessions as nest
from sessionflow.operators.events import session_history as history_of
from sessionflow.plans.common import collected_events, history_events, table
from sessionflow.plans.models import train_serving_models
from sessionflow.runtime import fresh_path
from sessionflow.sources import messages
from sessionflow.sources.sinks import append_table, replace_table, table_root
from sessionflow.streaming import traffic


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return collected_events(spark, data_dir)


NORMALIZE_EVENTS_SQL = """SELECT event_id, session_id AS session, aid, event_type AS type,
  CASE WHEN ts IS NULL OR ts = 0 THEN epoch_us(created_at) // 1000 ELSE ts END AS ts, event_id AS seq
FROM event_log WHERE session_id IS NOT NULL AND aid IS NOT NULL AND event_type IS NOT NULL"""


def nest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return nest(collected_events(spark, data_dir), min_events=2)


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    requested = table(spark, data_dir, "prediction_events").select(F.col("session_id").alias("session"))
    return history_of(collected_events(spark, data_dir), requested)


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hourly_stats(collected_events(spark, data_dir))


HOURLY_STATS_SQL = f"""WITH e AS ({NORMALIZE_EVENTS_SQL})
SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp((ts // 3600000 + 1) * 3600000 * 1000) AS window_end,
       COUNT(*) AS total_events,
       COUNT(*) FILTER (WHERE type = 'clicks') AS total_clicks,
       COUNT(*) FILTER (WHERE type = 'carts') AS total_carts,
       COUNT(*) FILTER (WHERE type = 'orders') AS total_orders,
       COUNT(DISTINCT session) AS unique_sessions, COUNT(DISTINCT aid) AS unique_items
FROM e WHERE ts IS NOT NULL GROUP BY 1, 2"""


def encode_event_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Messages for every collected event, written to a file sink and read back."""
    encoded = messages.encode_event_messages(table(spark, data_dir, "event_log"))
    return replace_table(encoded, table_root(spark, "event_messages_out", out_dir))


def decode_event_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted events; rejected records are written with their raw value."""
    accepted, rejected = messages.decode_event_messages(table(spark, data_dir, "event_messages"))
    replace_table(rejected, table_root(spark, "rejected_event_messages", out_dir))
    return accepted


def match_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.match_latest_prediction(table(spark, data_dir, "event_log"),
                                              table(spark, data_dir, "prediction_events"))


MATCH_LATEST_PREDICTION_SQL = """WITH m AS (
  SELECT e.event_id, e.session_id, e.aid, e.event_type, p.log_id, e.created_at AS ec, p.created_at AS pc,
         p.predicted_clicks, p.predicted_carts, p.predicted_orders,
         ROW_NUMBER() OVER (PARTITION BY e.event_id ORDER BY p.created_at DESC, p.log_id DESC) AS rn
  FROM event_log e JOIN prediction_events p ON e.session_id = p.session_id AND p.created_at < e.created_at)
SELECT event_id, session_id, aid, event_type, log_id,
  COALESCE(list_contains(list_concat(COALESCE(predicted_clicks, []), COALESCE(predicted_carts, []),
           COALESCE(predicted_orders, [])), aid), false) AS hit,
  (epoch_us(ec) - epoch_us(pc)) / 1e6 AS delay_sec
FROM m WHERE rn = 1"""


def online_hits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Online hit rows, appended to the hit log."""
    hits = evaluation.online_hits(table(spark, data_dir, "event_log"), table(spark, data_dir, "prediction_events"))
    return append_table(hits, table_root(spark, "online_hits", out_dir))


def _online_hits_sql(carry: str = "") -> str:
    """Online hit rows in SQL; ``carry`` lists extra prediction columns, each with a leading comma."""
    carried = carry.replace(", ", ", p.")
    return f"""WITH e AS (
  SELECT *, LAG(created_at) OVER (PARTITION BY session_id ORDER BY event_id) AS prev_at FROM event_log),
m AS (
  SELECT e.event_id, e.session_id, e.aid, e.event_type, e.created_at AS ec, p.created_at AS pc,
         p.predicted_clicks, p.predicted_carts, p.predicted_orders, e.prev_at{carried},
         ROW_NUMBER() OVER (PARTITION BY e.event_id ORDER BY p.created_at DESC, p.log_id DESC) AS rn
  FROM e JOIN prediction_events p ON e.session_id = p.session_id AND p.created_at < e.created_at
  WHERE e.event_type IN ('carts', 'orders') AND e.prev_at IS NOT NULL)
SELECT event_id, session_id, aid, event_type,
  COALESCE(list_contains(list_concat(COALESCE(predicted_clicks, []), COALESCE(predicted_carts, []),
           COALESCE(predicted_orders, [])), aid), false) AS is_hit{carry}
FROM m WHERE rn = 1 AND pc >= prev_at AND epoch_us(ec) - epoch_us(pc) < 1800000000"""


ONLINE_HITS_SQL = _online_hits_sql()


def prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.prediction_stats(table(spark, data_dir, "prediction_events"))


PREDICTION_STATS_SQL = """SELECT COUNT(*) AS total_predictions, AVG(latency_ms) AS avg_latency_ms,
  COUNT(DISTINCT session_id) AS unique_sessions, AVG(session_length)::DOUBLE AS avg_session_length
FROM prediction_events"""


def model_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.model_usage(table(spark, data_dir, "prediction_events"))


MODEL_USAGE_SQL = """SELECT model_used, COUNT(*) AS count, AVG(latency_ms) AS avg_latency_ms
FROM prediction_events GROUP BY model_used"""


def _hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.online_hits(table(spark, data_dir, "event_log"), table(spark, data_dir, "prediction_events"))


def hit_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.hit_rate_stats(_hits(spark, data_dir))


HIT_RATE_STATS_SQL = f"""SELECT COUNT(*) AS total_actions, SUM(is_hit::INTEGER)::BIGINT AS total_hits,
  AVG(is_hit::INTEGER)::DOUBLE AS hit_rate FROM ({ONLINE_HITS_SQL})"""


def hit_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online hit rate of carts and orders per serving model, from the two serving logs."""
    hits = evaluation.online_hits(table(spark, data_dir, "event_log"), table(spark, data_dir, "prediction_events"),
                                  carry=["model_used"])
    return monitor.hit_rate_by_model(hits)


HIT_RATE_BY_MODEL_SQL = f"""SELECT model_used, event_type, COUNT(*) AS actions, SUM(is_hit::INTEGER)::BIGINT AS hits,
  AVG(is_hit::INTEGER)::DOUBLE AS hit_rate FROM ({_online_hits_sql(", model_used")}) GROUP BY model_used, event_type"""


def recommendation_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue coverage and top-10 concentration of the served lists, per objective."""
    catalogue = table(spark, data_dir, "item_vectors").filter(F.col("item_index") >= 1)
    return monitor.recommendation_diversity(table(spark, data_dir, "prediction_events"), catalogue, top_n=10)


RECOMMENDATION_DIVERSITY_SQL = """WITH o(objective) AS (VALUES ('clicks'), ('carts'), ('orders')),
l AS (
  SELECT 'clicks' AS objective, UNNEST(predicted_clicks) AS aid FROM prediction_events
  UNION ALL SELECT 'carts', UNNEST(predicted_carts) FROM prediction_events
  UNION ALL SELECT 'orders', UNNEST(predicted_orders) FROM prediction_events),
c AS (SELECT objective, aid, COUNT(*) AS n FROM l GROUP BY objective, aid),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY objective ORDER BY n DESC, aid ASC) AS rk FROM c),
t AS (SELECT objective, SUM(n) AS entries, COUNT(*) AS items, SUM(CASE WHEN rk <= 10 THEN n END) AS top_entries
      FROM r GROUP BY objective),
s AS (SELECT COUNT(*) AS size FROM item_vectors WHERE item_index >= 1)
SELECT o.objective, COALESCE(t.entries, 0)::BIGINT AS list_entries, COALESCE(t.items, 0)::BIGINT AS distinct_items,
  s.size AS catalogue_items,
  CASE WHEN s.size = 0 THEN NULL ELSE COALESCE(t.items, 0)::DOUBLE / s.size END AS catalogue_share,
  CASE WHEN COALESCE(t.entries, 0) = 0 THEN NULL ELSE t.top_entries::DOUBLE / t.entries END AS top_share
FROM o LEFT JOIN t ON o.objective = t.objective CROSS JOIN s"""


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.latency_stats(match_latest_prediction(spark, data_dir))


LATENCY_STATS_SQL = f"""SELECT COALESCE(AVG(delay_sec), 0.0) AS avg_delay_sec, MIN(delay_sec)::DOUBLE AS min_delay_sec,
  MAX(delay_sec)::DOUBLE AS max_delay_sec, COUNT(delay_sec) AS count FROM ({MATCH_LATEST_PREDICTION_SQL})"""


def active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.active_sessions(table(spark, data_dir, "event_log"))


ACTIVE_SESSIONS_SQL = """WITH b AS (SELECT MAX(created_at) AS as_of FROM event_log)
SELECT b.as_of, (SELECT COUNT(DISTINCT session_id) FROM event_log
  WHERE epoch_us(b.as_of) - epoch_us(created_at) >= 0
    AND epoch_us(b.as_of) - epoch_us(created_at) < 1800000000) AS active_sessions FROM b"""


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.latest_predictions(table(spark, data_dir, "prediction_events"), limit=20)


LATEST_PREDICTIONS_SQL = """SELECT * FROM prediction_events ORDER BY created_at DESC, log_id DESC LIMIT 20"""


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.profile_table(table(spark, data_dir, "event_log"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.overview_kpis(table(spark, data_dir, "event_log"), table(spark, data_dir, "prediction_events"),
                                 _hits(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""SELECT ({ACTIVE_SESSIONS_SQL.replace('SELECT b.as_of, ', 'SELECT ')}) AS active_sessions,
  (SELECT COUNT(*) FROM event_log) AS collected_events,
  COUNT(*) AS total_predictions, AVG(latency_ms) AS avg_latency_ms,
  COALESCE((SELECT 100.0 * AVG(is_hit::INTEGER) FROM ({ONLINE_HITS_SQL})), 0.0) AS hit_rate_pct
FROM prediction_events"""


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = messages.decode_event_messages(table(spark, data_dir, "event_messages"))
    return monitor.anomaly_breakdown(traffic.detect_bots(traffic.admitted_events(accepted)), limit=50)


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    funnel = analytics.session_funnel(analytics.session_summary(history_events(spark, data_dir)))
    accepted, _ = messages.decode_event_messages(table(spark, data_dir, "event_messages"))
    windows = traffic.stream_window_stats(traffic.admitted_events(accepted), exact=True)
    return monitor.funnel_stages(funnel, windows)


def _replay(spark: SparkSession, data_dir: str, events: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The live history at every event, stored once for all its uses, and the lists recommended from it."""
    models = train_serving_models(spark, history_events(spark, data_dir), data_dir, root=f"{root}/models")
    histories = replace_table(recommend.live_histories(events).drop("ts", "seq"), f"{root}/live_histories")
    preds = recommend.recommend_histories(histories, models.covisit, models.popular, models.sequence)
    return histories, preds


def prediction_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lists after every collected event, appended to the prediction log with an insert time."""
    root = out_dir or fresh_path(spark, "replay")
    _, preds = _replay(spark, data_dir, collected_events(spark, data_dir), root)
    logged = append_table(preds.withColumn("created_at", F.current_timestamp()), table_root(spark, "prediction_log", out_dir))
    return logged.drop("created_at")


def replay_serving_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the serving endpoint: collected log, prediction log and online hit log, joined per event."""
    root = out_dir or fresh_path(spark, "replay")
    events = collected_events(spark, data_dir)
    histories, preds = _replay(spark, data_dir, events, root)
    append_table(events.withColumn("created_at", F.current_timestamp()), table_root(spark, "collected_events", out_dir))
    logged = append_table(preds.withColumn("created_at", F.current_timestamp()), table_root(spark, "prediction_log", out_dir))
    hits = append_table(recommend.replay_hits(histories, logged), table_root(spark, "replayed_hits", out_dir))
    return logged.drop("created_at").join(hits, "event_id", "left").select(
        "event_id", "session", "session_length", "model_used",
        "predicted_clicks", "predicted_carts", "predicted_orders", "is_hit")


def dashboard_refresh_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh every monitoring report from one reading of the logs; return the overview row."""
    root = out_dir or fresh_path(spark, "dashboard")
    event_log = table(spark, data_dir, "event_log")
    log = table(spark, data_dir, "prediction_events")
    hits = replace_table(evaluation.online_hits(event_log, log, carry=["model_used"]), f"{root}/online_hits")
    matches = replace_table(evaluation.match_latest_prediction(event_log, log), f"{root}/prediction_matches")
    accepted, _ = messages.decode_event_messages(table(spark, data_dir, "event_messages"))
    admitted = traffic.admitted_events(accepted)
    anomalies = replace_table(traffic.detect_bots(admitted), f"{root}/anomaly_logs")
    windows = replace_table(traffic.stream_window_stats(admitted, exact=True), f"{root}/stream_windows")
    funnel = analytics.session_funnel(analytics.session_summary(history_events(spark, data_dir)))
    reports = {
        "prediction_stats": monitor.prediction_stats(log),
        "model_usage": monitor.model_usage(log),
        "hit_rate_stats": monitor.hit_rate_stats(hits),
        "hit_rate_by_model": monitor.hit_rate_by_model(hits),
        "recommendation_diversity": monitor.recommendation_diversity(
            log, table(spark, data_dir, "item_vectors").filter(F.col("item_index") >= 1)),
        "latency_stats": monitor.latency_stats(matches),
        "funnel_stages": monitor.funnel_stages(funnel, windows),
        "anomaly_breakdown": monitor.anomaly_breakdown(anomalies),
        "latest_predictions": monitor.latest_predictions(log),
    }
    for name, df in reports.items():
        replace_table(df, f"{root}/{name}")
    overview = monitor.overview_kpis(event_log, log, hits)
    return replace_table(overview, f"{root}/overview_kpis")
