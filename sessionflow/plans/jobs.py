"""Batch jobs that read an input, compute several results and replace their tables.

Every job writes new versions of its result tables (see ``sources.sinks``), so
re-running it replaces the earlier results instead of appending duplicates,
and returns its headline result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators import analytics, anomalies, covisit, purchases, ranking, split
from sessionflow.operators.events import flatten_sessions, merge_histories, ordered_events
from sessionflow.plans.common import collected_events, history_events, history_sessions, table
from sessionflow.plans.history import FLAT_EVENTS_CTE
from sessionflow.plans.serving import NORMALIZE_EVENTS_SQL
from sessionflow.runtime import fresh_path
from sessionflow.sources import sessions as src
from sessionflow.sources.sinks import replace_table, table_root


def _export_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported sessions with an id, parsed with the fixed schema (repeated rows kept)."""
    parsed = src.read_sessions_jsonl(table(spark, data_dir, "session_lines"))
    return parsed.filter(F.col("session").isNotNull()).select("session", "events")


def funnel_analysis_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Funnel, segments and item funnel of the exported sessions; three tables replaced."""
    flat = flatten_sessions(_export_sessions(spark, data_dir))
    funnel = analytics.session_funnel(analytics.session_summary(flat)).withColumn(
        "computed_at", F.current_timestamp())
    replace_table(analytics.session_segments(flat), table_root(spark, "stats_sessions", out_dir))
    replace_table(analytics.item_funnel(flat), table_root(spark, "advanced_funnel_stats", out_dir))
    return replace_table(funnel, table_root(spark, "funnel_stats", out_dir))


def batch_traffic_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Popular items, segments, hourly traffic and the all-sessions funnel of the export."""
    sessions = _export_sessions(spark, data_dir)
    flat = flatten_sessions(sessions)
    replace_table(ranking.popular_items(flat, k=100), table_root(spark, "popular_items", out_dir))
    replace_table(analytics.session_segments(flat), table_root(spark, "stats_sessions", out_dir))
    replace_table(analytics.session_funnel_all(sessions).withColumn("computed_at", F.current_timestamp()),
                  table_root(spark, "funnel_stats_all", out_dir))
    hourly = analytics.hourly_stats(flat, distinct=False)
    return replace_table(hourly, table_root(spark, "stats_hourly", out_dir))


def seed_popular_items_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 100 items per type of the export; the popularity table is replaced."""
    flat = flatten_sessions(_export_sessions(spark, data_dir))
    return replace_table(ranking.popular_items(flat, k=100), table_root(spark, "popular_items", out_dir))


def _train_matrices(spark: SparkSession, flat: DataFrame, out_dir: str | None) -> DataFrame:
    """Write the pair tables and the three matrices of ``flat``; return the matrices' union.

    The 24-hour pairs are written once and read back for both matrices that use
    them, whose sums come from one shared aggregation.
    """
    pairs = replace_table(covisit.covisit_pairs(flat), table_root(spark, "covisit_pairs", out_dir))
    b2b_pairs = replace_table(covisit.buy2buy_pairs(flat), table_root(spark, "buy2buy_pairs", out_dir))
    carts_orders, clicks = covisit.matrices_from_sums(covisit.pair_sums(pairs, covisit.ts_bounds(flat)))
    m1 = replace_table(carts_orders, table_root(spark, "carts_orders_matrix", out_dir))
    m2 = replace_table(covisit.buy2buy_matrix(b2b_pairs), table_root(spark, "buy2buy_matrix", out_dir))
    m3 = replace_table(clicks, table_root(spark, "clicks_matrix", out_dir))

    def tagged(df, name):
        return df.select(F.lit(name).alias("matrix"), "aid1", "aid2", F.col("weight").cast("double").alias("weight"))

    return tagged(m1, "carts_orders").unionByName(tagged(m2, "buy2buy")).unionByName(tagged(m3, "clicks"))


def covisit_training_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair tables and the three matrices of the history dump, each written; their union returned."""
    return _train_matrices(spark, history_events(spark, data_dir), out_dir)


def retrain_from_collected_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the events collected by the live service into the history and learn from the result.

    The merged history, the popularity table and the three matrices replace the
    earlier ones; running the job again leaves the same tables.
    """
    history = ordered_events(history_events(spark, data_dir))
    merged = replace_table(merge_histories(history, collected_events(spark, data_dir)),
                           table_root(spark, "merged_sessions", out_dir))
    flat = flatten_sessions(merged)
    replace_table(ranking.popular_items(flat, k=100), table_root(spark, "popular_items", out_dir))
    _train_matrices(spark, flat, out_dir)
    return merged


RETRAIN_FROM_COLLECTED_JOB_SQL = f"""WITH {FLAT_EVENTS_CTE},
e AS (SELECT session, aid, ts, type FROM flat WHERE aid IS NOT NULL AND ts IS NOT NULL
      UNION SELECT session, aid, ts, type FROM ({NORMALIZE_EVENTS_SQL}))
SELECT session, list({{'aid': aid, 'ts': ts, 'type': type}} ORDER BY ts, aid, type NULLS FIRST) AS events
FROM e GROUP BY session"""


def anomaly_scan_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cart hoarding, click fraud, odd durations and traffic spikes of the collected events, logged as anomalies."""
    events = replace_table(anomalies.without_reposts(collected_events(spark, data_dir)), fresh_path(spark, "events"))
    return replace_table(anomalies.scan_anomalies(events), table_root(spark, "anomaly_scan", out_dir))


ANOMALY_SCAN_JOB_SQL = f"""WITH
e AS (SELECT session, aid, type, ts, MIN(seq) AS seq FROM ({NORMALIZE_EVENTS_SQL}) GROUP BY session, aid, type, ts),
s AS (SELECT session, COUNT(*) AS n, MIN(ts) AS first, MAX(ts) - MIN(ts) AS ms,
        COUNT(DISTINCT aid) FILTER (WHERE type = 'carts') AS carted FROM e GROUP BY session),
o AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY session ORDER BY ts, seq)
        - ROW_NUMBER() OVER (PARTITION BY session, aid, type ORDER BY ts, seq) AS run FROM e),
r AS (SELECT session, MAX(n) AS n FROM (SELECT session, COUNT(*) AS n FROM o WHERE type = 'clicks'
        GROUP BY session, aid, run) GROUP BY session),
m AS (SELECT ts // 60000 AS minute, COUNT(*) AS c FROM e GROUP BY 1),
t AS (SELECT (MAX(minute) - MIN(minute) + 1)::HUGEINT AS n, SUM(c)::HUGEINT AS s, SUM(c * c)::HUGEINT AS q FROM m)
SELECT 'UNUSUAL_CART' AS anomaly_type, session AS session_id, make_timestamp(first * 1000) AS detected_at, carted AS value
FROM s WHERE carted > 50
UNION ALL SELECT 'CLICK_FRAUD', session, make_timestamp(first * 1000), r.n FROM r JOIN s USING (session) WHERE r.n >= 5
UNION ALL SELECT 'OUTLIER_DURATION', session, make_timestamp(first * 1000), ms FROM s WHERE n >= 2 AND (ms > 86400000 OR ms < 1000)
UNION ALL SELECT 'TRAFFIC_SPIKE', NULL, make_timestamp(minute * 60000000), c FROM m, t
WHERE c * n > s AND (c * n - s) * (c * n - s) > 9 * (n * q - s * s)"""


def item_purchase_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per item of the history: abandoned carts, repeat orders and the median time from first click to order."""
    return replace_table(purchases.purchase_report(history_events(spark, data_dir)),
                         table_root(spark, "item_purchases", out_dir))


ITEM_PURCHASE_REPORT_JOB_SQL = f"""WITH {FLAT_EVENTS_CTE},
e AS (SELECT DISTINCT session, aid, ts, type FROM flat WHERE aid IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT session, aid, COALESCE(BOOL_OR(type = 'carts'), false) AS carted,
        COUNT(*) FILTER (WHERE type = 'orders') AS orders, MIN(ts) FILTER (WHERE type = 'clicks') AS clicked
      FROM e GROUP BY session, aid),
w AS (SELECT aid, MIN(ts) - clicked AS ms FROM e JOIN s USING (session, aid)
      WHERE type = 'orders' AND ts >= clicked GROUP BY session, aid, clicked),
m AS (SELECT aid, list_sort(list(ms)) AS sorted FROM w GROUP BY aid)
SELECT aid, COUNT(*) FILTER (WHERE carted) AS cart_sessions, COUNT(*) FILTER (WHERE orders > 0) AS order_sessions,
  COUNT(*) FILTER (WHERE carted AND orders = 0) AS abandoned_sessions,
  COALESCE(COUNT(*) FILTER (WHERE carted AND orders = 0)::DOUBLE / NULLIF(COUNT(*) FILTER (WHERE carted), 0), 0) AS abandonment_rate,
  COUNT(*) FILTER (WHERE orders >= 2) AS repeat_sessions,
  ANY_VALUE(sorted[len(sorted) // 2 + 1]) / 1000.0 AS median_sec_to_order
FROM s LEFT JOIN m USING (aid) GROUP BY aid HAVING BOOL_OR(carted OR orders > 0)"""


def eda_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dataset statistics of the history and the test export side by side, plus profiling tables."""
    history = history_sessions(spark, data_dir)
    hflat = flatten_sessions(history)
    export = src.jsonl_to_parquet(src.read_sessions_jsonl(table(spark, data_dir, "session_lines")),
                                  table_root(spark, "test_sessions", out_dir))
    eflat = flatten_sessions(export)
    side = {
        "session_length_stats": analytics.session_length_stats(history, "train").unionByName(
            analytics.session_length_stats(export, "test")),
        "event_type_counts": analytics.event_type_counts(hflat),
        "item_long_tail": ranking.item_long_tail(hflat),
        "hour_type_counts": analytics.hour_type_counts(hflat),
        "profile_session_events": split.profile_table(history),
    }
    for name, df in side.items():
        replace_table(df, table_root(spark, name, out_dir))
    stats = analytics.dataset_stats(history, hflat, "train").unionByName(
        analytics.dataset_stats(export, eflat, "test"))
    return replace_table(stats, table_root(spark, "dataset_stats", out_dir))
