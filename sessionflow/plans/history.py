"""Named queries over the history dump (``session_events``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over the raw tables (a view per
table name); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.operators import affinity, analytics, clusters, covisit, ranking, split
from sessionflow.operators.events import flatten_sessions
from sessionflow.plans.common import history_events, history_sessions
from sessionflow.sources.sinks import replace_table, table_root

# Flat events of the history dump with their list position, in SQL.
FLAT_EVENTS_CTE = """
flat AS (
  SELECT session, e.aid AS aid, e.ts AS ts, e.type AS type, seq
  FROM (SELECT session, UNNEST(events) AS e, generate_subscripts(events, 1) - 1 AS seq
        FROM session_events)
)"""


def flatten_sessions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_sessions(history_sessions(spark, data_dir))


FLATTEN_SESSIONS_SQL = f"WITH {FLAT_EVENTS_CTE} SELECT session, aid, ts, type, seq FROM flat"


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.event_type_counts(history_events(spark, data_dir))


EVENT_TYPE_COUNTS_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT type, COUNT(*) AS count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM flat GROUP BY type"""


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = history_sessions(spark, data_dir)
    return analytics.dataset_stats(sessions, flatten_sessions(sessions), name="train")


DATASET_STATS_SQL = f"""WITH {FLAT_EVENTS_CTE},
s AS (SELECT COUNT(DISTINCT session) AS sessions FROM session_events),
e AS (SELECT COUNT(DISTINCT aid) AS items, COUNT(*) AS events,
             COUNT(*) FILTER (WHERE type = 'clicks') AS clicks,
             COUNT(*) FILTER (WHERE type = 'carts') AS carts,
             COUNT(*) FILTER (WHERE type = 'orders') AS orders FROM flat)
SELECT 'train' AS name, sessions, items, events, clicks, carts, orders,
       CASE WHEN sessions * items > 0 THEN 100.0 * events / (sessions::DOUBLE * items) ELSE 0.0 END AS density
FROM s, e"""


def session_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_length_stats(history_sessions(spark, data_dir), name="train")


SESSION_LENGTH_STATS_SQL = """WITH l AS (
  SELECT session, SUM(COALESCE(len(events), 0)) AS length FROM session_events GROUP BY session),
o AS (SELECT length, ROW_NUMBER() OVER (ORDER BY length) - 1 AS i, COUNT(*) OVER () AS n FROM l)
SELECT 'train' AS name, AVG(length)::DOUBLE AS mean, STDDEV_SAMP(length) AS std,
  MIN(length)::BIGINT AS min,
  MAX(length) FILTER (WHERE i = FLOOR((n - 1) * 0.5 + 0.5))::BIGINT AS p50,
  MAX(length) FILTER (WHERE i = FLOOR((n - 1) * 0.75 + 0.5))::BIGINT AS p75,
  MAX(length) FILTER (WHERE i = FLOOR((n - 1) * 0.9 + 0.5))::BIGINT AS p90,
  MAX(length) FILTER (WHERE i = FLOOR((n - 1) * 0.95 + 0.5))::BIGINT AS p95,
  MAX(length)::BIGINT AS max,
  COUNT(*) FILTER (WHERE length = 0) AS empty_sessions
FROM o"""


def hour_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hour_of_day_counts(history_events(spark, data_dir))


HOUR_OF_DAY_COUNTS_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT CAST(((ts // 3600000) % 24 + 24) % 24 AS INTEGER) AS hour, COUNT(*) AS count
FROM flat WHERE ts IS NOT NULL GROUP BY 1"""


def hour_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hour_type_counts(history_events(spark, data_dir))


HOUR_TYPE_COUNTS_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT CAST(((ts // 3600000) % 24 + 24) % 24 AS INTEGER) AS hour, type, COUNT(*) AS count
FROM flat WHERE ts IS NOT NULL GROUP BY 1, 2"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_summary(history_events(spark, data_dir))


SESSION_SUMMARY_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT session, COUNT(*) AS length,
  COUNT(*) FILTER (WHERE type = 'carts') AS carts,
  COUNT(*) FILTER (WHERE type = 'orders') AS orders,
  COALESCE(BOOL_OR(type = 'clicks'), false) AS has_clicks,
  COALESCE(BOOL_OR(type = 'carts'), false) AS has_carts,
  COALESCE(BOOL_OR(type = 'orders'), false) AS has_orders
FROM flat GROUP BY session"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_funnel(analytics.session_summary(history_events(spark, data_dir)))


FUNNEL_RATES = """
  COALESCE(sessions_with_carts::DOUBLE / NULLIF(sessions_with_clicks, 0), 0.0) AS click_to_cart_rate,
  COALESCE(sessions_with_orders::DOUBLE / NULLIF(sessions_with_carts, 0), 0.0) AS cart_to_order_rate,
  COALESCE(sessions_with_orders::DOUBLE / NULLIF(sessions_with_clicks, 0), 0.0) AS click_to_order_rate"""

SESSION_FUNNEL_SQL = f"""WITH s AS ({SESSION_SUMMARY_SQL}),
c AS (SELECT COUNT(*) AS total_sessions,
  COUNT(*) FILTER (WHERE has_clicks) AS sessions_with_clicks,
  COUNT(*) FILTER (WHERE has_carts) AS sessions_with_carts,
  COUNT(*) FILTER (WHERE has_orders) AS sessions_with_orders FROM s)
SELECT total_sessions, sessions_with_clicks, sessions_with_carts, sessions_with_orders, {FUNNEL_RATES} FROM c"""


def session_funnel_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_funnel_all(history_sessions(spark, data_dir))


SESSION_FUNNEL_ALL_SQL = f"""WITH c AS (SELECT COUNT(*) AS total_sessions,
  COUNT(*) FILTER (WHERE len(events) > 0) AS sessions_with_clicks,
  COUNT(*) FILTER (WHERE list_bool_or(list_transform(events, lambda e: e.type = 'carts'))) AS sessions_with_carts,
  COUNT(*) FILTER (WHERE list_bool_or(list_transform(events, lambda e: e.type = 'orders'))) AS sessions_with_orders
  FROM session_events)
SELECT total_sessions, sessions_with_clicks, sessions_with_carts, sessions_with_orders, {FUNNEL_RATES} FROM c"""


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.session_segments(history_events(spark, data_dir))


SESSION_SEGMENTS_SQL = f"""WITH {FLAT_EVENTS_CTE},
s AS (SELECT session, COUNT(*) AS length, BOOL_OR(type = 'carts') AS hc, BOOL_OR(type = 'orders') AS ho,
             (MAX(ts) - MIN(ts)) / 1000.0 AS dur FROM flat GROUP BY session),
g AS (SELECT CASE WHEN ho THEN 'buyer' WHEN hc THEN 'cart_abandoner' ELSE 'browse_only' END AS session_type,
             COUNT(*) AS count, AVG(length)::DOUBLE AS avg_length, AVG(dur)::DOUBLE AS avg_duration_sec
      FROM s GROUP BY 1)
SELECT session_type, count, avg_length, avg_duration_sec, 100.0 * count / SUM(count) OVER () AS pct_of_total FROM g"""


def session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session duration distribution per segment of the history dump."""
    return analytics.session_duration_stats(history_events(spark, data_dir))


SESSION_DURATION_STATS_SQL = f"""WITH {FLAT_EVENTS_CTE},
s AS (SELECT CASE WHEN BOOL_OR(type = 'orders') THEN 'buyer' WHEN BOOL_OR(type = 'carts') THEN 'cart_abandoner'
             ELSE 'browse_only' END AS session_type, MAX(ts) - MIN(ts) AS ms
      FROM flat GROUP BY session HAVING MIN(ts) IS NOT NULL),
r AS (SELECT session_type, ms // 1000 AS sec,
             ROW_NUMBER() OVER (PARTITION BY session_type ORDER BY ms // 1000) - 1 AS i,
             COUNT(*) OVER (PARTITION BY session_type) AS n FROM s)
SELECT session_type, COUNT(*) AS sessions, AVG(ms) / 1000.0 AS mean_duration_sec,
  (SELECT MIN(sec) FROM r WHERE r.session_type = s.session_type AND r.i = FLOOR((r.n - 1) * 0.5 + 0.5))::BIGINT AS p50_sec,
  (SELECT MIN(sec) FROM r WHERE r.session_type = s.session_type AND r.i = FLOOR((r.n - 1) * 0.9 + 0.5))::BIGINT AS p90_sec,
  (SELECT MIN(sec) FROM r WHERE r.session_type = s.session_type AND r.i = FLOOR((r.n - 1) * 0.99 + 0.5))::BIGINT AS p99_sec,
  MAX(ms) / 1000.0 AS max_duration_sec, AVG(CASE WHEN ms < 1800000 THEN 1.0 ELSE 0.0 END) AS share_under_gap
FROM s GROUP BY session_type"""


def item_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.item_funnel(history_events(spark, data_dir))


ITEM_FUNNEL_SQL = f"""WITH {FLAT_EVENTS_CTE},
p AS (SELECT session, aid, BOOL_OR(type = 'clicks') AS c, BOOL_OR(type = 'carts') AS a, BOOL_OR(type = 'orders') AS o
      FROM flat WHERE aid IS NOT NULL GROUP BY session, aid)
SELECT COUNT(*) FILTER (WHERE c) AS items_clicked,
       COUNT(*) FILTER (WHERE c AND a) AS items_clicked_then_carted,
       COUNT(*) FILTER (WHERE c AND a AND o) AS items_clicked_carted_ordered FROM p"""


def traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.traffic_profile(history_events(spark, data_dir))


TRAFFIC_PROFILE_SQL = f"""WITH {FLAT_EVENTS_CTE},
s AS (SELECT session, COUNT(*) AS n, COUNT(ts) AS nt, MAX(ts) - MIN(ts) AS span FROM flat GROUP BY session)
SELECT AVG(n)::DOUBLE AS mean_length, GREATEST(STDDEV_POP(n), 2.0) AS std_length,
  SUM(span) FILTER (WHERE nt >= 2)::DOUBLE / SUM(nt - 1) FILTER (WHERE nt >= 2) / 1000.0 AS mean_gap_sec,
  (SELECT COUNT(*) FILTER (WHERE type = 'clicks')::DOUBLE / COUNT(*) FROM flat) AS click_share,
  (SELECT COUNT(*) FILTER (WHERE type = 'carts')::DOUBLE / COUNT(*) FROM flat) AS cart_share,
  (SELECT COUNT(*) FILTER (WHERE type = 'orders')::DOUBLE / COUNT(*) FROM flat) AS order_share
FROM s"""


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.item_stats(history_events(spark, data_dir))


ITEM_STATS_SQL = f"""WITH {FLAT_EVENTS_CTE},
c AS (SELECT aid, COUNT(*) FILTER (WHERE type = 'clicks') AS total_clicks,
             COUNT(*) FILTER (WHERE type = 'carts') AS total_carts,
             COUNT(*) FILTER (WHERE type = 'orders') AS total_orders
      FROM flat WHERE aid IS NOT NULL GROUP BY aid)
SELECT aid, total_clicks, total_carts, total_orders,
  COALESCE(total_carts::DOUBLE / NULLIF(total_clicks, 0), 0.0) AS click_to_cart_rate,
  COALESCE(total_orders::DOUBLE / NULLIF(total_clicks, 0), 0.0) AS click_to_order_rate,
  COALESCE(total_orders::DOUBLE / NULLIF(total_carts, 0), 0.0) AS cart_to_order_rate FROM c"""


def session_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.session_tail(history_events(spark, data_dir), n=30)


def _tail_sql(n: int, where: str = "TRUE") -> str:
    return f"""SELECT session, aid, ts, type, seq FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY session ORDER BY ts DESC, seq DESC, aid DESC, type DESC) AS rn
  FROM flat WHERE aid IS NOT NULL AND ts IS NOT NULL AND {where}) WHERE rn <= {n}"""


SESSION_TAIL_SQL = f"WITH {FLAT_EVENTS_CTE} {_tail_sql(30)}"

COVISIT_PAIRS_SQL = f"""WITH {FLAT_EVENTS_CTE}, t AS ({_tail_sql(30)})
SELECT x.session, x.aid AS aid1, y.aid AS aid2, x.ts AS ts1, y.type AS type2
FROM t x JOIN t y ON x.session = y.session AND x.aid <> y.aid AND ABS(x.ts - y.ts) < 86400000"""

BUY2BUY_PAIRS_SQL = f"""WITH {FLAT_EVENTS_CTE}, t AS ({_tail_sql(30, "type IN ('carts', 'orders')")})
SELECT DISTINCT x.session, x.aid AS aid1, y.aid AS aid2
FROM t x JOIN t y ON x.session = y.session AND x.aid <> y.aid AND ABS(x.ts - y.ts) < 1209600000"""


def _top_sql(edges: str, k: int, key: str = "weight") -> str:
    return f"""SELECT aid1, aid2, weight FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY aid1 ORDER BY {key} DESC, aid2 DESC) AS rn FROM ({edges}))
WHERE rn <= {k}"""


CARTS_ORDERS_MATRIX_SQL = f"""WITH p AS ({COVISIT_PAIRS_SQL})
{_top_sql('''SELECT aid1, aid2, SUM(CASE type2 WHEN 'clicks' THEN 1 WHEN 'carts' THEN 6 WHEN 'orders' THEN 3
   ELSE 0 END)::BIGINT AS weight FROM p GROUP BY aid1, aid2''', 15)}"""

BUY2BUY_MATRIX_SQL = f"""WITH p AS ({BUY2BUY_PAIRS_SQL})
{_top_sql('SELECT aid1, aid2, COUNT(*) AS weight FROM p GROUP BY aid1, aid2', 15)}"""

CLICKS_MATRIX_SQL = f"""WITH p AS ({COVISIT_PAIRS_SQL}),
b AS (SELECT MIN(e.ts) AS lo, MAX(e.ts) AS hi
      FROM (SELECT UNNEST(events) AS e FROM session_events)),
s AS (SELECT aid1, aid2, COUNT(*)::HUGEINT AS n, SUM((ts1 - lo)::HUGEINT) AS r, ANY_VALUE(hi - lo) AS span
      FROM p, b GROUP BY aid1, aid2),
w AS (SELECT aid1, aid2,
        CASE WHEN span = 0 THEN n::DOUBLE ELSE (n * span + 3 * r)::DOUBLE / span END AS weight,
        CASE WHEN span = 0 THEN n ELSE n * span + 3 * r END AS exact FROM s)
{_top_sql('SELECT * FROM w', 20, 'exact')}"""


def covisit_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """24-hour pairs, written as a Parquet table for the matrix jobs and read back."""
    pairs = covisit.covisit_pairs(history_events(spark, data_dir))
    return replace_table(pairs, table_root(spark, "covisit_pairs", out_dir))


def buy2buy_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    pairs = covisit.buy2buy_pairs(history_events(spark, data_dir))
    return replace_table(pairs, table_root(spark, "buy2buy_pairs", out_dir))


def carts_orders_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    pairs = covisit.covisit_pairs(history_events(spark, data_dir))
    return replace_table(covisit.carts_orders_matrix(pairs), table_root(spark, "carts_orders_matrix", out_dir))


def buy2buy_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    pairs = covisit.buy2buy_pairs(history_events(spark, data_dir))
    return replace_table(covisit.buy2buy_matrix(pairs), table_root(spark, "buy2buy_matrix", out_dir))


def clicks_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    flat = history_events(spark, data_dir)
    matrix = covisit.clicks_matrix(covisit.covisit_pairs(flat), covisit.ts_bounds(flat))
    return replace_table(matrix, table_root(spark, "clicks_matrix", out_dir))


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.popular_items(history_events(spark, data_dir), k=100)


def _popular_sql(source_cte: str, k: int) -> str:
    return f"""WITH {source_cte},
c AS (SELECT type AS event_type, aid, COUNT(*) AS count FROM flat
      WHERE aid IS NOT NULL AND type IN ('clicks', 'carts', 'orders') GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_type ORDER BY count DESC, aid ASC) AS rank FROM c)
SELECT 'all_time' AS time_scope, event_type, aid, count, rank::INTEGER AS rank FROM r WHERE rank <= {k}"""


POPULAR_ITEMS_SQL = _popular_sql(FLAT_EVENTS_CTE, 100)


def popular_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.popular_lookup(ranking.popular_items(history_events(spark, data_dir), k=100), limit=20)


POPULAR_LOOKUP_SQL = f"""SELECT event_type, rank, aid, count FROM ({POPULAR_ITEMS_SQL})
WHERE time_scope = 'all_time' AND rank <= 20"""


def item_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.item_long_tail(history_events(spark, data_dir), n=5000)


ITEM_LONG_TAIL_SQL = f"""WITH {FLAT_EVENTS_CTE},
c AS (SELECT aid, COUNT(*) AS count FROM flat WHERE aid IS NOT NULL GROUP BY aid)
SELECT aid, count, rank FROM (SELECT aid, count, ROW_NUMBER() OVER (ORDER BY count DESC, aid ASC) - 1 AS rank FROM c)
WHERE rank < 5000"""


def future_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.future_labels(history_events(spark, data_dir))


FUTURE_LABELS_SQL = f"""WITH {FLAT_EVENTS_CTE},
o AS (SELECT session, aid, type,
        ROW_NUMBER() OVER (PARTITION BY session ORDER BY ts, seq, aid, type) - 1 AS pos,
        COUNT(*) OVER (PARTITION BY session) AS n
      FROM flat WHERE aid IS NOT NULL AND ts IS NOT NULL)
SELECT a.session, a.pos::INTEGER AS pos, a.aid,
  (SELECT b.aid FROM o b WHERE b.session = a.session AND b.pos > a.pos AND b.type = 'clicks'
   ORDER BY b.pos LIMIT 1) AS next_click,
  COALESCE((SELECT list_sort(list_distinct(list(b.aid))) FROM o b
            WHERE b.session = a.session AND b.pos > a.pos AND b.type = 'carts'), []) AS later_carts,
  COALESCE((SELECT list_sort(list_distinct(list(b.aid))) FROM o b
            WHERE b.session = a.session AND b.pos > a.pos AND b.type = 'orders'), []) AS later_orders
FROM o a WHERE a.pos < a.n - 1"""


def session_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features by which sessions are grouped."""
    return clusters.session_behaviour(history_events(spark, data_dir))


SESSION_BEHAVIOUR_SQL = f"""WITH {FLAT_EVENTS_CTE}
SELECT session, COUNT(*) AS length, COALESCE((MAX(ts) - MIN(ts)) / 1000.0, 0)::DOUBLE AS duration_sec,
  COUNT(*) FILTER (WHERE type = 'carts') / COUNT(*)::DOUBLE AS cart_share,
  COUNT(*) FILTER (WHERE type = 'orders') / COUNT(*)::DOUBLE AS order_share
FROM flat GROUP BY session"""


def session_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every session's behaviour group; the groups' profiles are written beside."""
    found = replace_table(clusters.session_clusters(history_events(spark, data_dir)),
                          table_root(spark, "session_clusters", out_dir))
    replace_table(clusters.cluster_profile(found), table_root(spark, "session_cluster_profile", out_dir))
    return found


def item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of the history that are bought together more often than by chance."""
    return affinity.item_affinity(history_events(spark, data_dir))


ITEM_AFFINITY_SQL = f"""WITH {FLAT_EVENTS_CTE},
b AS (SELECT DISTINCT session, aid FROM flat WHERE type IN ('carts', 'orders') AND aid IS NOT NULL),
n AS (SELECT aid, COUNT(*) AS n FROM b GROUP BY aid),
p AS (SELECT x.aid AS aid1, y.aid AS aid2, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.session = y.session AND x.aid <> y.aid GROUP BY 1, 2 HAVING COUNT(*) >= 2)
SELECT aid1, aid2, baskets, baskets / n1.n::DOUBLE AS confidence,
  baskets * (SELECT COUNT(DISTINCT session) FROM b)::DOUBLE / (n1.n * n2.n) AS lift
FROM p JOIN n n1 ON n1.aid = aid1 JOIN n n2 ON n2.aid = aid2"""
