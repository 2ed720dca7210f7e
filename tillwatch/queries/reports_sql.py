"""DuckDB reference SQL for the queries in ``reports``. Distinct counts are exact here."""

from tillwatch.queries.common_sql import (
    EVENTS,
    FAILURE_COUNT,
    NOW,
    SUCCESS_VOLUME,
    daily_totals,
    last,
    minute_totals,
)
from tillwatch.queries.detection_sql import ANOMALY_WATCHLIST, MERCHANT_ANOMALIES
from tillwatch.queries.merchants_sql import (
    FAILURE_RATE_BY_SEGMENT,
    MERCHANT_SEGMENTS,
    MERCHANTS_PER_SEGMENT,
)

RECENT_MINUTES = f"""(
    SELECT minute_start, txn_count AS txns, failed_count AS failed,
           failed_count / txn_count AS failure_rate, active_merchants
    FROM {minute_totals(EVENTS)}
    WHERE {last('3 HOUR', 'minute_start')})"""

MINUTE_COUNTS_FROM_ROLLUP = (
    f"SELECT * EXCLUDE (active_merchants) FROM {RECENT_MINUTES} ORDER BY 1"
)

VOLUME_PER_MINUTE = f"SELECT minute_start, txns FROM {RECENT_MINUTES} ORDER BY 1"

FAILURE_RATE_PER_MINUTE = (
    f"SELECT minute_start, failure_rate FROM {RECENT_MINUTES} ORDER BY 1"
)

ACTIVE_MERCHANTS_PER_MINUTE = f"""
SELECT minute_start, active_merchants FROM {RECENT_MINUTES} ORDER BY 1
"""

INGESTION_RATE = f"""
SELECT minute_start, txns AS rows_ingested FROM {RECENT_MINUTES}
WHERE {last('60 MINUTE', 'minute_start')}
ORDER BY 1
"""

MINUTE_COUNTS_FROM_EVENTS = f"""
SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS txns, {FAILURE_COUNT} AS failed
FROM {EVENTS}
WHERE {last('3 HOUR')}
GROUP BY 1
ORDER BY 1
"""

INGESTION_LAG = f"""
SELECT min(date_diff('second', event_time, {NOW})) AS lag_seconds
FROM {EVENTS}
WHERE event_time <= {NOW}
"""

TOP_MERCHANTS_24H = f"""
SELECT merchant_id, {SUCCESS_VOLUME} AS volume, count(*) AS txns, {FAILURE_COUNT} / count(*) AS failure_rate
FROM {EVENTS}
WHERE {last('24 HOUR')}
GROUP BY 1
ORDER BY volume DESC, merchant_id
LIMIT 10
"""

MERCHANT_EVENTS = f"""
SELECT * FROM {EVENTS}
WHERE merchant_id = 'MR00000001' AND event_time >= {NOW} - INTERVAL 1 DAY AND event_time < {NOW}
"""

MERCHANT_HOURLY_HISTORY = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS txns, sum(amount) AS amount
FROM {EVENTS}
WHERE merchant_id = 'MR00000001'
GROUP BY 1
ORDER BY 1
"""

MONTHLY_VOLUME_AND_AMOUNT = """
SELECT date_trunc('month', txn_day)::DATE AS month_start, sum(txn_count)::BIGINT AS txns,
       sum(success_amount) AS amount
FROM daily_merchant_stats
GROUP BY 1
ORDER BY 1
"""

MONTHLY_VOLUME = (
    f"SELECT month_start, txns FROM ({MONTHLY_VOLUME_AND_AMOUNT}) ORDER BY 1"
)

DAILY_FAILURES = """
SELECT txn_day, sum(failed_count)::BIGINT AS failed FROM daily_merchant_stats GROUP BY 1 ORDER BY 1
"""

TOP_MERCHANTS_LIFETIME = """
SELECT merchant_id, sum(success_amount) AS volume, sum(txn_count)::BIGINT AS txns
FROM daily_merchant_stats
GROUP BY 1
ORDER BY volume DESC, merchant_id
LIMIT 15
"""

TOP_MERCHANTS_PER_QUARTER = """
SELECT quarter_start,
       row_number() OVER (PARTITION BY quarter_start ORDER BY volume DESC, merchant_id) AS place,
       merchant_id, volume, txns,
       volume / nullif(sum(volume) OVER (PARTITION BY quarter_start), 0) AS volume_share
FROM (SELECT date_trunc('quarter', txn_day)::DATE AS quarter_start, merchant_id,
             sum(success_amount) AS volume, sum(txn_count)::BIGINT AS txns
      FROM daily_merchant_stats GROUP BY 1, 2)
QUALIFY place <= 15
"""

ROLLING_ACTIVE_MERCHANTS = """
SELECT days.txn_day,
       count(DISTINCT merchant_id) FILTER (past.txn_day = days.txn_day) AS active_day,
       count(DISTINCT merchant_id) FILTER (past.txn_day >= days.txn_day - 6) AS active_week,
       count(DISTINCT merchant_id) AS active_book
FROM (SELECT DISTINCT txn_day FROM daily_merchant_stats) AS days
LEFT JOIN (SELECT * FROM daily_merchant_stats WHERE txn_count > 0) AS past
       ON past.txn_day BETWEEN days.txn_day - 90 AND days.txn_day
GROUP BY 1
"""

METRIC_QUERY = f"""
WITH notable AS (
    SELECT * FROM {EVENTS}
    WHERE (status = 'Failed' OR amount >= 100) AND payment_method <> 'voucher'
)
(SELECT 'by_day' AS chart, strftime(event_time, '%Y-%m-%d') AS item, count(*) AS txns,
        sum(amount) AS amount
 FROM notable GROUP BY 2 ORDER BY 2 LIMIT 10000)
UNION ALL
(SELECT 'by_reason', failure_reason, count(*), sum(amount) FROM notable
 GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL
(SELECT 'overall', 'all', count(*), coalesce(sum(amount), 0) FROM notable)
UNION ALL
(SELECT 'raw', transaction_id, 1, amount FROM notable ORDER BY 4 DESC, 2 LIMIT 20)
"""

MINUTE_ITEM = "strftime(minute_start, '%Y-%m-%d %H:%M') AS item"

OPERATIONS_DASHBOARD = f"""
SELECT 'minutes' AS panel, {MINUTE_ITEM}, txns, failure_rate, active_merchants
FROM {RECENT_MINUTES}
UNION ALL BY NAME
SELECT 'top_merchants' AS panel, merchant_id AS item, txns, failure_rate, volume
FROM ({TOP_MERCHANTS_24H})
UNION ALL BY NAME
SELECT 'watchlist' AS panel, merchant_id AS item, txns_15m AS txns,
       failure_rate_15m AS failure_rate, z_score
FROM ({ANOMALY_WATCHLIST})
"""

HISTORY_DASHBOARD = f"""
SELECT 'monthly_volume' AS panel, strftime(month_start, '%Y-%m') AS item, txns
FROM ({MONTHLY_VOLUME})
UNION ALL BY NAME
SELECT 'daily_failures' AS panel, txn_day::VARCHAR AS item, failed FROM ({DAILY_FAILURES})
UNION ALL BY NAME
SELECT 'top_merchants' AS panel, merchant_id AS item, txns, volume FROM ({TOP_MERCHANTS_LIFETIME})
UNION ALL BY NAME
SELECT 'segment_sizes' AS panel, segment AS item, merchants FROM ({MERCHANTS_PER_SEGMENT})
UNION ALL BY NAME
SELECT 'segment_failure_rate' AS panel, segment AS item, failure_rate
FROM ({FAILURE_RATE_BY_SEGMENT})
"""

TABLE_ROW_COUNTS = f"""(
    SELECT 'merchants' AS table_name, count(*) AS row_count FROM merchants
    UNION ALL SELECT 'events', count(*) FROM payment_events
    UNION ALL SELECT 'minute_stats', count(*) FROM {minute_totals(EVENTS)}
    UNION ALL SELECT 'daily_stats', count(*) FROM {daily_totals(EVENTS)})"""

# Excludes file counts and sizes, which depend on the physical layout.
MONITORING_DASHBOARD = f"""
SELECT 'ingestion_rate' AS panel, {MINUTE_ITEM}, rows_ingested AS reading FROM ({INGESTION_RATE})
UNION ALL SELECT 'ingestion_lag', 'seconds', lag_seconds FROM ({INGESTION_LAG})
UNION ALL SELECT 'storage', table_name, row_count FROM {TABLE_ROW_COUNTS}
"""

REGISTER_VIEWS = f"""
SELECT industry, segment, count(DISTINCT merchant_id) AS merchants,
       count(DISTINCT merchant_id) FILTER (z_score IS NOT NULL) AS watchlisted,
       coalesce(sum(txn_count), 0)::BIGINT AS txns,
       coalesce(sum(success_amount), 0) AS success_amount
FROM ({MERCHANT_SEGMENTS})
LEFT JOIN daily_merchant_stats USING (merchant_id)
LEFT JOIN (SELECT merchant_id, z_score FROM ({MERCHANT_ANOMALIES})) USING (merchant_id)
GROUP BY 1, 2
"""
