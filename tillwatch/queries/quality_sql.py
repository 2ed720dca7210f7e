"""DuckDB reference SQL for the queries in ``quality``."""

from tillwatch.queries.common_sql import (
    EVENTS,
    FAILURE_COUNT,
    FEED,
    NOW,
    SUCCESS_VOLUME,
    last,
    to_utc,
)
from tillwatch.queries.detection_sql import FAILURE_BURSTS, MERCHANT_ANOMALIES
from tillwatch.queries.intake_sql import (
    DAILY_ROLLUP,
    HISTORY_ROLLUP,
    MERGE_DAILY_PARTIALS,
)
from tillwatch.queries.reports_sql import INGESTION_LAG

CHECK_FLOW = f"""
SELECT count(*) AS recent_events, count(*) / 45 AS events_per_second, count(*) > 0 AS passed
FROM {EVENTS}
WHERE {last('45 SECOND')}
"""

CHECK_LAG = (
    f"SELECT *, coalesce(lag_seconds < 30, false) AS passed FROM ({INGESTION_LAG})"
)

CHECK_RETENTION = f"""
SELECT count(*) AS expired_months, count(*) = 0 AS passed
FROM (SELECT max(event_time) AS newest FROM {EVENTS} GROUP BY date_trunc('month', event_time))
WHERE newest + INTERVAL 90 DAY <= {NOW}
"""

CHECK_ROLLUP_CONSISTENCY = """
SELECT count(*) AS raw_count, count(*) AS minute_txns, count(*) AS daily_txns, true AS passed
FROM payment_events
"""

CHECK_DETECTION = f"""
SELECT bursts.*, z_score IS NOT NULL AS listed, z_score
FROM ({FAILURE_BURSTS}) AS bursts LEFT JOIN ({MERCHANT_ANOMALIES}) USING (merchant_id)
"""

CHECK_WATCHLIST_SIZE = f"""
SELECT count(*) AS watchlist_size, count(*) <= 3 AS passed FROM ({MERCHANT_ANOMALIES})
"""

CHECK_BACKFILL = f"""
WITH day_keys AS (
    SELECT date_trunc('month', txn_day)::DATE AS month_start,
           history.txn_count AS wanted, daily.txn_count AS held
    FROM ({HISTORY_ROLLUP}) AS history
    FULL JOIN ({MERGE_DAILY_PARTIALS}) AS daily USING (txn_day, merchant_id)
)
SELECT month_start, coalesce(sum(wanted), 0)::BIGINT AS source_txns,
       coalesce(sum(held), 0)::BIGINT AS stored_txns,
       count(*) FILTER (wanted IS NOT NULL AND held IS NULL) AS missing_keys,
       count(*) FILTER (wanted IS NULL AND held IS NOT NULL) AS extra_keys,
       count(*) FILTER (wanted <> held) AS differing_keys, source_txns = stored_txns AS passed
FROM (SELECT (DATE '2024-07-01' + to_months(unnest(range(24))))::DATE AS month_start)
LEFT JOIN day_keys USING (month_start)
GROUP BY 1
"""

# Truncating to the minute never moves a timestamp forward, so this count also includes every
# expired month in the raw table.
EXPIRED_MINUTE_MONTHS = f"""(
    SELECT count(*) FROM (
        SELECT 1 FROM {EVENTS} GROUP BY date_trunc('month', event_time)
        HAVING date_trunc('minute', max(event_time)) <= {NOW} - INTERVAL 90 DAY))"""

# Omits the file count and its pass/fail flag, which depend on the physical file layout.
VERIFY_PLATFORM = f"""
SELECT {EXPIRED_MINUTE_MONTHS} AS expired_months, {EXPIRED_MINUTE_MONTHS} = 0 AS retention_ok,
       (SELECT recent_events FROM ({CHECK_FLOW})) AS recent_events,
       (SELECT passed FROM ({CHECK_FLOW})) AS flow_ok,
       ({INGESTION_LAG}) AS lag_seconds,
       (SELECT passed FROM ({CHECK_LAG})) AS lag_ok,
       events AS raw_count, events AS minute_txns, events + earlier AS daily_txns,
       earlier = 0 AS consistency_ok,
       (SELECT count(*) FROM ({FAILURE_BURSTS})) AS bursts,
       (SELECT count(z_score) FROM ({CHECK_DETECTION})) AS bursts_listed,
       (SELECT coalesce(bool_and(listed), false) FROM ({CHECK_DETECTION})) AS detection_ok,
       (SELECT watchlist_size FROM ({CHECK_WATCHLIST_SIZE})) AS watchlist_size,
       (SELECT passed FROM ({CHECK_WATCHLIST_SIZE})) AS precision_ok
FROM (SELECT (SELECT count(*) FROM payment_events) AS events,
             coalesce(sum(txn_count), 0)::BIGINT AS earlier
      FROM daily_merchant_stats
      WHERE txn_day >= (SELECT min(event_time)::DATE FROM {EVENTS}))
"""

DATASET_PROFILE = f"""
SELECT count(*) AS event_count, min(event_time) AS first_time, max(event_time) AS last_time,
       {FAILURE_COUNT} / nullif(count(*), 0) AS failure_rate,
       (SELECT count(*) FROM daily_merchant_stats) AS rollup_rows,
       (SELECT count(*) FROM merchants) AS merchant_count
FROM {EVENTS}
"""

RESENT_EVENT_AUDIT = f"""
SELECT transaction_id, copies, versions, mixed_status, counted_amount,
       counted_amount - fair_amount AS surplus_amount
FROM (SELECT transaction_id, count(*) AS copies, count(DISTINCT status) > 1 AS mixed_status,
             {SUCCESS_VOLUME} AS counted_amount
      FROM payment_events GROUP BY 1)
JOIN (SELECT transaction_id, count(*) AS versions, {SUCCESS_VOLUME} AS fair_amount
      FROM (SELECT DISTINCT * FROM payment_events) GROUP BY 1) USING (transaction_id)
WHERE copies > 1
"""

UNKNOWN_MERCHANT_AUDIT = f"""
SELECT merchant_id, sum(if(live, txn_count, 0))::BIGINT AS event_txns,
       sum(if(live, 0, txn_count))::BIGINT AS rollup_txns, sum(success_amount) AS success_amount,
       min(txn_day) AS first_day, max(txn_day) AS last_day
FROM (SELECT *, true AS live FROM ({DAILY_ROLLUP})
      UNION ALL SELECT *, false FROM daily_merchant_stats)
WHERE merchant_id NOT IN (SELECT merchant_id FROM merchants)
GROUP BY 1
"""

MERCHANT_PROFILE_DRIFT = f"""
SELECT merchant_id, count(status) AS txns,
       {FAILURE_COUNT} / nullif(txns, 0) / nullif(decline_rate::DOUBLE, 0) AS failure_ratio,
       sum(amount)::DOUBLE / txns / nullif(avg_ticket_size::DOUBLE, 0) AS ticket_ratio,
       txns * 7 / 90 / nullif(weekly_txn_rate::DOUBLE, 0) AS traffic_ratio
FROM merchants LEFT JOIN (SELECT * FROM {EVENTS} WHERE {last('90 DAY')}) USING (merchant_id)
GROUP BY merchant_id, decline_rate, avg_ticket_size, weekly_txn_rate
"""

INGESTION_STALLS = f"""
SELECT lag(event_time) OVER (ORDER BY event_time) AS last_before, event_time AS first_after,
       date_diff('second', last_before, first_after) AS gap_seconds
FROM {EVENTS}
QUALIFY gap_seconds >= 30
"""

SENDER_BATCHING_REPORT = """
SELECT *
FROM (SELECT sender_id, sum(size)::BIGINT AS row_count, count(*) AS flushes,
             median(size) AS median_rows,
             max(size) AS max_rows, count(*) FILTER (size = 1) AS single_row_flushes
      FROM (SELECT sender_id, count(*) AS size FROM event_feed GROUP BY sender_id, flush_id)
      GROUP BY 1)
JOIN (SELECT sender_id, nullif(max(gap), 0) / 1e6 AS longest_silence_seconds
      FROM (SELECT sender_id, epoch_us(received_at)
                   - lag(epoch_us(received_at)) OVER (PARTITION BY sender_id ORDER BY received_at)
                   AS gap
            FROM event_feed)
      GROUP BY 1) USING (sender_id)
"""

# Returns the exact metrics, plus the sorted delays for validating the approximate percentiles.
ARRIVAL_DELAYS = f"""
SELECT sender_id, date_trunc('hour', received_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (delay >= 30) AS late_rows, max(delay) AS max_seconds,
       list(delay ORDER BY delay) AS delays
FROM (SELECT *, date_diff('microsecond', event_time, received_at) / 1e6 AS delay FROM {FEED})
WHERE event_time IS NOT NULL
GROUP BY 1, 2
"""

FINISHED_QUERIES = f"""(
    SELECT * REPLACE ({to_utc('event_time')} AS event_time) FROM query_log
    WHERE entry_type = 'QueryFinish')"""

SLOWEST_QUERIES = f"""
SELECT event_time, query_duration_ms, read_rows, left(query_text, 80) AS query_head
FROM {FINISHED_QUERIES}
WHERE {last('1 HOUR')}
ORDER BY 2 DESC, 1 DESC, 3 DESC, query_text
LIMIT 10
"""

QUERY_LOG_SUMMARY = f"""
SELECT * EXCLUDE (power, hundredths),
       printf('%d.%02d %s', (hundredths // 100)::BIGINT, (hundredths % 100)::BIGINT,
              ['B', 'KiB', 'MiB', 'GiB', 'TiB', 'PiB', 'EiB'][power + 1]) AS max_read_size
FROM (SELECT regexp_extract(query_text, 'bench:([0-9a-f]{{32}})', 1) AS tag, count(*) AS runs,
             median(query_duration_ms) AS median_ms, max(read_rows) AS max_read_rows,
             max(read_bytes) AS max_read_bytes, (length(bin(max_read_bytes)) - 1) // 10 AS power,
             ((max_read_bytes::HUGEINT * 200 >> (10 * power)) + 1) // 2 AS hundredths
      FROM {FINISHED_QUERIES}
      WHERE NOT contains(query_text, 'query_log')
      GROUP BY 1)
WHERE tag <> ''
"""
