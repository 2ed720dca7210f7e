"""DuckDB reference SQL for the queries in ``streams``, run in batch over the same input rows."""

from tillwatch.queries.common_sql import (
    ACCEPTED_FEED,
    EVENTS,
    FAILURE_COUNT,
    NOW,
    SUCCESS_VOLUME,
    daily_totals,
    merged_daily,
    minute_totals,
)
from tillwatch.queries.detection_sql import BURST_TICKS, MERCHANT_ANOMALIES
from tillwatch.queries.merchants_sql import MERCHANT_SEGMENTS

STREAM_INGEST_SQL = f"""
SELECT event_time::DATE AS txn_day, count(*) AS raw_count, count(*) AS minute_txns,
       {FAILURE_COUNT} AS minute_failed, sum(amount) AS amount_sum, count(*) AS daily_txns,
       {FAILURE_COUNT} AS daily_failed, {SUCCESS_VOLUME} AS success_amount,
       count(DISTINCT merchant_id) AS merchants
FROM {ACCEPTED_FEED}
GROUP BY 1
"""

STREAM_MINUTE_ROLLUP_SQL = f"SELECT * FROM {minute_totals(EVENTS)}"

STREAM_DAILY_ROLLUP_SQL = (
    f"SELECT * FROM {merged_daily('daily_merchant_stats', daily_totals(EVENTS))}"
)

STREAM_LATE_EVENT_CORRECTIONS_SQL = f"""
SELECT date_trunc('minute', event_time) AS minute_start,
       count(*) FILTER (was_stored) AS txns_before,
       count(*) AS txns_after, {FAILURE_COUNT} AS failed_after, sum(amount) AS amount_after
FROM (SELECT *, true AS was_stored FROM {EVENTS} UNION ALL SELECT *, false FROM {ACCEPTED_FEED})
WHERE event_time < date_trunc('minute', {NOW})
GROUP BY 1
HAVING NOT bool_and(was_stored)
"""

NON_FUTURE_EVENTS = (
    f"(SELECT * FROM {EVENTS} WHERE event_time <= {NOW} + INTERVAL 2 MINUTE)"
)

# Assumes the input fits in one micro-batch, so no event arrives after its window has closed.
STREAM_CLOSED_MINUTES_SQL = f"""
SELECT * FROM {minute_totals(NON_FUTURE_EVENTS)}
WHERE minute_start + INTERVAL 11 MINUTE <= (SELECT max(event_time) FROM {NON_FUTURE_EVENTS})
"""

STREAM_WATCHLIST_SQL = f"SELECT *, {NOW} AS as_of FROM ({MERCHANT_ANOMALIES})"

STREAM_FAILURE_BURSTS_SQL = BURST_TICKS

STREAM_TOP_MERCHANTS_SQL = f"""
SELECT txn_day, row_number() OVER (PARTITION BY txn_day ORDER BY volume DESC, merchant_id) AS place,
       merchant_id, volume, txns, failure_rate
FROM (SELECT event_time::DATE AS txn_day, merchant_id, {SUCCESS_VOLUME} AS volume, count(*) AS txns,
             {FAILURE_COUNT} / count(*) AS failure_rate
      FROM {EVENTS} GROUP BY 1, 2)
QUALIFY place <= 10
"""

STREAM_SEGMENT_FAILURE_RATES_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, segment,
       count(*) AS txns, {FAILURE_COUNT} AS failed,
       failed / txns AS failure_rate, {SUCCESS_VOLUME} AS volume
FROM {EVENTS} JOIN ({MERCHANT_SEGMENTS}) USING (merchant_id)
GROUP BY 1, 2
"""

STREAM_DEDUPLICATED_EVENTS_SQL = f"SELECT DISTINCT * FROM {EVENTS}"
