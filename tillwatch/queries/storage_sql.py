"""DuckDB reference SQL for the queries in ``storage``, excluding layout-dependent metrics."""

from tillwatch.queries.common_sql import (
    ACCEPTED_FEED,
    EVENTS,
    EVENTS_AND_FEED,
    IN_HISTORY_MONTHS,
    NOW,
    SUCCESS_VOLUME,
    daily_totals,
    merged_daily,
    minute_totals,
)
from tillwatch.queries.intake_sql import CONFORM_MERCHANTS, HISTORY_ROLLUP
from tillwatch.queries.merchants_sql import measures, scores, segments
from tillwatch.queries.reports_sql import TABLE_ROW_COUNTS

CREATE_STORE = """
SELECT 'daily_stats' AS table_name, count(*) AS row_count,
       coalesce(sum(txn_count), 0)::BIGINT AS txn_total
FROM daily_merchant_stats
UNION ALL SELECT 'merchants', count(*), 0 FROM merchants
UNION ALL SELECT unnest(['events', 'minute_stats']), 0, 0
"""

SCAN_TABLE = "SELECT * FROM daily_merchant_stats"

REPLACE_MERCHANTS = CONFORM_MERCHANTS

BACKFILLED_ROLLUP = merged_daily(
    f"(SELECT * FROM daily_merchant_stats WHERE NOT {IN_HISTORY_MONTHS})",
    f"(SELECT * FROM ({HISTORY_ROLLUP}) WHERE {IN_HISTORY_MONTHS})",
)

BACKFILL_HISTORY = f"SELECT * FROM {BACKFILLED_ROLLUP}"

RELOAD_HISTORY = f"""
SELECT date_trunc('month', txn_day)::DATE AS month_start,
       sum(if(reloaded, 0, txn_count))::BIGINT AS txns_before,
       sum(if(reloaded, txn_count, 0))::BIGINT AS txns_after
FROM (SELECT *, false AS reloaded FROM daily_merchant_stats
      UNION ALL SELECT *, true FROM {BACKFILLED_ROLLUP})
GROUP BY 1
"""

APPEND_EVENTS = f"""
SELECT date_trunc('month', event_time)::DATE AS month_start,
       count(*) FILTER (was_stored) AS rows_before,
       count(*) AS rows_after, count(*) AS minute_txns, sum(amount) AS amount_sum,
       count(*) AS daily_txns, {SUCCESS_VOLUME} AS success_amount
FROM (SELECT *, true AS was_stored FROM {EVENTS} UNION ALL SELECT *, false FROM {ACCEPTED_FEED})
GROUP BY 1
"""

UPSERT_DAILY_ROLLUP = f"""
SELECT txn_day, merchant_id, sum(txn_count)::BIGINT AS txn_count,
       sum(failed_count)::BIGINT AS failed_count, sum(success_amount) AS success_amount,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT *, false AS is_new FROM daily_merchant_stats
      UNION ALL SELECT *, true FROM {daily_totals(EVENTS)})
GROUP BY 1, 2
"""

PLATFORM_END_TO_END = f"""
WITH dimension AS ({CONFORM_MERCHANTS}),
lifetimes AS {merged_daily(BACKFILLED_ROLLUP, daily_totals(EVENTS_AND_FEED))}
{segments(scores(measures('dimension', 'lifetimes')))}
"""

COMPACT_DAILY_ROLLUP = f"SELECT * FROM {merged_daily('daily_merchant_stats')}"

COMPACT_TABLE = f"SELECT * FROM {minute_totals(EVENTS_AND_FEED)}"

RELAYOUT_TABLE = f"""
SELECT event_time::DATE AS txn_day, count(*) AS row_count, count(DISTINCT merchant_id) AS merchants,
       sum(amount) AS amount_sum, min(event_time) AS first_time, max(event_time) AS last_time
FROM {EVENTS}
GROUP BY 1
"""

APPLY_RETENTION = f"""
SELECT table_name, month_start, txns_before, if(dropped, 0, txns_before) AS txns_after, dropped
FROM (SELECT table_name, date_trunc('month', moment)::DATE AS month_start,
             sum(txns)::BIGINT AS txns_before,
             table_name <> 'daily_stats' AND max(moment) <= {NOW} - INTERVAL 90 DAY AS dropped
      FROM (SELECT 'events' AS table_name, event_time AS moment, 1 AS txns FROM {EVENTS}
            UNION ALL SELECT 'minute_stats', date_trunc('minute', event_time), 1 FROM {EVENTS}
            UNION ALL SELECT 'daily_stats', txn_day, txn_count FROM daily_merchant_stats)
      GROUP BY 1, 2)
"""

PARTITION_INVENTORY = f"""
SELECT date_trunc('month', event_time)::DATE AS month_start, count(*) AS row_count,
       min(event_time)::DATE AS oldest_day, max(event_time)::DATE AS newest_day,
       max(event_time) + INTERVAL 90 DAY AS expires_at,
       count(*) FILTER (event_time <= {NOW} - INTERVAL 90 DAY) AS expired_rows,
       expires_at <= {NOW} AS overdue
FROM {EVENTS}
GROUP BY 1
ORDER BY 1
"""

STORAGE_REPORT = f"SELECT * FROM {TABLE_ROW_COUNTS} ORDER BY row_count DESC, table_name"

SNAPSHOT_TABLES = f"""
SELECT *
FROM {TABLE_ROW_COUNTS}
JOIN (SELECT 'merchants' AS table_name, 0::BIGINT AS txns,
             coalesce(sum(avg_ticket_size), 0) AS amount_total
      FROM merchants
      UNION ALL SELECT 'events', count(*), coalesce(sum(amount), 0) FROM payment_events
      UNION ALL SELECT 'minute_stats', count(*), coalesce(sum(amount), 0) FROM payment_events
      UNION ALL SELECT 'daily_stats', count(*), {SUCCESS_VOLUME} FROM payment_events) USING (table_name)
"""

RESTORE_TABLE = f"""
SELECT date_trunc('month', txn_day)::DATE AS month_start, count(*) FILTER (saved) AS restored_rows,
       sum(if(saved, txn_count, 0))::BIGINT AS restored_txns,
       sum(if(saved, success_amount, 0)) AS restored_amount, sum(txn_count)::BIGINT AS live_txns
FROM (SELECT *, true AS saved FROM daily_merchant_stats
      UNION ALL SELECT *, false FROM {daily_totals(EVENTS)})
GROUP BY 1
"""

TABLE_RETENTION_POLICY = f"""
SELECT table_name, date_trunc('month', event_time)::DATE AS month_start,
       retention_days::BIGINT AS retention_days,
       coalesce(max(date_trunc(unit, event_time)) + to_days(retention_days) <= DATE '2027-12-01',
                false) AS overdue,
       count(*) AS txns_before, if(overdue, 0, count(*)) AS txns_after, NOT overdue AS on_disk
FROM {EVENTS_AND_FEED},
     (VALUES ('events', 'second', 120), ('minute_stats', 'minute', 90),
             ('daily_stats', 'day', NULL)) AS settings(table_name, unit, retention_days)
GROUP BY table_name, month_start, settings.retention_days
"""

# Uncompressed bytes per value for each stored column; None means use the string's byte length.
COLUMN_WIDTHS = {
    ("merchants", "merchants"): {
        "merchant_id": None,
        "industry": None,
        "signup_date": 4,
        "avg_ticket_size": 8,
        "weekly_txn_rate": 4,
        "decline_rate": 4,
    },
    ("events", "payment_events"): {
        "transaction_id": None,
        "merchant_id": None,
        "event_time": 8,
        "amount": 8,
        "payment_method": None,
        "status": None,
        "failure_reason": None,
    },
    ("daily_stats", "daily_merchant_stats"): {
        "txn_day": 4,
        "merchant_id": None,
        "txn_count": 8,
        "failed_count": 8,
        "success_amount": 16,
    },
    ("minute_stats", minute_totals(EVENTS)): {
        "minute_start": 8,
        "txn_count": 8,
        "failed_count": 8,
        "amount_sum": 16,
        "active_merchants": 1,
    },
}

# Excludes compressed sizes, which depend on the physical layout.
COLUMN_COMPRESSION = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        if(column_name = 'active_merchants', NULL,
           coalesce(sum({width or f"strlen({column})"}), 0))::BIGINT AS uncompressed_bytes
        FROM {source}"""
    for (table, source), widths in COLUMN_WIDTHS.items()
    for column, width in widths.items()
)
