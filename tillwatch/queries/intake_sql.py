"""DuckDB reference SQL for the queries in ``intake``."""

from tillwatch.queries.common_sql import (
    ACCEPTED_FEED,
    EVENTS,
    FAILURE_COUNT,
    cents,
    daily_totals,
    merged_daily,
    minute_totals,
    strict_date,
)

CONFORM_EVENTS = f"SELECT * FROM {ACCEPTED_FEED}"

VALIDATE_EVENTS = f"""
SELECT transaction_id, merchant_id, status, sender_id, flush_id,
       concat_ws(',',
           if(transaction_id IS NULL, 'transaction_id', NULL),
           if(merchant_id IS NULL, 'merchant_id', NULL),
           if(event_time IS NULL, 'event_time', NULL),
           if({cents('amount')} IS NULL, 'amount', NULL),
           if(payment_method IS NULL, 'payment_method', NULL),
           if(status IN ('Success', 'Failed'), NULL, 'status')) AS bad_columns
FROM event_feed
WHERE bad_columns <> ''
"""

VALIDATED_EXPORT = f"""(
    SELECT *, concat_ws(',',
               if(industry IS NULL, 'industry', NULL),
               if({strict_date('signup_date')} IS NULL, 'signup_date', NULL),
               if({cents('avg_ticket_size', 10)} IS NULL, 'avg_ticket_size', NULL),
               if(isfinite(weekly_txn_rate), NULL, 'weekly_txn_rate'),
               if(isfinite(decline_rate), NULL, 'decline_rate')) AS bad_columns
    FROM merchant_export)"""

CONFORM_MERCHANTS = f"""
SELECT DISTINCT merchant_id, industry, TRY_CAST(signup_date AS DATE) AS signup_date,
       {cents('avg_ticket_size', 10)} AS avg_ticket_size,
       weekly_txn_rate::FLOAT AS weekly_txn_rate, decline_rate::FLOAT AS decline_rate
FROM {VALIDATED_EXPORT}
WHERE bad_columns = ''
"""

VALIDATE_MERCHANTS = f"""
SELECT merchant_id, bad_columns FROM {VALIDATED_EXPORT} WHERE bad_columns <> ''
"""

PREPARE_HISTORY = f"""
SELECT transaction_id, merchant_id, {strict_date('transaction_date')} AS txn_day,
       status IS NOT DISTINCT FROM 'Failed' AS failed,
       if(failed, 0, coalesce({cents('amount')}, 0))::DECIMAL(18, 2) AS success_amount
FROM history_transactions
WHERE merchant_id IS NOT NULL AND txn_day IS NOT NULL
"""

HISTORY_ROLLUP = f"""
SELECT txn_day, merchant_id, count(*) AS txn_count, count(*) FILTER (failed) AS failed_count,
       sum(success_amount) AS success_amount
FROM ({PREPARE_HISTORY})
GROUP BY 1, 2
"""

MINUTE_ROLLUP = f"SELECT * FROM {minute_totals(EVENTS)}"

DAILY_ROLLUP = f"SELECT * FROM {daily_totals(EVENTS)}"

MERGE_MINUTE_PARTIALS = f"""
SELECT grain, date_trunc(grain, event_time) AS bucket_start, count(*) AS txn_count,
       {FAILURE_COUNT} AS failed_count, sum(amount) AS amount_sum,
       count(DISTINCT merchant_id) AS active_merchants
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {ACCEPTED_FEED})
GROUP BY 1, 2
"""

MERGE_DAILY_PARTIALS = f"SELECT * FROM {merged_daily('daily_merchant_stats')}"

EXPORT_CSV = """
SELECT nullif(transaction_id, '') AS transaction_id, nullif(merchant_id, '') AS merchant_id,
       nullif(transaction_date, '') AS transaction_date, amount,
       nullif(payment_method, '') AS payment_method, nullif(status, '') AS status,
       nullif(failure_reason, '') AS failure_reason
FROM history_transactions
"""
