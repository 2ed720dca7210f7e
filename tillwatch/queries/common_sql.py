"""Shared SQL fragments for the DuckDB reference queries used in tests.

The reference queries favour clarity over speed and share no logic with the Spark jobs. Times are
read as naive UTC timestamps, so results do not depend on the connection's time zone.
"""

NOW = "TIMESTAMP '2027-11-26 14:30:20'"

FAILURE_COUNT = "count(*) FILTER (status = 'Failed')"
SUCCESS_VOLUME = "coalesce(sum(amount) FILTER (status = 'Success'), 0)"


def to_utc(column: str) -> str:
    """Return SQL that converts a timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({column}))"


def cents(column: str, precision: int = 18) -> str:
    """Return SQL that rounds a double's shortest decimal form to two places, null on overflow."""
    decimal_expr = f"TRY_CAST({column}::VARCHAR AS DECIMAL(38, 20))"
    return f"TRY_CAST(round({decimal_expr}, 2) AS DECIMAL({precision}, 2))"


def strict_date(column: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd string as a date, yielding null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    is_well_formed = f"regexp_full_match({column}, '{pattern}') AND {column} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({column} AS DATE) END"


def last(interval: str, column: str = "event_time") -> str:
    """Return a SQL predicate for ``column`` falling in the ``interval`` that ends at ``NOW``."""
    return f"{column} > {NOW} - INTERVAL {interval} AND {column} <= {NOW}"


def minute_totals(events: str) -> str:
    """Return a subquery for the minute rollup of ``events``, with exact distinct merchant counts."""
    return f"""(
    SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS txn_count,
           {FAILURE_COUNT} AS failed_count, sum(amount) AS amount_sum,
           count(DISTINCT merchant_id) AS active_merchants
    FROM {events} GROUP BY 1)"""


def daily_totals(events: str) -> str:
    """Return a subquery for the daily rollup of ``events``."""
    return f"""(
    SELECT event_time::DATE AS txn_day, merchant_id, count(*) AS txn_count,
           {FAILURE_COUNT} AS failed_count, {SUCCESS_VOLUME} AS success_amount
    FROM {events} GROUP BY 1, 2)"""


def merged_daily(*partials: str) -> str:
    """Return a subquery that merges daily partial aggregates into one row per day and merchant."""
    union_sql = " UNION ALL ".join(f"SELECT * FROM {table}" for table in partials)
    return f"""(
    SELECT txn_day, merchant_id, sum(txn_count)::BIGINT AS txn_count,
           sum(failed_count)::BIGINT AS failed_count, sum(success_amount) AS success_amount
    FROM ({union_sql}) GROUP BY 1, 2)"""


EVENTS = (
    f"(SELECT * REPLACE ({to_utc('event_time')} AS event_time) FROM payment_events)"
)

FEED = f"""(
    SELECT * REPLACE ({to_utc('event_time')} AS event_time, {to_utc('received_at')} AS received_at)
    FROM event_feed)"""

ACCEPTED_FEED = f"""(
    SELECT transaction_id, merchant_id, date_trunc('second', event_time) AS event_time,
           {cents('amount')} AS amount, payment_method, status,
           coalesce(failure_reason, '') AS failure_reason
    FROM {FEED}
    WHERE status IN ('Success', 'Failed') AND {cents('amount')} IS NOT NULL
      AND transaction_id IS NOT NULL AND merchant_id IS NOT NULL
      AND event_time IS NOT NULL AND payment_method IS NOT NULL)"""

EVENTS_AND_FEED = f"(SELECT * FROM {EVENTS} UNION ALL SELECT * FROM {ACCEPTED_FEED})"

IN_HISTORY_MONTHS = "txn_day BETWEEN DATE '2024-07-01' AND DATE '2026-06-30'"
