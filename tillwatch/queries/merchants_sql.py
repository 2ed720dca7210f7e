"""DuckDB reference SQL for the queries in ``merchants``."""

from tillwatch.operators.segments import DEFAULT_SEGMENT, SEGMENT_RULES


def lifetime_totals(daily_table: str) -> str:
    """Build SQL that aggregates each merchant's successful payments from ``daily_table``."""
    return f"""
SELECT merchant_id, max(txn_day) FILTER (txn_count > failed_count) AS last_success_day,
       (sum(txn_count) - sum(failed_count))::BIGINT AS frequency, sum(success_amount) AS monetary
FROM {daily_table}
GROUP BY 1
"""


def measures(merchants_table: str, daily_table: str) -> str:
    """Build SQL for each merchant's recency, frequency and monetary value (RFM)."""
    return f"""
SELECT merchant_id, industry,
       (SELECT max(txn_day) + 1 FROM {daily_table})
           - coalesce(last_success_day, signup_date) AS recency_days,
       coalesce(frequency, 0) AS frequency, coalesce(monetary, 0) AS monetary
FROM {merchants_table} LEFT JOIN ({lifetime_totals(daily_table)}) USING (merchant_id)
"""


def scores(rfm_sql: str, partition: str = "") -> str:
    """Build SQL that adds the three RFM quintile scores to the rows of ``rfm_sql``."""
    sort_keys = {
        "r_score": "recency_days DESC, frequency, monetary",
        "f_score": "frequency, monetary",
        "m_score": "monetary, frequency",
    }
    quintiles = (
        f"ntile(5) OVER ({partition} ORDER BY {keys}, merchant_id) AS {col}"
        for col, keys in sort_keys.items()
    )
    return f"SELECT *, {', '.join(quintiles)} FROM ({rfm_sql})"


def segments(scores_sql: str) -> str:
    """Build SQL that assigns each row of ``scores_sql`` to the first matching segment."""
    when_clauses = " ".join(
        f"WHEN {rule} THEN '{name}'" for name, rule in SEGMENT_RULES
    )
    return f"""
SELECT *, (f_score + m_score) / 2 AS fm_score, CASE {when_clauses} ELSE '{DEFAULT_SEGMENT}' END AS segment
FROM ({scores_sql})
"""


MERCHANT_LIFETIME = lifetime_totals("daily_merchant_stats")

RFM_BASE = measures("merchants", "daily_merchant_stats")

RFM_SCORES = scores(RFM_BASE)

MERCHANT_SEGMENTS = segments(RFM_SCORES)

ROLLUP_WITH_SEGMENTS = f"""
SELECT subtotals.*, segment
FROM daily_merchant_stats AS subtotals JOIN ({MERCHANT_SEGMENTS}) USING (merchant_id)
"""

FAILURE_RATE_BY_SEGMENT = f"""
SELECT segment, sum(txn_count)::BIGINT AS txns, sum(failed_count)::BIGINT AS failed,
       failed / nullif(txns, 0) AS failure_rate
FROM ({ROLLUP_WITH_SEGMENTS})
GROUP BY 1
ORDER BY failure_rate DESC, segment
"""

MERCHANTS_PER_SEGMENT = f"""
SELECT segment, count(*) AS merchants FROM ({MERCHANT_SEGMENTS}) GROUP BY 1 ORDER BY 2 DESC, 1
"""

MONTHLY_MEASURES = """
SELECT month_start, book.merchant_id,
       max(txn_day) FILTER (txn_count > failed_count) AS last_success_day,
       latest_day + 1 - coalesce(last_success_day, signup_date) AS recency_days,
       coalesce(sum(txn_count - failed_count), 0) AS frequency,
       coalesce(sum(success_amount), 0) AS monetary
FROM (SELECT date_trunc('month', txn_day)::DATE AS month_start, max(txn_day) AS latest_day
      FROM daily_merchant_stats GROUP BY 1)
JOIN merchants AS book ON signup_date <= last_day(month_start)
LEFT JOIN daily_merchant_stats AS past
       ON past.merchant_id = book.merchant_id AND txn_day <= last_day(month_start)
GROUP BY month_start, book.merchant_id, latest_day, signup_date
"""

SEGMENT_MIGRATION = f"""
SELECT month_start, from_segment, segment AS to_segment, count(*) AS merchants
FROM (SELECT *, lag(segment, 1, 'None')
                    OVER (PARTITION BY merchant_id ORDER BY month_start) AS from_segment
      FROM ({segments(scores(MONTHLY_MEASURES, 'PARTITION BY month_start'))}))
GROUP BY 1, 2, 3
"""

ACTIVE_MERCHANT_BOOK = """
SELECT *, sum(recent_txns) OVER (ORDER BY merchant_id)::BIGINT AS cumulative_txns
FROM (SELECT merchant_id, avg_ticket_size, decline_rate, sum(txn_count)::BIGINT AS recent_txns
      FROM (SELECT *, max(txn_day) OVER () - txn_day AS age FROM daily_merchant_stats)
      JOIN merchants USING (merchant_id)
      WHERE age <= 90
      GROUP BY ALL)
WHERE recent_txns > 0
"""
