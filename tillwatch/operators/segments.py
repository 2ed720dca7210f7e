"""Segment merchants by recency, frequency and monetary value (RFM).

Measures come from the daily rollup, which is retained longer than the raw events, and count
successful payments only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.measures import safe_divide, row_count
from tillwatch.operators.frames import in_order
from tillwatch.operators.ordering import (
    tiles_from_boundaries,
    tiles_sql,
    with_running_total,
    with_tiles,
)
from tillwatch.session import checkpoint_dataframe

SCORE_LEVELS = 5

# Tied merchants are split into this many id ranges, at most four of which contain a score boundary.
ID_RANGES = 64

# Segment names and their score predicates, in order of precedence.
SEGMENT_RULES = (
    ("Champions", "r_score >= 4 AND fm_score >= 4"),
    ("Loyal", "r_score >= 3 AND fm_score >= 3.5"),
    ("New", "r_score >= 4 AND fm_score <= 2.5"),
    ("At Risk", "r_score <= 2 AND fm_score >= 3.5"),
    ("Dormant", "r_score <= 2 AND fm_score <= 2.5"),
)
DEFAULT_SEGMENT = "Needs Attention"

FM_SCORE_EXPR = "(f_score + m_score) / 2 AS fm_score"
SEGMENT_EXPR = "CASE {} ELSE '{}' END AS segment".format(
    " ".join(f"WHEN {condition} THEN '{name}'" for name, condition in SEGMENT_RULES),
    DEFAULT_SEGMENT,
)

LIFETIME_AGG_EXPRS = (
    "max(txn_day) FILTER (WHERE txn_count > failed_count) AS last_success_day",
    "sum(txn_count - failed_count) AS frequency",
    "sum(success_amount) AS monetary",
)

# Recency is as of the day after ``latest_day``, counted from signup if no payment has succeeded.
RFM_MEASURE_EXPRS = (
    "datediff(latest_day, coalesce(last_success_day, signup_date)) + 1L AS recency_days",
    "coalesce(frequency, 0) AS frequency",
    "CAST(coalesce(monetary, 0) AS decimal(38,2)) AS monetary",
)


def _log_bucket_sql(value: str) -> str:
    """Return SQL that maps a number to an order-preserving logarithmic bucket about 2% wide."""
    return f"floor(signum({value}) * log1p(abs({value})) * 50)"


def _order(bucket_expr: str, first_sort_expr: str = "0L") -> str:
    """Return SQL for a sort key: ``bucket_expr``, ``first_sort_expr``, then the tie-breakers."""
    return f"struct({bucket_expr} AS cell, {first_sort_expr} AS first, monetary, frequency, merchant_id)"


def _split_log_bucket_sql(value: str, tie_breaker: str) -> str:
    """Like ``_log_bucket_sql``, but with one bucket per ``id_range`` when both inputs are 0."""
    return f"""{_log_bucket_sql(value)} + CASE
        WHEN {value} > 0 OR ({value} = 0 AND {tie_breaker} > 0) THEN {ID_RANGES}
        WHEN {value} = 0 AND {tie_breaker} = 0 THEN id_range
        ELSE 0 END"""


# Sort key for each score, worst first. Most active merchants transacted yesterday, so ties are
# common: the higher-volume merchant ranks higher, and the id guarantees a total ordering.
SCORE_ORDERS = {
    "r_score": _order("-recency_days", "frequency"),
    "f_score": _order(_log_bucket_sql("frequency"), "frequency"),
    "m_score": _order(_log_bucket_sql("monetary")),
}

# Equivalent sort keys for the output of ``with_id_range``. Merchants with no successful payment
# differ only by id, and would otherwise be sorted as one bucket if a boundary fell among them.
SPLIT_SCORE_ORDERS = SCORE_ORDERS | {
    "f_score": _order(_split_log_bucket_sql("frequency", "monetary"), "frequency"),
    "m_score": _order(_split_log_bucket_sql("monetary", "frequency")),
}


def with_id_range(merchants: DataFrame) -> DataFrame:
    """Add ``id_range``, an order-preserving range bucket of ``merchant_id``.

    Any ids are valid range boundaries. Sampling by hash spreads them across all merchants.
    """
    sampled = merchants.orderBy(F.xxhash64("merchant_id")).limit(ID_RANGES - 1)
    with_boundaries = merchants.withColumn(
        "_starts", sampled.agg(F.collect_list("merchant_id")).scalar()
    )
    id_range_expr = "size(filter(_starts, _start -> _start <= merchant_id)) AS id_range"
    return with_boundaries.selectExpr(*merchants.columns, id_range_expr)


def merchant_lifetime(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count, total amount and latest day of each merchant's successful payments."""
    return daily.groupBy("merchant_id", *by).agg(*map(F.expr, LIFETIME_AGG_EXPRS))


def rfm_measures(merchant_totals: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive the RFM measures from lifetime totals, ``signup_date`` and ``latest_day``."""
    return merchant_totals.selectExpr(*passthrough_columns, *RFM_MEASURE_EXPRS)


def _latest_day(daily: DataFrame) -> Column:
    return daily.selectExpr("max(txn_day)").scalar()


def _build_rfm_base(
    merchants: DataFrame, daily: DataFrame, latest_day: Column
) -> DataFrame:
    merchant_totals = merchants.join(merchant_lifetime(daily), "merchant_id", "left")
    return rfm_measures(
        merchant_totals.withColumn("latest_day", latest_day), "merchant_id", "industry"
    )


def rfm_base(merchants: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute RFM measures for every merchant as of the rollup's latest day, not today's date."""
    return _build_rfm_base(merchants, daily, _latest_day(daily))


def rfm_scores(base: DataFrame, buckets: int = SCORE_LEVELS) -> DataFrame:
    """Score each measure into equal-sized quantiles, from 1 (worst) to ``buckets`` (best)."""
    return with_tiles(base, "merchant_id", SCORE_ORDERS, buckets)


def with_segment(scores: DataFrame) -> DataFrame:
    """Add ``fm_score``, the mean of the frequency and monetary scores, and the ``segment``."""
    return scores.selectExpr("*", FM_SCORE_EXPR).selectExpr("*", SEGMENT_EXPR)


def merchant_segments(merchants: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the RFM measures, exact scores and segment of every merchant in the dimension."""
    # Ranks do not depend on the reference date for recency, so it is applied after scoring. This
    # saves a rollup scan for reports that only need the segments.
    scores = rfm_scores(
        _build_rfm_base(merchants, daily, F.expr("date_from_unix_date(0)"))
    )
    recency = F.col("recency_days") + F.unix_date(_latest_day(daily))
    return with_segment(scores.withColumn("recency_days", recency))


def segments_sql(merchants: str, daily: str) -> str:
    """Return the SQL equivalent of ``merchant_segments`` over two named tables, for a view."""
    return f"""
        WITH lifetime AS (SELECT merchant_id, {", ".join(LIFETIME_AGG_EXPRS)} FROM {daily} GROUP BY 1),
        book AS (
            SELECT *, (SELECT max(txn_day) FROM {daily}) AS latest_day
            FROM {merchants} LEFT JOIN lifetime USING (merchant_id)),
        base AS (SELECT merchant_id, industry, {", ".join(RFM_MEASURE_EXPRS)} FROM book),
        scores AS ({tiles_sql("base", SCORE_ORDERS, SCORE_LEVELS)})
        SELECT *, {SEGMENT_EXPR} FROM (SELECT *, {FM_SCORE_EXPR} FROM scores)"""


def approx_merchant_segments(merchants: DataFrame, daily: DataFrame) -> DataFrame:
    """Segment a very large merchant dimension without a global sort.

    A histogram narrows each score boundary down to one bucket, and only the merchants in those
    buckets are sorted. The result is therefore identical to ``merchant_segments``.
    """
    base = checkpoint_dataframe(rfm_base(merchants, daily))
    return with_segment(tiles_from_boundaries(base, SCORE_ORDERS, SCORE_LEVELS))


def rollup_with_segments(daily: DataFrame, segments: DataFrame) -> DataFrame:
    """Add the merchant's segment to each unmerged rollup row, dropping unmatched merchant ids.

    A plain join preserves predicate pushdown and column pruning. Adaptive query execution handles
    skew from merchants with many partial aggregates.
    """
    labelled = daily.join(segments.select("merchant_id", "segment"), "merchant_id")
    return labelled.select(*daily.columns, "segment")


def failure_rate_by_segment(daily: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each segment's volume-weighted lifetime failure rate, highest first."""
    lifetime = daily.groupBy("merchant_id").agg(
        F.sum("txn_count").alias("txns"), F.sum("failed_count").alias("failed")
    )
    return (
        lifetime.join(segments, "merchant_id")
        .groupBy("segment")
        .agg(F.sum("txns").alias("txns"), F.sum("failed").alias("failed"))
        .withColumn("failure_rate", safe_divide("failed", "txns"))
        .transform(in_order, F.desc("failure_rate"), "segment")
    )


def merchants_per_segment(segments: DataFrame) -> DataFrame:
    """Count the merchants in each segment, largest first."""
    segment_counts = segments.groupBy("segment").agg(row_count().alias("merchants"))
    return in_order(segment_counts, F.desc("merchants"), "segment")


def active_merchant_book(
    merchants: DataFrame, daily: DataFrame, days: int = 90
) -> DataFrame:
    """Return merchants with transactions within ``days`` of the rollup's latest day, inclusive.

    ``recent_txns`` is a merchant's weight in current traffic. Its cumulative sum in id order
    supports weighted sampling from a uniform random number.
    """
    weights = (
        daily.where(F.col("txn_day") >= F.date_sub(_latest_day(daily), days))
        .groupBy("merchant_id")
        .agg(F.sum("txn_count").alias("recent_txns"))
        .where("recent_txns > 0")
    )
    profiles = merchants.select("merchant_id", "avg_ticket_size", "decline_rate")
    active_merchants = profiles.join(weights, "merchant_id")
    return with_running_total(
        active_merchants, ["merchant_id"], "recent_txns", "cumulative_txns"
    )
