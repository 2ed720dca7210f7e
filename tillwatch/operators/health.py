"""Health checks. Each returns its metrics and a ``passed`` flag instead of raising on failure."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import instant, in_trailing_window, utc_day, utc_month
from tillwatch.functions.measures import failure_count, safe_divide, row_count, total
from tillwatch.operators.conform import prepare_history
from tillwatch.operators.frames import (
    combine_single_rows,
    union_by_name,
    pad_missing_groups,
)
from tillwatch.operators.live import ingestion_lag
from tillwatch.sources.tables import RETENTION_DAYS

# Default health check thresholds.
FLOW_WINDOW_SECONDS = 45
LAG_LIMIT_SECONDS = 30
MAX_DATA_FILES = 50
MAX_WATCHLIST_SIZE = 3

# Rows at least this far past the expiry cutoff are in later months, so the check can skip them.
MAX_MONTH_DURATION = timedelta(days=31)


def expiry_cutoff(as_of: datetime, days: int = RETENTION_DAYS) -> datetime:
    """Return the retention cutoff. Rows at or before this timestamp have expired."""
    if days < 1:
        raise ValueError("retention must be at least one day")
    return instant(as_of) - timedelta(days=days)


def expired_months(
    df: DataFrame, time_column: str, as_of: datetime, days: int
) -> DataFrame:
    """Return the months in which every row has expired."""
    cutoff = expiry_cutoff(as_of, days)
    month = utc_month(time_column).alias("month_start")
    candidates_df = df.where(F.col(time_column) < cutoff + MAX_MONTH_DURATION)
    months_df = candidates_df.groupBy(month).agg(F.max(time_column).alias("newest"))
    return months_df.where(F.col("newest") <= cutoff).drop("newest")


def check_no_expired_months(expired_df: DataFrame) -> DataFrame:
    """Count the rows returned by ``expired_months`` and pass if there are none."""
    return expired_df.selectExpr("count(*) AS expired_months", "count(*) = 0 AS passed")


def check_retention(
    df: DataFrame, time_column: str, as_of: datetime, days: int = RETENTION_DAYS
) -> DataFrame:
    """Check that no fully expired month remains in the table."""
    return check_no_expired_months(expired_months(df, time_column, as_of, days))


def check_flow(
    events: DataFrame, as_of: datetime, seconds: int = FLOW_WINDOW_SECONDS
) -> DataFrame:
    """Check that at least one event occurred in the last ``seconds``."""
    recent_df = events.where(
        in_trailing_window("event_time", as_of, timedelta(seconds=seconds))
    )
    return recent_df.agg(
        row_count().alias("recent_events"),
        (row_count() / seconds).alias("events_per_second"),
        (row_count() > 0).alias("passed"),
    )


def check_lag(
    events: DataFrame, as_of: datetime, limit: int = LAG_LIMIT_SECONDS
) -> DataFrame:
    """Check that the latest event is under ``limit`` seconds old. Fails if there are no events."""
    is_fresh = F.coalesce(F.col("lag_seconds") < limit, F.lit(False))
    return ingestion_lag(events, as_of).withColumn("passed", is_fresh)


def check_rollup_consistency(
    events: DataFrame,
    minute_rollup: DataFrame,
    daily_rollup: DataFrame,
    since: date | None = None,
) -> DataFrame:
    """Check that the raw events and both rollups have the same transaction count.

    The daily rollup also contains older history, so it is counted from ``since``, which defaults to
    the date of the earliest event.
    """
    first_day = (
        events.agg(utc_day(F.min("event_time"))).scalar() if since is None else since
    )
    totals_df = combine_single_rows(
        events.agg(row_count().alias("raw_count")),
        minute_rollup.agg(total("txn_count").alias("minute_txns")),
        daily_rollup.where(F.col("txn_day") >= first_day).agg(
            total("txn_count").alias("daily_txns")
        ),
    )
    return totals_df.selectExpr(
        "*", "raw_count = minute_txns AND raw_count = daily_txns AS passed"
    )


def rollup_drift(events: DataFrame, daily_rollup: DataFrame) -> DataFrame:
    """Return each day's event count (``raw_count``) and daily rollup count (``rollup_txns``)."""
    raw_counts_df = events.groupBy(utc_day("event_time").alias("txn_day")).agg(
        row_count().alias("raw_count")
    )
    return (
        union_by_name(raw_counts_df, daily_rollup.select("txn_day", "txn_count"))
        .groupBy("txn_day")
        .agg(
            total("raw_count").alias("raw_count"),
            total("txn_count").alias("rollup_txns"),
        )
    )


def check_file_count(files: DataFrame, limit: int = MAX_DATA_FILES) -> DataFrame:
    """Check that a table has fewer than ``limit`` data files.

    A higher count suggests very small batches or missing compaction.
    """
    return files.agg(
        row_count().alias("data_files"), (row_count() < limit).alias("passed")
    )


def check_detection(bursts: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add to each current burst its merchant's z-score and whether it is ``listed`` as anomalous."""
    joined_df = bursts.join(
        anomalies.select("merchant_id", "z_score"), "merchant_id", "left"
    )
    return joined_df.selectExpr(
        *bursts.columns, "z_score IS NOT NULL AS listed", "z_score"
    )


def detection_summary(detections: DataFrame) -> DataFrame:
    """Check that every burst from ``check_detection`` was detected.

    Fails if there are no bursts, because detection cannot be verified without one.
    """
    counts_df = detections.selectExpr(
        "count(*) AS bursts", "count_if(listed) AS bursts_listed"
    )
    return counts_df.selectExpr("*", "bursts > 0 AND bursts_listed = bursts AS passed")


def check_watchlist_size(
    anomalies: DataFrame, max_size: int = MAX_WATCHLIST_SIZE
) -> DataFrame:
    """Check that the watchlist has at most ``max_size`` entries; more suggest false positives."""
    return anomalies.agg(
        row_count().alias("watchlist_size"), (row_count() <= max_size).alias("passed")
    )


def check_backfill(
    daily_rollup: DataFrame, history: DataFrame, months: Collection[date]
) -> DataFrame:
    """Reconcile the daily rollup with a history export for each of ``months``, even empty ones.

    Also counts the (day, merchant) keys that are missing from the rollup, exist only in the rollup,
    or have mismatched transaction counts.
    """
    month = F.trunc("txn_day", "month").alias("month_start")
    source_df = prepare_history(history, months).selectExpr(
        "txn_day", "merchant_id", "1L AS source"
    )
    stored_df = daily_rollup.where(month.isin(list(months)))
    key_counts_df = (
        union_by_name(
            source_df,
            stored_df.selectExpr("txn_day", "merchant_id", "txn_count AS stored"),
        )
        .groupBy("txn_day", "merchant_id")
        .agg(F.sum("source").alias("source"), F.sum("stored").alias("stored"))
    )
    return (
        pad_missing_groups(
            key_counts_df.select(month, "source", "stored"), month_start=months
        )
        .groupBy("month_start")
        .agg(
            total("source").alias("source_txns"),
            total("stored").alias("stored_txns"),
            F.expr("count(source) FILTER (WHERE stored IS NULL) AS missing_keys"),
            F.expr("count(stored) FILTER (WHERE source IS NULL) AS extra_keys"),
            F.expr("count_if(source <> stored) AS differing_keys"),
        )
        .selectExpr("*", "source_txns = stored_txns AS passed")
    )


def dataset_profile(
    events: DataFrame, daily_rollup: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return one row with each table's row count and the events' time range and failure rate."""
    return combine_single_rows(
        events.agg(
            row_count().alias("event_count"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            safe_divide(failure_count(), row_count()).alias("failure_rate"),
        ),
        daily_rollup.agg(row_count().alias("rollup_rows")),
        merchants.agg(row_count().alias("merchant_count")),
    )
