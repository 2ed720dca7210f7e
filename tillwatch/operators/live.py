"""Near-real-time reports built from raw events and the minute rollup.

Rollup queries include whole minutes, selected by their start time; raw event queries filter at
second precision. Minutes and hours with no events are omitted rather than zero-filled.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    instant,
    in_trailing_window,
)
from tillwatch.functions.measures import (
    failure_count,
    sum_money,
    safe_divide,
    row_count,
    success_amount,
)
from tillwatch.operators.frames import in_order

LIVE_HOURS = 3

# Lookback windows searched in order for the latest event before falling back to a full scan.
LAG_LOOKBACK_WINDOWS = (timedelta(minutes=5), timedelta(hours=6), timedelta(days=14))


def _aggregate_per_minute(
    minute_rollup: DataFrame, as_of: datetime, lookback: timedelta, *agg_exprs: str
) -> DataFrame:
    recent_df = minute_rollup.where(in_trailing_window("minute_start", as_of, lookback))
    return in_order(
        recent_df.groupBy("minute_start").agg(*map(F.expr, agg_exprs)), "minute_start"
    )


def minute_counts_from_rollup(
    minute_rollup: DataFrame, as_of: datetime, hours: float = LIVE_HOURS
) -> DataFrame:
    """Return the transaction count, failure count and failure rate for each recent minute."""
    return _aggregate_per_minute(
        minute_rollup,
        as_of,
        timedelta(hours=hours),
        "sum(txn_count) AS txns",
        "sum(failed_count) AS failed",
        "try_divide(sum(failed_count), sum(txn_count)) AS failure_rate",
    )


def volume_per_minute(
    minute_rollup: DataFrame, as_of: datetime, hours: float = LIVE_HOURS
) -> DataFrame:
    """Return the transaction count for each recent minute."""
    return minute_counts_from_rollup(minute_rollup, as_of, hours).select(
        "minute_start", "txns"
    )


def failure_rate_per_minute(
    minute_rollup: DataFrame, as_of: datetime, hours: float = LIVE_HOURS
) -> DataFrame:
    """Return the transaction failure rate for each recent minute."""
    return minute_counts_from_rollup(minute_rollup, as_of, hours).select(
        "minute_start", "failure_rate"
    )


def active_merchants_per_minute(
    minute_rollup: DataFrame, as_of: datetime, hours: float = LIVE_HOURS
) -> DataFrame:
    """Return the approximate distinct merchant count for each recent minute."""
    estimate_expr = (
        "hll_sketch_estimate(hll_union_agg(merchant_sketch)) AS active_merchants"
    )
    return _aggregate_per_minute(
        minute_rollup, as_of, timedelta(hours=hours), estimate_expr
    )


def ingestion_rate(
    minute_rollup: DataFrame, as_of: datetime, last_minutes: int = 60
) -> DataFrame:
    """Return the number of ingested events for each recent minute."""
    lookback = timedelta(minutes=last_minutes)
    return _aggregate_per_minute(
        minute_rollup, as_of, lookback, "sum(txn_count) AS rows_ingested"
    )


def minute_counts_from_events(
    events: DataFrame, as_of: datetime, hours: float = LIVE_HOURS
) -> DataFrame:
    """Count transactions and failures per minute over exactly the last ``hours``."""
    return (
        events.where(in_trailing_window("event_time", as_of, timedelta(hours=hours)))
        .groupBy(floor_time("event_time", MINUTE).alias("minute_start"))
        .agg(row_count().alias("txns"), failure_count().alias("failed"))
        .transform(in_order, "minute_start")
    )


def ingestion_lag(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the age in seconds of the latest event at or before ``as_of``, or null if none exists.

    Searches progressively longer lookback windows, so on a healthy platform only the last five
    minutes are scanned.
    """
    now = instant(as_of)
    lookback_dfs = (
        events.where(in_trailing_window("event_time", now, lookback))
        for lookback in LAG_LOOKBACK_WINDOWS
    )
    fallback_df = events.where(F.col("event_time") <= now)
    latest_df = next((df for df in lookback_dfs if not df.isEmpty()), fallback_df)
    lag = int(now.timestamp()) - F.unix_seconds(F.max("event_time"))
    return latest_df.agg(lag.alias("lag_seconds"))


def top_merchants_24h(
    events: DataFrame, as_of: datetime, k: int = 10, hours: float = 24
) -> DataFrame:
    """Return the top ``k`` merchants by successful volume over the last ``hours``.

    Ties are broken by ascending ``merchant_id``.
    """
    return (
        events.where(in_trailing_window("event_time", as_of, timedelta(hours=hours)))
        .groupBy("merchant_id")
        .agg(
            sum_money(success_amount()).alias("volume"),
            row_count().alias("txns"),
            safe_divide(failure_count(), row_count()).alias("failure_rate"),
        )
        .orderBy(F.desc("volume"), "merchant_id")
        .limit(k)
    )


def merchant_events(
    events: DataFrame,
    merchant_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return a merchant's raw events from ``start`` (inclusive) to ``end`` (exclusive)."""
    condition: Column = F.col("merchant_id") == merchant_id
    if start is not None:
        condition &= F.col("event_time") >= instant(start)
    if end is not None:
        condition &= F.col("event_time") < instant(end)
    return events.where(condition)


def merchant_hourly_history(events: DataFrame, merchant_id: str) -> DataFrame:
    """Return a merchant's hourly transaction count and total amount, including failures."""
    return (
        merchant_events(events, merchant_id)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(row_count().alias("txns"), sum_money("amount").alias("amount"))
        .transform(in_order, "hour_start")
    )
