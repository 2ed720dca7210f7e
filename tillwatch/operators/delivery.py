"""Event delivery metrics: ingestion outages, batch sizes and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import DAY, HOUR, MINUTE, floor_time
from tillwatch.functions.measures import row_count
from tillwatch.operators.health import LAG_LIMIT_SECONDS
from tillwatch.operators.ordering import pair_consecutive_times, with_median

# Accuracy for percentile_approx: the relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _seconds_between(start_col: str, end_col: str) -> Column:
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / 10**6


def ingestion_stalls(
    events: DataFrame, min_seconds: int = LAG_LIMIT_SECONDS
) -> DataFrame:
    """Find gaps between events of at least ``min_seconds``, by default the lag check's limit."""
    pairs_df = pair_consecutive_times(events, "event_time", block_seconds=DAY)
    return pairs_df.select(
        F.col("earlier").alias("last_before"),
        F.col("later").alias("first_after"),
        _seconds_between("earlier", "later").cast("long").alias("gap_seconds"),
    ).where(F.col("gap_seconds") >= min_seconds)


def sender_batching_report(feed: DataFrame) -> DataFrame:
    """Report each sender's flush sizes and longest gap between arrivals, including invalid rows."""
    flushes_df = feed.groupBy("sender_id", "flush_id").agg(row_count().alias("size"))
    size_histogram_df = flushes_df.groupBy("sender_id", "size").agg(
        row_count().alias("flushes")
    )
    batch_stats_df = (
        with_median(size_histogram_df, "sender_id", "size", "flushes", "median_rows")
        .groupBy("sender_id")
        .agg(
            F.expr("sum(size * flushes) AS row_count"),
            F.expr("sum(flushes) AS flushes"),
            F.expr("max(median_rows) AS median_rows"),
            F.expr("max(size) AS max_rows"),
            F.expr("sum(if(size = 1, flushes, 0)) AS single_row_flushes"),
        )
    )
    max_gaps_df = (
        pair_consecutive_times(
            feed, "received_at", block_seconds=MINUTE, by=["sender_id"]
        )
        .groupBy("sender_id")
        .agg(
            F.max(_seconds_between("earlier", "later")).alias("longest_silence_seconds")
        )
    )
    return batch_stats_df.join(max_gaps_df, "sender_id", "left")


def arrival_delay_percentiles(
    feed: DataFrame, late_seconds: int = LAG_LIMIT_SECONDS
) -> DataFrame:
    """Compute approximate p50 and p99 delivery delay per sender and arrival hour.

    Delays can be negative if the sender's clock runs ahead. The counts and the maximum are exact.
    """
    delay = _seconds_between("event_time", "received_at")
    percentiles = F.percentile_approx(delay, [0.5, 0.99], PERCENTILE_ACCURACY)
    return (
        feed.where("event_time IS NOT NULL")
        .groupBy("sender_id", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            row_count().alias("row_count"),
            F.count_if(delay >= late_seconds).alias("late_rows"),
            F.max(delay).alias("max_seconds"),
            percentiles[0].alias("p50_seconds"),
            percentiles[1].alias("p99_seconds"),
        )
    )
