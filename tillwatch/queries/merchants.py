"""RFM segmentation and other merchant-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import clusters, migration, segments
from tillwatch.sources.dataset import Dataset


def merchant_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, total amount and latest date of each merchant's successful payments."""
    return segments.merchant_lifetime(Dataset(spark, data_dir).daily)


def rfm_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each merchant."""
    data = Dataset(spark, data_dir)
    return segments.rfm_base(data.merchants, data.daily)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's RFM metrics and their quintile scores."""
    return segments.rfm_scores(rfm_base(spark, data_dir))


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's RFM metrics, scores and assigned segment (one of six)."""
    data = Dataset(spark, data_dir)
    return segments.merchant_segments(data.merchants, data.daily)


def approx_merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment a very large merchant table, using a histogram to narrow the score boundaries."""
    data = Dataset(spark, data_dir)
    return segments.approx_merchant_segments(data.merchants, data.daily)


def rollup_with_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily rollup to merchant segments, dropping rows for unknown merchants."""
    daily_df = Dataset(spark, data_dir).daily
    return segments.rollup_with_segments(daily_df, merchant_segments(spark, data_dir))


def failure_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime failure rate per segment, highest first."""
    daily_df = Dataset(spark, data_dir).daily
    return segments.failure_rate_by_segment(
        daily_df, merchant_segments(spark, data_dir)
    )


def merchants_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchants per segment, largest segment first."""
    return segments.merchants_per_segment(merchant_segments(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchants for each month-over-month segment transition."""
    data = Dataset(spark, data_dir)
    return migration.segment_migration(data.merchants, data.daily)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchants into six clusters by RFM metrics and return each one's cluster and segment."""
    return clusters.rfm_clusters(merchant_segments(spark, data_dir))


def active_merchant_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recently active merchants with their recent and cumulative transaction counts."""
    data = Dataset(spark, data_dir)
    return segments.active_merchant_book(data.merchants, data.daily)
