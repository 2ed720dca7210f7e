"""Health checks, data quality and delivery audits, and query log reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import audits, delivery, health, query_log
from tillwatch.operators.anomalies import failure_bursts
from tillwatch.plans import verification
from tillwatch.plans.backfill import HISTORY_MONTHS
from tillwatch.queries.common import AS_OF, anomalies_from_events, create_scratch_store
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.tables import EVENTS, MERCHANTS


def check_flow(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check that events occurred in the last 45 seconds, and report the event rate."""
    return health.check_flow(Dataset(spark, data_dir).events, as_of)


def check_lag(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Check that the latest event is less than 30 seconds old."""
    return health.check_lag(Dataset(spark, data_dir).events, as_of)


def check_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check that no month of events is entirely past the retention period."""
    return health.check_retention(Dataset(spark, data_dir).events, "event_time", as_of)


def check_rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events and reconcile payment counts between the raw table and both rollups."""
    store = create_scratch_store(
        spark, events=Dataset(spark, data_dir).events, with_rollups=True
    )
    return verification.check_stored_consistency(store)


def check_file_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events and check that the table has fewer than 50 files."""
    store = create_scratch_store(spark, events=Dataset(spark, data_dir).events)
    return health.check_file_count(store.files(EVENTS))


def check_detection(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the current failure bursts, flagging whether each merchant is on the watchlist."""
    data = Dataset(spark, data_dir)
    watchlist = anomalies_from_events(data.events, data.merchants, as_of)
    return health.check_detection(failure_bursts(data.events, as_of), watchlist)


def check_watchlist_size(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check that the watchlist contains at most three merchants."""
    data = Dataset(spark, data_dir)
    return health.check_watchlist_size(
        anomalies_from_events(data.events, data.merchants, as_of)
    )


def check_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily rollup against the history export for each backfill month."""
    data = Dataset(spark, data_dir)
    return health.check_backfill(data.daily, data.history, HISTORY_MONTHS)


def verify_platform(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Load the events into a store seeded with the daily rollup, then run all health checks."""
    data = Dataset(spark, data_dir)
    tables = {
        "merchants": data.merchants,
        "events": data.events,
        "daily_stats": data.daily,
    }
    store = create_scratch_store(spark, **tables, with_rollups=True)
    watchlist = anomalies_from_events(store.read(EVENTS), store.read(MERCHANTS), as_of)
    return verification.verify_platform(store, as_of, watchlist)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, time range and failure rate, plus rollup and merchant row counts."""
    data = Dataset(spark, data_dir)
    return health.dataset_profile(data.events, data.daily, data.merchants)


def resent_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and measure how much they inflate successful volume."""
    return audits.resent_event_audit(Dataset(spark, data_dir).events)


def unknown_merchant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchant IDs that have transactions but are missing from the merchant dimension."""
    data = Dataset(spark, data_dir)
    return audits.unknown_merchant_audit(data.events, data.daily, data.merchants)


def merchant_profile_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each merchant's 90-day decline rate, ticket size and traffic with its profile."""
    data = Dataset(spark, data_dir)
    return audits.merchant_profile_drift(data.merchants, data.events, as_of)


def ingestion_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 30 seconds between consecutive events."""
    return delivery.ingestion_stalls(Dataset(spark, data_dir).events)


def sender_batching_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's flush size statistics and longest gap between deliveries."""
    return delivery.sender_batching_report(Dataset(spark, data_dir).feed)


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay percentiles and the maximum delay per sender and hour."""
    return delivery.arrival_delay_percentiles(Dataset(spark, data_dir).feed)


def slowest_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten slowest queries that finished in the last hour."""
    return query_log.slowest_queries(Dataset(spark, data_dir).query_log, as_of)


def query_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count, median duration and maximum rows and bytes read per query tag."""
    return query_log.query_log_summary(Dataset(spark, data_dir).query_log)
