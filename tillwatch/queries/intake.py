"""Queries that validate ingested rows and aggregate them into rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.errors import CheckFailed
from tillwatch.operators import conform, rollups
from tillwatch.queries.common import create_scratch_store
from tillwatch.session import run_concurrently
from tillwatch.sources import csv_files
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.scratch import allocate_temp_dir
from tillwatch.sources.tables import REJECTED_EVENTS, Table

FLUSH_MINUTES = Table(
    "flush_minutes",
    schemas.extended(schemas.MINUTE_STATS, flush_id=schemas.LONG),
    "minute_start",
    sort_by=("minute_start",),
)


def conform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed rows, cast to the event schema."""
    return conform.conform_events(Dataset(spark, data_dir).feed)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected feed rows and return them with their sender and invalid columns."""
    store = create_scratch_store(spark)
    with store.change("load") as change:
        change.append(
            REJECTED_EVENTS, conform.validate_events(Dataset(spark, data_dir).feed)
        )
    return store.read(REJECTED_EVENTS).select(
        "transaction_id",
        "merchant_id",
        "status",
        "sender_id",
        "flush_id",
        "bad_columns",
    )


def conform_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid merchant export rows, cast to the merchant dimension schema."""
    return conform.conform_merchants(Dataset(spark, data_dir).merchant_export)


def validate_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant ID and invalid columns of each rejected merchant export row."""
    rejected_df = conform.validate_merchants(Dataset(spark, data_dir).merchant_export)
    return rejected_df.select("merchant_id", "bad_columns")


def prepare_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid history rows with their date, failure flag and successful amount."""
    return conform.prepare_history(Dataset(spark, data_dir).history)


def history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical transactions by day and merchant."""
    return rollups.history_rollup(Dataset(spark, data_dir).history)


def minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by minute, including an approximate count of active merchants."""
    return rollups.with_active_merchants(
        rollups.minute_rollup(Dataset(spark, data_dir).events)
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events by day and merchant."""
    return rollups.daily_rollup(Dataset(spark, data_dir).events)


def merge_minute_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write partial minute aggregates per flush, then roll them up by minute, hour and day."""
    events = conform.conform_events(Dataset(spark, data_dir).feed, keep=["flush_id"])
    store = create_scratch_store(spark)
    with store.change("load") as change:
        change.append(FLUSH_MINUTES, rollups.minute_rollup(events, by=["flush_id"]))
    return rollups.totals_by_grain(store.read(FLUSH_MINUTES))


def merge_daily_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily rollup's partial aggregates into one row per day and merchant."""
    return rollups.merge_daily_partials(Dataset(spark, data_dir).daily)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip merchants and history through CSV and return the reloaded history."""
    data = Dataset(spark, data_dir)
    export_dir = allocate_temp_dir(spark)

    def round_trip(df: DataFrame, name: str) -> DataFrame:
        csv_files.export_csv(df, f"{export_dir}/{name}")
        return csv_files.read_csv(spark, f"{export_dir}/{name}", df.schema)

    history_df, exported_count, expected_count = run_concurrently(
        spark,
        lambda: round_trip(data.history, "transactions"),
        lambda: round_trip(data.merchants, "merchants").count(),
        data.merchants.count,
    )
    if exported_count != expected_count:
        raise CheckFailed(
            f"the export holds {exported_count} of {expected_count} merchants"
        )
    return history_df
