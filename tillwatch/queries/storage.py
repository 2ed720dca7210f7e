"""Queries that run load, maintenance and backup jobs on a scratch store and return the results."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import utc_month
from tillwatch.functions.measures import sum_money, row_count, total
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.health import expired_months
from tillwatch.operators.rollups import (
    count_rows_per_bucket,
    history_rollup,
    merge_daily_partials,
    minute_rollup,
    upsert_outcomes,
    with_active_merchants,
)
from tillwatch.plans import (
    backfill,
    backup,
    compaction,
    costs,
    ingest,
    inventory,
    retention,
)
from tillwatch.plans.platform import run_platform
from tillwatch.queries.common import AS_OF, create_scratch_store
from tillwatch.queries.readback import count_raw_events, sum_by_key, table_totals
from tillwatch.queries.reports import LARGEST_MERCHANT
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources import store as stores
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.scratch import allocate_temp_dir
from tillwatch.sources.store import BatchId, Store
from tillwatch.sources.tables import (
    CORE_TABLES,
    DAILY_STATS,
    EVENTS,
    MERCHANTS,
    MINUTE_STATS,
    Table,
)
from tillwatch.streaming.ingest import make_retention_hook, stream_ingest

MONTH_END = datetime(2027, 12, 1, tzinfo=timezone.utc)

# Per core table: the SQL expression for a row's payment count, and the amount column.
PAYMENT_COUNT_EXPRS = {
    "merchants": "0",
    "events": "1",
    "minute_stats": "txn_count",
    "daily_stats": "txn_count",
}
AMOUNT_COLUMNS = {
    "merchants": "avg_ticket_size",
    "events": "amount",
    "minute_stats": "amount_sum",
    "daily_stats": "success_amount",
}


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four core tables, load two, rerun the creation, and return per-table counts."""
    data = Dataset(spark, data_dir)
    initial_store = create_scratch_store(
        spark, merchants=data.merchants, daily_stats=data.daily
    )
    reopened_store = stores.create_store(spark, initial_store.folder.path)

    def summarize_table(table: Table) -> DataFrame:
        txns = F.col("txn_count") if "txn_count" in table.schema.names else F.lit(0)
        return reopened_store.read(table.name).agg(
            F.lit(table.name).alias("table_name"),
            row_count().alias("row_count"),
            total(txns).alias("txn_total"),
        )

    return union_by_name(*map(summarize_table, CORE_TABLES))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily rollup and read it back by name from a newly opened store."""
    store = create_scratch_store(spark, daily_stats=Dataset(spark, data_dir).daily)
    return stores.scan_table(spark, store.folder.path, DAILY_STATS.name)


def replace_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the merchant dimension with the export and return the stored table."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, merchants=data.merchants)
    backfill.replace_merchants(store, data.merchant_export)
    return store.read(MERCHANTS)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full daily rollup after the backfill overwrites its 24 history months."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, daily_stats=data.daily)
    backfill.backfill_history(store, data.history, data.merchant_export)

    # The backfill writes one row per key, so only the other months can hold partial aggregates.
    daily_df = store.read(DAILY_STATS, partition_as="month_start")
    is_backfilled = F.col("month_start").isin(*backfill.HISTORY_MONTHS)
    live_df = daily_df.where(~is_backfilled)
    merged_df = merge_daily_partials(live_df, sizes=count_rows_per_bucket(live_df))
    return union_by_name(merged_df, daily_df.where(is_backfilled).drop("month_start"))


def reload_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily rollup's monthly payment counts before and after a history reload."""
    data = Dataset(spark, data_dir)
    months = backfill.HISTORY_MONTHS
    store = create_scratch_store(spark, daily_stats=data.daily)
    before_df = checkpoint_dataframe(
        _payments_per_month(store, DAILY_STATS, "txns_before")
    )
    backfill.reload_history(store, history_rollup(data.history, months), months)
    after_df = _payments_per_month(store, DAILY_STATS, "txns_after")
    return sum_by_key(["table_name", "month_start"], before_df, after_df).drop(
        "table_name"
    )


def append_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to a populated store and return monthly totals for events and rollups."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, events=data.events, with_rollups=True)
    before_df = checkpoint_dataframe(
        count_raw_events(store, utc_month("event_time"))
    ).toDF("month_start", "rows_before")
    ingest.ingest_feed(store, data.feed)
    after_df = table_totals(store, "month", "month_start").selectExpr(
        "month_start",
        "raw_count AS rows_after",
        "minute_txns",
        "amount_sum",
        "daily_txns",
        "success_amount",
    )
    return sum_by_key(["month_start"], before_df, after_df)


def upsert_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the events as one batch and return the daily rollup with each key's outcome."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, daily_stats=data.daily)
    ingest.upsert_daily_rollup(store, data.events, BatchId("payment_events", 0))
    return upsert_outcomes(data.daily, store.read(DAILY_STATS))


def platform_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, history, events and streamed feed, and return the merchant segments."""
    return run_platform(
        Dataset(spark, data_dir), allocate_temp_dir(spark), allocate_temp_dir(spark)
    )


def compact_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily rollup and return its stored rows, one per day and merchant."""
    store = create_scratch_store(spark, daily_stats=Dataset(spark, data_dir).daily)
    compaction.compact_table(store, DAILY_STATS)
    return store.read(DAILY_STATS)


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the minute rollup of the events and feed, and return its rows, one per minute."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, minute_stats=minute_rollup(data.events))
    ingest.ingest_feed(store, data.feed)
    compaction.compact_table(store, MINUTE_STATS)
    return with_active_merchants(store.read(MINUTE_STATS))


def relayout_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the events table from monthly to daily and return per-partition statistics."""
    store = create_scratch_store(spark, events=Dataset(spark, data_dir).events)
    compaction.relayout_table(
        store, EVENTS, "day", sort_by=["merchant_id", "event_time"]
    )
    return (
        store.read(EVENTS, partition_as="txn_day")
        .groupBy("txn_day")
        .agg(
            row_count().alias("row_count"),
            F.count_distinct("merchant_id").alias("merchants"),
            sum_money("amount").alias("amount_sum"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )


def _payments_per_month(store: Store, table: Table, output_col: str) -> DataFrame:
    df = store.read(table, partition_as="month_start")
    return df.groupBy(F.lit(table.name).alias("table_name"), "month_start").agg(
        F.expr(f"sum({PAYMENT_COUNT_EXPRS[table.name]}) AS {output_col}")
    )


def apply_retention(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each table's monthly payment counts before and after applying 90-day retention."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(
        spark,
        events=data.events,
        minute_stats=minute_rollup(data.events),
        daily_stats=data.daily,
    )

    def count_payments(output_col: str) -> DataFrame:
        tables = (EVENTS, MINUTE_STATS, DAILY_STATS)
        return union_by_name(
            *(_payments_per_month(store, table, output_col) for table in tables)
        )

    before_df = checkpoint_dataframe(count_payments("txns_before"))
    retention.apply_retention(store, as_of)
    monthly_df = sum_by_key(
        ["table_name", "month_start"], before_df, count_payments("txns_after")
    )
    return monthly_df.selectExpr("*", "txns_after = 0 AS dropped")


def table_retention_policy(
    spark: SparkSession,
    data_dir: str,
    event_days: int = 120,
    as_of: datetime = MONTH_END,
) -> DataFrame:
    """Compare monthly partitions before and after an ingest applies each table's saved retention."""
    data = Dataset(spark, data_dir)
    checkpoint_dir = allocate_temp_dir(spark)
    initial_store = create_scratch_store(spark, events=data.events, with_rollups=True)
    retention.set_retention(initial_store, event_days, [EVENTS])

    store = Store(spark, initial_store.folder.path)
    tables = [store.table(table.name) for table in (EVENTS, MINUTE_STATS, DAILY_STATS)]

    def summarize_before(table: Table) -> DataFrame:
        retention_days = table.retention_days
        monthly_df = _payments_per_month(store, table, "txns_before")
        if retention_days:
            expired_df = expired_months(
                store.read(table), table.time_column, as_of, retention_days
            )
            monthly_df = monthly_df.join(
                expired_df.withColumn("overdue", F.lit(True)), "month_start", "left"
            )
        return monthly_df.withColumn(
            "retention_days", F.lit(retention_days).cast("long")
        )

    def summarize_after(table: Table) -> DataFrame:
        file_counts_df = inventory.files_per_month(store, table).withColumn(
            "table_name", F.lit(table.name)
        )
        return union_by_name(
            _payments_per_month(store, table, "txns_after"), file_counts_df
        )

    before_dfs = []
    maintenance_hooks = [
        lambda _: before_dfs.append(
            checkpoint_dataframe(union_by_name(*map(summarize_before, tables)))
        ),
        make_retention_hook(store, lambda: as_of),
    ]
    single_batch_stream = data.stream("event_feed", files_per_batch=2**31 - 1)
    stream_ingest(
        single_batch_stream, store, checkpoint_dir, every=None, upkeep=maintenance_hooks
    ).awaitTermination()
    by_table_month = union_by_name(*before_dfs, *map(summarize_after, tables)).groupBy(
        "table_name", "month_start"
    )
    return by_table_month.agg(
        F.max("retention_days").alias("retention_days"),
        (F.count("overdue") > 0).alias("overdue"),
        total("txns_before").alias("txns_before"),
        total("txns_after").alias("txns_after"),
        (total("data_files") > 0).alias("on_disk"),
    )


def partition_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the row count, date range, files and expiry time of each monthly events partition."""
    store = create_scratch_store(spark, events=Dataset(spark, data_dir).events)
    return inventory.partition_inventory(store, as_of)


def storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load merchants and events, and return each core table's row count, file count and size."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(
        spark, merchants=data.merchants, events=data.events, with_rollups=True
    )
    return inventory.storage_report(store)


def column_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncompressed and compressed size of every column in the four core tables."""
    data = Dataset(spark, data_dir)
    tables = {
        "merchants": data.merchants,
        "events": data.events,
        "daily_stats": data.daily,
    }
    store = create_scratch_store(
        spark, **tables, minute_stats=minute_rollup(data.events)
    )
    column_sizes_df = inventory.column_compression(store)
    return column_sizes_df.replace("merchant_sketch", "active_merchants", "column_name")


def query_read_costs(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the files, rows and bytes that eight common queries scan in a populated store."""
    data = Dataset(spark, data_dir)
    tables = {
        "merchants": data.merchants,
        "events": data.events,
        "daily_stats": data.daily,
    }
    store = create_scratch_store(spark, **tables, with_rollups=True)
    return costs.read_costs(
        store, costs.everyday_queries(store, as_of, LARGEST_MERCHANT)
    )


def snapshot_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the four core tables and return per-table totals computed from the snapshot."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(
        spark, merchants=data.merchants, events=data.events, with_rollups=True
    )
    snapshot = backup.snapshot_tables(store, allocate_temp_dir(spark), "nightly")
    return union_by_name(
        *(
            snapshot.read(table).agg(
                F.lit(table.name).alias("table_name"),
                row_count().alias("row_count"),
                total(F.expr(PAYMENT_COUNT_EXPRS[table.name])).alias("txns"),
                sum_money(AMOUNT_COLUMNS[table.name]).alias("amount_total"),
            )
            for table in CORE_TABLES
        )
    )


def restore_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals of a restored daily rollup with the since-updated live table."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, daily_stats=data.daily)
    snapshot = backup.snapshot_tables(store, allocate_temp_dir(spark), "before_events")
    ingest.upsert_daily_rollup(store, data.events, BatchId("payment_events", 0))
    backup.restore_table(snapshot, DAILY_STATS, store, "daily_stats_restored")
    month_expr = "trunc(txn_day, 'month') AS month_start"
    restored_df = store.read("daily_stats_restored").selectExpr(
        month_expr,
        "1 AS restored_rows",
        "txn_count AS restored_txns",
        "success_amount AS restored_amount",
    )
    live_df = store.read(DAILY_STATS).selectExpr(month_expr, "txn_count AS live_txns")
    return sum_by_key(["month_start"], restored_df, live_df)
