"""Compact stored tables or change their layout without affecting query results."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import CheckFailed
from tillwatch.operators.rollups import merge_daily_partials, merge_minute_partials
from tillwatch.plans.custom_rollups import RollupSpec
from tillwatch.session import run_concurrently
from tillwatch.sources.files import Folder
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import DAILY_STATS, MINUTE_STATS, Table

TARGET_FILE_BYTES = 128 * 2**20
SMALL_FILE_BYTES = 16 * 2**20

# Transaction label for compaction, and the file name prefix in fully compacted partitions.
COMPACT_OPERATION = "compact"

# Maps each core rollup's schema to the function that merges its partials into one row per key.
MERGE_FUNCTIONS = {
    MINUTE_STATS.schema: merge_minute_partials,
    DAILY_STATS.schema: merge_daily_partials,
}

PartitionSizes = Mapping[date, int]


def compact_table(
    store: Store,
    table: Table | str,
    months: Collection[date] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact ``months`` of a table (all by default) into fewer files and one row per rollup key.

    Partitions unchanged since their last compaction are skipped. Returns the rewritten partitions.
    """
    with store.change(COMPACT_OPERATION) as transaction:
        table, requested_partitions = store.table(table), store.partitions(
            table, months
        )
        is_compacted = F.every(F.col("path").rlike(f"/{COMPACT_OPERATION}-[^/]*$"))
        partition_stats = (
            store.files(table)
            .groupBy("partition")
            .agg(F.sum("size_bytes"), is_compacted)
            .collect()
        )
        to_compact = {
            start: size
            for start, size, compacted in partition_stats
            if start in requested_partitions and not compacted
        }
        if to_compact:
            df = _compact_rows(
                store.read(table, to_compact), table, to_compact, file_bytes
            )
            staging_dir = Folder(
                store.spark,
                transaction.replace(table, df, to_compact, rebalance=False).path,
            )
            for partition in staging_dir.names():
                for name in staging_dir.names(partition):
                    staging_dir.move(
                        f"{partition}/{name}", f"{partition}/{COMPACT_OPERATION}-{name}"
                    )
    return sorted(to_compact)


def compact_small_files(
    store: Store, tables: Sequence[Table] = (), small_bytes: int = SMALL_FILE_BYTES
) -> None:
    """Compact the small files created by frequent appends, leaving other files untouched.

    The cost scales with recently appended data rather than partition size, so a stream can run this
    between micro-batches. Defaults to all partitioned tables.
    """

    def merge_small_files(transaction: Transaction, table: Table) -> None:
        small_files = (
            store.files(table)
            .where(F.col("size_bytes") < small_bytes)
            .groupBy("partition")
        )
        file_names = F.collect_list(F.substring_index("path", "/", -3)).alias("names")
        to_compact = (
            small_files.agg(F.sum("size_bytes"), file_names)
            .where("size(names) > 1")
            .collect()
        )
        if files := [name for *_, names in to_compact for name in names]:
            paths = (f"{store.folder.path}/{name}" for name in files)
            df = store.spark.read.schema(table.schema).parquet(*paths)
            partition_sizes = {start: size for start, size, _ in to_compact}
            transaction.append(
                table,
                _compact_rows(df, table, partition_sizes, TARGET_FILE_BYTES),
                rebalance=False,
            )
            transaction.outgoing += files

    with store.change(COMPACT_OPERATION) as transaction:
        selected_tables = map(store.table, tables) if tables else store.tables()
        jobs = (
            partial(merge_small_files, transaction, table)
            for table in selected_tables
            if table.time_column
        )
        run_concurrently(store.spark, *jobs)


def relayout_table(
    store: Store,
    table: Table | str,
    grain: str,
    sort_by: Sequence[str] | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite a table with a different partition ``grain`` or sort order.

    The new files are staged alongside the old ones and swapped in only after the write completes
    and the row counts match. Subsequent writes use the new layout.
    """
    with store.change("relayout") as transaction:
        old_table = store.table(table)
        if not old_table.time_column:
            raise ValueError(f"{old_table.name} is not partitioned")
        new_table = replace(
            old_table,
            grain=grain,
            sort_by=old_table.sort_by if sort_by is None else tuple(sort_by),
        )
        df = store.read(old_table)
        partition_sizes = dict(
            store.files(old_table).groupBy("partition").sum("size_bytes").collect()
        )
        repartitioned = _repartition_for_write(
            df, old_table, new_table, partition_sizes, file_bytes
        )
        rebuilt = transaction.replace(
            old_table, repartitioned, layout=new_table, rebalance=False
        ).read()
        expected_count, actual_count = run_concurrently(
            store.spark, df.count, rebuilt.count
        )
        if expected_count != actual_count:
            raise CheckFailed(
                f"the rebuilt {old_table.name} has {actual_count} rows instead of {expected_count}"
            )


def _compact_rows(
    df: DataFrame, table: Table, partition_sizes: PartitionSizes, file_bytes: int
) -> DataFrame:
    merge_fn = (
        RollupSpec(**table.rollup).merged
        if table.rollup
        else MERGE_FUNCTIONS.get(table.schema)
    )
    return _repartition_for_write(
        merge_fn(df) if merge_fn else df, table, table, partition_sizes, file_bytes
    )


def _repartition_for_write(
    df: DataFrame,
    old_table: Table,
    new_table: Table,
    partition_sizes: PartitionSizes,
    file_bytes: int,
) -> DataFrame:
    """Repartition rows so that each task writes about ``file_bytes``.

    Small partitions are not split. Large ones are range-partitioned by day, so time filters can
    skip whole files, then by the sort columns, and finally by input partition id, so that even
    identical rows can be split across tasks.
    """
    num_tasks = sum(math.ceil(size / file_bytes) for size in partition_sizes.values())
    large_partitions = [
        start for start, size in partition_sizes.items() if size > file_bytes
    ]
    if not large_partitions:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(max(num_tasks, parallelism), new_table.partition())
    range_key = F.struct(new_table.day(), *new_table.sort_by, F.spark_partition_id())
    return df.repartitionByRange(
        num_tasks,
        new_table.partition(),
        F.when(old_table.partition().isin(large_partitions), range_key),
    )
