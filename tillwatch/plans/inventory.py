"""Storage metrics for a store: row counts, file counts and sizes by table, month and column."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField

from tillwatch.functions.clock import DAY, utc_day
from tillwatch.functions.formatting import readable_size, bytes_to_unit
from tillwatch.functions.measures import row_count, total
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.health import MAX_DATA_FILES, expiry_cutoff
from tillwatch.sources.store import Store
from tillwatch.sources.tables import CORE_TABLES, EVENTS, Table

# Bytes per value for fixed-width types, before encoding.
UNCOMPRESSED_TYPE_BYTES = {
    "date": 4,
    "float": 4,
    "int": 4,
    "bigint": 8,
    "double": 8,
    "timestamp": 8,
}


def storage_report(
    store: Store, tables: Sequence[Table | str] = CORE_TABLES
) -> DataFrame:
    """Report each table's row count, data file count and size, by descending row count.

    Sizes come from the file listing and row counts from Parquet footers, so no column is scanned.
    """
    metric_dfs = []
    for table in map(store.table, tables):
        name_col = F.lit(table.name).alias("table_name")
        metric_dfs += [
            store.read(table).agg(name_col, row_count().alias("row_count")),
            store.files(table).select(name_col, "size_bytes"),
        ]
    size_col = F.col("size_bytes")
    return (
        union_by_name(*metric_dfs)
        .groupBy("table_name")
        .agg(
            total("row_count").alias("row_count"),
            F.count(size_col).alias("data_files"),
            total(size_col).alias("size_bytes"),
        )
        .withColumns(
            {
                "size_mib": bytes_to_unit(size_col, "MiB").cast("double"),
                "size_text": readable_size(size_col),
                "files_ok": F.col("data_files") < MAX_DATA_FILES,
            }
        )
        .orderBy(F.desc("row_count"), "table_name")
    )


def files_per_month(store: Store, table: Table | str) -> DataFrame:
    """Count a partitioned table's ``data_files`` for each ``month_start``."""
    month = F.trunc("partition", "month").alias("month_start")
    return store.files(table).groupBy(month).agg(row_count().alias("data_files"))


def partition_inventory(
    store: Store,
    as_of: datetime,
    table: Table | str = EVENTS,
    retention_days: int | None = None,
) -> DataFrame:
    """Report row count, date range, file count and expiry for each month of an expiring table."""
    table = store.table(table)
    retention_days = table.retention_days if retention_days is None else retention_days
    if retention_days is None:
        raise ValueError(f"{table.name} does not expire")
    time_col = F.col(table.time_column)
    cutoff = expiry_cutoff(as_of, retention_days)
    df = store.read(table, partition_as="partition")
    monthly_stats = df.groupBy(F.trunc("partition", "month").alias("month_start")).agg(
        row_count().alias("row_count"),
        utc_day(F.min(time_col)).alias("oldest_day"),
        utc_day(F.max(time_col)).alias("newest_day"),
        F.timestamp_seconds(
            F.unix_seconds(F.max(time_col)) + retention_days * DAY
        ).alias("expires_at"),
        F.count_if(time_col <= cutoff).alias("expired_rows"),
        (F.max(time_col) <= cutoff).alias("overdue"),
    )
    return monthly_stats.join(files_per_month(store, table), "month_start").orderBy(
        "month_start"
    )


def column_compression(
    store: Store, tables: Sequence[Table | str] = CORE_TABLES
) -> DataFrame:
    """Report each column's uncompressed size and its compressed size on disk.

    The uncompressed size of a sketch column is null. Parquet footers are read on the executors,
    so pyarrow must be able to access the store from there.
    """
    metric_dfs = []
    for table in map(store.table, tables):
        name_col = F.lit(table.name).alias("table_name")
        size_structs = (
            F.struct(
                F.lit(field.name).alias("column_name"),
                _uncompressed_size(field).alias("plain"),
            )
            for field in table.schema
        )
        totals = store.read(table).agg(
            row_count().alias("rows"), F.array(*size_structs).alias("sizes")
        )
        metric_dfs += [
            totals.select(name_col, "rows", F.inline("sizes")),
            _column_chunks(store.files(table)).select(name_col, "*"),
        ]
    by_column = union_by_name(*metric_dfs).groupBy("table_name", "column_name")
    return by_column.agg(
        F.max("rows").alias("row_count"),
        F.max("plain").alias("uncompressed_bytes"),
        total("bytes").alias("compressed_bytes"),
    )


def _uncompressed_size(field: StructField) -> Column:
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return total(F.octet_length(field.name))
    byte_width = UNCOMPRESSED_TYPE_BYTES.get(data_type.simpleString())
    if isinstance(data_type, DecimalType):
        byte_width = 8 if data_type.precision <= 18 else 16
    return F.count(field.name) * F.lit(byte_width).cast("long")


def _column_chunks(files: DataFrame) -> DataFrame:
    """Return the compressed size of each column in each Parquet row group."""

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            filesystem, fs_path = fs.FileSystem.from_uri(quote(path, safe=":/@"))
            footer = pq.read_metadata(fs_path, filesystem=filesystem)
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                sizes = [
                    row_group.column(i).total_compressed_size
                    for i in range(row_group.num_columns)
                ]
                yield pa.record_batch(
                    {"column_name": footer.schema.names, "bytes": sizes}
                )

    return files.select("path").mapInArrow(
        read_footers, "column_name string, bytes long"
    )
