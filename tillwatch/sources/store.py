"""A directory of plain Parquet tables, updated through staged, crash-recoverable commits.

::

    root/events/month=2027-11-01/part-*.parquet     table data, readable by any Parquet reader
    root/events/_common_metadata                    table schema, layout and retention
    root/_batches/<writer>=41                       the writer's last committed batch
    root/_staging/                                  uncommitted files
    root/_retired/                                  replaced files written by an earlier run

Spark first writes new files to the staging directory. The commit then records the paths to replace
in a manifest, removes them, and moves the staged files into place. A job that fails before writing
the manifest leaves the tables unchanged. If it fails later, the next writer completes the commit
before making its own changes.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date, timedelta
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.sources.files import Folder
from tillwatch.sources.tables import CORE_TABLES, SUMMARY_FILE, Table
from tillwatch.sources.writers import sole_writer

BATCHES = "_batches"
STAGING = "_staging"
RETIRED = "_retired"
PUBLISHED_TABLES_PATH = "published-tables"

# Commit phases, in order. The manifest file is renamed to record the current phase.
DRAFT = "_draft"
TAKING_OUT = "_taking_out"
MOVING_IN = "_moving_in"

FILE_LIST_SCHEMA = schemas.columns(
    partition=schemas.DATE, path=schemas.STRING, size_bytes=schemas.LONG
)


class BatchId(NamedTuple):
    """Idempotency key used to detect retried batches. Numbers only increase for each writer."""

    writer: str
    number: int

    @property
    def marker(self) -> str:
        """Path of the empty marker file that records this as the writer's last committed batch."""
        return f"{BATCHES}/{quote(self.writer, safe='')}={self.number}"


class StagedWrite(NamedTuple):
    """Rows that have been written to staging but not yet committed to their table."""

    spark: SparkSession
    table: Table
    path: str

    def read(self) -> DataFrame:
        """Read the rows back from the staged files."""
        return (
            self.spark.read.schema(self.table.schema)
            .parquet(self.path)
            .drop(self.table.grain)
        )


class Transaction:
    """A set of writes that are committed together. Methods may be called from multiple threads."""

    def __init__(self, store: Store, staging_dir: str):
        self.store = store
        self.staging = staging_dir
        self.outgoing: list[str] = []

    def declare(self, table: Table) -> None:
        """Create an empty table, or update the metadata of an existing one."""
        self.outgoing.append(f"{table.name}/{SUMMARY_FILE}")
        self._write_summary(table)

    def append(
        self, table: Table | str, df: DataFrame, *, rebalance: bool = True
    ) -> StagedWrite:
        """Append rows to a table."""
        return self.replace(table, df, partitions=(), rebalance=rebalance)

    def replace(
        self,
        table: Table | str,
        df: DataFrame,
        partitions: Collection[date] | None = None,
        *,
        layout: Table | None = None,
        rebalance: bool = True,
    ) -> StagedWrite:
        """Overwrite a whole table, or only the ``partitions`` with the given start dates.

        ``layout`` changes the partitioning or sort order when the whole table is overwritten.
        ``rebalance`` shuffles the rows to produce well-sized files. Disable it if each task
        already holds about the right amount of data, such as when copying large files.
        """
        self.drop(table, partitions)
        table = layout or self.store.table(table)
        if partitions is None or not self.store.has(table):
            self._write_summary(table)

        df = df.select(*table.schema.names).to(table.schema)
        partition_cols = [table.grain] if table.time_column else []
        if partition_cols:
            df = df.withColumn(table.grain, table.partition())
        if rebalance:
            df = _rebalance_for_write(df, table)
        if sort_cols := [*partition_cols, *table.sort_by]:
            df = df.sortWithinPartitions(*sort_cols)
        path = f"{self.store.folder.path}/{self._staged(table.name)}"
        df.write.partitionBy(*partition_cols).parquet(path)
        return StagedWrite(self.store.spark, table, path)

    def drop(
        self, table: Table | str, partitions: Collection[date] | None = None
    ) -> None:
        """Drop a whole table, or only the ``partitions`` with the given start dates."""
        table = self.store.table(table)
        self.outgoing += (
            [table.name] if partitions is None else map(table.folder_of, partitions)
        )

    def finish(self, batch_id: BatchId) -> None:
        """Mark a batch as committed as part of this transaction."""
        if (previous_number := self.store.batches().get(batch_id.writer)) is not None:
            self.outgoing.append(batch_id._replace(number=previous_number).marker)
        self.store.folder.write_bytes(self._staged(batch_id.marker), b"")

    def _write_summary(self, table: Table) -> None:
        self.store.folder.write_bytes(
            self._staged(f"{table.name}/{SUMMARY_FILE}"), table.summary()
        )

    def _staged(self, path: str) -> str:
        """Return a unique staging location for data that will be committed to ``path``."""
        return f"{self.staging}/{uuid.uuid4().hex}/{path}"


def _rebalance_for_write(df: DataFrame, table: Table) -> DataFrame:
    """Add a rebalance hint so AQE coalesces small partitions and splits the large current one.

    The hint is skipped when AQE is disabled, because it would send a whole month to a few tasks.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") != "true":
        return df
    if not table.time_column:
        return df.hint("rebalance")
    sharded_df = df.withColumn("_shard", F.spark_partition_id() % table.write_shards)
    return sharded_df.hint("rebalance", table.grain, "_shard").drop("_shard")


class Store:
    """The Parquet tables stored under ``root``.

    Only one job can write at a time. Others wait up to ``patience`` for the write lock and then
    fail. As with any Parquet table, a DataFrame references the files that existed when it was
    created, and fails if they are replaced before it is evaluated.
    """

    def __init__(
        self, spark: SparkSession, root: str, patience: timedelta = timedelta(0)
    ):
        # Spark's default timestamp encoding has no min/max statistics for predicate pushdown.
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        self.spark = spark
        self.folder = Folder(spark, root)
        self.patience = patience
        self._turn = threading.RLock()
        self._swapping = threading.RLock()
        self._claimed = False

    @cached_property
    def published(self) -> Store:
        """A separate store for dashboards and the watchlist, so publishing never blocks a load."""
        return Store(
            self.spark,
            f"{self.folder.path}/{PUBLISHED_TABLES_PATH}",
            timedelta(minutes=5),
        )

    def has(self, table: Table | str) -> bool:
        """Return whether the table has been declared or written."""
        return self.folder.exists(f"{getattr(table, 'name', table)}/{SUMMARY_FILE}")

    def table(self, table: Table | str) -> Table:
        """Return the stored table definition, or the given ``Table`` if none is stored yet."""
        with self._swapping:
            if self.has(table):
                name = getattr(table, "name", table)
                return Table.from_summary(
                    self.folder.read_bytes(f"{name}/{SUMMARY_FILE}")
                )
        if isinstance(table, Table):
            return table
        raise LookupError(f"there is no table {table!r} in {self.folder.path}")

    def tables(self) -> list[Table]:
        """Return all tables, sorted by name."""
        return [self.table(name) for name in self.folder.names() if self.has(name)]

    def batches(self) -> dict[str, int]:
        """Return the last committed batch number for each writer."""
        markers = (name.split("=") for name in self.folder.names(BATCHES, hidden=True))
        return {unquote(writer): int(number) for writer, number in markers}

    def holds(self, batch_id: BatchId | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch_id is not None
            and self.batches().get(batch_id.writer, -1) >= batch_id.number
        )

    def partitions(
        self, table: Table | str, months: Collection[date] | None = None
    ) -> list[date]:
        """Return the start dates of a table's partitions, optionally limited to ``months``."""
        table = self.table(table)
        if not table.time_column:
            raise ValueError(f"{table.name} is not partitioned")
        start_dates = (
            date.fromisoformat(name[-10:]) for name in self.folder.names(table.name)
        )
        month_starts = (
            None if months is None else {month.replace(day=1) for month in months}
        )
        return [
            start
            for start in start_dates
            if month_starts is None or start.replace(day=1) in month_starts
        ]

    def partitions_of(self, table: Table | str, df: DataFrame) -> list[date]:
        """Return the start dates of the partitions that the rows of ``df`` belong to."""
        partition_rows = df.select(self.table(table).partition()).distinct().collect()
        return sorted(start for (start,) in partition_rows)

    def months(self, table: Table | str) -> list[date]:
        """Return the first day of each month in which a partitioned table has data."""
        return sorted({start.replace(day=1) for start in self.partitions(table)})

    def read(
        self,
        table: Table | str,
        partitions: Collection[date] | None = None,
        *,
        since: date | None = None,
        until: date | None = None,
        partition_as: str | None = None,
    ) -> DataFrame:
        """Read a table with its declared schema, returning an empty DataFrame if it has no data.

        ``partitions``, ``since`` and ``until`` filter on the partition column, so they only prune
        whole partitions. ``partition_as`` keeps the partition column under the given alias.
        """
        with self._swapping:
            table = self.table(table)
            partition_fields = {table.grain: schemas.DATE} if table.time_column else {}
            df = self._load(table, schemas.extended(table.schema, **partition_fields))
        if partitions is not None:
            date_literals = ", ".join(f"DATE '{start}'" for start in partitions)
            df = df.where(
                f"{table.grain} IN ({date_literals})" if date_literals else "false"
            )
        if since is not None:
            df = df.where(f"{table.grain} >= DATE '{table.partition_of(since)}'")
        if until is not None:
            df = df.where(f"{table.grain} <= DATE '{until}'")
        if partition_as:
            return df.withColumnRenamed(table.grain, partition_as)
        return df.drop(*partition_fields)

    def files(self, table: Table | str) -> DataFrame:
        """List a table's data files as ``partition, path, size_bytes`` without opening them."""
        with self._swapping:
            if not self.has(table):
                return _create_empty_df(self.spark, FILE_LIST_SCHEMA)
            path = f"{self.folder.path}/{getattr(table, 'name', table)}"
            files_df = self.spark.read.load(
                path, "binaryFile", recursiveFileLookup=True
            )
        partition = F.regexp_extract("path", r"=(\d{4}-\d\d-\d\d)/[^/]+$", 1).try_cast(
            "date"
        )
        return files_df.select(partition, "path", "length").toDF(
            *FILE_LIST_SCHEMA.names
        )

    def retired_bytes(self) -> int:
        """Return the total size of the replaced and expired files awaiting manual deletion."""
        return self.folder.size(RETIRED) + self.folder.size(
            f"{PUBLISHED_TABLES_PATH}/{RETIRED}"
        )

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Hold the write lock for the block, first recovering any interrupted commits."""
        with self._turn, ExitStack() as stack:
            if not self._claimed:
                stack.enter_context(sole_writer(self.folder, self.patience))
                stack.callback(setattr, self, "_claimed", False)
                self._claimed = True
                for name in self.folder.names(STAGING):
                    self._swap(f"{STAGING}/{name}")
            yield

    @contextmanager
    def change(self, label: str) -> Iterator[Transaction]:
        """Open a transaction that commits at the end of the block, or rolls back if it raises."""
        with self.exclusive():
            tx = Transaction(self, self.folder.fresh_name(f"{STAGING}/{label}-"))
            try:
                yield tx
                manifest = json.dumps(tx.outgoing).encode()
                self.folder.write_bytes(f"{tx.staging}/{DRAFT}", manifest)
                self.folder.move(f"{tx.staging}/{DRAFT}", f"{tx.staging}/{TAKING_OUT}")
            finally:
                self._swap(tx.staging)

    def write_once(
        self,
        label: str,
        batch_id: BatchId | None,
        write_fn: Callable[[Transaction], object],
    ) -> bool:
        """Run ``write_fn`` in a transaction that also records ``batch_id``.

        Return False without writing if the batch has already been committed.
        """
        with self.exclusive():
            if self.holds(batch_id):
                return False
            with self.change(label) as tx:
                write_fn(tx)
                if batch_id:
                    tx.finish(batch_id)
        return True

    def _swap(self, staging_dir: str) -> None:
        """Complete a commit from its current phase, or discard it if it has no final manifest."""
        folder = self.folder
        retired_dir = f"{RETIRED}/{uuid.uuid4().hex}"

        def delete_or_retire(path: str) -> None:
            if not folder.remove_own(path) and folder.exists(path):
                folder.move(path, f"{retired_dir}/{path}")

        with self._swapping:
            if folder.exists(f"{staging_dir}/{TAKING_OUT}"):
                for path in json.loads(
                    folder.read_bytes(f"{staging_dir}/{TAKING_OUT}")
                ):
                    delete_or_retire(path)
                folder.move(f"{staging_dir}/{TAKING_OUT}", f"{staging_dir}/{MOVING_IN}")
            if folder.exists(f"{staging_dir}/{MOVING_IN}"):
                for write_id in folder.names(staging_dir):
                    for name in folder.names(f"{staging_dir}/{write_id}", hidden=True):
                        folder.merge(
                            f"{staging_dir}/{write_id}/{name}",
                            name,
                            folder.is_own(staging_dir),
                        )
        delete_or_retire(staging_dir)

    def _load(self, table: Table, schema: StructType) -> DataFrame:
        if not self.has(table):
            return _create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.folder.path}/{table.name}"
        )


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def create_store(spark: SparkSession, root: str) -> Store:
    """Open the store at ``root``, creating any of the four core tables that are missing."""
    store = Store(spark, root)
    with store.change("create") as tx:
        for table in CORE_TABLES:
            if not store.has(table):
                tx.declare(table)
    return store


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table by name from the store at ``root``."""
    return Store(spark, root).read(name)


def drop_table(store: Store, name: str) -> None:
    """Drop a table, such as a restored copy. Core tables cannot be dropped."""
    if any(table.name == name for table in CORE_TABLES):
        raise ValueError(f"{name} is a core table and cannot be dropped")
    with store.change("drop") as tx:
        tx.drop(name)
