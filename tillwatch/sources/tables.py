"""Table definitions: schema, partitioning, sort order and retention."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import schemas
from tillwatch.functions.clock import floor_date, utc_day

PARTITION_GRAINS = ("day", "month")
RETENTION_DAYS = 90

# Parquet readers infer a table's schema from this file, even when there are no data files.
SUMMARY_FILE = "_common_metadata"
TABLE_METADATA_KEY = b"tillwatch.table"


@dataclass(frozen=True)
class Table:
    """A table definition, partitioned by the UTC ``grain`` of ``time_column`` if that is set.

    Rows are sorted by ``sort_by`` within each file, so Parquet min/max statistics can skip most of
    a file when filtering on the leading column. ``write_shards`` spreads a partition's rows over
    that many tasks even if they would fit in one file, giving faster writes but smaller files.
    ``retention_days`` is the retention period; None keeps rows indefinitely. ``rollup`` holds the
    definition of a user-defined rollup table that the ingest job populates.
    """

    name: str
    schema: StructType
    time_column: str | None = None
    grain: str = "month"
    sort_by: tuple[str, ...] = ()
    write_shards: int = 1
    retention_days: int | None = None
    rollup: dict | None = field(default=None, hash=False)

    def __post_init__(self) -> None:
        if not self.name.isidentifier() or self.name.startswith("_"):
            raise ValueError(f"{self.name!r} is not a valid table name")
        if self.grain not in PARTITION_GRAINS:
            raise ValueError(
                f"partitions are one of {PARTITION_GRAINS}, not {self.grain!r}"
            )
        if self.retention_days is not None and self.retention_days < 1:
            raise ValueError("retention must be at least one day")
        unknown_cols = {self.time_column, *self.sort_by} - {None, *self.schema.names}
        if unknown_cols:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_cols))}"
            )

    def day(self) -> Column:
        """Return an expression for each row's UTC date."""
        is_date = self.schema[self.time_column].dataType == schemas.DATE
        return F.col(self.time_column) if is_date else utc_day(self.time_column)

    def partition(self) -> Column:
        """Return an expression for the start date of each row's partition.

        Null times and out-of-range years are clamped to ``date.min`` or ``date.max``, so one bad
        timestamp cannot create a partition directory whose name no job can parse.
        """
        min_date = F.expr(f"DATE '{date.min}'")
        max_date = F.expr(f"DATE '{date.max}'")
        return floor_date(
            F.least(F.greatest(self.day(), min_date), max_date), self.grain
        )

    def partition_of(self, day: date) -> date:
        """Return the start date of the partition containing ``day``."""
        return day if self.grain == "day" else day.replace(day=1)

    def folder_of(self, start_date: date) -> str:
        """Return the partition directory for ``start_date``, relative to the store root."""
        return f"{self.name}/{self.grain}={start_date}"

    def summary(self) -> bytes:
        """Serialize the table as an empty Parquet file with its schema and settings as metadata."""
        settings = json.dumps({**vars(self), "schema": self.schema.jsonValue()})
        arrow_schema = to_arrow_schema(self.schema).with_metadata(
            {TABLE_METADATA_KEY: settings}
        )
        buffer = pa.BufferOutputStream()
        pq.ParquetWriter(buffer, arrow_schema).close()
        return buffer.getvalue().to_pybytes()

    @classmethod
    def from_summary(cls, summary: bytes) -> Table:
        """Deserialize a table definition produced by ``summary``."""
        settings = json.loads(
            pq.read_metadata(pa.BufferReader(summary)).metadata[TABLE_METADATA_KEY]
        )
        schema = StructType.fromJson(settings["schema"])
        return cls(
            **{**settings, "schema": schema, "sort_by": tuple(settings["sort_by"])}
        )


MERCHANTS = Table("merchants", schemas.MERCHANTS, sort_by=("merchant_id",))
EVENTS = Table(
    "events",
    schemas.EVENTS,
    "event_time",
    sort_by=("merchant_id", "event_time"),
    write_shards=8,
    retention_days=RETENTION_DAYS,
)
MINUTE_STATS = Table(
    "minute_stats",
    schemas.MINUTE_STATS,
    "minute_start",
    sort_by=("minute_start",),
    retention_days=RETENTION_DAYS,
)
DAILY_STATS = Table(
    "daily_stats", schemas.DAILY_STATS, "txn_day", sort_by=("merchant_id", "txn_day")
)
CORE_TABLES = (MERCHANTS, EVENTS, MINUTE_STATS, DAILY_STATS)

# Quarantine tables: each rejected input row in full, plus the columns that failed validation.
REJECTED_EVENTS = Table(
    "rejected_events",
    schemas.extended(schemas.EVENT_FEED, bad_columns=schemas.STRING),
    "received_at",
)
REJECTED_MERCHANTS = Table(
    "rejected_merchants",
    schemas.extended(schemas.MERCHANT_EXPORT, bad_columns=schemas.STRING),
)
REJECTED_HISTORY = Table(
    "rejected_history", schemas.extended(schemas.HISTORY, bad_columns=schemas.STRING)
)
