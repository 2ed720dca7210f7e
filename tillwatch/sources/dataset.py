"""Readers for the input Parquet tables, each a file or directory named ``<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch import schemas

INPUT_SCHEMAS = {
    "merchants": schemas.MERCHANTS,
    "merchant_export": schemas.MERCHANT_EXPORT,
    "payment_events": schemas.EVENTS,
    "event_feed": schemas.EVENT_FEED,
    "history_transactions": schemas.HISTORY,
    "daily_merchant_stats": schemas.DAILY_STATS,
    "query_log": schemas.QUERY_LOG,
    "incident_reports": schemas.INCIDENT_REPORTS,
}

# Cap the files per micro-batch so that a failure during a backlog reprocesses only one batch.
FILES_PER_BATCH = 1000


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving files in ``path`` as a stream."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).load(str(path))


@dataclass(frozen=True)
class Dataset:
    """The input tables in ``folder``, read with explicit schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream."""
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        path_glob = f"{self.folder}/{{{name}}}.parquet"
        return stream_files(
            self.spark, path_glob, INPUT_SCHEMAS[name], "parquet", files_per_batch
        )

    @cached_property
    def merchants(self) -> DataFrame:
        """The merchant dimension."""
        return self.read("merchants")

    @cached_property
    def merchant_export(self) -> DataFrame:
        """The unvalidated export used to overwrite the merchant dimension."""
        return self.read("merchant_export")

    @cached_property
    def events(self) -> DataFrame:
        """Validated payment attempts."""
        return self.read("payment_events")

    @cached_property
    def feed(self) -> DataFrame:
        """Raw, unvalidated payment attempts as received from the senders."""
        return self.read("event_feed")

    @cached_property
    def history(self) -> DataFrame:
        """Unvalidated payments from a legacy system, with a date but no time of day."""
        return self.read("history_transactions")

    @cached_property
    def daily(self) -> DataFrame:
        """Partial aggregates per merchant and day."""
        return self.read("daily_merchant_stats")

    @cached_property
    def query_log(self) -> DataFrame:
        """The query service log."""
        return self.read("query_log")

    @cached_property
    def incidents(self) -> DataFrame:
        """Failure incidents reported by operators."""
        return self.read("incident_reports")
