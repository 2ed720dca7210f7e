"""Shared streaming sink that commits each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import instant
from tillwatch.plans.compaction import compact_small_files
from tillwatch.sources.store import BatchId, Transaction, Store
from tillwatch.sources.tables import Table

# Spark local property holding the streaming query ID, which is persisted in the checkpoint.
QUERY_ID_KEY = "sql.streaming.queryId"

DEFAULT_TRIGGER_INTERVAL = "5 seconds"
COMPACTION_INTERVAL_BATCHES = 12

MaintenanceHook = Callable[[int], None]


def start_batch_sink(
    stream_df: DataFrame,
    store: Store,
    checkpoint: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    every: str | None,
    maintenance_hooks: Sequence[MaintenanceHook] = (),
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` and commits the result.

    Spark replays the last batch after a restart. Writes are idempotent because the batch ID is
    committed with the data: a committed batch is skipped, even after compaction, and a partially
    written batch is rewritten. ``every`` is the trigger interval; None processes the available
    data and stops. Each maintenance hook runs between batches with the completed batch number.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId(
            store.spark.sparkContext.getLocalProperty(QUERY_ID_KEY), batch_number
        )
        batch_df = _rebind_to_session(store.spark, batch_df)
        with store.exclusive():
            if not store.holds(batch_id._replace(number=batch_number - 1)):
                raise RuntimeError(
                    f"the checkpoint is at batch {batch_number}, but the store lacks batch {batch_number - 1};"
                    " start a new checkpoint on the input that the store is missing"
                )
            if not store.write_once(
                "stream", batch_id, lambda txn: write_batch(txn, batch_df)
            ):
                # Stateful operators commit their state only if all of their output is consumed.
                batch_df.write.format("noop").mode("append").save()
        for hook in maintenance_hooks:
            hook(batch_number)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", str(checkpoint)).start()


def _rebind_to_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch from the query's private session to ``spark`` via an empty union.

    A stateful query disables adaptive query execution (AQE) in its session. Writing from that
    session would produce one small file per state partition for every batch.
    """
    return (
        spark.range(0).select().limit(0).unionByName(batch_df, allowMissingColumns=True)
    )


def make_compaction_hook(
    store: Store, *tables: Table, every: int | None = COMPACTION_INTERVAL_BATCHES
) -> MaintenanceHook:
    """Return a hook that compacts ``tables`` (all by default) once per ``every`` batches."""

    def compact_if_due(batch_number: int) -> None:
        if every and (batch_number + 1) % every == 0:
            compact_small_files(store, tables)

    return compact_if_due


def make_periodic_hook(
    job: Callable[[datetime], object],
    interval: timedelta,
    clock: Callable[[], datetime] = instant,
) -> MaintenanceHook:
    """Return a hook that calls ``job`` with the current time, at most once per ``interval``."""
    next_run_at: datetime | None = None

    def run_if_due(_: int) -> None:
        nonlocal next_run_at
        now = clock()
        if next_run_at is None or now >= next_run_at:
            job(now)
            next_run_at = now + interval

    return run_if_due
