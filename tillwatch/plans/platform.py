"""The end-to-end pipeline as a single job, from input tables to merchant segments."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tillwatch.plans.backfill import HISTORY_MONTHS, backfill_history
from tillwatch.plans.ingest import append_events
from tillwatch.plans.serving import stored_segments
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.store import BatchId, create_store
from tillwatch.sources.tables import DAILY_STATS
from tillwatch.streaming.ingest import stream_ingest

ROLLUP_LOAD = BatchId("initial-load", 0)
EVENT_LOAD = BatchId("initial-load", 1)


def run_platform(
    dataset: Dataset,
    root: str,
    checkpoint: str,
    months: Collection[date] = HISTORY_MONTHS,
) -> DataFrame:
    """Create the store, load merchants, history, events and feed, and return merchant segments.

    Repeating the call resumes an interrupted run: the two bulk loads and the stream's batches are
    recorded in the store and not repeated. The backfill reruns only until the events are loaded.
    """
    store = create_store(dataset.spark, root)
    store.write_once(
        "load",
        ROLLUP_LOAD,
        lambda change: change.append(DAILY_STATS, dataset.daily, rebalance=False),
    )
    if not store.holds(EVENT_LOAD):
        backfill_history(store, dataset.history, dataset.merchant_export, months)
        append_events(store, dataset.events, EVENT_LOAD, rebalance=False)
    stream_ingest(
        dataset.stream("event_feed"), store, checkpoint, every=None
    ).awaitTermination()
    return stored_segments(store)
