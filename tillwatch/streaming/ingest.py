"""Streaming ingestion of the live event feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import instant
from tillwatch.plans.ingest import add_feed
from tillwatch.plans.retention import apply_retention
from tillwatch.sources.store import Store
from tillwatch.streaming.sink import (
    COMPACTION_INTERVAL_BATCHES,
    DEFAULT_TRIGGER_INTERVAL,
    MaintenanceHook,
    make_compaction_hook,
    make_periodic_hook,
    start_batch_sink,
)

RETENTION_CHECK_INTERVAL = timedelta(hours=4)


def stream_ingest(
    feed: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    strict: bool = False,
    compact_every: int | None = COMPACTION_INTERVAL_BATCHES,
    upkeep: Sequence[MaintenanceHook] = (),
) -> StreamingQuery:
    """Validate each micro-batch, store its events, and append their subtotals to both rollups.

    The query is stateless and has no watermark, so an event counts toward its own minute and day
    however late it arrives. Invalid rows are quarantined, or fail the query if ``strict`` is set.
    Small-file compaction and any maintenance hooks in ``upkeep`` run between micro-batches.
    """
    hooks = [make_compaction_hook(store, every=compact_every), *upkeep]
    return start_batch_sink(
        feed, store, checkpoint, partial(add_feed, strict=strict), every, hooks
    )


def make_retention_hook(
    store: Store, clock: Callable[[], datetime] = instant
) -> MaintenanceHook:
    """Return a maintenance hook that applies each table's retention policy every four hours."""
    return make_periodic_hook(
        partial(apply_retention, store), RETENTION_CHECK_INTERVAL, clock
    )
