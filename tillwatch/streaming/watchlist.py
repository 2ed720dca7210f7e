"""Refresh the watchlist during streaming event ingestion."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import instant
from tillwatch.operators.anomalies import Detector
from tillwatch.plans.dashboards import refresh_watchlist
from tillwatch.plans.ingest import add_events
from tillwatch.sources.store import Store
from tillwatch.streaming.refresh import REFRESH_INTERVAL
from tillwatch.streaming.sink import make_compaction_hook, start_batch_sink


def stream_watchlist(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = instant,
    detector: Detector = Detector(),
) -> StreamingQuery:
    """Write each micro-batch of validated events, then publish the watchlist as of ``clock()``.

    A refresh reads one day of events and a week of the daily rollup, however long the stream runs.
    Use ``start_refresh_stream`` to keep the watchlist current even when no events arrive.
    """
    maintenance_hooks = [
        lambda _: refresh_watchlist(store, clock(), detector),
        make_compaction_hook(store),
    ]
    return start_batch_sink(
        events, store, checkpoint, add_events, every, maintenance_hooks
    )
