"""Refresh the live tables on a fixed schedule, whether or not events arrive."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import instant
from tillwatch.plans.dashboards import (
    refresh_monitoring,
    refresh_operations,
    refresh_watchlist,
)
from tillwatch.sources.scratch import allocate_temp_dir
from tillwatch.sources.store import Store

logger = logging.getLogger(__name__)

REFRESH_INTERVAL = "30 seconds"

# Compaction may replace a file while a refresh is reading it; a retry picks up the new files.
MAX_ATTEMPTS = 2

RefreshFn = Callable[[Store, datetime], object]
DEFAULT_REFRESHES = (refresh_watchlist, refresh_operations, refresh_monitoring)


def start_refresh_stream(
    store: Store,
    refresh_fns: Sequence[RefreshFn] = DEFAULT_REFRESHES,
    every: str = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = instant,
) -> StreamingQuery:
    """Start a timer query that publishes the watchlist and both live dashboards on each trigger.

    The query shares only the store with the ingest job. During an outage, the reported lag keeps
    growing and ended bursts still drop off the watchlist, and a slow or failing refresh never
    blocks ingestion. Failures are logged, and readers see them as a stale ``as_of`` in the table.
    """

    def run_refreshes(*_) -> None:
        now = clock()
        for refresh_fn in refresh_fns:
            for _ in range(MAX_ATTEMPTS):
                try:
                    refresh_fn(store, now)
                    break
                except Exception:
                    logger.exception("a refresh as of %s failed", now)

    timer_df = (
        store.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    writer = timer_df.writeStream.foreachBatch(run_refreshes).trigger(
        processingTime=every
    )
    return writer.option("checkpointLocation", allocate_temp_dir(store.spark)).start()
