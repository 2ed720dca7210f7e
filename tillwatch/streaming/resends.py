"""Streaming deduplication of events that are redelivered by retries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import EVENTS
from tillwatch.streaming.sink import (
    DEFAULT_TRIGGER_INTERVAL,
    make_compaction_hook,
    start_batch_sink,
)
from tillwatch.streaming.spans import Spans

# Sorted by time so that Parquet can skip row groups outside a batch's time ranges.
UNIQUE_EVENTS = replace(
    EVENTS, name="unique_events", sort_by=("event_time",), retention_days=None
)


def stream_drop_resends(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Deduplicate events on all seven columns and append the new ones to ``unique_events``.

    Each micro-batch is anti-joined against the output table, so the query is stateless and drops
    duplicates however late they arrive. A duplicate has the same event time as its original, so
    only stored rows around the batch's event times are read.
    """

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        incoming_df = checkpoint_dataframe(
            batch_df.select(*EVENTS.schema.names).distinct()
        )
        existing_df = Spans.around(incoming_df, "event_time").read(store, UNIQUE_EVENTS)
        join_conditions = [
            incoming_df[name].eqNullSafe(existing_df[name])
            for name in incoming_df.columns
        ]
        tx.append(
            UNIQUE_EVENTS, incoming_df.join(existing_df, join_conditions, "left_anti")
        )

    hooks = [make_compaction_hook(store, UNIQUE_EVENTS)]
    return start_batch_sink(events, store, checkpoint, write_batch, every, hooks)
