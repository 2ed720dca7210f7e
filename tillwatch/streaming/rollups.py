"""Streaming queries that each maintain one rollup, for stores that do not keep raw events.

The ingest job already updates both rollups, so running these alongside it would double-count
events. The minute and daily rollup queries are stateless: each micro-batch appends its subtotals
to the stored table, so late events are never dropped, memory use does not grow, and earlier events
are never reprocessed.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch import schemas
from tillwatch.functions.clock import instant
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.rollups import daily_rollup, minute_rollup
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import DAILY_STATS, MINUTE_STATS, Table
from tillwatch.streaming.sink import (
    DEFAULT_TRIGGER_INTERVAL,
    make_compaction_hook,
    start_batch_sink,
)

CLOSED_MINUTES = Table("closed_minutes", schemas.MINUTE_STATS, "minute_start")
FUTURE_EVENTS = Table("future_events", schemas.EVENTS, "event_time")

MAX_CLOCK_SKEW = timedelta(minutes=2)


def stream_minute_rollup(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each micro-batch to the minute rollup. Late events count toward their own minute."""

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.append(MINUTE_STATS, minute_rollup(batch_df))

    return start_batch_sink(
        events,
        store,
        checkpoint,
        write_batch,
        every,
        [make_compaction_hook(store, MINUTE_STATS)],
    )


def stream_daily_rollup(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each micro-batch to the daily rollup, adding to any existing totals."""

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        tx.append(DAILY_STATS, daily_rollup(batch_df))

    return start_batch_sink(
        events,
        store,
        checkpoint,
        write_batch,
        every,
        [make_compaction_hook(store, DAILY_STATS)],
    )


def stream_closed_minutes(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    lateness: str = "10 minutes",
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    as_of: datetime | None = None,
    max_lead: timedelta = MAX_CLOCK_SKEW,
) -> StreamingQuery:
    """Write each minute to ``closed_minutes`` once, for consumers that cannot handle updates.

    ``lateness`` is the watermark delay. A minute closes when the watermark passes its end, and any
    events that arrive for it afterwards are dropped. The state holds one row per open minute.

    One producer with a fast clock could advance the watermark and close minutes early for all
    merchants. Events more than ``max_lead`` ahead of the current time therefore bypass the
    watermark and go to ``future_events``. Keep ``max_lead`` below ``lateness``. The current time is
    the micro-batch's processing time, or ``as_of`` for a replay.
    """
    now = F.current_timestamp() if as_of is None else F.lit(instant(as_of))
    is_future = F.col("event_time") > now + max_lead
    watermarked_df = events.where(~is_future).withWatermark("event_time", lateness)
    closed_df = minute_rollup(
        watermarked_df, by=[F.window("event_time", "1 minute")]
    ).drop("window")

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        checkpointed_df = checkpoint_dataframe(batch_df)
        tx.append(CLOSED_MINUTES, checkpointed_df.where("minute_start IS NOT NULL"))
        tx.append(FUTURE_EVENTS, checkpointed_df.where("minute_start IS NULL"))

    combined_df = union_by_name(closed_df, events.where(is_future))
    hooks = [make_compaction_hook(store, CLOSED_MINUTES, FUTURE_EVENTS)]
    return start_batch_sink(combined_df, store, checkpoint, write_batch, every, hooks)
