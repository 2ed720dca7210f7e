"""Streaming aggregation of hourly volume and failure rate by merchant segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import HOUR, floor_time
from tillwatch.functions.measures import (
    failure_count,
    sum_money,
    safe_divide,
    row_count,
    success_amount,
)
from tillwatch.schemas import LONG, TIMESTAMP, STRING, TOTAL_DECIMAL, columns
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import Table
from tillwatch.streaming.sink import (
    DEFAULT_TRIGGER_INTERVAL,
    make_compaction_hook,
    start_batch_sink,
)

FIXED_SEGMENTS = Table("fixed_segments", columns(merchant_id=STRING, segment=STRING))
HOURLY_SEGMENT_STATS = Table(
    "segment_hours",
    columns(
        hour_start=TIMESTAMP,
        segment=STRING,
        txns=LONG,
        failed=LONG,
        volume=TOTAL_DECIMAL,
    ),
    "hour_start",
)


def stream_segment_failure_rates(
    events: DataFrame,
    segments: DataFrame,
    store: Store,
    checkpoint: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append hourly subtotals per segment for each micro-batch; see ``segment_failure_rates``.

    ``segments`` is snapshotted on the first run and stays fixed across restarts. Each micro-batch
    is pre-aggregated by merchant and hour, so high-volume merchants do not skew the segment join.
    """
    with store.change("load") as tx:
        if not store.has(FIXED_SEGMENTS):
            tx.replace(FIXED_SEGMENTS, segments)

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        hour_start = floor_time("event_time", HOUR).alias("hour_start")
        merchant_totals = batch_df.groupBy(hour_start, "merchant_id").agg(
            row_count().alias("txns"),
            failure_count().alias("failed"),
            sum_money(success_amount()).alias("volume"),
        )
        enriched_df = merchant_totals.join(store.read(FIXED_SEGMENTS), "merchant_id")
        tx.append(HOURLY_SEGMENT_STATS, _aggregate_by_segment_hour(enriched_df))

    return start_batch_sink(
        events,
        store,
        checkpoint,
        write_batch,
        every,
        [make_compaction_hook(store, HOURLY_SEGMENT_STATS)],
    )


def segment_failure_rates(store: Store) -> DataFrame:
    """Return volume and failure rate per hour and segment for the events processed so far."""
    failure_rate = safe_divide("failed", "txns").alias("failure_rate")
    totals = _aggregate_by_segment_hour(store.read(HOURLY_SEGMENT_STATS))
    return totals.select(
        "hour_start", "segment", "txns", "failed", failure_rate, "volume"
    )


def _aggregate_by_segment_hour(subtotals: DataFrame) -> DataFrame:
    agg_exprs = (F.sum(name).alias(name) for name in ("txns", "failed", "volume"))
    return subtotals.groupBy("hour_start", "segment").agg(*agg_exprs)
