"""Streaming failure burst detection over a window that slides every 30 seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import MINUTE
from tillwatch.operators.anomalies import BurstRule
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import build_key_prefilter
from tillwatch.operators.ticks import sliding_totals, tick_totals
from tillwatch.schemas import LONG, TIMESTAMP, DOUBLE, STRING, columns, extended
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import Table
from tillwatch.streaming.sink import (
    DEFAULT_TRIGGER_INTERVAL,
    make_compaction_hook,
    start_batch_sink,
)
from tillwatch.streaming.spans import Spans

# Sorted by time so that Parquet can skip row groups outside a batch's time ranges.
TICK_TOTALS = Table(
    "tick_totals",
    columns(tick=TIMESTAMP, merchant_id=STRING, txns=LONG, failed=LONG),
    "tick",
    sort_by=("tick", "merchant_id"),
)
FAILURE_BURSTS = Table(
    "failure_bursts",
    extended(TICK_TOTALS.schema, failure_rate=DOUBLE),
    "tick",
    grain="day",
    sort_by=("merchant_id", "tick"),
)


def stream_failure_bursts(
    events: DataFrame,
    store: Store,
    checkpoint: str,
    rule: BurstRule = BurstRule(),
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain ``failure_bursts``: each tick and merchant matching ``rule`` over all events so far.

    The query is stateless and never drops late events. Each micro-batch appends its counts to
    ``tick_totals``, then re-evaluates its merchants at every tick whose window includes its events.
    A burst is therefore retracted if late successes bring its failure rate below the threshold.
    Only daily partitions with new or re-evaluated bursts are rewritten.
    """
    window_duration = rule.window_minutes * MINUTE

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_totals = tx.append(TICK_TOTALS, tick_totals(batch_df)).read()
        filter_to_batch_merchants = build_key_prefilter(
            new_totals.select("merchant_id")
        )
        affected_ranges = Spans.around(new_totals, "tick").widened(0, window_duration)

        stored_totals = filter_to_batch_merchants(
            affected_ranges.widened(window_duration, 0).read(store, TICK_TOTALS)
        )
        window_totals = sliding_totals(
            union_by_name(stored_totals, new_totals), rule.window_minutes, rule.min_txns
        )
        detected_bursts = checkpoint_dataframe(
            rule.select(window_totals.where(affected_ranges.hold("tick")))
        )
        stale_bursts = filter_to_batch_merchants(
            affected_ranges.read(store, FAILURE_BURSTS)
        )
        if days := store.partitions_of(
            FAILURE_BURSTS, union_by_name(detected_bursts, stale_bursts)
        ):
            unchanged_bursts = store.read(FAILURE_BURSTS, days).join(
                stale_bursts, ["tick", "merchant_id"], "left_anti"
            )
            tx.replace(
                FAILURE_BURSTS, union_by_name(unchanged_bursts, detected_bursts), days
            )

    return start_batch_sink(
        events,
        store,
        checkpoint,
        write_batch,
        every,
        [make_compaction_hook(store, TICK_TOTALS)],
    )
