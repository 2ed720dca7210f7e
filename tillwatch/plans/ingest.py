"""Ingest events into a store, keeping the raw table and both rollups consistent."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillwatch.operators.conform import conform_events, validate_events
from tillwatch.operators.rollups import (
    daily_rollup,
    event_subtotals,
    merge_daily_partials,
    minute_rollup,
)
from tillwatch.plans.custom_rollups import list_saved_rollups
from tillwatch.session import run_concurrently
from tillwatch.sources.store import BatchId, Transaction, Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MINUTE_STATS, REJECTED_EVENTS


def add_events(change: Transaction, events: DataFrame, rebalance: bool = True) -> None:
    """Write events, then append their partial aggregates to the minute, daily and custom rollups.

    The aggregates are computed from the newly written files, so they match the stored rows exactly,
    the source is read only once, and no caching is needed.
    """
    written_df = change.append(EVENTS, events, rebalance=rebalance).read()
    rollup_writes = [
        (MINUTE_STATS, minute_rollup(written_df)),
        (DAILY_STATS, daily_rollup(written_df)),
    ]
    rollup_writes += [
        (spec.name, spec.subtotals(written_df))
        for spec in list_saved_rollups(change.store)
    ]
    run_concurrently(
        written_df.sparkSession,
        *(partial(change.append, *args) for args in rollup_writes),
    )


def add_feed(change: Transaction, feed: DataFrame, strict: bool = False) -> None:
    """Write valid feed rows as events and quarantine the invalid ones."""
    run_concurrently(
        feed.sparkSession,
        lambda: add_events(change, conform_events(feed, strict)),
        lambda: change.append(REJECTED_EVENTS, validate_events(feed)),
    )


def append_events(
    store: Store,
    events: DataFrame,
    batch: BatchId | None = None,
    rebalance: bool = True,
) -> None:
    """Append validated events and update the rollups. An already committed ``batch`` is skipped.

    Events are not deduplicated, and late events of any age go to their event-time partition.
    Bulk loads from large files can disable ``rebalance`` to avoid shuffling the raw rows.
    """
    store.write_once(
        "append", batch, lambda change: add_events(change, events, rebalance)
    )


def ingest_feed(
    store: Store, feed: DataFrame, batch: BatchId | None = None, strict: bool = False
) -> None:
    """Validate and store a feed batch. With ``strict``, any invalid row fails the whole batch."""
    store.write_once("append", batch, lambda change: add_feed(change, feed, strict))


def upsert_daily_rollup(store: Store, events: DataFrame, batch: BatchId) -> None:
    """Upsert events into the daily rollup, leaving one row per key in the affected partitions.

    Other partitions are not rewritten, and retrying a committed ``batch`` is a no-op.
    """

    def upsert(change: Transaction) -> None:
        new_partials = event_subtotals(events)
        affected_partitions = store.partitions_of(DAILY_STATS, new_partials)
        merged_df = merge_daily_partials(
            store.read(DAILY_STATS, affected_partitions), new_partials
        )
        change.replace(DAILY_STATS, merged_df, affected_partitions)

    store.write_once("upsert", batch, upsert)
