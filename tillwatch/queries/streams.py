"""Queries that run each streaming job to completion on an input table and return its output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import instant
from tillwatch.operators.conform import conform_events
from tillwatch.operators.rollups import (
    merge_daily_partials,
    merge_minute_partials,
    minute_rollup,
    with_active_merchants,
)
from tillwatch.operators.segments import merchant_segments
from tillwatch.plans.dashboards import WATCHLIST_TABLE_NAME
from tillwatch.queries.common import AS_OF, create_scratch_store
from tillwatch.queries.readback import sum_by_key, table_totals
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.scratch import allocate_temp_dir
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, MINUTE_STATS
from tillwatch.streaming import (
    bursts,
    ingest,
    leaders,
    resends,
    rollups,
    segments,
    watchlist,
)


def _run_stream_to_completion(
    start_query: Callable[..., StreamingQuery],
    source_df: DataFrame,
    store: Store,
    **options,
) -> Store:
    checkpoint_dir = allocate_temp_dir(store.spark)
    start_query(
        source_df, store=store, checkpoint=checkpoint_dir, every=None, **options
    ).awaitTermination()
    return store


def _read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).stream("payment_events")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream and return daily totals for the raw table and both rollups."""
    feed_df = Dataset(spark, data_dir).stream("event_feed")
    store = _run_stream_to_completion(
        ingest.stream_ingest, feed_df, create_scratch_store(spark)
    )
    return table_totals(store, "day", "txn_day")


def stream_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events into the minute rollup and return the merged result."""
    store = _run_stream_to_completion(
        rollups.stream_minute_rollup,
        _read_event_stream(spark, data_dir),
        create_scratch_store(spark),
    )
    return with_active_merchants(merge_minute_partials(store.read(MINUTE_STATS)))


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all events into the existing daily rollup and return the merged result."""
    store = create_scratch_store(spark, daily_stats=Dataset(spark, data_dir).daily)
    _run_stream_to_completion(
        rollups.stream_daily_rollup, _read_event_stream(spark, data_dir), store
    )
    return merge_daily_partials(store.read(DAILY_STATS))


def stream_late_event_corrections(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the minutes before the ``as_of`` minute that late-arriving feed events updated."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark, minute_stats=minute_rollup(data.events))
    before_df = checkpoint_dataframe(
        store.read(MINUTE_STATS).selectExpr("minute_start", "txn_count AS txns_before")
    )
    _run_stream_to_completion(
        rollups.stream_minute_rollup, conform_events(data.stream("event_feed")), store
    )
    after_df = store.read(MINUTE_STATS).selectExpr(
        "minute_start",
        "txn_count AS txns_after",
        "failed_count AS failed_after",
        "amount_sum AS amount_after",
    )
    is_past_minute = F.col("minute_start") < instant(as_of).replace(second=0)
    return (
        sum_by_key(["minute_start"], before_df, after_df)
        .where(is_past_minute)
        .where("txns_after > txns_before")
    )


def stream_closed_minutes(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "10 minutes",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return final totals per closed minute; windows within the ``lateness`` delay stay open."""
    events_df = _read_event_stream(spark, data_dir)
    store = create_scratch_store(spark)
    _run_stream_to_completion(
        rollups.stream_closed_minutes, events_df, store, lateness=lateness, as_of=as_of
    )
    return with_active_merchants(store.read(rollups.CLOSED_MINUTES))


def stream_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest watchlist published by the stream, with its clock fixed at ``as_of``."""
    store = create_scratch_store(spark, merchants=Dataset(spark, data_dir).merchants)
    _run_stream_to_completion(
        watchlist.stream_watchlist,
        _read_event_stream(spark, data_dir),
        store,
        clock=lambda: as_of,
    )
    return store.published.read(WATCHLIST_TABLE_NAME)


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick at which a merchant was in a failure burst, per the stream's final output."""
    store = _run_stream_to_completion(
        bursts.stream_failure_bursts,
        _read_event_stream(spark, data_dir),
        create_scratch_store(spark),
    )
    return store.read(bursts.FAILURE_BURSTS)


def stream_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten merchants by successful volume, as published by the stream."""
    store = _run_stream_to_completion(
        leaders.stream_top_merchants,
        _read_event_stream(spark, data_dir),
        create_scratch_store(spark),
    )
    return store.read(leaders.DAILY_LEADERBOARD)


def stream_segment_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume and failure rate of the streamed events per hour and merchant segment."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    static_segments_df = merchant_segments(data.merchants, data.daily)
    _run_stream_to_completion(
        segments.stream_segment_failure_rates,
        _read_event_stream(spark, data_dir),
        store,
        segments=static_segments_df,
    )
    return segments.segment_failure_rates(store)


def stream_deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream and return the distinct events."""
    store = _run_stream_to_completion(
        resends.stream_drop_resends,
        _read_event_stream(spark, data_dir),
        create_scratch_store(spark),
    )
    return store.read(resends.UNIQUE_EVENTS)
