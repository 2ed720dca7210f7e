"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import json
import queue
import random
import threading
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOW,
    MicroBatchSource,
    ago,
    assert_matches_sql,
    at,
    data_files,
    event,
    feed_row,
    create_df,
    get_executed_plan,
    collect_rows,
    table_files,
    make_events,
)
from tillwatch import schemas
from tillwatch.operators.rollups import (
    merge_daily_partials,
    merge_minute_partials,
    with_active_merchants,
)
from tillwatch.operators.segments import merchant_segments
from tillwatch.plans import dashboards, ingest
from tillwatch.plans.backup import restore_store, snapshot_tables
from tillwatch.plans.verification import check_stored_consistency
from tillwatch.queries import intake_sql, streams_sql
from tillwatch.sources.dataset import Dataset, stream_files
from tillwatch.sources.tables import (
    DAILY_STATS,
    EVENTS,
    MERCHANTS,
    MINUTE_STATS,
    REJECTED_EVENTS,
)
from tillwatch.streaming import bursts, leaders, resends, rollups, segments, watchlist
from tillwatch.streaming.ingest import make_retention_hook, stream_ingest
from tillwatch.streaming.refresh import DEFAULT_REFRESHES, start_refresh_stream
from tillwatch.streaming.sink import make_periodic_hook
from tillwatch.streaming.spans import Spans

# Each case is (stream starter, function that reads its output from the store, reference SQL).
STREAMS = [
    (
        rollups.stream_minute_rollup,
        lambda store: with_active_merchants(
            merge_minute_partials(store.read(MINUTE_STATS))
        ),
        streams_sql.STREAM_MINUTE_ROLLUP_SQL,
    ),
    (
        rollups.stream_daily_rollup,
        lambda store: merge_daily_partials(store.read(DAILY_STATS)),
        intake_sql.DAILY_ROLLUP,
    ),
    (
        leaders.stream_top_merchants,
        lambda store: store.read(leaders.DAILY_LEADERBOARD),
        streams_sql.STREAM_TOP_MERCHANTS_SQL,
    ),
    (
        segments.stream_segment_failure_rates,
        segments.segment_failure_rates,
        streams_sql.STREAM_SEGMENT_FAILURE_RATES_SQL,
    ),
    (
        watchlist.stream_watchlist,
        lambda store: store.published.read(dashboards.WATCHLIST_TABLE_NAME),
        streams_sql.STREAM_WATCHLIST_SQL,
    ),
    (
        bursts.stream_failure_bursts,
        lambda store: store.read(bursts.FAILURE_BURSTS),
        streams_sql.STREAM_FAILURE_BURSTS_SQL,
    ),
    (
        resends.stream_drop_resends,
        lambda store: store.read(resends.UNIQUE_EVENTS),
        streams_sql.STREAM_DEDUPLICATED_EVENTS_SQL,
    ),
]


@pytest.fixture
def feed(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, schemas.EVENT_FEED)


@pytest.fixture
def events(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path, schemas.EVENTS)


def payments(store):
    consistency = check_stored_consistency(store).first()
    assert consistency.passed
    return consistency.raw_count


def delete_checkpoint_commit(source, batch_id):
    """Simulate a crash after the store commits a batch but before the checkpoint records it."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(source.checkpoint, "commits", filename).unlink()


@pytest.mark.parametrize(
    "start, read, sql", STREAMS, ids=[case[0].__name__ for case in STREAMS]
)
def test_stream_matches_sql_after_out_of_order_batches_replay_and_restart(
    spark, edge_dir, store, events, start, read, sql
):
    dataset = Dataset(spark, edge_dir)
    with store.change("test") as txn:
        txn.append(MERCHANTS, dataset.merchants)
    options = {
        segments.stream_segment_failure_rates: {
            "segments": merchant_segments(dataset.merchants, dataset.daily)
        },
        watchlist.stream_watchlist: {"clock": lambda: NOW},
    }.get(start, {})
    rows = collect_rows(dataset.events)
    random.Random(11).shuffle(rows)

    events.deliver(rows[:900])
    events.run(start, store, **options)
    delete_checkpoint_commit(events, 0)
    events.deliver(rows[900:2000], rows[2000:])
    events.run(start, store, **options)
    assert assert_matches_sql(read(store), edge_dir, sql)


def test_partially_written_batch_is_invisible_and_retried(store, feed, monkeypatch):
    feed.deliver([feed_row()])
    feed.run(stream_ingest, store)
    feed.deliver([feed_row(), feed_row(), feed_row(status=None)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "daily_rollup", None)
        feed.run(stream_ingest, store)
    assert payments(store) == 1

    restarted_query = feed.run(stream_ingest, store)
    assert [progress.batchId for progress in restarted_query.recentProgress] == [1]
    assert (payments(store), store.read(REJECTED_EVENTS).count()) == (3, 1)


def test_batch_replay_after_compaction_is_idempotent(store, feed):
    feed.deliver([feed_row()], [feed_row()])
    feed.run(stream_ingest, store, compact_every=2)
    for table in (EVENTS, MINUTE_STATS, DAILY_STATS):
        assert len(table_files(store, table)) == 1
    assert store.read(DAILY_STATS).count() == store.read(MINUTE_STATS).count() == 1

    delete_checkpoint_commit(feed, 1)
    feed.deliver([feed_row(event_time=ago(days=140))], [])
    feed.run(stream_ingest, store, compact_every=2)
    assert payments(store) == 3


def test_ingest_tolerates_malformed_json_and_out_of_range_timestamps(
    spark, store, feed
):
    # Synthetic JSON input: a valid record, one dated in the year 59000, and a truncated line.
    row = dict(zip(schemas.EVENT_FEED.names, feed_row()))
    lines = (
        json.dumps(r, default=str)
        for r in (row, row | {"event_time": 1_800_000_000_000})
    )
    text = "\n".join([*lines, '{"transaction_id": "F'])
    for name in ("first", "second"):
        (feed.folder / f"{name}.json").write_text(text)
    stream_df = stream_files(
        spark, feed.folder, schemas.EVENT_FEED, "json", files_per_batch=1
    )
    stream_ingest(
        stream_df, store, feed.checkpoint, every=None, compact_every=2
    ).awaitTermination()
    assert (payments(store), store.read(REJECTED_EVENTS).count()) == (4, 2)
    assert store.months(EVENTS) == [date(2027, 11, 1), date(9999, 12, 1)]


def test_new_checkpoint_is_treated_as_new_writer(spark, store, tmp_path_factory):
    for _ in range(2):
        feed = MicroBatchSource(
            spark, tmp_path_factory.mktemp("feed"), schemas.EVENT_FEED
        )
        feed.deliver([feed_row()])
        feed.run(stream_ingest, store)
    assert payments(store) == 2


def test_checkpoint_ahead_of_restored_store_is_rejected(store, feed, tmp_path):
    snapshot = snapshot_tables(store, tmp_path / "backups", "early")
    feed.deliver([feed_row()])
    feed.run(stream_ingest, store)
    feed.deliver([feed_row()])
    with pytest.raises(StreamingQueryException, match="the store lacks batch 0"):
        feed.run(stream_ingest, restore_store(snapshot, tmp_path / "restored"))


def test_ingest_stays_active_and_runs_maintenance_hooks(store, feed):
    hooks = [make_retention_hook(store, clock=lambda: NOW)]
    feed.deliver([feed_row(), feed_row(event_time=ago(days=200))])
    query = stream_ingest(
        feed.stream(), store, feed.checkpoint, "100 milliseconds", upkeep=hooks
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert store.months(EVENTS) == [date(2027, 11, 1)]
    assert len(store.months(DAILY_STATS)) == 2


def test_idle_feed_increases_lag_and_expires_watchlist_entry(store):
    ingest.append_events(
        store, create_df(store.spark, schemas.EVENTS, make_events("A", NOW, 30, 20))
    )
    times, metrics = iter([NOW]), queue.Queue()

    def record_metrics(store, _):
        lag_df = store.published.read(dashboards.MONITORING_TABLE_NAME).where(
            "panel = 'ingestion_lag'"
        )
        metrics.put(
            (
                lag_df.first().reading,
                store.published.read(dashboards.WATCHLIST_TABLE_NAME).count(),
            )
        )

    def clock():
        return next(times, NOW + timedelta(hours=1))

    refresh_query = start_refresh_stream(
        store, [*DEFAULT_REFRESHES, record_metrics], "100 milliseconds", clock
    )
    try:
        assert [metrics.get(timeout=120) for _ in range(2)] == [(0, 1), (3600, 0)]
    finally:
        refresh_query.stop()


def test_slow_or_failing_refresh_does_not_stop_ingest_or_later_refreshes(store, feed):
    attempts = queue.Queue()
    released = threading.Event()

    def block_then_fail(store, now):
        with store.published.exclusive():
            attempts.put(now)
            released.wait(timeout=120)
        raise OSError("made up for the test")

    refresh_query = start_refresh_stream(store, [block_then_fail], "100 milliseconds")
    try:
        attempts.get(timeout=120)
        feed.deliver([feed_row()])
        feed.run(stream_ingest, store)
        assert payments(store) == 1 and attempts.empty()
        released.set()
        assert (
            all(attempts.get(timeout=120) for _ in range(3)) and refresh_query.isActive
        )
    finally:
        released.set()
        refresh_query.stop()


def test_periodic_hook_runs_at_most_once_per_interval():
    times = [NOW + timedelta(seconds=elapsed) for elapsed in (0, 29, 30, 59, 90)]
    run_times = []
    hook = make_periodic_hook(
        run_times.append, timedelta(seconds=30), iter(times).__next__
    )
    for batch_id in range(len(times)):
        hook(batch_id)
    assert run_times == times[::2]


def test_closed_minute_window_is_emitted_once_and_drops_late_events(store, events):
    def process_batch(*times):
        events.deliver([event(time=at(f"2027-01-01T{time}")) for time in times])
        query = events.run(
            rollups.stream_closed_minutes, store, lateness="2 minutes", as_of=NOW
        )
        closed_windows = collect_rows(
            store.read(rollups.CLOSED_MINUTES), "minute_start", "txn_count"
        )
        num_open_windows = query.lastProgress.stateOperators[0].numRowsTotal
        return (
            sorted((f"{minute:%H:%M}", txns) for minute, txns in closed_windows),
            num_open_windows,
        )

    assert process_batch("10:00:10", "10:02:59") == ([], 2)
    assert process_batch("10:00:20", "10:03:00") == ([("10:00", 2)], 2)
    assert process_batch("10:00:30", "11:00:00") == (
        [("10:00", 2), ("10:02", 1), ("10:03", 1)],
        1,
    )


def test_late_successes_retract_failure_burst(store, events):
    events.deliver(make_events("A", NOW, 100, 50) + make_events("B", NOW, 100, 50))
    events.run(bursts.stream_failure_bursts, store)
    assert store.read(bursts.FAILURE_BURSTS).count() == 40
    events.deliver(make_events("A", NOW, 25, 0))
    events.run(bursts.stream_failure_bursts, store)
    assert (
        collect_rows(store.read(bursts.FAILURE_BURSTS), "merchant_id") == [("B",)] * 20
    )


def test_future_event_is_quarantined_and_does_not_advance_watermark(store, events):
    future_event = event(time=NOW + timedelta(days=1))
    on_time_batches = [[event(time=ago(minutes=age))] for age in (31, 30, 0)]
    events.deliver([future_event], *on_time_batches)
    events.run(rollups.stream_closed_minutes, store, as_of=NOW)
    assert collect_rows(store.read(rollups.CLOSED_MINUTES), "txn_count") == [(1,), (1,)]
    assert collect_rows(store.read(rollups.FUTURE_EVENTS)) == [future_event]


@pytest.mark.parametrize(
    "start, result",
    [
        (bursts.stream_failure_bursts, bursts.FAILURE_BURSTS),
        (resends.stream_drop_resends, resends.UNIQUE_EVENTS),
        (leaders.stream_top_merchants, leaders.DAILY_LEADERBOARD),
    ],
)
def test_stream_is_stateless_and_skips_unaffected_partitions(
    store, events, start, result
):
    events.deliver(
        make_events("A", at("2027-09-15"), 100, 50) + make_events("A", NOW, 100, 50)
    )
    events.run(start, store)
    for path in data_files(store.folder.path):
        if "=2027-09" in path.parent.name:
            path.write_text("made unreadable for the test")

    events.deliver(
        [event("A", at("2027-07-15")), event("A"), *make_events("B", NOW, 100, 50)]
    )
    assert events.run(start, store).lastProgress.stateOperators == []
    assert set(collect_rows(store.read(result, since=NOW.date()), "merchant_id")) == {
        ("A",),
        ("B",),
    }


def test_time_ranges_split_at_widest_gaps_and_are_pushed_down(spark, store):
    times = [
        at(f"1970-01-01T{time}")
        for time in ("00:00", "00:19", "00:45", "05:00", "09:00")
    ]
    events_df = create_df(spark, schemas.EVENTS, [event(time=time) for time in times])
    time_ranges = Spans.around(events_df, "event_time", max_spans=3)
    assert time_ranges.bounds == [(0, 3000), (18_000, 18_600), (32_400, 33_000)]
    ingest.append_events(store, events_df)
    assert "PushedFilters: [Or(Or(And(" in get_executed_plan(
        time_ranges.read(store, EVENTS)
    )


def test_heavily_duplicated_batch_is_deduplicated_into_one_file(store, events):
    events.deliver([event()] * 5000 + make_events("B", NOW, 99, 0))
    events.run(resends.stream_drop_resends, store)
    deduplicated_df = store.read(resends.UNIQUE_EVENTS)
    assert (
        deduplicated_df.count(),
        len(table_files(store, resends.UNIQUE_EVENTS)),
    ) == (100, 1)


def test_refund_promotes_merchant_from_outside_top_k(store, events):
    first_batch = [
        event("A", amount="50"),
        event("B", amount="40"),
        event("C", ago(days=1)),
    ]
    events.deliver(first_batch, [event("A", amount="-20")])
    events.run(leaders.stream_top_merchants, store, k=1)
    assert sorted(
        collect_rows(store.read(leaders.DAILY_LEADERBOARD), "merchant_id")
    ) == [("B",), ("C",)]


def test_segments_stay_fixed_across_restart(spark, store, events):
    for segment in ("Loyal", "Dormant"):
        segments_df = create_df(spark, segments.FIXED_SEGMENTS.schema, [("A", segment)])
        events.deliver([event("A")])
        events.run(segments.stream_segment_failure_rates, store, segments=segments_df)
    assert collect_rows(segments.segment_failure_rates(store), "segment", "txns") == [
        ("Loyal", 2)
    ]


def test_empty_watchlist_overwrites_previous_and_logs_refresh(store, events):
    times = iter([ago(hours=1), NOW])
    events.deliver(make_events("A", ago(hours=1), 30, 20), [event("A")])
    events.run(watchlist.stream_watchlist, store, clock=lambda: next(times))
    assert store.published.read(dashboards.WATCHLIST_TABLE_NAME).count() == 0
    refresh_log_df = store.published.read(dashboards.REFRESH_LOG)
    assert sorted(collect_rows(refresh_log_df, "as_of", "row_count")) == [
        (ago(hours=1), 1),
        (NOW, 0),
    ]
