"""Tests that each health check passes on valid data and fails on invalid data."""

from datetime import date, timedelta

import pytest

from tests.support import (
    NOW,
    TODAY,
    ago,
    at,
    data_files,
    event,
    create_df,
    collect_rows,
    daily_stats_row,
    make_events,
)
from tillwatch import schemas
from tillwatch.errors import CheckFailed
from tillwatch.operators import health
from tillwatch.operators.rollups import daily_rollup, minute_rollup
from tillwatch.plans.ingest import append_events
from tillwatch.plans.verification import (
    require_consistent,
    require_healthy,
    verify_platform,
)
from tillwatch.queries import quality
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MINUTE_STATS


def create_events_df(spark, *times):
    return create_df(spark, schemas.EVENTS, [event(time=time) for time in times])


@pytest.mark.parametrize(
    "check, age, passed",
    [
        (health.check_flow, 44, True),
        (health.check_flow, 45, False),
        (health.check_flow, -1, False),
        (health.check_lag, 29, True),
        (health.check_lag, 30, False),
        (health.check_lag, -1, False),
    ],
)
def test_freshness_thresholds(spark, check, age, passed):
    assert (
        check(create_events_df(spark, ago(seconds=age)), NOW).first().passed is passed
    )


def test_retention_check_passes_if_month_has_an_unexpired_row(spark):
    cutoff = ago(days=90)
    expired_df = create_events_df(spark, cutoff)
    mixed_df = create_events_df(spark, cutoff, cutoff + timedelta(seconds=1))
    assert collect_rows(health.check_retention(expired_df, "event_time", NOW)) == [
        (1, False)
    ]
    assert collect_rows(health.check_retention(mixed_df, "event_time", NOW)) == [
        (0, True)
    ]


def test_consistency_check_ignores_history_before_first_event_by_default(spark):
    events_df = create_events_df(spark, NOW, NOW)
    history_df = create_df(
        spark, schemas.DAILY_STATS, [daily_stats_row("A", date(2025, 1, 1), txns=7)]
    )
    input_dfs = (
        events_df,
        minute_rollup(events_df),
        daily_rollup(events_df).union(history_df),
    )
    assert collect_rows(health.check_rollup_consistency(*input_dfs)) == [
        (2, 2, 2, True)
    ]
    assert collect_rows(
        health.check_rollup_consistency(*input_dfs, date(2025, 1, 1))
    ) == [(2, 2, 9, False)]


def test_watchlist_size_check_allows_at_most_three_rows(spark):
    assert health.check_watchlist_size(spark.range(3)).first().passed
    assert not health.check_watchlist_size(spark.range(4)).first().passed


def test_file_count_check_counts_data_files_on_disk(spark, store):
    append_events(store, create_events_df(spark, NOW, ago(days=40)))
    files_df = store.files(EVENTS)
    assert len(data_files(f"{store.folder.path}/events")) == 2
    assert collect_rows(health.check_file_count(files_df, limit=3)) == [(2, True)]
    assert collect_rows(health.check_file_count(files_df, limit=2)) == [(2, False)]


def test_single_file_bulk_load_writes_one_file_per_month(spark, sample_dir):
    assert collect_rows(quality.check_file_count(spark, sample_dir)) == [(5, True)]


def test_healthy_store_fails_verification_after_direct_rollup_writes(spark, store):
    append_events(
        store,
        create_df(spark, schemas.EVENTS, make_events("A", ago(seconds=5), 120, 80)),
    )
    require_healthy(verify_platform(store, NOW).first())
    require_consistent(store)

    with store.change("bypass") as change:
        change.append(
            DAILY_STATS,
            create_df(spark, schemas.DAILY_STATS, [daily_stats_row("B", TODAY)]),
        )
        change.append(
            MINUTE_STATS, minute_rollup(create_events_df(spark, at("2027-01-01")))
        )
    with pytest.raises(
        CheckFailed, match="2 of 7 checks failed: retention, consistency"
    ):
        require_healthy(verify_platform(store, NOW).first())
    with pytest.raises(CheckFailed, match="disagree"):
        require_consistent(store)
