"""Tests comparing the watchlist backtest with brute-force counts and the live watchlist."""

import random
from datetime import timedelta
from itertools import product

import pytest

from tests.support import (
    NOW,
    simulate_cluster,
    at,
    collect_multiset,
    event,
    create_df,
    merchant,
    collect_rows,
    make_events,
)
from tillwatch.functions.clock import start_of_day
from tillwatch.operators import backtest, ticks
from tillwatch.operators.anomalies import Detector, merchant_anomalies
from tillwatch.operators.rollups import daily_rollup
from tillwatch.schemas import EVENTS, MERCHANTS
from tillwatch.sources.dataset import Dataset


def test_sliding_counts_match_brute_force_at_each_tick(spark):
    rng = random.Random(3)
    start = at("2027-01-01")
    window = timedelta(minutes=2)
    rows = [
        event(
            rng.choice("AB"),
            start
            + timedelta(days=rng.randrange(4), seconds=rng.randrange(-40, 40) * 7.5),
            failed=rng.random() < 0.4,
        )
        for _ in range(400)
    ]

    def count_txns_and_failures(event_rows):
        return len(event_rows), sum(row[5] == "Failed" for row in event_rows)

    expected = []
    for day, step in product(range(4), range(-12, 20)):
        tick = start + timedelta(days=day, seconds=30 * step)
        day_start = start_of_day(tick.date())
        for merchant_id in "AB":
            merchant_rows = [
                row
                for row in rows
                if row[1] == merchant_id and row[2] >= day_start - timedelta(days=2)
            ]
            txns, failed = count_txns_and_failures(
                [row for row in merchant_rows if tick - window < row[2] <= tick]
            )
            baseline = count_txns_and_failures(
                [
                    row
                    for row in merchant_rows
                    if row[2] < day_start or row[2] <= tick - window
                ]
            )
            expected += (
                [(tick, merchant_id, txns, failed, *baseline)]
                if txns >= 4 and failed >= 2
                else []
            )

    with simulate_cluster(spark):
        actual_df = ticks.sliding_counts(
            create_df(spark, EVENTS, rows), 2, 4, 2, baseline_days=2
        )
        assert sorted(collect_rows(actual_df)) == expected


@pytest.mark.parametrize(
    "tick", ["2027-11-26T14:30:00", "2027-11-20T00:00:00", "2027-11-01T00:14:30"]
)
def test_backtest_matches_live_watchlist_at_same_tick(spark, edge_dir, tick):
    dataset = Dataset(spark, edge_dir)
    live_df = merchant_anomalies(
        dataset.events, daily_rollup(dataset.events), dataset.merchants, at(tick)
    )
    backtest_df = backtest.watchlist_backtest(dataset.events, dataset.merchants)
    expected = collect_multiset(live_df.drop("industry"))
    assert (
        expected
        and collect_multiset(
            backtest_df.where(backtest_df.tick == at(tick)).drop("tick")
        )
        == expected
    )


def test_drops_low_failure_merchants_only_when_candidates_fit_broadcast_limit(spark):
    boundary_rows = make_events("loud", at("2027-01-01T00:14:59"), 3, 3)
    boundary_rows += make_events("loud", at("2027-01-01T00:15:00"), 2, 2)
    events_df = create_df(
        spark,
        EVENTS,
        [*boundary_rows, event("loud", NOW), *make_events("quiet", NOW, 50, 4)],
    )
    assert collect_multiset(
        ticks.drop_low_failure_merchants(events_df, 15, 5), "merchant_id"
    ) == {("loud",): 6}
    assert (
        ticks.drop_low_failure_merchants(events_df, 15, 5, max_broadcast=0) is events_df
    )


def test_episodes_split_on_one_tick_gap_but_not_at_midnight(spark):
    rows = make_events("A", at("2027-01-01T23:55:00"), 20, 20)
    rows += make_events("A", at("2027-01-02T00:10:30"), 20, 20)
    backtest_df = backtest.watchlist_backtest(
        create_df(spark, EVENTS, rows), create_df(spark, MERCHANTS, [merchant("A")])
    )
    episodes = collect_rows(
        backtest.alert_episodes(backtest_df),
        "first_tick",
        "last_tick",
        "ticks",
        "peak_tick",
    )
    assert sorted(episodes) == [
        (
            at("2027-01-01T23:55:00"),
            at("2027-01-02T00:09:30"),
            30,
            at("2027-01-01T23:55:00"),
        ),
        (
            at("2027-01-02T00:10:30"),
            at("2027-01-02T00:25:00"),
            30,
            at("2027-01-02T00:10:30"),
        ),
    ]


def test_rejects_variants_with_different_windows(spark):
    variants = {
        "usual": backtest.DetectorVariant(),
        "slow": backtest.DetectorVariant(Detector(window_minutes=30)),
    }
    with pytest.raises(ValueError, match="must share"):
        backtest.detector_variants(
            create_df(spark, EVENTS, []), create_df(spark, MERCHANTS, []), variants
        )
