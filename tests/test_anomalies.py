"""Tests for watchlist thresholds and time boundaries, using hand-calculated cases."""

from datetime import timedelta

import pytest

from tests.support import (
    NOW,
    TODAY,
    ago,
    at,
    event,
    create_df,
    merchant,
    collect_rows,
    daily_stats_row,
    make_events,
)
from tillwatch.operators import anomalies
from tillwatch.operators.anomalies import Detector
from tillwatch.operators.rollups import daily_rollup
from tillwatch.schemas import DAILY_STATS, EVENTS, MERCHANTS

# (window txns, window failures, baseline txns, baseline failures, configured rate, expected z-score)
CASES = {
    "clear burst": (100, 70, 1000, 70, 0.07, 18.02),
    "exactly 20 events": (20, 10, 0, 0, 0.0625, 8.08),
    "too few events": (19, 19, 0, 0, 0.0625, None),
    "too few failures": (20, 4, 0, 0, 0.005, None),
    "high but normal rate": (100, 15, 0, 0, 0.15, 0.0),
    "baseline of 49": (40, 10, 49, 2, 0.04, 6.78),
    "baseline of 50": (40, 10, 50, 2, 0.04, 2.91),
    "significant but small": (10_000, 1000, 100_000, 7000, 0.07, 11.01),
    "unknown merchant": (20, 5, 0, 0, None, 111.80),
    "always failing": (20, 20, 100, 100, 0.07, 0.0),
    "just short of 3.5": (66, 11, 0, 0, 0.0625, 3.496),
}


@pytest.fixture(scope="module")
def tables(spark):
    events, daily_stats, merchants = [], [], []
    for name, (txns, failed, baseline_txns, baseline_failed, rate, _) in CASES.items():
        events += make_events(name, ago(minutes=1), txns, failed)
        daily_stats += [
            daily_stats_row(
                name, TODAY - timedelta(days=1), baseline_txns, baseline_failed
            )
        ]
        merchants += [] if rate is None else [merchant(name, rate)]
    return (
        create_df(spark, EVENTS, events),
        create_df(spark, DAILY_STATS, daily_stats),
        create_df(spark, MERCHANTS, merchants),
    )


def test_z_scores_match_expected_values(tables):
    scores = dict(
        collect_rows(anomalies.anomaly_scores(*tables, NOW), "merchant_id", "z_score")
    )
    expected = {name: case[-1] for name, case in CASES.items() if case[-1] is not None}
    assert scores == pytest.approx(expected, abs=0.005)


def test_watchlist_requires_significance_and_minimum_lift(tables):
    anomalies_df = anomalies.merchant_anomalies(*tables, NOW)
    assert collect_rows(
        anomalies_df, "merchant_id", "industry", "baseline_source", "z_score"
    ) == [
        ("unknown merchant", "", "configured prior", 111.8),
        ("clear burst", "Books", "observed 7d", 18.02),
        ("exactly 20 events", "Books", "configured prior", 8.08),
        ("baseline of 49", "Books", "configured prior", 6.78),
        ("just short of 3.5", "Books", "configured prior", 3.5),
    ]
    top_df = anomalies.anomaly_watchlist(anomalies_df, k=1)
    assert collect_rows(top_df, "merchant_id") == [("unknown merchant",)]


@pytest.mark.parametrize(
    "detector, gained",
    [
        (Detector(pooled_error=False), "baseline of 50"),
        (Detector(min_lift=0.01), "significant but small"),
        (Detector(min_txns=19), "too few events"),
        (Detector(min_failed=4), "too few failures"),
    ],
)
def test_relaxing_each_rule_flags_one_more_merchant(tables, detector, gained):
    def get_flagged_merchants(config):
        return {
            row.merchant_id
            for row in anomalies.merchant_anomalies(*tables, NOW, config).collect()
        }

    assert get_flagged_merchants(detector) - get_flagged_merchants(Detector()) == {
        gained
    }


@pytest.mark.parametrize(
    "as_of, places",
    [
        (
            "2027-01-30T12:00:00",
            {
                "2027-01-30T12:00:01": None,
                "2027-01-30T12:00:00": (1, 0),
                "2027-01-30T11:45:01": (1, 0),
                "2027-01-30T11:45:00": (0, 1),
                "2027-01-30T00:00:00": (0, 1),
                "2027-01-23T00:00:00": (0, 1),
                "2027-01-22T23:59:59": None,
            },
        ),
        (
            "2027-01-30T00:05:00",
            {"2027-01-29T23:55:00": (1, 1), "2027-01-30T00:00:00": (1, 0)},
        ),
    ],
)
def test_window_and_baseline_overlap_only_when_window_spans_midnight(
    spark, as_of, places
):
    events_df = create_df(spark, EVENTS, [event(time, at(time)) for time in places])
    counts = anomalies.count_window_and_baseline(
        events_df, daily_rollup(events_df), at(as_of)
    ).collect()
    actual = {row.merchant_id: (row.txns_15m, row.baseline_txns) for row in counts}
    assert actual == {
        time: expected_counts
        for time, expected_counts in places.items()
        if expected_counts
    }


def test_burst_requires_100_events_and_failure_rate_above_40_percent(spark):
    rows = make_events("burst", NOW, 100, 41) + make_events("at 40%", NOW, 100, 40)
    rows += make_events("few", NOW, 99, 99)
    rows += make_events("over", ago(minutes=10), 100, 100)
    bursts_df = anomalies.failure_bursts(create_df(spark, EVENTS, rows), NOW)
    assert collect_rows(bursts_df) == [("burst", 100, 41, 0.41)]
