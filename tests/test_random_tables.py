"""Tests that the most complex queries match their reference SQL on random tables of varied size."""

import random
from datetime import date, timedelta

import pytest

from tests.support import (
    NOW,
    simulate_cluster,
    at,
    event,
    merchant,
    daily_stats_row,
    write_tables,
)
from tests.test_queries import assert_query_matches_sql

QUERIES = (
    "active_merchant_book",
    "alert_episodes",
    "burst_detection_audit",
    "burst_free_baselines",
    "detector_variants",
    "merchant_segments",
    "segment_migration",
    "tune_watchlist_threshold",
)

# Concentrate events around NOW and the midnights at the boundaries of its baseline window.
HOTSPOT_TIMESTAMPS = (
    NOW,
    *map(at, ("2027-11-13", "2027-11-19", "2027-11-20", "2027-11-21")),
)


def random_tables(rng, num_merchants):
    merchant_ids = [f"M{i}" for i in range(num_merchants)]

    def random_date():
        return date(2026, 1, 1) + timedelta(days=rng.randrange(400))

    def add_jitter(timestamp):
        return timestamp + timedelta(
            seconds=rng.choice([0, 30, 900, rng.randint(-2000, 2000)])
        )

    merchant_rows = [
        merchant(merchant_id, rng.choice([0.0, 0.01, 0.2, 1.0]), random_date())
        for merchant_id in merchant_ids
    ]
    daily_rows = [
        daily_stats_row(
            rng.choice(merchant_ids),
            random_date(),
            3,
            rng.randint(0, 3),
            rng.choice([0, 1, -3, 500]),
        )
        for _ in range(5 * num_merchants)
    ]
    event_rows, incident_rows = [], []
    for incident_id in range(20):
        merchant_id, end_time = rng.choice([*merchant_ids[:3], "unknown"]), add_jitter(
            rng.choice(HOTSPOT_TIMESTAMPS)
        )
        duration_seconds = rng.choice([1, 900, 600_000])
        failure_rate = rng.choice([0.05, 0.42, 0.9])
        for _ in range(rng.choice([20, 100, 200])):
            event_time = end_time - timedelta(seconds=rng.randrange(duration_seconds))
            event_rows.append(
                event(merchant_id, event_time, failed=rng.random() < failure_rate)
            )
        incident_rows.append(
            (
                incident_id,
                merchant_id,
                add_jitter(end_time),
                rng.choice([None, add_jitter(end_time)]),
                None,
            )
        )
    return {
        "merchants": merchant_rows,
        "daily_merchant_stats": daily_rows,
        "payment_events": event_rows,
        "incident_reports": incident_rows[::2],
    }


@pytest.mark.parametrize("size", [1, 4, 23])
def test_queries_match_reference_sql(spark, tmp_path, size):
    data_dir = write_tables(tmp_path, **random_tables(random.Random(size), size))
    with simulate_cluster(spark):
        for name in QUERIES:
            assert assert_query_matches_sql(spark, data_dir, name), name
