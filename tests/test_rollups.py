"""Tests that rollup totals do not depend on how events are split into batches."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import NOW, TODAY, collect_multiset, event, create_df, collect_rows
from tillwatch.operators import rollups
from tillwatch.operators.frames import union_by_name
from tillwatch.schemas import DAILY_STATS, EVENTS
from tillwatch.sources.dataset import Dataset


def test_merchant_in_two_batches_is_counted_once(spark):
    first_batch_df = create_df(
        spark,
        EVENTS,
        [event("A", amount="10.00"), event("B", amount="5.00", failed=True)],
    )
    late_batch_df = create_df(spark, EVENTS, [event("A", amount="2.50", failed=True)])

    minute_df = rollups.merge_minute_partials(
        union_by_name(*map(rollups.minute_rollup, (first_batch_df, late_batch_df)))
    )
    assert collect_rows(rollups.with_active_merchants(minute_df)) == [
        (NOW.replace(second=0), 3, 2, Decimal("17.50"), 2)
    ]
    daily_df = rollups.merge_daily_partials(
        union_by_name(*map(rollups.daily_rollup, (first_batch_df, late_batch_df)))
    )
    assert sorted(collect_rows(daily_df)) == [
        (TODAY, "A", 2, 1, 10),
        (TODAY, "B", 1, 1, 0),
    ]


def test_merged_partial_aggregates_match_single_pass_rollup(spark, edge_dir):
    events_df = Dataset(spark, edge_dir).events
    batches = [
        events_df.where(F.pmod(F.hash("transaction_id"), 3) == bucket)
        for bucket in range(3)
    ]

    daily_df = rollups.merge_daily_partials(
        union_by_name(*map(rollups.daily_rollup, batches))
    )
    assert collect_multiset(daily_df) == collect_multiset(
        rollups.daily_rollup(events_df)
    )
    assert collect_multiset(daily_df) == collect_multiset(
        rollups.merge_daily_partials(rollups.event_subtotals(events_df))
    )

    minute_df = rollups.merge_minute_partials(
        union_by_name(*map(rollups.minute_rollup, batches))
    )
    single_pass_df = rollups.minute_rollup(events_df)
    actual_df, expected_df = map(
        rollups.with_active_merchants, (minute_df, single_pass_df)
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)


def test_upsert_outcomes_has_one_row_per_post_upsert_key(spark):
    def create_rollup_df(*merchant_ids):
        rows = [
            (TODAY, merchant_id, 1, 0, Decimal("10.00")) for merchant_id in merchant_ids
        ]
        return create_df(spark, DAILY_STATS, rows)

    before_df = create_rollup_df("A", "B", "gone", None)
    after_df = create_rollup_df("A", "B", "B", "C", None)
    assert collect_multiset(rollups.upsert_outcomes(before_df, after_df)) == {
        (TODAY, "A", 1, 0, 10, "unchanged"): 1,
        (TODAY, "B", 2, 0, 20, "updated"): 1,
        (TODAY, "C", 1, 0, 10, "inserted"): 1,
        (TODAY, None, 1, 0, 10, "inserted"): 1,
    }


def test_empty_merchant_id_counts_as_active_merchant(spark):
    minute_df = rollups.minute_rollup(create_df(spark, EVENTS, [event("")]))
    assert rollups.with_active_merchants(minute_df).first().active_merchants == 1
