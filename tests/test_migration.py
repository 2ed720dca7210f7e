"""Tests for segment migration, which avoids shuffling one row per merchant and month."""

from collections import Counter
from datetime import date

import pytest

from tests.support import (
    collect_multiset,
    create_df,
    merchant,
    collect_rows,
    daily_stats_row,
)
from tillwatch.operators import migration, segments
from tillwatch.schemas import DAILY_STATS, MERCHANTS

MONTHS = [date(2026, month, 1) for month in range(1, 7)]
MERCHANT_COUNT = 1000


@pytest.fixture(scope="module")
def mostly_idle(spark):
    """Return merchant and daily stats DataFrames with only ten active merchants per month."""
    merchant_rows = [merchant(f"M{i}") for i in range(MERCHANT_COUNT)]
    daily_rows = [daily_stats_row(f"M{i * 7}", MONTHS[i % 6], i + 1) for i in range(60)]
    return create_df(spark, MERCHANTS, merchant_rows), create_df(
        spark, DAILY_STATS, daily_rows
    )


def test_splitting_ties_at_zero_preserves_sort_order(spark):
    rfm_df = spark.range(600).selectExpr(
        "nullif(string(id % 401), '0') AS merchant_id",
        "1L AS recency_days",
        "id % 3 - 1 AS frequency",
        "CAST(array(-5, -0.01, 0, 0.01, 5)[int(id % 5)] AS decimal(38,2)) AS monetary",
    )
    id_range_df = segments.with_id_range(rfm_df).coalesce(1)
    for score, sort_key in segments.SCORE_ORDERS.items():
        sort_keys_df = id_range_df.selectExpr(
            f"{sort_key} AS key", f"{segments.SPLIT_SCORE_ORDERS[score]} AS split"
        )
        assert collect_rows(sort_keys_df.orderBy("split")) == collect_rows(
            sort_keys_df.orderBy("key")
        )


def test_counts_null_and_duplicate_ids_and_includes_undated_payments_from_first_month(
    spark,
):
    first_month, second_month = MONTHS[0], MONTHS[2]
    merchant_rows = [
        merchant("A"),
        merchant("A"),
        merchant(None),
        merchant("unsigned", signup=None),
    ]
    merchant_rows += [
        merchant("B"),
        merchant("C"),
        merchant("late", signup=second_month),
    ]
    daily_rows = [
        daily_stats_row(None, first_month, 5, amount="50.00"),
        daily_stats_row("B", None, 3, amount="30.00"),
        daily_stats_row("late", first_month, 9, amount="90.00"),
        daily_stats_row("C", second_month),
        daily_stats_row("unknown", second_month),
    ]
    input_dfs = create_df(spark, MERCHANTS, merchant_rows), create_df(
        spark, DAILY_STATS, daily_rows
    )
    assert collect_multiset(migration.segment_migration(*input_dfs)) == Counter(
        [
            (first_month, "None", "Dormant", 1),
            (first_month, "Dormant", "Dormant", 1),
            (first_month, "None", "Needs Attention", 1),
            (first_month, "None", "Champions", 2),
            (second_month, "Dormant", "Dormant", 2),
            (second_month, "Needs Attention", "New", 1),
            (second_month, "Champions", "Needs Attention", 1),
            (second_month, "Champions", "Loyal", 1),
            (second_month, "None", "Champions", 1),
        ]
    )
