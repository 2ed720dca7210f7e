"""Tests for backfill plans: inputs that saturate all cores use one shuffle and bounded tasks."""

from datetime import date

import pytest

from tests.support import (
    collect_multiset,
    get_executed_plan,
    settings,
)
from tests.test_query_plans import subtotals
from tillwatch.operators import rollups
from tillwatch.plans import backfill

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


@pytest.fixture
def plenty(spark):
    """Limit tasks to 128 keys and yield a row count large enough for two tasks per core."""
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}):
        yield 2 * 128 * spark.sparkContext.defaultParallelism


def merge_with_bucket_sizes(partials_df):
    return rollups.merge_daily_partials(
        partials_df, sizes=rollups.count_rows_per_bucket(partials_df)
    )


@pytest.mark.parametrize("count", [0, 100])
def test_small_input_is_merged_without_repartitioning(spark, count):
    partials_df = subtotals(spark, count, keys=100)
    merged_df = merge_with_bucket_sizes(partials_df)
    assert collect_multiset(merged_df) == collect_multiset(partials_df)
    assert "REPARTITION" not in get_executed_plan(merged_df)
