"""Tests for distributed ranks, running totals, gaps and medians against pure Python results."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest

from tests.support import NOW, simulate_cluster, create_df, collect_rows
from tillwatch.operators import ordering
from tillwatch.schemas import LONG, TIMESTAMP, columns

ROW_SCHEMA = columns(size=LONG, id=LONG, value=LONG)
SQL_SORT_KEYS = {
    "rising": "struct(value div 10 AS cell, value, id)",
    "falling": "struct(-value AS cell, value, id)",
}
PYTHON_SORT_KEYS = (lambda row: (row[2], row[1]), lambda row: (-row[2], row[1]))


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with simulate_cluster(spark):
        yield


def make_rows_with_ties(size):
    rng = random.Random(size)
    return [
        (size, row_id, rng.choice([0, rng.randrange(100)]))
        for row_id in rng.sample(range(size), size)
    ]


def expected_ntiles(rows, num_tiles=5):
    tile_numbers = sorted(i % num_tiles + 1 for i in range(len(rows)))
    tile_lookups = [
        dict(zip(sorted(rows, key=key), tile_numbers)) for key in PYTHON_SORT_KEYS
    ]
    return sorted(
        (*row, *(tile_by_row[row] for tile_by_row in tile_lookups)) for row in rows
    )


@pytest.mark.parametrize(
    "size, tiles", [(0, 5), (1, 5), (3, 5), (7, 5), (1004, 5), (100, 7)]
)
def test_ntiles_are_balanced_with_larger_tiles_first(spark, size, tiles):
    rows = make_rows_with_ties(size)
    ntiles_df = ordering.with_tiles(
        create_df(spark, ROW_SCHEMA, rows), "id", SQL_SORT_KEYS, tiles
    )
    assert sorted(collect_rows(ntiles_df)) == expected_ntiles(rows, tiles)


def test_tiles_from_boundaries_matches_ntile_for_any_group_size(spark):
    groups = [make_rows_with_ties(size) for size in (*range(1, 17), 503)]
    df = create_df(spark, ROW_SCHEMA, [row for group in groups for row in group])
    ntiles_df = ordering.tiles_from_boundaries(df, SQL_SORT_KEYS, 5, by=["size"])
    assert sorted(collect_rows(ntiles_df)) == [
        row for group in groups for row in expected_ntiles(group)
    ]


def test_row_index_spreads_skewed_sort_key_across_partitions(spark):
    # Avoid a literal value: Spark would constant-fold it and eliminate the sort.
    skewed_df = spark.range(40_000, numPartitions=2).selectExpr(
        "id div 40000 AS value", "id"
    )
    indexed_df = ordering.with_row_index(skewed_df, ["value", "id"], "position")
    rows = indexed_df.selectExpr("id = position", "spark_partition_id()").collect()
    assert all(is_correct for is_correct, _ in rows)
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 10_000


def test_row_index_is_recomputed_identically_after_cache_eviction(spark):
    indexed_df = ordering.with_row_index(
        create_df(spark, ROW_SCHEMA, make_rows_with_ties(500)), ["value", "id"], "place"
    )
    expected = indexed_df.collect()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert indexed_df.collect() == expected


def test_running_total_accumulates_across_blocks(spark):
    rows = make_rows_with_ties(200)
    totals_df = ordering.with_running_total(
        create_df(spark, ROW_SCHEMA, rows), ["id"], "value", "total", block_rows=7
    )
    expected = accumulate(value for *_, value in sorted(rows))
    assert [total for *_, total in sorted(collect_rows(totals_df))] == list(expected)


def test_consecutive_times_are_paired_across_empty_blocks(spark):
    times = [
        NOW + timedelta(seconds=offset)
        for offset in (0, 0.25, 39, 40, 41, 4000, 9000, 9001)
    ]
    df = create_df(spark, columns(time=TIMESTAMP), [(time,) for time in times * 2])
    pairs_df = ordering.pair_consecutive_times(df, "time", block_seconds=60)
    assert sorted(collect_rows(pairs_df)) == list(pairwise(times))


def test_medians_are_exact_for_odd_and_even_counts(spark):
    groups = {size: make_rows_with_ties(size) for size in range(1, 30)}
    df = create_df(
        spark, ROW_SCHEMA, [row for group in groups.values() for row in group]
    )
    medians_df = ordering.with_median(
        df.groupBy("size", "value").count(), "size", "value", "count", "median"
    )
    assert dict(collect_rows(medians_df, "size", "median")) == {
        size: statistics.median(row[2] for row in group)
        for size, group in groups.items()
    }
