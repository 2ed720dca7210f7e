"""Tests that queries produce physical plans that scale to large inputs."""

import re

import pytest

from tests.support import (
    simulate_cluster,
    collect_multiset,
    get_executed_plan,
    settings,
)
from tillwatch.operators.joins import build_key_prefilter
from tillwatch.queries import detection, intake, merchants, quality, reports


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with simulate_cluster(spark), settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


def get_scan_attributes(df, attribute):
    return re.findall(rf"{attribute}: (\[.*?\]|struct<.*>)", get_executed_plan(df))


def subtotals(spark, num_rows, keys, num_partitions=1):
    return spark.range(0, num_rows, numPartitions=num_partitions).selectExpr(
        f"date_add(DATE '2026-03-01', int(id % {keys} % 20)) AS txn_day",
        f"string(id % {keys} div 20) AS merchant_id",
        "2L AS txn_count",
        "1L AS failed_count",
        "1.50 AS success_amount",
    )


@pytest.mark.parametrize(
    "query",
    [
        intake.conform_events,
        merchants.merchant_segments,
        merchants.rollup_with_segments,
        detection.merchant_anomalies,
        detection.detector_variants,
        detection.tune_watchlist_threshold,
        detection.burst_free_baselines,
        quality.check_backfill,
        quality.dataset_profile,
        quality.query_log_summary,
        reports.rolling_active_merchants,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, edge_dir, query
):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop", get_executed_plan(query(spark, edge_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        detection.merchant_anomalies,
        quality.check_lag,
        reports.ingestion_lag,
        reports.minute_counts_from_events,
        reports.minute_counts_from_rollup,
        reports.top_merchants_24h,
        quality.slowest_queries,
    ],
)
def test_lookback_filter_is_pushed_down_to_every_event_time_scan(
    spark, edge_dir, query
):
    result_df = query(spark, edge_dir)
    scans = zip(
        get_scan_attributes(result_df, "ReadSchema"),
        get_scan_attributes(result_df, "PushedFilters"),
        strict=True,
    )
    pushed_filters = [filters for schema, filters in scans if "event_time" in schema]
    assert pushed_filters and all(
        re.search(r"GreaterThan\w*\(event_time", filters) for filters in pushed_filters
    )


def test_merchant_history_pushes_down_merchant_filter_and_prunes_columns(
    spark, edge_dir
):
    result_df = reports.merchant_hourly_history(spark, edge_dir)
    assert (
        "EqualTo(merchant_id,MR00000001)"
        in get_scan_attributes(result_df, "PushedFilters")[0]
    )
    (schema,) = get_scan_attributes(result_df, "ReadSchema")
    assert re.findall(r"(\w+):", schema) == ["merchant_id", "event_time", "amount"]


@pytest.mark.parametrize(
    "query", [intake.daily_rollup, intake.minute_rollup, detection.trailing_baseline]
)
def test_rollups_use_partial_aggregation_before_single_shuffle(spark, edge_dir, query):
    _, pre_shuffle_plan = get_executed_plan(query(spark, edge_dir)).split("Exchange")
    assert "partial_" in pre_shuffle_plan


def test_merchants_per_segment_prunes_unused_columns(spark, edge_dir):
    read_schemas = get_scan_attributes(
        merchants.merchants_per_segment(spark, edge_dir), "ReadSchema"
    )
    assert read_schemas and not any("industry" in schema for schema in read_schemas)


def test_rollup_with_segments_supports_predicate_pushdown_and_column_pruning(
    spark, edge_dir
):
    reports.register_views(spark, edge_dir)
    view_df = spark.table("rollup_with_segments")
    for rollup_df in (view_df, merchants.rollup_with_segments(spark, edge_dir)):
        result_df = rollup_df.where("txn_day = DATE '2027-01-01'").select(
            "segment", "txn_count"
        )
        assert (
            "EqualTo(txn_day,2027-01-01)"
            in get_scan_attributes(result_df, "PushedFilters")[0]
        )
        assert "success_amount" not in get_scan_attributes(result_df, "ReadSchema")[0]


def test_industry_priors_use_broadcast_join(spark, edge_dir):
    plan = get_executed_plan(detection.fit_decline_priors(spark, edge_dir))
    assert re.search(r"BroadcastHashJoin \[industry.*BuildRight", plan)


def test_small_reports_coalesce_and_sort_after_single_shuffle(spark, edge_dir):
    for query in (reports.merchant_hourly_history, reports.monthly_volume_and_amount):
        _, pre_shuffle_plan = get_executed_plan(query(spark, edge_dir)).split(
            "Exchange"
        )
        assert "partial_" in pre_shuffle_plan and "Coalesce" not in pre_shuffle_plan


def test_top_n_queries_apply_limit_before_shuffle(spark, edge_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        reports.top_merchants_lifetime(spark, edge_dir)
    )
    per_quarter_df = reports.top_merchants_per_quarter(spark, edge_dir)
    assert re.search("WindowGroupLimit.*Partial", get_executed_plan(per_quarter_df))


@pytest.mark.parametrize("limits, kept", [((9, 9), 3), ((9, 1), 3), ((2, 1), 100)])
def test_key_prefilter_keeps_all_matching_rows_without_shuffle(spark, limits, kept):
    df = spark.range(100).selectExpr("string(id) AS merchant_id")
    filtered_df = build_key_prefilter(df.limit(3), *limits)(df)
    assert collect_multiset(filtered_df) == collect_multiset(df.limit(kept))
    assert "hashpartitioning" not in get_executed_plan(filtered_df)
