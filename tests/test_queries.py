"""Tests that built-in queries match their reference SQL on generated and handwritten tables."""

import inspect
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, settings, write_tables

QUERY_MODULES = (
    "intake",
    "merchants",
    "detection",
    "reports",
    "quality",
    "storage",
    "streams",
)

QUERIES = {
    name: function
    for module in (
        import_module(f"tillwatch.queries.{module_name}")
        for module_name in QUERY_MODULES
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# These are checked against invariants and tolerances in the tests for their own modules.
QUERIES_WITHOUT_SQL = {
    "approx_merchant_segments",
    "arrival_delay_percentiles",
    "check_file_count",
    "fit_decline_priors",
    "query_read_costs",
    "rfm_clusters",
}

ORDERED_QUERIES = {
    "active_merchants_per_minute",
    "anomaly_watchlist",
    "daily_failures",
    "failure_rate_by_segment",
    "failure_rate_per_minute",
    "ingestion_rate",
    "merchant_anomalies",
    "merchant_hourly_history",
    "merchants_per_segment",
    "minute_counts_from_events",
    "minute_counts_from_rollup",
    "monthly_volume",
    "monthly_volume_and_amount",
    "partition_inventory",
    "slowest_queries",
    "storage_report",
    "top_merchants_24h",
    "top_merchants_lifetime",
    "volume_per_minute",
}

LAYOUT_COLUMNS = (
    "batching_ok",
    "compressed_bytes",
    "data_files",
    "files_ok",
    "size_bytes",
    "size_mib",
    "size_text",
)


def assert_query_matches_sql(spark, data_dir, name):
    query = QUERIES[name]
    sql = getattr(import_module(f"{query.__module__}_sql"), name.upper())
    result_df = query(spark, data_dir)
    return assert_matches_sql(
        result_df, data_dir, sql, name in ORDERED_QUERIES, LAYOUT_COLUMNS
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert assert_query_matches_sql(
        spark, data_dir, name
    ), "an empty result proves nothing"


@pytest.mark.parametrize(
    "name",
    [
        "check_backfill",
        "column_compression",
        "dataset_profile",
        "detector_variants",
        "metric_query",
        "monitoring_dashboard",
        "platform_end_to_end",
        "segment_migration",
        "stream_watchlist",
        "tune_watchlist_threshold",
        "verify_platform",
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name):
    assert_query_matches_sql(spark, write_tables(tmp_path), name)


@pytest.mark.parametrize(
    "name",
    [
        "merchant_hourly_history",
        "metric_query",
        "operations_dashboard",
        "partition_inventory",
        "stream_ingest",
        "tune_watchlist_threshold",
    ],
)
def test_query_is_independent_of_session_time_zone(spark, edge_dir, name):
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_query_matches_sql(spark, edge_dir, name)
