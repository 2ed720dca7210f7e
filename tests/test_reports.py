"""Tests for chart queries, report parameters and arrival delays."""

import math
from datetime import date

import pytest

from tests.support import (
    NOW,
    ago,
    simulate_cluster,
    query_duckdb,
    at,
    event,
    create_df,
    collect_rows,
)
from tillwatch.operators import live
from tillwatch.operators.charts import ChartSpec, metric_query
from tillwatch.operators.delivery import arrival_delay_percentiles
from tillwatch.operators.query_log import query_log_summary
from tillwatch.queries import quality, quality_sql
from tillwatch.schemas import EVENTS
from tillwatch.sources.dataset import Dataset

COUNT_AGGREGATE = {"txns": "count(*)"}


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        event("B", at("2027-03-31T23:59:59"), "5", failed=True),
        event("A", at("2027-04-01T00:00:00"), "7"),
        event("C", at("2027-04-01T00:59:59"), "900"),
    ]
    return create_df(spark, EVENTS, rows)


@pytest.mark.parametrize(
    "chart, expected",
    [
        (ChartSpec(COUNT_AGGREGATE), [(3,)]),
        (ChartSpec(COUNT_AGGREGATE, where=["false"]), [(0,)]),
        (
            ChartSpec(
                COUNT_AGGREGATE,
                where=["amount < 6 OR amount > 100", "status = 'Success'"],
            ),
            [(1,)],
        ),
        (
            ChartSpec(COUNT_AGGREGATE, axis="event_time", grain="hour"),
            [(at("2027-03-31T23:00"), 1), (at("2027-04-01T00:00"), 2)],
        ),
        (
            ChartSpec(
                COUNT_AGGREGATE, axis="event_time", grain="quarter", order_by=["-txns"]
            ),
            [(date(2027, 4, 1), 2), (date(2027, 1, 1), 1)],
        ),
        (
            ChartSpec(
                COUNT_AGGREGATE, group_by=["merchant_id"], order_by=["-txns"], limit=2
            ),
            [("A", 1), ("B", 1)],
        ),
        (
            ChartSpec({"No. of rows": "count(*)"}, group_by=["amount > 6 AS large"]),
            [(False, 1), (True, 2)],
        ),
        (
            ChartSpec(columns=["amount"], order_by=["-amount"], limit=None),
            [(900,), (7,), (5,)],
        ),
    ],
)
def test_metric_query_applies_chart_spec(events, chart, expected):
    assert collect_rows(metric_query(events, chart)) == expected


@pytest.mark.parametrize(
    "definition",
    [
        {},
        {"metrics": COUNT_AGGREGATE, "columns": ["amount"]},
        {"columns": ["amount"], "group_by": ["status"]},
        {"metrics": COUNT_AGGREGATE, "grain": "fortnight"},
    ],
)
def test_invalid_chart_spec_is_rejected(definition):
    with pytest.raises(ValueError):
        ChartSpec(**definition)


def test_merchant_events_start_and_end_are_optional(spark):
    events_df = create_df(
        spark, EVENTS, [event("A", ago(seconds=1)), event("A", NOW), event("a", NOW)]
    )
    assert live.merchant_events(events_df, "A").count() == 2
    assert collect_rows(
        live.merchant_events(events_df, "A", start=NOW), "event_time"
    ) == [(NOW,)]
    assert collect_rows(
        live.merchant_events(events_df, "A", end=NOW), "event_time"
    ) == [(ago(seconds=1),)]


def test_query_log_summary_filters_by_tag(spark, edge_dir):
    summary_df = query_log_summary(Dataset(spark, edge_dir).query_log, tag="ab" * 16)
    assert collect_rows(summary_df) == [("ab" * 16, 3, 9.0, 1, 1, "1.00 B")]


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    actual = sorted(collect_rows(quality.arrival_delay_percentiles(spark, data_dir)))
    expected = sorted(query_duckdb(data_dir, quality_sql.ARRIVAL_DELAYS)[1])
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    for row, (*_, delays) in zip(actual, expected):
        for quantile, estimate in zip((0.5, 0.99), row[5:]):
            min_rank = max(math.floor((quantile - 0.005) * len(delays)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(delays) + 1), len(delays))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_delay_percentiles_are_accurate_for_large_group(spark):
    feed_df = spark.range(200_000).selectExpr(
        "'gateway' AS sender_id",
        "timestamp_seconds(0) AS received_at",
        "timestamp_millis(-id) AS event_time",
    )
    with simulate_cluster(spark):
        (row,) = arrival_delay_percentiles(feed_df).collect()
    assert (row.p50_seconds, row.p99_seconds) == pytest.approx((100, 198), abs=0.2)


def test_chart_without_limit_returns_all_rows(spark):
    assert (
        metric_query(spark.range(10_050), ChartSpec(columns=["id"])).count() == 10_050
    )
