"""Tests for dashboards and SQL views backed by a store."""

from datetime import timedelta
from functools import partial

import pytest

from tests.support import (
    NOW,
    ago,
    assert_matches_sql,
    at,
    event,
    create_df,
    merchant,
    collect_rows,
    table_files,
    make_events,
)
from tillwatch import schemas
from tillwatch.functions.clock import instant
from tillwatch.operators.live import ingestion_lag
from tillwatch.plans import dashboards, investigations, views
from tillwatch.plans.ingest import append_events
from tillwatch.plans.serving import read_latest_partitions, stored_anomalies
from tillwatch.queries import (
    detection_sql,
    intake_sql,
    merchants_sql,
    quality_sql,
    reports,
)
from tillwatch.queries.common import create_scratch_store
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.tables import EVENTS, MERCHANTS


def add(store, rows):
    append_events(store, create_df(store.spark, schemas.EVENTS, rows))


def test_dashboard_refresh_overwrites_previous_snapshot(store):
    add(store, make_events("A", NOW, 30, 20))
    assert sorted(
        collect_rows(dashboards.refresh_operations(store, NOW), "panel", "item", "txns")
    ) == [
        ("minutes", "2027-11-26 14:30", 30),
        ("top_merchants", "A", 30),
        ("watchlist", "A", 30),
    ]
    dashboards.refresh_operations(store, NOW + timedelta(hours=4))
    assert collect_rows(
        store.published.read(dashboards.OPERATIONS_TABLE_NAME), "panel", "as_of"
    ) == [("top_merchants", NOW + timedelta(hours=4))]


def test_watchlist_reads_previous_month_and_prunes_older_partitions(store):
    add(
        store,
        make_events("A", at("2027-10-31T23:58"), 30, 20)
        + make_events("A", at("2027-10-25"), 500, 0),
    )
    add(store, [event("A", at("2027-09-30"))])
    table_files(store, EVENTS)[0].write_text("September, made unreadable for the test")
    anomalies_df = stored_anomalies(store, at("2027-11-01T00:05"))
    assert collect_rows(anomalies_df, "txns_15m", "baseline_rate") == [
        (30, round(20 / 530, 4))
    ]


def test_ingestion_lag_skips_partition_with_only_future_events(store):
    add(
        store,
        [event(time=time) for time in (ago(seconds=-5), ago(days=70), ago(days=140))],
    )
    assert collect_rows(ingestion_lag(read_latest_partitions(store, NOW), NOW)) == [
        (70 * 86400,)
    ]


def test_run_sql_reads_current_store_state(spark, store):
    with store.change("test") as change:
        change.append(MERCHANTS, create_df(spark, schemas.MERCHANTS, [merchant("A")]))
    statement = """
        SELECT frequency, (SELECT max(txn_count) FROM minute_rollup),
               (SELECT max(row_count) FROM storage_report WHERE table_name = 'events'),
               (SELECT count(*) FROM events WHERE partition_start = '2027-11-01')
        FROM merchant_segments
    """
    for payment_count in (1, 2):
        add(store, [event("A")])
        assert collect_rows(views.run_sql(store, statement, NOW)) == [
            (payment_count,) * 4
        ]


def test_views_reflect_new_data_and_current_time_without_refresh(spark, store):
    views.register_store(store)
    with store.change("test") as change:
        change.append(MERCHANTS, create_df(spark, schemas.MERCHANTS, [merchant("A")]))
    statement = """
        SELECT frequency, (SELECT count(*) FROM payment_events),
               (SELECT sum(txn_count) FROM minute_rollup),
               (SELECT max(txns_15m) FROM merchant_anomalies)
        FROM merchant_segments
    """
    for payment_count in (20, 40):
        add(store, make_events("A", instant(), 20, 10))
        assert collect_rows(spark.sql(statement)) == [
            (payment_count // 2, payment_count, payment_count, payment_count)
        ]


@pytest.fixture(scope="module")
def edge_store(spark, edge_dir):
    dataset = Dataset(spark, edge_dir)
    return create_scratch_store(
        spark, merchants=dataset.merchants, events=dataset.events, with_rollups=True
    )


@pytest.mark.parametrize(
    "analysis, sql",
    [
        (stored_anomalies, detection_sql.MERCHANT_ANOMALIES),
        (
            partial(stored_anomalies, large_book_bytes=0),
            detection_sql.MERCHANT_ANOMALIES,
        ),
        (investigations.drilldown, detection_sql.INCIDENT_DRILLDOWN),
        (investigations.episodes, detection_sql.ALERT_EPISODES),
        (investigations.bursts, detection_sql.BURST_DETECTION_AUDIT),
        (investigations.stalls, quality_sql.INGESTION_STALLS),
        (investigations.resends, quality_sql.RESENT_EVENT_AUDIT),
        (investigations.drift, quality_sql.MERCHANT_PROFILE_DRIFT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_store_analysis_matches_reference_sql_on_source_data(
    edge_store, edge_dir, analysis, sql
):
    assert assert_matches_sql(analysis(edge_store, NOW), edge_dir, sql)


@pytest.mark.parametrize(
    "view, sql",
    {
        "minute_rollup": intake_sql.MINUTE_ROLLUP,
        "merchant_segments": merchants_sql.MERCHANT_SEGMENTS,
        "rollup_with_segments": merchants_sql.ROLLUP_WITH_SEGMENTS,
        "merchant_anomalies": detection_sql.MERCHANT_ANOMALIES,
    }.items(),
    ids=lambda value: value if value.isidentifier() else "sql",
)
def test_view_matches_reference_sql(spark, edge_dir, view, sql):
    reports.register_views(spark, edge_dir)
    assert assert_matches_sql(spark.table(view), edge_dir, sql)
