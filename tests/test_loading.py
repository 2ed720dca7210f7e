"""Tests that appends, upserts, backfills and the end-to-end pipeline are idempotent."""

from datetime import date

import pytest

from tests.support import (
    NOW,
    TODAY,
    collect_multiset,
    data_files,
    event,
    export_row,
    feed_row,
    create_df,
    history_row,
    collect_rows,
    daily_stats_row,
    table_files,
)
from tillwatch import schemas
from tillwatch.errors import CheckFailed
from tillwatch.plans import backfill, ingest, platform
from tillwatch.plans.verification import check_stored_consistency
from tillwatch.sources import tables
from tillwatch.sources.csv_files import export_csv
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.store import BatchId
from tillwatch.sources.tables import DAILY_STATS

MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))


@pytest.fixture
def filled(spark, store):
    rows = [daily_stats_row("old", day) for day in (MARCH, APRIL, MAY)] + [
        daily_stats_row("A", TODAY)
    ] * 2
    with store.change("test") as change:
        change.append(DAILY_STATS, create_df(spark, schemas.DAILY_STATS, rows))
    return store


@pytest.fixture(scope="module")
def exports(spark):
    history_rows = [
        history_row(day) for day in ("2025-03-01", "2025-03-01", "2025-05-01", "soon")
    ]
    merchant_rows = [export_row("A"), export_row("B", signup_date="never")]
    return create_df(spark, schemas.HISTORY, history_rows), create_df(
        spark, schemas.MERCHANT_EXPORT, merchant_rows
    )


def test_retrying_feed_batch_is_idempotent(spark, store):
    feed_df = create_df(
        spark, schemas.EVENT_FEED, [feed_row()] * 2 + [feed_row(amount=None)]
    )
    for _ in range(2):
        ingest.ingest_feed(store, feed_df, BatchId("gateway", 7))
    assert collect_rows(check_stored_consistency(store)) == [(2, 2, 2, True)]
    assert collect_rows(store.read(tables.REJECTED_EVENTS), "bad_columns") == [
        ("amount",)
    ]


def test_strict_ingest_writes_nothing_if_any_row_is_invalid(spark, store):
    files_before = data_files(store.folder.path)
    feed_df = create_df(
        spark, schemas.EVENT_FEED, [feed_row(), feed_row(status="Pending")]
    )
    with pytest.raises(Exception, match="batch refused"):
        ingest.ingest_feed(store, feed_df, strict=True)
    assert data_files(store.folder.path) == files_before


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, filled):
    unaffected_files = table_files(filled, DAILY_STATS)[:3]
    events_df = create_df(
        spark, schemas.EVENTS, [event("A", NOW, failed=True), event("B", NOW)]
    )
    for _ in range(2):
        ingest.upsert_daily_rollup(filled, events_df, BatchId("nightly", 0))
    assert table_files(filled, DAILY_STATS)[:3] == unaffected_files
    assert sorted(collect_rows(filled.read(DAILY_STATS, since=TODAY))) == [
        (TODAY, "A", 3, 1, 20),
        (TODAY, "B", 1, 0, 10),
    ]


def test_backfill_is_idempotent_and_overwrites_only_target_partitions(filled, exports):
    unaffected_files = table_files(filled, DAILY_STATS)[-2:]
    for _ in range(2):
        assert backfill.backfill_history(filled, *exports, months=[MARCH, APRIL]) == 2
        reloaded_df = filled.read(DAILY_STATS, [MARCH, APRIL])
        assert collect_rows(reloaded_df) == [(MARCH, "A", 2, 0, 20)]
        assert table_files(filled, DAILY_STATS)[-2:] == unaffected_files
        assert collect_rows(filled.read(tables.MERCHANTS), "merchant_id") == [("A",)]
        assert collect_rows(filled.read(tables.REJECTED_MERCHANTS), "bad_columns") == [
            ("signup_date",)
        ]
        rejected_df = filled.read(tables.REJECTED_HISTORY)
        assert collect_multiset(rejected_df, "bad_columns") == {
            ("transaction_date",): 2
        }


def test_backfill_commits_nothing_on_row_count_mismatch(filled, exports, monkeypatch):
    files_before = data_files(filled.folder.path)
    original_rollup = backfill.history_rollup
    monkeypatch.setattr(
        backfill, "history_rollup", lambda *args: original_rollup(*args).limit(0)
    )
    with pytest.raises(CheckFailed, match="0 of the 2 usable"):
        backfill.backfill_history(filled, *exports, months=[MARCH])
    assert data_files(filled.folder.path) == files_before


def test_merchant_export_with_conflicting_duplicates_is_rejected(spark, store):
    rows = [export_row("A", industry="Books"), export_row("A", industry="Kites")]
    with pytest.raises(CheckFailed, match="different rows for merchant 'A'"):
        backfill.replace_merchants(
            store, create_df(spark, schemas.MERCHANT_EXPORT, rows)
        )
    assert store.read(tables.MERCHANTS).count() == 0


def test_reload_rejects_rows_outside_target_partitions(spark, filled):
    files_before = data_files(filled.folder.path)
    out_of_range_df = create_df(spark, schemas.DAILY_STATS, [daily_stats_row("A", MAY)])
    with pytest.raises(Exception, match="outside the reloaded months"):
        backfill.reload_history(filled, out_of_range_df, [APRIL])
    assert data_files(filled.folder.path) == files_before


def test_history_rollup_from_csv_quarantines_invalid_rows(store, exports, tmp_path):
    export_csv(exports[0], tmp_path / "history")
    rollup_df = backfill.history_rollup_from_csv(store, tmp_path / "history")
    assert sorted(collect_rows(rollup_df)) == [
        (MARCH, "A", 2, 0, 20),
        (MAY, "A", 1, 0, 10),
    ]
    assert collect_rows(store.read(tables.REJECTED_HISTORY), "transaction_date") == [
        ("soon",)
    ]


def test_platform_resumes_after_interruption(spark, edge_dir, tmp_path, monkeypatch):
    def run_pipeline(name):
        run_dir = tmp_path / name
        return collect_multiset(
            platform.run_platform(
                Dataset(spark, edge_dir), run_dir / "store", run_dir / "progress"
            )
        )

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    for stage in ("append_events", "stream_ingest"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(platform, stage, raise_interrupt)
            run_pipeline("interrupted")
    assert (
        run_pipeline("interrupted")
        == run_pipeline("interrupted")
        == run_pipeline("undisturbed")
    )
