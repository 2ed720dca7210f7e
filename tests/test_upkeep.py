"""Tests for table maintenance: compaction, relayout, retention, repair and backups."""

from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    TODAY,
    ago,
    at,
    collect_multiset,
    data_files,
    event,
    create_df,
    reopen_as_new_process,
    collect_rows,
    daily_stats_row,
    table_files,
)
from tillwatch import schemas
from tillwatch.operators import rollups
from tillwatch.plans import backup, compaction, custom_rollups, inventory
from tillwatch.plans.ingest import append_events
from tillwatch.plans.repair import repair_rollup_drift
from tillwatch.plans.retention import (
    apply_retention,
    set_retention,
    check_stored_retention,
)
from tillwatch.queries.storage import query_read_costs
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.store import BatchId, Store
from tillwatch.sources.tables import CORE_TABLES, DAILY_STATS, EVENTS, MINUTE_STATS

JULY, AUGUST, NOVEMBER = (date(2027, month, 1) for month in (7, 8, 11))
TIMES = (
    at("2027-07-31T23:59:59"),
    at("2027-08-01"),
    ago(days=90) + timedelta(seconds=1),
    NOW,
)


def deliver(store, *times, batch=None):
    rows = [event(merchant_id, time) for time in times for merchant_id in "BA"]
    append_events(store, create_df(store.spark, schemas.EVENTS, rows * 2), batch)


def collect_core_tables(store):
    return [sorted(collect_rows(store.read(table))) for table in CORE_TABLES]


def files(store, table, *months):
    prefixes = tuple(f"{month:%Y-%m}" for month in months) or ""
    return [
        path
        for path in table_files(store, table)
        if path.parent.name[-10:].startswith(prefixes)
    ]


@pytest.fixture
def filled(store):
    for batch_number in range(2):
        deliver(store, *TIMES, batch=BatchId("gateway", batch_number))
    return store


def test_compaction_merges_partial_aggregates_and_keeps_duplicate_events(filled):
    events_df = filled.read(EVENTS)
    minute_df = rollups.with_active_merchants(rollups.minute_rollup(events_df))
    expected = (
        collect_multiset(events_df),
        collect_multiset(minute_df),
        collect_multiset(rollups.daily_rollup(events_df)),
    )
    for table in (EVENTS, MINUTE_STATS, DAILY_STATS):
        assert compaction.compact_table(filled, table) == [JULY, AUGUST, NOVEMBER]
        assert len(files(filled, table)) == 3
    minute_df = rollups.with_active_merchants(filled.read(MINUTE_STATS))
    assert (
        collect_multiset(filled.read(EVENTS)),
        collect_multiset(minute_df),
        collect_multiset(filled.read(DAILY_STATS)),
    ) == expected


def test_compaction_rewrites_only_requested_or_changed_partitions(filled):
    assert compaction.compact_table(filled, "daily_stats", [AUGUST]) == [AUGUST]
    assert compaction.compact_table(filled, "daily_stats") == [JULY, NOVEMBER]
    assert compaction.compact_table(filled, "daily_stats") == []
    deliver(filled, TIMES[0])
    assert compaction.compact_table(filled, "daily_stats") == [JULY]


@pytest.mark.parametrize("step", ["move", "merge"])
def test_failed_compaction_recovers_without_loss_or_duplicates(
    filled, monkeypatch, step
):
    expected = collect_multiset(filled.read(EVENTS))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(filled.folder, step, None)
        compaction.compact_table(filled, EVENTS)
    compaction.compact_table(reopen_as_new_process(filled), EVENTS)
    parquet_df = filled.spark.read.parquet(f"{filled.folder.path}/events").drop("month")
    assert (
        collect_multiset(filled.read(EVENTS))
        == collect_multiset(parquet_df)
        == expected
    )
    assert len(files(filled, EVENTS)) == 3


def test_small_file_compaction_skips_large_files(filled):
    files_before = files(filled, EVENTS)
    compaction.compact_small_files(filled, [EVENTS], small_bytes=100)
    assert files(filled, EVENTS) == files_before
    compaction.compact_small_files(filled, [EVENTS])
    assert len(files(filled, EVENTS)) == 3


def test_compaction_splits_skewed_partition_into_even_files(spark, store):
    events_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "string(id) AS transaction_id",
        "'hot' AS merchant_id",
        "timestamp_seconds(id * 7919 % 60000) AS event_time",
        "1.00 AS amount",
        *(f"'' AS {name}" for name in ("payment_method", "status", "failure_reason")),
    )
    append_events(store, events_df, rebalance=False)
    total_bytes = sum(path.stat().st_size for path in files(store, EVENTS))
    compaction.compact_table(store, EVENTS, file_bytes=total_bytes // 4 + 1)
    row_counts = [pq.read_metadata(path).num_rows for path in files(store, EVENTS)]
    assert sum(row_counts) == 60_000
    assert row_counts == pytest.approx([15_000] * 4, rel=0.35)


def test_partitions_over_target_file_size_are_fully_rewritten(spark, store, edge_dir):
    events_df = Dataset(spark, edge_dir).events
    for _ in range(2):
        append_events(store, events_df)
    duplicated_df = events_df.union(events_df)

    compaction.compact_table(store, DAILY_STATS, file_bytes=2000)
    assert collect_multiset(store.read(DAILY_STATS)) == collect_multiset(
        rollups.daily_rollup(duplicated_df)
    )
    assert len(files(store, DAILY_STATS, NOVEMBER)) > 1

    compaction.relayout_table(store, EVENTS, "day", file_bytes=10_000)
    rewritten_df = store.read(EVENTS, partition_as="stored_day")
    assert collect_multiset(rewritten_df.drop("stored_day")) == collect_multiset(
        duplicated_df
    )
    assert rewritten_df.where("stored_day <> date(event_time)").isEmpty()
    assert len(data_files(f"{store.folder.path}/events/day={TODAY}")) > 1


def test_writes_and_retention_use_new_layout_after_relayout(filled):
    expected = collect_multiset(filled.read(EVENTS))
    compaction.relayout_table(filled, EVENTS, "day", sort_by=["transaction_id"])
    assert collect_multiset(filled.read(EVENTS)) == expected

    deliver(Store(filled.spark, filled.folder.path), ago(days=1))
    apply_retention(filled, NOW)
    partitions = {path.parent.name for path in files(filled, EVENTS)}
    assert partitions == {
        f"day=2027-{day}" for day in ("08-01", "08-28", "11-25", "11-26")
    }
    for path in files(filled, EVENTS):
        transaction_ids = pq.ParquetFile(path).read()["transaction_id"].to_pylist()
        assert transaction_ids == sorted(transaction_ids)


def test_retention_drops_whole_partitions_without_rewriting_files(filled):
    retained_files = [
        path for path in files(filled, EVENTS) if "2027-07" not in path.parent.name
    ]
    daily_files = files(filled, DAILY_STATS)
    assert apply_retention(filled, NOW) == {
        "events": [JULY],
        "minute_stats": [JULY, AUGUST],
    }
    assert (files(filled, EVENTS), files(filled, DAILY_STATS)) == (
        retained_files,
        daily_files,
    )
    assert apply_retention(filled, NOW) == {"events": [], "minute_stats": []}
    assert apply_retention(filled, NOW, days=30) == {
        "events": [AUGUST],
        "minute_stats": [],
    }


def test_retention_period_persists_across_runs_and_removes_only_expired_files(filled):
    files_before = data_files(filled.folder.path)
    set_retention(filled, 120)
    reopened = reopen_as_new_process(filled)
    assert collect_rows(check_stored_retention(reopened, NOW)) == [(0, True)]
    assert apply_retention(reopened, NOW) == {"events": [], "minute_stats": []}
    assert data_files(filled.folder.path) == files_before

    as_of = NOW + timedelta(days=5)
    expired_files = files(reopened, EVENTS, JULY) + files(reopened, MINUTE_STATS, JULY)
    expired_bytes = sum(path.stat().st_size for path in expired_files)
    assert collect_rows(check_stored_retention(reopened, as_of)) == [(1, False)]
    assert apply_retention(reopened, as_of) == {
        "events": [JULY],
        "minute_stats": [JULY],
    }
    assert [path for path in files_before if not path.exists()] == expired_files
    assert (
        reopened.months(EVENTS) == [AUGUST, NOVEMBER]
        and reopened.retired_bytes() >= expired_bytes
    )


def test_repair_rebuilds_drifted_months_and_skips_months_with_expired_events(
    spark, filled
):
    apply_retention(filled, NOW)
    deliver(filled, TIMES[0])
    expected = collect_multiset(rollups.merge_daily_partials(filled.read(DAILY_STATS)))
    unaffected_files = files(filled, DAILY_STATS, JULY, AUGUST)
    with filled.change("bypass") as txn:
        orphan_row = daily_stats_row("A", TODAY - timedelta(days=3))
        txn.append(DAILY_STATS, create_df(spark, schemas.DAILY_STATS, [orphan_row]))

    assert repair_rollup_drift(filled, complete_from=AUGUST) == [NOVEMBER]
    assert repair_rollup_drift(filled, complete_from=AUGUST) == []
    assert (
        collect_multiset(rollups.merge_daily_partials(filled.read(DAILY_STATS)))
        == expected
    )
    assert files(filled, DAILY_STATS, JULY, AUGUST) == unaffected_files


def test_storage_reports_match_files_on_disk(filled):
    report = {row.table_name: row for row in inventory.storage_report(filled).collect()}
    for table in CORE_TABLES:
        sizes = [path.stat().st_size for path in files(filled, table)]
        assert report[table.name][2:5] == (
            len(sizes),
            sum(sizes),
            round(sum(sizes) / 2**20, 2),
        )
    partitions_df = inventory.partition_inventory(filled, NOW)
    assert collect_rows(partitions_df, "month_start", "data_files") == [
        (JULY, 2),
        (AUGUST, 2),
        (NOVEMBER, 2),
    ]


def test_column_sizes_match_parquet_footers(filled):
    row_groups = [pq.read_metadata(path).row_group(0) for path in files(filled, EVENTS)]
    expected = {
        name: sum(
            row_group.column(index).total_compressed_size for row_group in row_groups
        )
        for index, name in enumerate(EVENTS.schema.names)
    }
    sizes_df = inventory.column_compression(filled, [EVENTS])
    assert dict(collect_rows(sizes_df, "column_name", "compressed_bytes")) == expected


def test_bytes_read_increase_with_columns_scanned(spark, sample_dir):
    bytes_read = dict(
        collect_rows(query_read_costs(spark, sample_dir), "query", "bytes_read")
    )
    assert len(bytes_read) == 8 and min(bytes_read.values()) > 0
    assert (
        bytes_read["active_merchants_per_minute"]
        > bytes_read["minute_counts_from_rollup"]
    )


def test_custom_rollup_is_backfilled_updated_on_ingest_and_compacted(filled):
    spec = custom_rollups.RollupSpec(
        "days",
        "day_start",
        "day",
        sums={"asked": "amount"},
        distinct={"shops": "merchant_id"},
    )
    assert [custom_rollups.add_rollup(filled, spec) for _ in range(2)] == [True, False]
    with pytest.raises(FileExistsError):
        custom_rollups.add_rollup(filled, replace(spec, grain="hour"))

    deliver(reopen_as_new_process(filled), NOW)
    compaction.compact_small_files(filled)
    custom_rollups.require_complete_rollup(filled, "days")
    totals = sorted(collect_rows(custom_rollups.rollup_totals(filled, "days")))
    assert [row[1:] for row in totals] == [(8, 80, 2)] * 3 + [(12, 120, 2)]
    assert filled.read("days").count() == 4


def test_backup_restores_rows_layout_and_batch_ids_after_source_changes(
    filled, tmp_path
):
    compaction.relayout_table(filled, EVENTS, "day")
    expected = collect_core_tables(filled)
    snapshot = backup.snapshot_tables(filled, tmp_path / "backups", "monday")
    apply_retention(filled, NOW, days=1)
    deliver(filled, NOW)

    restored = backup.restore_store(snapshot, tmp_path / "elsewhere")
    deliver(restored, NOW, batch=BatchId("gateway", 1))
    assert collect_core_tables(restored) == expected
    assert restored.table(EVENTS).grain == "day"

    live_files = files(filled, EVENTS)
    backup.restore_table(snapshot, EVENTS, filled, "events_of_monday")
    assert (
        sorted(collect_rows(filled.read("events_of_monday")))
        == expected[CORE_TABLES.index(EVENTS)]
    )
    assert files(filled, EVENTS) == live_files


def test_backup_and_restore_reject_existing_targets_and_invalid_paths(
    spark, store, tmp_path
):
    snapshot = backup.snapshot_tables(store, tmp_path / "backups", "monday")
    with pytest.raises(FileExistsError):
        backup.snapshot_tables(store, tmp_path / "backups", "monday")
    with pytest.raises(FileExistsError):
        backup.restore_store(snapshot, store.folder.path)
    with pytest.raises(FileExistsError):
        backup.restore_table(snapshot, EVENTS, store, "events")
    with pytest.raises(FileNotFoundError):
        backup.restore_store(
            Store(spark, tmp_path / "backups" / "sunday"), tmp_path / "new"
        )
    with pytest.raises(ValueError, match="outside"):
        backup.snapshot_tables(store, f"{store.folder.path}/backups", "monday")
