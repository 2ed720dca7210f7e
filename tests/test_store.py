"""Tests for the table store: plain Parquet layout, atomic commits and safe file deletion."""

import os
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.support import (
    NOW,
    TODAY,
    ago,
    data_files,
    event,
    create_df,
    reopen_as_new_process,
    merchant,
    get_executed_plan,
    collect_rows,
    table_files,
)
from tillwatch import schemas
from tillwatch.errors import ConflictError
from tillwatch.session import run_concurrently
from tillwatch.sources.files import Folder
from tillwatch.sources.store import BatchId, Store, create_store, drop_table, scan_table
from tillwatch.sources.tables import CORE_TABLES, EVENTS, MERCHANTS, Table


def merchants(spark, *merchant_ids):
    return create_df(spark, schemas.MERCHANTS, map(merchant, merchant_ids))


def put(store, *merchant_ids):
    with store.change("test") as txn:
        txn.replace(MERCHANTS, merchants(store.spark, *merchant_ids))


def add(store, *merchant_ids, batch=None):
    merchants_df = merchants(store.spark, *merchant_ids)
    store.write_once("test", batch, lambda txn: txn.append(MERCHANTS, merchants_df))


def ids(table_store):
    return sorted(
        merchant_id
        for (merchant_id,) in collect_rows(table_store.read(MERCHANTS), "merchant_id")
    )


def reopen_store(store):
    return Store(store.spark, store.folder.path)


def test_new_tables_are_empty_with_expected_schema(spark, store):
    for table in CORE_TABLES:
        df = scan_table(spark, store.folder.path, table.name)
        parquet_df = spark.read.parquet(f"{store.folder.path}/{table.name}")
        assert (
            (df.schema, df.count())
            == (parquet_df.schema, parquet_df.count())
            == (table.schema, 0)
        )
    with pytest.raises(LookupError, match="no table 'evnets'"):
        store.read("evnets")


def test_create_store_is_idempotent(spark, store):
    put(store, "A")
    files = data_files(store.folder.path)
    recreated = create_store(spark, store.folder.path)
    assert (set(recreated.tables()), data_files(store.folder.path)) == (
        set(CORE_TABLES),
        files,
    )


def test_files_are_partitioned_sorted_and_have_time_statistics(spark, store):
    rows = [
        event("B", NOW),
        event("A", NOW),
        event("A", ago(hours=1)),
        event("C", ago(days=30)),
    ]
    with store.change("test") as txn:
        txn.append(EVENTS, create_df(spark, schemas.EVENTS, rows))
    october, november = data_files(store.folder.path)
    assert (october.parent.name, november.parent.name) == (
        "month=2027-10-01",
        "month=2027-11-01",
    )
    parquet_file = pq.ParquetFile(november)
    assert parquet_file.read()["transaction_id"].to_pylist() == [
        row[0] for row in reversed(rows[:3])
    ]
    assert parquet_file.metadata.row_group(0).column(2).statistics.max == NOW
    assert (
        ">= 2027-11-01"
        in get_executed_plan(store.read(EVENTS, since=TODAY)).split("PartitionFilters")[
            1
        ]
    )
    assert store.months(EVENTS) == [date(2027, 10, 1), date(2027, 11, 1)]


def test_single_partition_write_is_split_across_tasks_only_when_large(spark, store):
    def count_files_written(num_rows):
        events_df = spark.range(0, num_rows, numPartitions=16).selectExpr(
            "sha2(string(id), 256) AS transaction_id",
            "timestamp_seconds(0) AS event_time",
            "1.00 AS amount",
            *(
                f"'' AS {c}"
                for c in ("merchant_id", "payment_method", "status", "failure_reason")
            ),
        )
        with store.change("test") as txn:
            return len(txn.append(EVENTS, events_df).read().inputFiles())

    assert count_files_written(160) == 1
    assert count_files_written(160_000) >= 3


def test_uncommitted_writes_are_invisible_and_roll_back_on_failure(spark, store):
    put(store, "old")
    files = data_files(store.folder.path)
    with pytest.raises(KeyboardInterrupt), store.change("test") as txn:
        staged_df = txn.replace(MERCHANTS, merchants(spark, "new")).read()
        assert (collect_rows(staged_df, "merchant_id"), ids(reopen_store(store))) == (
            [("new",)],
            ["old"],
        )
        raise KeyboardInterrupt
    assert (ids(store), data_files(store.folder.path)) == (["old"], files)


def test_crash_at_any_commit_step_recovers_without_loss_or_duplicates(
    spark, store, monkeypatch
):
    def write_batch(batch_number, txn):
        txn.replace(MERCHANTS, merchants(spark, f"batch {batch_number}"))
        txn.append(EVENTS, create_df(spark, schemas.EVENTS, [event()]))

    def move_or_crash(folder, source, target):
        if next(move_counter) >= attempt:
            raise KeyboardInterrupt
        original_move(folder, source, target)

    original_move = Folder.move
    for attempt in count():
        move_counter, batch = count(), (
            BatchId("nightly", attempt),
            partial(write_batch, attempt),
        )
        try:
            with monkeypatch.context() as patch:
                patch.setattr(Folder, "move", move_or_crash)
                reopen_as_new_process(store).write_once("test", *batch)
            break
        except KeyboardInterrupt:
            reopen_as_new_process(store).write_once("test", *batch)
        assert (ids(store), store.read(EVENTS).count()) == (
            [f"batch {attempt}"],
            attempt + 1,
        )
    assert attempt > 5 and store.folder.names("_staging") == []


def test_batch_writes_are_idempotent_per_writer(store):
    batches = [("east", 0), ("east", 1), ("east", 0), ("west", 0)]
    for merchant_id, batch in zip("ABAC", batches):
        add(reopen_store(store), merchant_id, batch=BatchId(*batch))
    assert ids(store) == ["A", "B", "C"]
    assert store.batches() == {"east": 1, "west": 0}


def test_write_lock_rejects_second_writer_but_allows_publishing(spark, store):
    with store.change("test") as txn:
        txn.replace(MERCHANTS, merchants(spark, "first"))
        with pytest.raises(ConflictError):
            add(reopen_store(store), "second")
        add(reopen_store(store).published, "shown")
    assert (ids(store), ids(store.published)) == (["first"], ["shown"])


def test_concurrent_writers_waiting_for_lock_commit_every_batch(spark, store):
    def write_batches(writer_id):
        blocking_store = Store(spark, store.folder.path, patience=timedelta(minutes=1))
        for _ in range(10):
            with blocking_store.exclusive():
                next_batch = BatchId(
                    writer_id, blocking_store.batches().get(writer_id, 0) + 1
                )
                assert blocking_store.write_once("test", next_batch, lambda _: None)

    run_concurrently(spark, *[partial(write_batches, "a/b=c")] * 3)
    assert store.batches() == {"a/b=c": 30}


def test_stale_write_lock_expires(store):
    store.folder.write_bytes("_writers/dead", b"")
    with pytest.raises(ConflictError):
        add(store, "A")
    os.utime(f"{store.folder.path.removeprefix('file:')}/_writers/dead", (0, 0))
    add(store, "A")
    assert ids(store) == ["A"]


def test_store_path_supports_special_characters(spark, tmp_path):
    store = create_store(spark, tmp_path / "café at 100%" / "env=test")
    with store.change("test") as txn:
        txn.append(EVENTS, create_df(spark, schemas.EVENTS, [event()]))
    assert collect_rows(store.read(EVENTS, partition_as="start"), "start") == [
        (date(2027, 11, 1),)
    ]
    assert collect_rows(store.files(EVENTS), "partition") == [(date(2027, 11, 1),)]


def test_overwrite_deletes_current_run_files_and_retires_previous_run_files(store):
    put(store, "first run")
    put(store, "first run again")
    (old_file,) = data_files(store.folder.path)
    assert store.retired_bytes() == 0

    reopened = reopen_as_new_process(store)
    old_file_bytes = old_file.stat().st_size
    add(reopened, "second run")
    put(reopened, "second run again")
    assert [path.name for path in data_files(f"{store.folder.path}/_retired")] == [
        old_file.name
    ]
    assert reopened.retired_bytes() >= old_file_bytes
    assert (ids(store), len(table_files(store, MERCHANTS))) == (["second run again"], 1)


@pytest.mark.parametrize("path", ["kept", "kept/file", "", ".."])
def test_remove_own_rejects_unowned_paths(spark, tmp_path, path):
    existing_file = tmp_path / "root" / "kept" / "file"
    existing_file.parent.mkdir(parents=True)
    existing_file.touch()
    assert not Folder(spark, tmp_path / "root").remove_own(path)
    assert existing_file.exists()


def test_remove_own_rejects_path_traversal(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    assert not folder.remove_own(f"{folder.fresh_name('own-')}/..")
    assert tmp_path.exists()


def test_empty_batch_leaves_no_directory(spark, store):
    with store.change("test") as txn:
        txn.append(EVENTS, create_df(spark, schemas.EVENTS, []))
    assert store.folder.names(EVENTS.name) == []


def test_only_non_core_tables_can_be_dropped(spark, store):
    with store.change("test") as txn:
        txn.append(replace(MERCHANTS, name="copy"), merchants(spark, "A"))
    drop_table(store, "copy")
    assert set(reopen_store(store).tables()) == set(CORE_TABLES)
    with pytest.raises(ValueError, match="core table"):
        drop_table(store, "daily_stats")


def test_move_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_bytes("one", b"first")
    folder.write_bytes("two", b"second")
    with pytest.raises(OSError, match="cannot move"):
        folder.move("two", "one")
    assert folder.read_bytes("one") == b"first"


@pytest.mark.parametrize(
    "layout", [{"name": "../up"}, {"grain": "hour"}, {"sort_by": ("colour",)}]
)
def test_invalid_table_definitions_are_rejected(layout):
    with pytest.raises(ValueError):
        Table(**{"name": "events", "schema": schemas.EVENTS, **layout})
