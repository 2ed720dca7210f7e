"""Backups and restores. A backup is itself a store, so it can be queried like the live one."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from tillwatch.errors import CheckFailed
from tillwatch.session import run_concurrently
from tillwatch.sources.store import BatchId, Transaction, Store
from tillwatch.sources.tables import Table


def snapshot_tables(store: Store, backup_root: str, name: str) -> Store:
    """Copy a consistent snapshot of all tables to a new backup ``name`` under ``backup_root``.

    The backup is committed only after all row counts are verified. The store is locked against
    writes during the copy, so a running ingest blocks between micro-batches.
    """
    backup = Store(store.spark, f"{backup_root}/{name}")
    if store.folder.contains(backup.folder):
        raise ValueError("a backup must lie outside the store that it protects")
    return _copy_store(store, backup, "backup")


def restore_store(backup: Store, root: str) -> Store:
    """Restore all tables of a backup into the empty location ``root``.

    Stop ingestion first. The backup includes ingest progress, so a stream that was stopped for the
    backup resumes from its checkpoint. A stream that has advanced past the backup is rejected, to
    prevent a gap in the data.
    """
    return _copy_store(backup, Store(backup.spark, root), "restore")


def restore_table(backup: Store, table: Table | str, store: Store, name: str) -> None:
    """Restore one backup table into ``store`` under a new ``name``, alongside the live table."""
    with backup.exclusive(), store.change("restore") as transaction:
        if store.has(name):
            raise FileExistsError(f"the store already has a table {name!r}")
        _copy_table(backup, getattr(table, "name", table), transaction, name)


def _copy_store(source: Store, target: Store, operation: str) -> Store:
    if not source.tables():
        raise FileNotFoundError(f"there are no tables in {source.folder.path}")
    with source.exclusive(), target.change(operation) as transaction:
        if target.tables():
            raise FileExistsError(f"{target.folder.path} already holds tables")
        table_names = [table.name for table in source.tables()]
        run_concurrently(
            target.spark,
            *(partial(_copy_table, source, n, transaction, n) for n in table_names),
        )
        for progress in source.batches().items():
            transaction.finish(BatchId(*progress))
    return target


def _copy_table(source: Store, name: str, change: Transaction, new_name: str) -> None:
    """Copy a table without a shuffle, since its files are already partitioned and sized."""
    df = source.read(name)
    staged = change.replace(
        replace(source.table(name), name=new_name), df, rebalance=False
    )
    expected_count, actual_count = run_concurrently(
        source.spark, df.count, staged.read().count
    )
    if actual_count != expected_count:
        raise CheckFailed(
            f"the copy of {name} has {actual_count} rows instead of {expected_count}"
        )
