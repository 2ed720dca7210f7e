"""Retention for raw events and the minute rollup. The daily rollup is retained permanently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.errors import CheckFailed
from tillwatch.operators import health
from tillwatch.operators.frames import union_by_name
from tillwatch.session import run_concurrently
from tillwatch.sources.store import Transaction, Store
from tillwatch.sources.tables import EVENTS, MINUTE_STATS, Table

EXPIRING_TABLES = (EVENTS, MINUTE_STATS)


def set_retention(
    store: Store, days: int, tables: Sequence[Table | str] = EXPIRING_TABLES
) -> None:
    """Set the retention period in the metadata of the given expiring tables. Rewrites no data."""
    with store.change("retention") as change:
        for table in map(store.table, tables):
            if table.name not in (expiring.name for expiring in EXPIRING_TABLES):
                raise ValueError(f"{table.name} does not expire")
            change.declare(replace(table, retention_days=days))


def apply_retention(
    store: Store, as_of: datetime, days: int | None = None
) -> dict[str, list[date]]:
    """Drop every month whose latest row is at least ``days`` old and return those months by table.

    ``days`` defaults to each table's retention period: 90, unless changed by ``set_retention``.
    Only whole months are dropped, so nothing is rewritten; a month with any unexpired row is kept.
    Files written by this process are deleted. Files from earlier runs are moved to the store's
    ``_retired`` directory, whose reclaimable size is reported by ``Store.retired_bytes``.
    """
    with store.exclusive():
        with store.change("expire") as change:
            jobs = (
                partial(_drop_expired_partitions, change, table, as_of, days)
                for table in EXPIRING_TABLES
            )
            dropped_months = run_concurrently(store.spark, *jobs)
        check_result = check_stored_retention(store, as_of, days).first()
    if not check_result.passed:
        raise CheckFailed(
            f"the store still holds {check_result.expired_months} expired months"
        )
    return {
        table.name: months for table, months in zip(EXPIRING_TABLES, dropped_months)
    }


def check_stored_retention(
    store: Store, as_of: datetime, days: int | None = None
) -> DataFrame:
    """Count the fully expired months still on disk in either expiring table."""

    def find_expired_months(table: Table) -> DataFrame:
        retention_days = table.retention_days if days is None else days
        until = (
            health.expiry_cutoff(as_of, retention_days).date()
            + health.MAX_MONTH_DURATION
        )
        return health.expired_months(
            store.read(table, until=until), table.time_column, as_of, retention_days
        )

    expired_months = union_by_name(
        *(find_expired_months(store.table(table)) for table in EXPIRING_TABLES)
    )
    return health.check_no_expired_months(expired_months.distinct())


def _drop_expired_partitions(
    change: Transaction, table: Table, as_of: datetime, days: int | None
) -> list[date]:
    store = change.store
    retention_days = store.table(table).retention_days if days is None else days
    cutoff = health.expiry_cutoff(as_of, retention_days)
    cutoff_month = cutoff.date().replace(day=1)
    expired_months = [month for month in store.months(table) if month < cutoff_month]

    # Only the month containing the cutoff needs a scan to determine whether it has fully expired.
    if cutoff_partitions := store.partitions(table, [cutoff_month]):
        unexpired_df = store.read(table, cutoff_partitions).where(
            F.col(table.time_column) > cutoff
        )
        expired_months += [cutoff_month] if unexpired_df.isEmpty() else []
    change.drop(table, store.partitions(table, expired_months))
    return expired_months
