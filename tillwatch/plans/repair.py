"""Rebuild the months in which the daily rollup has drifted from the raw events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillwatch.errors import CheckFailed
from tillwatch.operators.health import rollup_drift
from tillwatch.operators.rollups import daily_rollup
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS


def repair_rollup_drift(store: Store, complete_from: date) -> list[date]:
    """Rebuild and return the months in which any daily count differs from the raw event count.

    ``complete_from`` is the date from which the raw table contains every payment. Months that
    start earlier are skipped even if they received late events, as are months with no events:
    rebuilding them would erase history that exists only in the rollup.
    """
    with store.change("repair") as change:
        complete_months = [
            month for month in store.months(EVENTS) if month >= complete_from
        ]
        dfs = (
            store.read(table, store.partitions(table, complete_months))
            for table in (EVENTS, DAILY_STATS)
        )
        if drifted_months := _find_drifted_months(*dfs):
            events = store.read(EVENTS, store.partitions(EVENTS, drifted_months))
            stale_partitions = store.partitions(DAILY_STATS, drifted_months)
            rebuilt = change.replace(
                DAILY_STATS, daily_rollup(events), stale_partitions
            )
            if unrepaired_months := _find_drifted_months(events, rebuilt.read()):
                raise CheckFailed(
                    f"the rollup still differs in the months {unrepaired_months}"
                )
    return drifted_months


def _find_drifted_months(events: DataFrame, daily_stats: DataFrame) -> list[date]:
    mismatched_days = (
        rollup_drift(events, daily_stats)
        .where("raw_count <> rollup_txns")
        .select("txn_day")
    )
    return sorted({day.replace(day=1) for (day,) in mismatched_days.collect()})
