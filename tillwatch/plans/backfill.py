"""Load the merchant dimension and backfill historical months. All jobs are idempotent."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.errors import CheckFailed
from tillwatch.functions.clock import month_range
from tillwatch.functions.measures import total
from tillwatch.operators import conform
from tillwatch.operators.rollups import count_rows_per_bucket, history_rollup
from tillwatch.session import run_concurrently
from tillwatch.sources.csv_files import read_csv
from tillwatch.sources.store import Transaction, StagedWrite, Store
from tillwatch.sources.tables import (
    DAILY_STATS,
    MERCHANTS,
    REJECTED_HISTORY,
    REJECTED_MERCHANTS,
)

# The 24 months before the live stream began.
HISTORY_MONTHS = tuple(month_range(date(2024, 7, 1), date(2026, 6, 1)))


def _load_merchants(transaction: Transaction, export: DataFrame) -> None:
    """Write the dimension and its quarantine table. Fail on duplicate ids, which fan out joins."""
    staged, _ = run_concurrently(
        export.sparkSession,
        lambda: transaction.replace(MERCHANTS, conform.conform_merchants(export)),
        lambda: transaction.replace(
            REJECTED_MERCHANTS, conform.validate_merchants(export)
        ),
    )
    if (
        duplicate := staged.read()
        .groupBy("merchant_id")
        .count()
        .where("count > 1")
        .first()
    ):
        raise CheckFailed(
            f"the export has different rows for merchant {duplicate.merchant_id!r}"
        )


def _replace_daily_partitions(
    transaction: Transaction, daily: DataFrame, months: Collection[date]
) -> StagedWrite:
    return transaction.replace(
        DAILY_STATS, daily, transaction.store.partitions(DAILY_STATS, months)
    )


def _distinct_month_starts(months: Collection[date]) -> list[date]:
    return sorted({month.replace(day=1) for month in months})


def replace_merchants(store: Store, export: DataFrame) -> None:
    """Overwrite the merchant dimension with an export's valid rows and quarantine the rest."""
    with store.change("load") as transaction:
        _load_merchants(transaction, export)


def reload_history(store: Store, daily: DataFrame, months: Collection[date]) -> None:
    """Overwrite ``months`` of the daily rollup with ``daily``, clearing months that have no rows.

    A row outside those months fails the job, since every rerun would duplicate it.
    """
    months = _distinct_month_starts(months)
    in_months = F.trunc("txn_day", "month").isin(months)
    validated = daily.where(
        F.assert_true(in_months, "a row lies outside the reloaded months").isNull()
    )
    with store.change("load") as transaction:
        _replace_daily_partitions(transaction, validated, months)


def backfill_history(
    store: Store,
    history: DataFrame,
    export: DataFrame,
    months: Collection[date] = HISTORY_MONTHS,
) -> int:
    """Overwrite the merchant dimension and rebuild ``months`` of the daily rollup from ``history``.

    History is written directly to the rollup, because raw events that old would expire immediately.
    Nothing is committed unless the written ``txn_count`` total equals the valid source row count,
    which is returned. Rejected rows overwrite the previous run's quarantine.
    """
    months = _distinct_month_starts(months)
    with store.change("load") as transaction:

        def load_and_count() -> tuple[int, int]:
            bucket_sizes = count_rows_per_bucket(
                conform.prepare_history(history, months)
            )
            staged = _replace_daily_partitions(
                transaction, history_rollup(history, months, bucket_sizes), months
            )
            return staged.read().agg(total("txn_count")).first()[0], sum(
                bucket_sizes.values()
            )

        (written_count, valid_count), *_ = run_concurrently(
            store.spark,
            load_and_count,
            lambda: transaction.replace(
                REJECTED_HISTORY, conform.validate_history(history, months)
            ),
            lambda: _load_merchants(transaction, export),
        )
        if written_count != valid_count:
            raise CheckFailed(
                f"the rollup holds {written_count} of the {valid_count} usable history rows"
            )
    return valid_count


def history_rollup_from_csv(store: Store, path: str) -> DataFrame:
    """Aggregate history CSV files into daily totals and quarantine the rejected rows."""
    history = read_csv(store.spark, path, schemas.HISTORY)
    with store.change("load") as transaction:
        transaction.replace(REJECTED_HISTORY, conform.validate_history(history))
    return history_rollup(history)
