"""Validate input rows and cast them to the schemas of the stored tables.

Each input has a single rule set that determines both its valid and its rejected rows, so every row
falls into exactly one of the two. Strings are never trimmed, case-folded or normalised.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.clock import floor_time
from tillwatch.functions.parsing import cents, finite_or_null, strict_date

# Maps each required column to an expression for its typed value. A null result rejects the row.
ColumnRules = Mapping[str, Column]


def _event_rules() -> ColumnRules:
    status = F.col("status")
    return {
        "transaction_id": F.col("transaction_id"),
        "merchant_id": F.col("merchant_id"),
        "event_time": floor_time("event_time", 1),
        "amount": cents(F.col("amount")),
        "payment_method": F.col("payment_method"),
        "status": F.when(status.isin(schemas.SUCCESS, schemas.FAILED), status),
    }


def _merchant_rules() -> ColumnRules:
    return {
        "merchant_id": F.col("merchant_id"),
        "industry": F.col("industry"),
        "signup_date": strict_date(F.col("signup_date")),
        "avg_ticket_size": cents(F.col("avg_ticket_size"), schemas.TICKET_DECIMAL),
        "weekly_txn_rate": finite_or_null(F.col("weekly_txn_rate")).cast("float"),
        "decline_rate": finite_or_null(F.col("decline_rate")).cast("float"),
    }


def _history_rules(months: Collection[date] | None) -> ColumnRules:
    txn_date = strict_date(F.col("transaction_date"))
    if months is not None:
        txn_date = F.when(F.trunc(txn_date, "month").isin(list(months)), txn_date)
    return {"merchant_id": F.col("merchant_id"), "transaction_date": txn_date}


def _passes(rules: ColumnRules) -> Column:
    return reduce(and_, (value.isNotNull() for value in rules.values()))


def _bad_columns(rules: ColumnRules) -> Column:
    return F.concat_ws(
        ",", *(F.when(value.isNull(), name) for name, value in rules.items())
    )


def _filter_valid_rows(
    df: DataFrame, rules: ColumnRules, strict: bool = False
) -> DataFrame:
    is_valid = _passes(rules)
    if strict:
        error_message = F.concat(
            F.lit("batch refused, a row has bad columns: "), _bad_columns(rules)
        )
        is_valid = F.assert_true(is_valid, error_message).isNull()
    return df.where(is_valid).withColumns(dict(rules))


def _filter_invalid_rows(df: DataFrame, rules: ColumnRules) -> DataFrame:
    return df.where(~_passes(rules)).withColumn("bad_columns", _bad_columns(rules))


def conform_events(
    feed: DataFrame, strict: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert valid feed rows to the events schema.

    Timestamps have second precision, amounts have cent precision, and a null ``failure_reason``
    becomes an empty string. A valid row has no nulls in the other event columns, an amount that
    fits the decimal type, and a status of exactly ``Success`` or ``Failed``. With ``strict``, an
    invalid row fails the job instead of being dropped. ``keep`` lists extra feed columns to retain.
    """
    valid_df = _filter_valid_rows(feed, _event_rules(), strict)
    return valid_df.select(*schemas.EVENTS.names, *keep).fillna({"failure_reason": ""})


def validate_events(feed: DataFrame) -> DataFrame:
    """Return the feed rows that ``conform_events`` rejects, unmodified, with ``bad_columns``."""
    return _filter_invalid_rows(feed, _event_rules())


def conform_merchants(export: DataFrame) -> DataFrame:
    """Cast valid export rows to the merchant dimension schema and drop exact duplicates."""
    return (
        _filter_valid_rows(export, _merchant_rules())
        .select(*schemas.MERCHANTS.names)
        .distinct()
    )


def validate_merchants(export: DataFrame) -> DataFrame:
    """Return the export rows that ``conform_merchants`` rejects, with their ``bad_columns``."""
    return _filter_invalid_rows(export, _merchant_rules())


def prepare_history(
    history: DataFrame, months: Collection[date] | None = None
) -> DataFrame:
    """Parse dates and flag failures for history rows with a merchant and valid date in ``months``.

    The legacy system's statuses are unreliable, so anything other than ``Failed`` counts as a
    success. A null or overflowing amount counts as 0.
    """
    is_failed = F.col("status").eqNullSafe(schemas.FAILED)
    success_amount = F.coalesce(F.when(~is_failed, cents(F.col("amount"))), F.lit(0))
    return _filter_valid_rows(history, _history_rules(months)).select(
        "transaction_id",
        "merchant_id",
        F.col("transaction_date").alias("txn_day"),
        is_failed.alias("failed"),
        success_amount.cast(schemas.AMOUNT_DECIMAL).alias("success_amount"),
    )


def validate_history(
    history: DataFrame, months: Collection[date] | None = None
) -> DataFrame:
    """Return the history rows that ``prepare_history`` rejects, with their ``bad_columns``."""
    return _filter_invalid_rows(history, _history_rules(months))
