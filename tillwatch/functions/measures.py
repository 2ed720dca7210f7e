"""Measure definitions shared by all reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schemas import FAILED, SUCCESS

# 2**13 HyperLogLog registers give a standard error near 1.1% in at most 8 KiB.
# All stored sketches must use the same precision.
SKETCH_BITS = 13


def is_failed() -> Column:
    """Return whether an event is a failed payment."""
    return F.expr(f"status = '{FAILED}'")


def row_count() -> Column:
    """Count the rows in a group."""
    return F.expr("count(*)")


def failure_count() -> Column:
    """Count the failed events in a group."""
    return F.expr(f"count_if(status = '{FAILED}')")


def total(counts: Column | str) -> Column:
    """Sum counts, returning 0 for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))


def sum_money(amounts: Column | str) -> Column:
    """Sum monetary amounts as exact decimals, returning 0 for empty input."""
    return total(amounts).cast("decimal(38,2)")


def success_amount() -> Column:
    """Return an event's amount if it succeeded, else 0, since failed charges are not revenue."""
    return F.expr(f"if(status = '{SUCCESS}', amount, 0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null on division by zero. Rates are ratios of sums, never means of rates."""
    return F.try_divide(numerator, denominator)


def merchant_sketch(condition: Column | None = None) -> Column:
    """Aggregate distinct merchants into a mergeable HLL sketch, filtered by ``condition`` if given.

    IDs are hashed first because the sketch would ignore an empty string.
    """
    id_hash = F.xxhash64("merchant_id")
    return F.hll_sketch_agg(
        id_hash if condition is None else F.when(condition, id_hash), SKETCH_BITS
    )
