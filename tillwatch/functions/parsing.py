"""Strict parsing of input values. Each function returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwatch.schemas import AMOUNT_DECIMAL

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """Parse a date in exactly ``yyyy-MM-dd`` format; a plain cast accepts padding and suffixes."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def finite_or_null(number: Column) -> Column:
    """Replace infinity and NaN with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), number)


def cents(number: Column, money: DecimalType = AMOUNT_DECIMAL) -> Column:
    """Cast a double to the ``money`` decimal type, returning null if it does not fit.

    Spark casts from the shortest decimal representation and rounds half away from zero, so 1.005
    becomes 1.01 as the sender intended, even though the nearest double is slightly below 1.005.
    """
    return finite_or_null(number).try_cast(money)
