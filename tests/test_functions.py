"""Tests for column expressions and numeric helpers."""

import math
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, create_df, collect_rows
from tillwatch.functions import clock
from tillwatch.functions.beta_binomial import log_gamma
from tillwatch.functions.formatting import readable_size, round_half_even
from tillwatch.functions.parsing import cents, strict_date
from tillwatch.schemas import LONG, TIMESTAMP, DOUBLE, STRING, columns


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, columns(value=data_type), [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression(F.col("value"))))]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(
    st.lists(
        st.floats() | st.integers(-(10**9), 10**9).map(lambda n: n / 1000), min_size=50
    )
)
def test_cents_rounds_half_up_from_shortest_decimal_repr(spark, amounts):
    expected = [
        (
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(amount) < 1e16
            else None
        )
        for amount in amounts
    ]
    assert evaluate(spark, DOUBLE, amounts, cents) == expected


def test_strict_date_parses_only_valid_dates_in_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024-02",
        "20240209",
        None,
    ]
    assert evaluate(spark, STRING, invalid, strict_date) == [None] * len(invalid)
    assert evaluate(spark, STRING, ["2024-02-29"], strict_date) == [date(2024, 2, 29)]


def test_readable_size_uses_largest_unit_and_rounds_half_up(spark):
    expected = {
        0: "0.00 B",
        1023: "1023.00 B",
        1024: "1.00 KiB",
        1152: "1.13 KiB",
        2**20 - 1: "1024.00 KiB",
        7 * 2**19: "3.50 MiB",
        9 * 2**57 - 1: "1.12 EiB",
        2**63 - 1: "8.00 EiB",
    }
    assert evaluate(spark, LONG, expected, readable_size) == list(expected.values())


def test_round_half_even_rounds_ties_to_even(spark):
    rounded = evaluate(
        spark,
        DOUBLE,
        [0.125, 0.375, -0.125],
        lambda _: F.expr(round_half_even("value", 2)),
    )
    assert rounded == [0.12, 0.38, -0.12]


def test_time_buckets_round_down_before_and_after_epoch(spark):
    times = [at("1969-12-31T23:59:59.500"), at("2027-03-01T00:00:00")]
    assert evaluate(spark, TIMESTAMP, times, clock.utc_day) == [
        date(1969, 12, 31),
        date(2027, 3, 1),
    ]
    labels = evaluate(spark, TIMESTAMP, times, clock.minute_label)
    assert labels == ["1969-12-31 23:59", "2027-03-01 00:00"]
    hours = evaluate(
        spark, TIMESTAMP, times, lambda time: clock.floor_time(time, clock.HOUR)
    )
    assert hours == [at("1969-12-31T23:00:00"), times[1]]


def test_instant_converts_to_utc_and_truncates_to_seconds():
    paris_time = datetime(2027, 1, 1, 1, 0, 0, 999, timezone(timedelta(hours=1)))
    assert (
        clock.instant(paris_time)
        == clock.instant(datetime(2027, 1, 1))
        == at("2027-01-01")
    )


def test_month_range_is_inclusive():
    months = clock.month_range(date(2026, 11, 30), date(2027, 1, 2))
    assert months == [date(2026, 11, 1), date(2026, 12, 1), date(2027, 1, 1)]


def test_log_gamma_matches_math_lgamma():
    values = np.geomspace(1e-3, 1e12, 200)
    assert log_gamma(values) == pytest.approx(
        [math.lgamma(v) for v in values], rel=1e-12, abs=1e-6
    )
