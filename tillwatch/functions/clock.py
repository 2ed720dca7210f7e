"""UTC time buckets and windows.

Buckets are computed from epoch seconds, so results are independent of the session time zone.
Window filters compare a bare column with literals, so Parquet predicate pushdown can skip row
groups.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

GRAIN_SECONDS = {"second": 1, "minute": MINUTE, "hour": HOUR, "day": DAY}
CALENDAR_GRAINS = ("day", "week", "month", "quarter", "year")


def instant(moment: datetime | None = None) -> datetime:
    """Return ``moment`` (default now) in UTC, truncated to seconds. Naive values are UTC."""
    moment = moment or datetime.now(timezone.utc)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc).replace(microsecond=0)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, timezone.utc)


def month_range(first: date, last: date) -> list[date]:
    """Return the first day of each month from ``first`` through ``last``, inclusive."""
    start, stop = (day.year * 12 + day.month - 1 for day in (first, last))
    return [date(month // 12, month % 12 + 1, 1) for month in range(start, stop + 1)]


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def floor_date(day: Column | str, grain: str) -> Column:
    """Truncate a date to the start of its week, month, quarter or year; 'day' leaves it as is."""
    if grain not in CALENDAR_GRAINS:
        raise ValueError(
            f"the grain of a date is one of {CALENDAR_GRAINS}, not {grain!r}"
        )
    return F.to_date(day) if grain == "day" else F.trunc(day, grain)


def in_trailing_window(col_name: str, as_of: datetime, duration: timedelta) -> Column:
    """Return whether column ``col_name`` falls in ``(as_of - duration, as_of]``.

    The upper bound excludes future-dated rows caused by clock skew and allows point-in-time queries.
    """
    end, timestamp = instant(as_of), F.col(col_name)
    return (timestamp > end - duration) & (timestamp <= end)


def minute_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(timestamp))
    return F.date_format(
        F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch, "yyyy-MM-dd HH:mm"
    )
