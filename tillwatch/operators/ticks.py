"""Sliding-window counts per merchant at every 30-second refresh ("tick") over all events.

Events are pre-aggregated per tick, so even the busiest merchant has at most 2,881 rows a day. Each
count yields a positive delta when it enters the window and a negative delta when it leaves. Running
sums of the deltas give every tick's totals without duplicating events across overlapping windows.
Sorting is partitioned by merchant and day, and days below the thresholds are filtered out first.

Within this module a tick is an integer index: epoch seconds divided by ``TICK_SECONDS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import DAY, MINUTE
from tillwatch.functions.measures import failure_count, is_failed, row_count
from tillwatch.session import checkpoint_dataframe

TICK_SECONDS = 30
TICKS_PER_DAY = DAY // TICK_SECONDS

MAX_BROADCAST_IDS = 2_000_000


def ticks_per_window(minutes: int) -> int:
    """Return the number of ticks in a window of the given length."""
    return minutes * MINUTE // TICK_SECONDS


def first_tick(timestamp: str = "event_time") -> Column:
    """Return the index of the first tick at or after a timestamp."""
    return F.floor((F.unix_micros(timestamp) - 1) / (TICK_SECONDS * 10**6)) + 1


def tick_to_timestamp(tick_index: Column) -> Column:
    """Convert a tick index to its timestamp."""
    return F.timestamp_seconds(tick_index * TICK_SECONDS)


def drop_low_failure_merchants(
    events: DataFrame,
    window_minutes: int,
    min_failed: int,
    max_broadcast: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Prefilter events by dropping merchants that cannot reach ``min_failed`` in any window.

    This removes most merchants and only needs the failed events, a small share of the rows. The
    remaining ids are broadcast as 8-byte hashes, so the filter runs in the scan stage. If there are
    more than ``max_broadcast``, all events are returned; downstream results are the same.
    """
    if min_failed < 1:
        return events
    id_hash = F.xxhash64("merchant_id")
    double_length_window = F.window(
        "event_time", f"{2 * window_minutes} minutes", f"{window_minutes} minutes"
    )
    failure_counts = (
        events.where(is_failed())
        .groupBy(id_hash.alias("id_hash"), double_length_window)
        .count()
    )
    candidates = checkpoint_dataframe(
        failure_counts.where(F.col("count") >= min_failed).select("id_hash").distinct()
    )
    if candidates.count() > max_broadcast:
        return events
    return events.join(
        F.broadcast(candidates), id_hash == F.col("id_hash"), "left_semi"
    )


def _tick_counts(events: DataFrame) -> DataFrame:
    """Count events per merchant, UTC day and first tick at or after the event time."""
    event_day = F.floor(F.unix_seconds("event_time") / DAY).alias("event_day")
    return events.groupBy(
        "merchant_id", event_day, first_tick().alias("first_tick")
    ).agg(row_count().alias("txns"), failure_count().alias("failed"))


def sliding_counts(
    events: DataFrame,
    window_minutes: int,
    min_txns: int,
    min_failed: int,
    baseline_days: int = 0,
) -> DataFrame:
    """Return one row per merchant and ``tick`` whose window meets both minimum counts.

    ``txns`` and ``failed`` cover the window ending at the tick. ``baseline_txns`` and
    ``baseline_failed`` cover the previous ``baseline_days`` full days plus the tick's own day up to
    the start of the window.
    """
    return _aggregate_sliding_windows(
        _tick_counts(events), window_minutes, min_txns, min_failed, baseline_days
    )


def tick_totals(events: DataFrame) -> DataFrame:
    """Count ``txns`` and ``failed`` per merchant and first ``tick``, as additive partials."""
    return events.groupBy(
        tick_to_timestamp(first_tick()).alias("tick"), "merchant_id"
    ).agg(row_count().alias("txns"), failure_count().alias("failed"))


def sliding_totals(
    partials: DataFrame, window_minutes: int, min_txns: int
) -> DataFrame:
    """Like ``sliding_counts`` without a baseline, computed from the output of ``tick_totals``."""
    tick_counts = partials.selectExpr(
        "merchant_id",
        f"floor(unix_seconds(tick) / {DAY}) AS event_day",
        f"unix_seconds(tick) div {TICK_SECONDS} AS first_tick",
        "txns",
        "failed",
    )
    return _aggregate_sliding_windows(
        tick_counts, window_minutes, min_txns, 0, 0
    ).select(*partials.columns)


def _aggregate_sliding_windows(
    tick_counts: DataFrame,
    window_minutes: int,
    min_txns: int,
    min_failed: int,
    baseline_days: int,
) -> DataFrame:
    window_ticks = ticks_per_window(window_minutes)
    meets_thresholds = f"txns >= {max(min_txns, 1)} AND failed >= {min_failed}"
    last_day = f"floor((first_tick + {window_ticks - 1}) / {TICKS_PER_DAY})"
    exploded_counts = tick_counts.selectExpr(
        "*", f"explode(sequence(event_day, {last_day})) AS day"
    )
    candidate_days = (
        _day_totals(exploded_counts, baseline_days)
        .where(meets_thresholds)
        .drop("txns", "failed")
    )

    entry_tick = f"greatest(first_tick, day * {TICKS_PER_DAY})"
    exit_tick = f"least(first_tick + {window_ticks}, (day + 1) * {TICKS_PER_DAY})"
    deltas = exploded_counts.join(candidate_days, ["merchant_id", "day"]).selectExpr(
        "*", f"stack(2, {entry_tick}, 1, {exit_tick}, -1) AS (since, sign)"
    )

    day_window = Window.partitionBy("merchant_id", "day").orderBy("since")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    window_columns = {"until": F.lead("since").over(day_window)}
    for metric in ("txns", "failed"):
        expired_today = F.expr(
            f"sum(if(sign < 0 AND day = event_day, {metric}, 0))"
        ).over(running_window)
        window_columns[metric] = F.expr(f"sum(sign * {metric})").over(running_window)
        window_columns[f"baseline_{metric}"] = (
            F.col(f"earlier_{metric}") + expired_today
        )
    intervals = deltas.withColumns(window_columns).where(
        f"until > since AND {meets_thresholds}"
    )

    ticks = intervals.withColumn("tick", F.expr("explode(sequence(since, until - 1))"))
    return ticks.select(
        tick_to_timestamp(F.col("tick")).alias("tick"),
        "merchant_id",
        "txns",
        "failed",
        "baseline_txns",
        "baseline_failed",
    )


def _day_totals(exploded_counts: DataFrame, baseline_days: int) -> DataFrame:
    """Per merchant and day, total the events in any of its windows and in the baseline days."""
    daily_totals = exploded_counts.groupBy("merchant_id", "day").agg(
        F.expr("sum(txns) AS txns"),
        F.expr("sum(failed) AS failed"),
        F.expr("sum(if(day = event_day, txns, 0)) AS own_txns"),
        F.expr("sum(if(day = event_day, failed, 0)) AS own_failed"),
    )
    baseline_window = (
        Window.partitionBy("merchant_id")
        .orderBy("day")
        .rangeBetween(-baseline_days, -1)
    )
    baseline_columns = {
        f"earlier_{metric}": (
            F.coalesce(F.sum(f"own_{metric}").over(baseline_window), F.lit(0))
            if baseline_days
            else F.lit(0)
        )
        for metric in ("txns", "failed")
    }
    return daily_totals.withColumns(baseline_columns).drop("own_txns", "own_failed")


def with_run_id(ticks: DataFrame) -> DataFrame:
    """Add ``run``, an id shared by a merchant's consecutive ticks (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy("merchant_id").orderBy("tick"))
    return ticks.withColumn(
        "run", F.unix_seconds("tick") - row_number.cast("long") * TICK_SECONDS
    )
