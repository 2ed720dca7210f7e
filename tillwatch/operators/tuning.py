"""Tune the watchlist's z-score threshold against operator-reported incidents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.clock import instant
from tillwatch.functions.measures import safe_divide, row_count, total
from tillwatch.operators.anomalies import Detector
from tillwatch.operators.backtest import watchlist_backtest
from tillwatch.operators.frames import union_by_name, pad_missing_groups
from tillwatch.operators.ticks import TICK_SECONDS, first_tick

Z_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0, 5.5, 6.0)

# Assumed duration of an incident that has no end time yet.
OPEN_INCIDENT_DURATION = timedelta(minutes=7)


def tune_watchlist_threshold(
    events: DataFrame,
    merchants: DataFrame,
    incidents: DataFrame,
    test_from: datetime,
    thresholds: Sequence[float] = Z_THRESHOLDS,
    detector: Detector = Detector(),
) -> DataFrame:
    """Evaluate z-score thresholds against incidents, with a train/test split at ``test_from``.

    Thresholds have one decimal place. ``f1`` combines precision (the share of alerts that match an
    incident) and recall (the share of incidents detected). The threshold with the best ``train``
    score is marked ``chosen``; ties go to the higher threshold.
    """
    backtest = watchlist_backtest(
        events, merchants, replace(detector, min_z=min(thresholds))
    )
    grace_period = timedelta(minutes=detector.window_minutes)
    matches = _match_alerts_to_incidents(
        _build_timeline(backtest, incidents, grace_period, instant(test_from)),
        thresholds,
    )
    counts = (
        pad_missing_groups(matches, threshold=thresholds, phase=("train", "test"))
        .groupBy(F.col("threshold").cast("decimal(2,1)").alias("threshold"), "phase")
        .agg(
            F.expr("count_if(is_alert) AS alerts"),
            F.expr("count_if(is_alert AND matched) AS true_alerts"),
            total("reports").alias("reports"),
            total(F.expr("if(matched, reports, 0)")).alias("caught_reports"),
        )
    )
    # Divide integer terms only once, so floating-point rounding cannot break a tie in F1.
    f1 = safe_divide(
        F.expr("2 * true_alerts * caught_reports"),
        F.expr("true_alerts * reports + caught_reports * alerts"),
    )
    best_threshold = F.expr(
        "max_by(threshold, if(phase = 'train', struct(f1, threshold), NULL)) OVER ()"
    )
    scored = counts.withColumn("f1", F.coalesce(f1, F.lit(0.0)))
    return scored.withColumn("chosen", F.col("threshold") == best_threshold)


def _build_timeline(
    backtest: DataFrame,
    incidents: DataFrame,
    grace_period: timedelta,
    test_from: datetime,
) -> DataFrame:
    """Union alerts and incidents by tick index, grouping incidents with the same interval."""

    def build_timeline_columns(time_column: str) -> list[Column | str]:
        phase = F.when(F.col(time_column) < test_from, "train").otherwise("test")
        return [
            "merchant_id",
            first_tick(time_column).alias("time"),
            phase.alias("phase"),
        ]

    default_end = F.unix_seconds("started_at") + int(
        OPEN_INCIDENT_DURATION.total_seconds()
    )
    end_seconds = F.coalesce(F.unix_seconds("ended_at"), default_end) + int(
        grace_period.total_seconds()
    )
    intervals = incidents.groupBy(
        *build_timeline_columns("started_at"),
        F.floor(end_seconds / TICK_SECONDS).alias("until"),
    )
    timeline = union_by_name(
        backtest.select(*build_timeline_columns("tick"), "z_score"),
        intervals.agg(row_count().alias("reports")),
    )
    return timeline.withColumn("is_alert", F.isnotnull("z_score"))


def _match_alerts_to_incidents(
    timeline: DataFrame, thresholds: Sequence[float]
) -> DataFrame:
    """For each threshold, flag alerts inside an incident and incidents that contain an alert.

    Window functions avoid a range join, which would compare every alert with every incident of the
    same merchant. An alert only needs the latest end of the incidents started so far, and an
    incident only needs the first alert at or after its start.
    """
    merchant_window = Window.partitionBy("merchant_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ascending_window = merchant_window.orderBy("time", "is_alert")
    descending_window = merchant_window.orderBy(F.desc("time"), F.desc("is_alert"))
    next_alerts = (
        F.struct(
            F.lit(float(z)).alias("threshold"),
            F.min(F.when(F.col("z_score") >= z, F.col("time")))
            .over(descending_window)
            .alias("next_alert"),
        )
        for z in thresholds
    )
    return (
        timeline.withColumn("covered_until", F.max("until").over(ascending_window))
        .withColumn("next_alerts", F.array(*next_alerts))
        .select("*", F.inline("next_alerts"))
        .where("NOT is_alert OR z_score >= threshold")
        .selectExpr(
            "threshold",
            "phase",
            "is_alert",
            "reports",
            "if(is_alert, time <= covered_until, next_alert <= until) AS matched",
        )
    )
