"""Backtests that evaluate the anomaly detector by replaying all stored events."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.measures import safe_divide, row_count
from tillwatch.operators.anomalies import (
    ALERT_COLUMNS,
    BurstRule,
    Detector,
    filter_alerts,
    with_merchant_profile,
)
from tillwatch.operators.frames import pad_missing_groups
from tillwatch.operators.ticks import (
    sliding_counts,
    with_run_id,
    drop_low_failure_merchants,
)


class DetectorVariant(NamedTuple):
    """A config to evaluate. With ``platform_prior``, sparse baselines use the platform-wide rate."""

    detector: Detector = Detector()
    platform_prior: bool = False


# The first variant is the control that the others are compared against.
VARIANTS = {
    "current": DetectorVariant(),
    "three_sigma": DetectorVariant(Detector(min_z=3.0)),
    "exact_baseline": DetectorVariant(Detector(pooled_error=False)),
    "platform_fallback": DetectorVariant(platform_prior=True),
}


def _window_params(detector: Detector) -> tuple[int, int, int, int]:
    return (
        detector.window_minutes,
        detector.min_txns,
        detector.min_failed,
        detector.baseline_days,
    )


def _eligible_ticks(events: DataFrame, detector: Detector) -> DataFrame:
    window_counts = sliding_counts(events, *_window_params(detector))
    return window_counts.withColumnsRenamed(
        {"txns": "txns_15m", "failed": "failed_15m"}
    )


def _alert_ticks(
    events: DataFrame, merchants: DataFrame, detector: Detector
) -> DataFrame:
    alerts_df = filter_alerts(_eligible_ticks(events, detector), merchants, detector)
    return alerts_df.select("tick", "merchant_id", *ALERT_COLUMNS)


def watchlist_backtest(
    events: DataFrame, merchants: DataFrame, detector: Detector = Detector()
) -> DataFrame:
    """Return every tick and merchant for which the detector would have alerted."""
    candidates_df = drop_low_failure_merchants(
        events, detector.window_minutes, detector.min_failed
    )
    return _alert_ticks(candidates_df, merchants, detector)


def alert_episodes(alerts_df: DataFrame) -> DataFrame:
    """Group each merchant's consecutive alerts into episodes, with length and earliest peak."""
    return (
        with_run_id(alerts_df)
        .groupBy("merchant_id", "run")
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            row_count().alias("ticks"),
            F.max("z_score").alias("peak_z"),
            F.min_by("tick", F.struct(-F.col("z_score"), "tick")).alias("peak_tick"),
        )
        .drop("run")
    )


def burst_detection_audit(
    events: DataFrame,
    merchants: DataFrame,
    rule: BurstRule = BurstRule(),
    detector: Detector = Detector(),
) -> DataFrame:
    """Report each historical failure burst with its number of alerting ticks and detection delay."""
    min_failed = int(rule.min_txns * rule.above_rate)
    candidates_df = drop_low_failure_merchants(events, rule.window_minutes, min_failed)
    bursts_df = rule.select(
        sliding_counts(candidates_df, rule.window_minutes, rule.min_txns, min_failed)
    )
    alerts_df = _alert_ticks(candidates_df, merchants, detector).selectExpr(
        "merchant_id", "tick", "tick AS listed_at"
    )
    detection_delay = F.unix_seconds(F.min("listed_at")) - F.unix_seconds(F.min("tick"))
    return (
        with_run_id(bursts_df.join(alerts_df, ["merchant_id", "tick"], "left"))
        .groupBy("merchant_id", "run")
        .agg(
            F.min("tick").alias("first_tick"),
            F.max("tick").alias("last_tick"),
            row_count().alias("burst_ticks"),
            F.count("listed_at").alias("listed_ticks"),
            detection_delay.alias("delay_seconds"),
        )
        .drop("run")
    )


def detector_variants(
    events: DataFrame,
    merchants: DataFrame,
    variants: Mapping[str, DetectorVariant] = VARIANTS,
) -> DataFrame:
    """Count each variant's alerts, and the alerts gained or lost relative to the first variant.

    All variants are evaluated in one replay, so they must have the same ``window_minutes``,
    ``min_txns``, ``min_failed`` and ``baseline_days``.
    """
    if len({_window_params(variant.detector) for variant in variants.values()}) != 1:
        raise ValueError(
            "the variants must share their window, minimums and baseline days"
        )
    detector = next(iter(variants.values())).detector

    # Treat the whole platform as a single merchant, which is eligible whenever any merchant is.
    platform_counts = sliding_counts(
        events.withColumn("merchant_id", F.lit("")), *_window_params(detector)
    )
    platform_rate = F.coalesce(
        safe_divide("baseline_failed", "baseline_txns"), F.lit(0.0)
    )
    candidates_df = drop_low_failure_merchants(
        events, detector.window_minutes, detector.min_failed
    )
    ticks_df = with_merchant_profile(
        _eligible_ticks(candidates_df, detector), merchants
    ).join(platform_counts.select("tick", platform_rate.alias("platform_rate")), "tick")
    variant_results = [
        F.struct(
            F.lit(name).alias("variant"),
            F.expr(config.lists("platform_rate" if platform_prior else "prior")).alias(
                "listed"
            ),
        )
        for name, (config, platform_prior) in variants.items()
    ]
    comparison_df = ticks_df.select(
        "merchant_id",
        variant_results[0]["listed"].alias("usually"),
        F.inline(F.array(*variant_results)),
    ).where("listed OR usually")
    return (
        pad_missing_groups(comparison_df, variant=list(variants))
        .groupBy("variant")
        .agg(
            F.expr("count_if(listed) AS alerts"),
            F.expr("count(DISTINCT if(listed, merchant_id, NULL)) AS merchants"),
            F.expr("count_if(listed AND NOT usually) AS extra_alerts"),
            F.expr("count_if(usually AND NOT listed) AS lost_alerts"),
        )
    )
