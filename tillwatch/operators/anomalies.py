"""Anomaly detection for the watchlist: merchants with failure rates significantly above baseline.

A one-sided z-test compares each merchant's recent failure rate with its own history. If there is
too little history, its configured decline rate is used instead. A platform average would be a poor
fallback, because normal rates differ widely between merchants.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import (
    DAY,
    MINUTE,
    instant,
    start_of_day,
    in_trailing_window,
)
from tillwatch.functions.formatting import round_half_even
from tillwatch.functions.measures import (
    failure_count,
    is_failed,
    sum_money,
    safe_divide,
    row_count,
)
from tillwatch.schemas import FAILED

# Keeps the z-score finite when a merchant's failure rate is 0 or 1.
VARIANCE_FLOOR = 0.0001

# Decimal places displayed on the watchlist. Alert thresholds apply to the rounded values.
DISPLAY_DECIMALS = {"failure_rate_15m": 4, "baseline_rate": 4, "z_score": 2}

COUNT_COLUMNS = ("txns_15m", "failed_15m", "baseline_txns", "baseline_failed")
ALERT_COLUMNS = (
    "txns_15m",
    "failed_15m",
    "failure_rate_15m",
    "baseline_rate",
    "baseline_source",
    "z_score",
)

# Aggregate subtotals into ``COUNT_COLUMNS``; ``recent`` separates the window from the baseline.
COUNT_AGG_EXPRS = (
    "sum(if(recent, txn_count, 0)) AS txns_15m",
    "sum(if(recent, failed_count, 0)) AS failed_15m",
    "sum(if(recent, 0, txn_count)) AS baseline_txns",
    "sum(if(recent, 0, failed_count)) AS baseline_failed",
)
PROFILE_EXPRS = (
    "coalesce(industry, '') AS industry",
    "coalesce(double(decline_rate), 0) AS prior",
)


@dataclass(frozen=True)
class Detector:
    """Anomaly detector settings. Columns keep their ``_15m`` suffix regardless of window size."""

    window_minutes: int = 15
    min_txns: int = 20
    min_failed: int = 5
    baseline_days: int = 7
    min_baseline: int = 50
    min_z: float = 3.5
    min_lift: float = 0.05
    pooled_error: bool = True

    def window_start(self, as_of: datetime) -> datetime:
        """Return the exclusive lower bound of the detection window."""
        return instant(as_of) - timedelta(minutes=self.window_minutes)

    def baseline_start(self, as_of: datetime) -> datetime:
        """Return the inclusive lower bound of the baseline period."""
        return start_of_day(instant(as_of).date() - timedelta(days=self.baseline_days))

    def eligible(self) -> str:
        """Return a SQL predicate for windows with enough transactions and failures to score."""
        return (
            f"txns_15m >= {max(self.min_txns, 1)} AND failed_15m >= {self.min_failed}"
        )

    def test(self, prior: str = "prior") -> dict[str, str]:
        """Return SQL for the z-test on ``COUNT_COLUMNS``, falling back to the ``prior`` column.

        An observed baseline is itself a sample, so the test uses a pooled standard error. Treating
        the baseline as exact would inflate the z-score most when the baseline is least reliable.
        """
        txns, failed, baseline_txns, baseline_failed = COUNT_COLUMNS
        has_baseline = f"{baseline_txns} >= {max(self.min_baseline, 1)}"
        baseline_rate = (
            f"if({has_baseline}, {baseline_failed} / {baseline_txns}, {prior})"
        )
        rate = baseline_rate
        variance_scale = f"1 / {txns}"
        if self.pooled_error:
            rate = f"if({has_baseline}, ({failed} + {baseline_failed}) / ({txns} + {baseline_txns}), {prior})"
            variance_scale += f" + if({has_baseline}, 1 / {baseline_txns}, 0)"
        variance = (
            f"greatest({rate} * (1 - {rate}), {VARIANCE_FLOOR}D) * ({variance_scale})"
        )
        baseline_source = (
            f"if({has_baseline}, 'observed {self.baseline_days}d', 'configured prior')"
        )
        return {
            "failure_rate_15m": f"{failed} / {txns}",
            "baseline_rate": baseline_rate,
            "baseline_source": baseline_source,
            "z_score": f"({failed} / {txns} - {baseline_rate}) / sqrt({variance})",
        }

    def shown(self, prior: str = "prior") -> dict[str, str]:
        """Return the SQL expressions from ``test``, rounded for display on the watchlist."""
        exprs = self.test(prior)
        return exprs | {
            name: round_half_even(exprs[name], decimals)
            for name, decimals in DISPLAY_DECIMALS.items()
        }

    def lists(self, prior: str | None = "prior") -> str:
        """Return the SQL alert predicate, requiring both statistical significance and minimum lift.

        Pass ``prior=None`` for rows that already have the columns produced by ``shown``.
        """
        exprs = (
            self.shown(prior) if prior else {name: name for name in DISPLAY_DECIMALS}
        )
        lift_condition = f"{exprs['failure_rate_15m']} >= {exprs['baseline_rate']} + {self.min_lift}D"
        return f"{exprs['z_score']} >= {self.min_z}D AND {lift_condition}"


@dataclass(frozen=True)
class BurstRule:
    """Fixed thresholds that detect obvious failure bursts, used to validate the watchlist."""

    window_minutes: int = 10
    min_txns: int = 100
    above_rate: float = 0.4

    def select(self, counts_df: DataFrame) -> DataFrame:
        """Compute ``failure_rate`` from ``txns`` and ``failed``, and filter to bursts."""
        rates_df = counts_df.withColumn("failure_rate", safe_divide("failed", "txns"))
        return rates_df.where(
            (F.col("txns") >= self.min_txns) & (F.col("failure_rate") > self.above_rate)
        )


def _subtotal_query_parts(
    as_of: datetime | None, detector: Detector
) -> list[tuple[str, tuple[str, ...]]]:
    """Return the subtotal filter and projection for the events, then for the daily rollup.

    If ``as_of`` is None, the expressions use the current timestamp at query time.
    """
    now = (
        f"{int(instant(as_of).timestamp())}L"
        if as_of
        else "unix_seconds(current_timestamp())"
    )
    today = f"floor({now} / {DAY})"
    window_start = f"{now} - {detector.window_minutes * MINUTE}"
    is_recent = f"event_time > timestamp_seconds({window_start})"
    events_filter = f"""event_time <= timestamp_seconds({now})
        AND ({is_recent} OR event_time >= timestamp_seconds({today} * {DAY}))"""
    daily_filter = f"""txn_day >= date_from_unix_date({today} - {detector.baseline_days})
        AND txn_day < date_from_unix_date({today})"""
    failed_count_expr = f"bigint(status = '{FAILED}') AS failed_count"
    return [
        (
            events_filter,
            (
                "merchant_id",
                f"{is_recent} AS recent",
                "1 AS txn_count",
                failed_count_expr,
            ),
        ),
        (daily_filter, ("merchant_id", "false AS recent", "txn_count", "failed_count")),
    ]


def count_window_and_baseline(
    events: DataFrame,
    daily: DataFrame,
    as_of: datetime,
    detector: Detector = Detector(),
) -> DataFrame:
    """Count each merchant's events and failures in the window and in the baseline, in one shuffle.

    The baseline combines completed days from the rollup with today's events before the window,
    so the two overlap just after midnight. Earlier bursts are not excluded from the baseline.
    """
    event_counts, daily_counts = (
        df.where(condition).selectExpr(*columns)
        for df, (condition, columns) in zip(
            (events, daily), _subtotal_query_parts(as_of, detector)
        )
    )
    return (
        event_counts.union(daily_counts)
        .groupBy("merchant_id")
        .agg(*map(F.expr, COUNT_AGG_EXPRS))
    )


def _recent_counts(events: DataFrame, as_of: datetime, minutes: int) -> DataFrame:
    recent_df = events.where(
        in_trailing_window("event_time", as_of, timedelta(minutes=minutes))
    )
    return recent_df.groupBy("merchant_id").agg(
        row_count().alias("txns"), failure_count().alias("failed")
    )


def recent_failures(
    events: DataFrame, as_of: datetime, detector: Detector = Detector()
) -> DataFrame:
    """Return the merchants with enough events and failures in the window to be scored."""
    return (
        _recent_counts(events, as_of, detector.window_minutes)
        .toDF("merchant_id", "txns_15m", "failed_15m")
        .where(detector.eligible())
        .withColumn("failure_rate_15m", safe_divide("failed_15m", "txns_15m"))
    )


def trailing_baseline(
    daily: DataFrame,
    events: DataFrame,
    as_of: datetime,
    detector: Detector = Detector(),
) -> DataFrame:
    """Compute the baseline failure rate of each merchant with payments in the baseline period."""
    counts_df = count_window_and_baseline(events, daily, as_of, detector).where(
        "baseline_txns > 0"
    )
    observed_rate = safe_divide("baseline_failed", "baseline_txns").alias(
        "observed_rate"
    )
    return counts_df.select(
        "merchant_id", "baseline_txns", "baseline_failed", observed_rate
    )


def with_merchant_profile(counts_df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``industry`` and the configured rate, ``prior``; an unknown merchant gets '' and 0."""
    return counts_df.join(merchants, "merchant_id", "left").selectExpr(
        *counts_df.columns, *PROFILE_EXPRS
    )


def _with_sql_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in exprs.items()))


def anomaly_scores(
    events: DataFrame,
    daily: DataFrame,
    merchants: DataFrame,
    as_of: datetime,
    detector: Detector = Detector(),
) -> DataFrame:
    """Compute unrounded scores for all eligible merchants, including those that do not alert."""
    counts_df = count_window_and_baseline(events, daily, as_of, detector).where(
        detector.eligible()
    )
    scored_df = _with_sql_columns(
        with_merchant_profile(counts_df, merchants), detector.test()
    )
    window_cols = ("txns_15m", "failed_15m", "failure_rate_15m")
    baseline_cols = (
        "baseline_txns",
        "baseline_failed",
        "baseline_rate",
        "baseline_source",
    )
    return scored_df.select(
        "merchant_id", "industry", *window_cols, *baseline_cols, "z_score"
    )


def filter_alerts(
    counts_df: DataFrame, merchants: DataFrame, detector: Detector
) -> DataFrame:
    """Filter ``COUNT_COLUMNS`` rows to alerts, adding the merchant profile and ``ALERT_COLUMNS``."""
    eligible_df = with_merchant_profile(counts_df.where(detector.eligible()), merchants)
    return _with_sql_columns(eligible_df, detector.shown()).where(
        detector.lists(prior=None)
    )


def merchant_anomalies(
    events: DataFrame,
    daily: DataFrame,
    merchants: DataFrame,
    as_of: datetime,
    detector: Detector = Detector(),
) -> DataFrame:
    """Return the watchlist at ``as_of``, sorted by descending z-score."""
    alerts_df = filter_alerts(
        count_window_and_baseline(events, daily, as_of, detector), merchants, detector
    )
    # Alerts are few, so sort them in one partition to avoid the range-sampling job of a global sort.
    single_partition_df = alerts_df.select(
        "merchant_id", "industry", *ALERT_COLUMNS
    ).repartition(1)
    return single_partition_df.sortWithinPartitions(F.desc("z_score"), "merchant_id")


def anomalies_sql(
    events_table: str,
    daily_table: str,
    merchants_table: str,
    as_of: datetime | None,
    detector: Detector = Detector(),
) -> str:
    """Build the SQL equivalent of ``merchant_anomalies`` over named tables, for use in a view."""
    subtotals_sql = " UNION ALL ".join(
        f"SELECT {', '.join(columns)} FROM {table} WHERE {condition}"
        for table, (condition, columns) in zip(
            (events_table, daily_table), _subtotal_query_parts(as_of, detector)
        )
    )
    display_exprs = ", ".join(
        f"{sql} AS {name}" for name, sql in detector.shown().items()
    )
    return f"""
        WITH counts AS (SELECT merchant_id, {", ".join(COUNT_AGG_EXPRS)} FROM ({subtotals_sql}) GROUP BY 1),
        judged AS (
            SELECT merchant_id, {", ".join(COUNT_COLUMNS + PROFILE_EXPRS)}
            FROM counts LEFT JOIN {merchants_table} USING (merchant_id)
            WHERE {detector.eligible()})
        SELECT merchant_id, industry, txns_15m, failed_15m, {display_exprs}
        FROM judged
        WHERE {detector.lists()}
        ORDER BY z_score DESC, merchant_id"""


def anomaly_watchlist(anomalies: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` anomalies by z-score, as displayed on the dashboard."""
    return anomalies.orderBy(F.desc("z_score"), "merchant_id").limit(k)


def failure_bursts(
    events: DataFrame, as_of: datetime, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Find the merchants in a failure burst at ``as_of``, using only raw events."""
    return rule.select(_recent_counts(events, as_of, rule.window_minutes))


def incident_drilldown(
    events: DataFrame,
    anomalies: DataFrame,
    as_of: datetime,
    detector: Detector = Detector(),
) -> DataFrame:
    """Break down the recent failures of alerting merchants by payment method and failure reason.

    ``baseline_failed`` counts matching failures before the window, to help identify new ones.
    """
    group_cols = ("merchant_id", "payment_method", "failure_reason")
    event_time = F.col("event_time")
    is_recent = event_time > detector.window_start(as_of)
    breakdown_df = (
        events.where(
            is_failed()
            & event_time.between(detector.baseline_start(as_of), instant(as_of))
        )
        .groupBy(*group_cols)
        .agg(
            F.count_if(is_recent).alias("failed"),
            sum_money(F.when(is_recent, F.col("amount"))).alias("failed_amount"),
            F.min(F.when(is_recent, event_time)).alias("first_time"),
            F.count_if(~is_recent).alias("baseline_failed"),
        )
        .where("failed > 0")
    )
    failure_share = safe_divide("failed", "failed_15m").alias("failure_share")
    incidents_df = breakdown_df.join(
        anomalies.select("merchant_id", "failed_15m"), "merchant_id"
    )
    return incidents_df.select(
        *group_cols,
        "failed",
        "failed_amount",
        "first_time",
        failure_share,
        "baseline_failed",
    )
