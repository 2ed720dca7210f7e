"""Anomaly detection queries: the current watchlist, backtesting and threshold tuning."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import anomalies, backtest, baselines, tuning
from tillwatch.queries.common import AS_OF, anomalies_from_events, baseline_subtotals
from tillwatch.sources.dataset import Dataset

# Train/test split: thresholds are tuned on earlier days and evaluated on the final week.
TEST_FROM = datetime(2027, 11, 20, tzinfo=timezone.utc)


def recent_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return merchants with enough events and failures in the last 15 minutes to be scored."""
    return anomalies.recent_failures(Dataset(spark, data_dir).events, as_of)


def trailing_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each merchant's failure rate over seven full days plus today before the window."""
    events = Dataset(spark, data_dir).events
    return anomalies.trailing_baseline(baseline_subtotals(events, as_of), events, as_of)


def anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the z-score of every merchant with enough recent traffic, watchlisted or not."""
    dataset = Dataset(spark, data_dir)
    events = dataset.events
    return anomalies.anomaly_scores(
        events, baseline_subtotals(events, as_of), dataset.merchants, as_of
    )


def merchant_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return merchants whose failure rate in the last 15 minutes is significantly above baseline."""
    dataset = Dataset(spark, data_dir)
    return anomalies_from_events(dataset.events, dataset.merchants, as_of)


def anomaly_watchlist(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 50 most significant watchlist entries."""
    return anomalies.anomaly_watchlist(merchant_anomalies(spark, data_dir, as_of))


def failure_bursts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return merchants with at least 100 events and over 40% failures in the last 10 minutes."""
    return anomalies.failure_bursts(Dataset(spark, data_dir).events, as_of)


def incident_drilldown(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down watchlisted merchants' recent failures by payment method and reason."""
    dataset = Dataset(spark, data_dir)
    watchlist = anomalies_from_events(dataset.events, dataset.merchants, as_of)
    return anomalies.incident_drilldown(dataset.events, watchlist, as_of)


def watchlist_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the watchlist at every 30-second refresh over the full event history."""
    dataset = Dataset(spark, data_dir)
    return backtest.watchlist_backtest(dataset.events, dataset.merchants)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each merchant's consecutive backtest alerts into episodes, with duration and peak."""
    return backtest.alert_episodes(watchlist_backtest(spark, data_dir))


def burst_detection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the watchlist detected each past failure burst, and with what latency."""
    dataset = Dataset(spark, data_dir)
    return backtest.burst_detection_audit(dataset.events, dataset.merchants)


def detector_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtest alerts under a lower threshold, no pooling, or a platform fallback."""
    dataset = Dataset(spark, data_dir)
    return backtest.detector_variants(dataset.events, dataset.merchants)


def tune_watchlist_threshold(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Evaluate each z-score threshold against operators' incident reports and pick the best."""
    dataset = Dataset(spark, data_dir)
    return tuning.tune_watchlist_threshold(
        dataset.events, dataset.merchants, dataset.incidents, test_from
    )


def burst_free_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's failure rate before and after excluding its failure bursts."""
    return baselines.burst_free_baselines(Dataset(spark, data_dir).events)


def fit_decline_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's decline rate from its own history and its industry."""
    dataset = Dataset(spark, data_dir)
    return baselines.fit_decline_priors(dataset.merchants, dataset.daily)
