"""Diagnostic analyses to run against a store after an alert or a failed health check."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillwatch.operators import anomalies, audits, backtest, baselines, delivery
from tillwatch.plans.serving import stored_anomalies
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MERCHANTS


def drilldown(store: Store, as_of: datetime) -> DataFrame:
    """Break down watchlisted merchants' failures by payment method and reason."""
    events = store.read(EVENTS, since=anomalies.Detector().baseline_start(as_of).date())
    return anomalies.incident_drilldown(events, stored_anomalies(store, as_of), as_of)


def episodes(store: Store, _: datetime) -> DataFrame:
    """List past alert episodes: continuous periods during which a merchant was watchlisted."""
    backtest_df = backtest.watchlist_backtest(store.read(EVENTS), store.read(MERCHANTS))
    return backtest.alert_episodes(backtest_df)


def bursts(store: Store, _: datetime) -> DataFrame:
    """List past failure bursts with the watchlist's detection latency for each."""
    return backtest.burst_detection_audit(store.read(EVENTS), store.read(MERCHANTS))


def stalls(store: Store, _: datetime) -> DataFrame:
    """List the gaps between events that were long enough to fail the lag check."""
    return delivery.ingestion_stalls(store.read(EVENTS))


def resends(store: Store, _: datetime) -> DataFrame:
    """List the transactions that have duplicate stored events."""
    return audits.resent_event_audit(store.read(EVENTS))


def drift(store: Store, as_of: datetime) -> DataFrame:
    """Measure how far each merchant's recent behaviour has drifted from its configured profile."""
    events = store.read(EVENTS, since=as_of.date() - timedelta(days=audits.DRIFT_DAYS))
    return audits.merchant_profile_drift(store.read(MERCHANTS), events, as_of)


def priors(store: Store, _: datetime) -> DataFrame:
    """Estimate each merchant's decline rate, as a replacement for a stale configured rate."""
    return baselines.fit_decline_priors(store.read(MERCHANTS), store.read(DAILY_STATS))


INVESTIGATIONS = {
    analysis.__name__: analysis
    for analysis in (drilldown, episodes, bursts, stalls, resends, drift, priors)
}
