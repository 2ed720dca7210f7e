"""Run all health checks against a store."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row

from tillwatch.errors import CheckFailed
from tillwatch.functions.clock import instant
from tillwatch.operators import health
from tillwatch.operators.anomalies import failure_bursts
from tillwatch.operators.frames import combine_single_rows
from tillwatch.plans.retention import check_stored_retention
from tillwatch.plans.serving import read_latest_partitions, stored_anomalies
from tillwatch.session import checkpoint_dataframe
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MINUTE_STATS

CHECK_RESULT_SUFFIX = "_ok"


def check_stored_consistency(store: Store) -> DataFrame:
    """Reconcile payment totals across the raw table and both rollups, each read independently."""
    return health.check_rollup_consistency(
        *map(store.read, (EVENTS, MINUTE_STATS, DAILY_STATS))
    )


def require_consistent(store: Store) -> None:
    """Raise ``CheckFailed`` unless the raw, minute and daily totals match."""
    totals = check_stored_consistency(store).first()
    if not totals.passed:
        raise CheckFailed(
            f"the rollups disagree with the raw events: {totals.asDict()}"
        )


def verify_platform(
    store: Store,
    as_of: datetime | None = None,
    watchlist: DataFrame | None = None,
    file_limit: int = health.MAX_DATA_FILES,
    max_watchlist: int = health.MAX_WATCHLIST_SIZE,
) -> DataFrame:
    """Return a single row with each health check's metrics followed by its ``_ok`` flag.

    ``watchlist`` defaults to the store's watchlist at ``as_of``. The default limits suit a few
    thousand merchants and should be raised as the platform grows. Tables are opened under the
    store lock, between the batches of any running ingest, to get a consistent snapshot.
    """
    as_of = instant(as_of)
    with store.exclusive():
        recent_events = store.read(EVENTS, since=as_of.date() - timedelta(days=1))
        watchlist = stored_anomalies(store, as_of) if watchlist is None else watchlist
        watchlist_scores = checkpoint_dataframe(
            watchlist.select("merchant_id", "z_score")
        )
        detections = health.check_detection(
            failure_bursts(recent_events, as_of), watchlist_scores
        )
        checks = {
            "retention": check_stored_retention(store, as_of),
            "flow": health.check_flow(recent_events, as_of).drop("events_per_second"),
            "lag": health.check_lag(read_latest_partitions(store, as_of), as_of),
            "consistency": check_stored_consistency(store),
            "batching": health.check_file_count(store.files(EVENTS), file_limit),
            "detection": health.detection_summary(detections),
            "precision": health.check_watchlist_size(watchlist_scores, max_watchlist),
        }
    result_dfs = (
        df.withColumnRenamed("passed", name + CHECK_RESULT_SUFFIX)
        for name, df in checks.items()
    )
    return combine_single_rows(*result_dfs)


def require_healthy(report: Row) -> None:
    """Raise ``CheckFailed`` listing the failed checks, if a ``verify_platform`` report has any."""
    results = {
        name: ok
        for name, ok in report.asDict().items()
        if name.endswith(CHECK_RESULT_SUFFIX)
    }
    if failed := [
        name.removesuffix(CHECK_RESULT_SUFFIX) for name, ok in results.items() if not ok
    ]:
        raise CheckFailed(
            f"{len(failed)} of {len(results)} checks failed: {', '.join(failed)}"
        )
