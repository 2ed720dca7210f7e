"""Refresh the dashboards and the watchlist. Each is a small table that a BI tool can poll."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import instant
from tillwatch.functions.measures import row_count
from tillwatch.operators import panels
from tillwatch.operators.anomalies import Detector
from tillwatch.plans.inventory import storage_report
from tillwatch.plans.serving import read_latest_partitions, stored_anomalies
from tillwatch.schemas import LONG, TIMESTAMP, STRING, columns
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MERCHANTS, MINUTE_STATS, Table

OPERATIONS_TABLE_NAME = "operations_dashboard"
HISTORY_TABLE_NAME = "history_dashboard"
MONITORING_TABLE_NAME = "monitoring_dashboard"
WATCHLIST_TABLE_NAME = "watchlist"

# One row per refresh, so consumers can distinguish an empty table from a stale one.
REFRESH_LOG = Table(
    "refreshes",
    columns(as_of=TIMESTAMP, table_name=STRING, row_count=LONG),
    "as_of",
    grain="day",
)


def publish(
    store: Store, name: str, df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite table ``name`` in ``store.published`` with ``df``, adding an ``as_of`` column.

    Returns the stored rows without the ``as_of`` column.
    """
    as_of = instant(as_of)
    published_store = store.published
    as_of_col = F.lit(as_of).alias("as_of")
    timestamped_df = df.select("*", as_of_col)
    table = Table(name, timestamped_df.schema.toNullable())
    with published_store.change("publish") as change:
        written_df = change.replace(table, timestamped_df, layout=table).read()
        log_entry = written_df.agg(as_of_col, F.lit(name), row_count())
        log_partitions = [as_of.date()]
        change.replace(
            REFRESH_LOG,
            published_store.read(REFRESH_LOG, log_partitions).union(log_entry),
            log_partitions,
        )
    return published_store.read(table).drop("as_of")


def refresh_watchlist(
    store: Store, as_of: datetime | None = None, detector: Detector = Detector()
) -> DataFrame:
    """Publish the merchants with anomalously high failure rates."""
    as_of = instant(as_of)
    return publish(
        store, WATCHLIST_TABLE_NAME, stored_anomalies(store, as_of, detector), as_of
    )


def refresh_operations(store: Store, as_of: datetime | None = None) -> DataFrame:
    """Publish the live operations dashboard, using the same ``as_of`` for all panels."""
    as_of = instant(as_of)
    yesterday = as_of.date() - timedelta(days=1)
    events, minute_stats = (
        store.read(table, since=yesterday) for table in (EVENTS, MINUTE_STATS)
    )
    panels_df = panels.operations_panels(
        events, minute_stats, stored_anomalies(store, as_of), as_of
    )
    return publish(store, OPERATIONS_TABLE_NAME, panels_df, as_of)


def refresh_history(store: Store, as_of: datetime | None = None) -> DataFrame:
    """Publish the history dashboard, reading only the merchant dimension and full daily rollup."""
    panels_df = panels.history_panels(store.read(MERCHANTS), store.read(DAILY_STATS))
    return publish(store, HISTORY_TABLE_NAME, panels_df, as_of)


def refresh_monitoring(store: Store, as_of: datetime | None = None) -> DataFrame:
    """Publish the monitoring dashboard, with storage metrics from the store's data files."""
    as_of = instant(as_of)
    minute_stats = store.read(MINUTE_STATS, since=as_of.date() - timedelta(days=1))
    panels_df = panels.monitoring_panels(
        read_latest_partitions(store, as_of), minute_stats, storage_report(store), as_of
    )
    return publish(store, MONITORING_TABLE_NAME, panels_df, as_of)
