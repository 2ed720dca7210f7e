"""Defaults and scratch store helpers shared by the predefined queries."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.clock import instant, start_of_day
from tillwatch.operators.anomalies import Detector, merchant_anomalies
from tillwatch.operators.rollups import event_subtotals, minute_rollup
from tillwatch.plans.ingest import add_events
from tillwatch.session import run_concurrently
from tillwatch.sources.scratch import allocate_temp_dir
from tillwatch.sources.store import Store, create_store
from tillwatch.sources.tables import EVENTS

# Extraction time of the input tables, used as the default ``as_of`` for every query.
AS_OF = datetime(2027, 11, 26, 14, 30, 20, tzinfo=timezone.utc)


def create_scratch_store(
    spark: SparkSession, *, with_rollups: bool = False, **tables: DataFrame
) -> Store:
    """Create a temporary store for this process and load ``tables`` into it by name, unmodified.

    ``with_rollups`` also appends the partial aggregates of ``events`` to both rollups.
    """
    store = create_store(spark, allocate_temp_dir(spark))
    with store.change("load") as change:
        loaders = {
            name: partial(change.append, name, df) for name, df in tables.items()
        }
        if with_rollups:
            loaders[EVENTS.name] = partial(add_events, change, tables[EVENTS.name])
        run_concurrently(
            spark, *(partial(loader, rebalance=False) for loader in loaders.values())
        )
    return store


def recent_minute_rollup(events: DataFrame, as_of: datetime, hours: float) -> DataFrame:
    """Compute the minute rollup of the events later than ``hours`` before ``as_of``."""
    return minute_rollup(
        events.where(F.col("event_time") > instant(as_of) - timedelta(hours=hours))
    )


def baseline_subtotals(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return daily partials for the baseline's completed days, as a substitute for the rollup."""
    event_time = F.col("event_time")
    today_start = start_of_day(instant(as_of).date())
    in_completed_days = (event_time >= Detector().baseline_start(as_of)) & (
        event_time < today_start
    )
    return event_subtotals(events.where(in_completed_days))


def anomalies_from_events(
    events: DataFrame, merchants: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the watchlist with a baseline from ``events`` instead of a stored daily rollup."""
    return merchant_anomalies(
        events, baseline_subtotals(events, as_of), merchants, as_of
    )
