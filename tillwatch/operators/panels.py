"""Build the three dashboards, each as a table with one row per ``panel`` and ``item``."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import minute_label, in_trailing_window
from tillwatch.functions.measures import safe_divide
from tillwatch.operators import history, live
from tillwatch.operators.anomalies import anomaly_watchlist
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.rollups import (
    lifetime_subtotals,
    merge_minute_partials,
    with_active_merchants,
)
from tillwatch.operators.segments import (
    failure_rate_by_segment,
    merchant_segments,
    merchants_per_segment,
)
from tillwatch.session import checkpoint_dataframe


def _to_panel_rows(
    panel_name: str, df: DataFrame, item: Column, *value_exprs: str
) -> DataFrame:
    return df.select(
        F.lit(panel_name).alias("panel"), item.alias("item"), *map(F.expr, value_exprs)
    )


def operations_panels(
    events: DataFrame,
    minute_rollup: DataFrame,
    anomalies: DataFrame,
    as_of: datetime,
    hours: float = live.LIVE_HOURS,
) -> DataFrame:
    """Build the operations dashboard: per-minute metrics, 24-hour top merchants and watchlist."""
    recent_df = minute_rollup.where(
        in_trailing_window("minute_start", as_of, timedelta(hours=hours))
    )
    per_minute_df = with_active_merchants(merge_minute_partials(recent_df)).withColumns(
        {
            "txns": F.col("txn_count"),
            "failure_rate": safe_divide("failed_count", "txn_count"),
        }
    )
    minute = minute_label("minute_start")
    merchant = F.col("merchant_id")
    top_merchants_df = live.top_merchants_24h(events, as_of)
    watchlist_df = anomaly_watchlist(anomalies).withColumnsRenamed(
        {"txns_15m": "txns", "failure_rate_15m": "failure_rate"}
    )
    return union_by_name(
        _to_panel_rows(
            "minutes", per_minute_df, minute, "txns", "failure_rate", "active_merchants"
        ),
        _to_panel_rows(
            "top_merchants",
            top_merchants_df,
            merchant,
            "txns",
            "failure_rate",
            "volume",
        ),
        _to_panel_rows(
            "watchlist", watchlist_df, merchant, "txns", "failure_rate", "z_score"
        ),
    )


def history_panels(merchants: DataFrame, daily_rollup: DataFrame) -> DataFrame:
    """Build the history dashboard: volume, failures, top merchants and segments.

    No raw events are needed. The three merchant panels share one scan of the rollup and one
    segmentation.
    """
    lifetime_df = checkpoint_dataframe(lifetime_subtotals(daily_rollup))
    segments_df = checkpoint_dataframe(
        merchant_segments(merchants, lifetime_df).select("merchant_id", "segment")
    )
    top_merchants_df = history.top_merchants_lifetime(lifetime_df)
    failure_rates_df = failure_rate_by_segment(lifetime_df, segments_df)
    month = F.substring_index(F.col("month_start").cast("string"), "-", 2)
    day = F.col("txn_day").cast("string")
    merchant = F.col("merchant_id")
    segment = F.col("segment")
    return union_by_name(
        _to_panel_rows(
            "monthly_volume", history.monthly_volume(daily_rollup), month, "txns"
        ),
        _to_panel_rows(
            "daily_failures", history.daily_failures(daily_rollup), day, "failed"
        ),
        _to_panel_rows("top_merchants", top_merchants_df, merchant, "txns", "volume"),
        _to_panel_rows(
            "segment_sizes", merchants_per_segment(segments_df), segment, "merchants"
        ),
        _to_panel_rows(
            "segment_failure_rate", failure_rates_df, segment, "failure_rate"
        ),
    )


def monitoring_panels(
    events: DataFrame,
    minute_rollup: DataFrame,
    storage_stats: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build the monitoring dashboard: ingestion rate, ingestion lag and storage per table."""
    rate_df = live.ingestion_rate(minute_rollup, as_of)
    lag_df = live.ingestion_lag(events, as_of)
    table_name = F.col("table_name")
    return union_by_name(
        _to_panel_rows(
            "ingestion_rate",
            rate_df,
            minute_label("minute_start"),
            "rows_ingested AS reading",
        ),
        _to_panel_rows(
            "ingestion_lag", lag_df, F.lit("seconds"), "lag_seconds AS reading"
        ),
        _to_panel_rows(
            "storage",
            storage_stats,
            table_name,
            "row_count AS reading",
            "data_files",
            "size_mib",
        ),
    )
