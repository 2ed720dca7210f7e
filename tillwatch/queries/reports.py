"""Reporting queries for charts, dashboards and ad hoc SQL."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import charts, history, live, panels
from tillwatch.operators.charts import ChartSpec
from tillwatch.operators.frames import union_by_name
from tillwatch.plans import dashboards, views
from tillwatch.queries.common import (
    AS_OF,
    anomalies_from_events,
    recent_minute_rollup,
    create_scratch_store,
)
from tillwatch.sources.dataset import Dataset

LARGEST_MERCHANT = "MR00000001"

NOTABLE_PAYMENT_FILTERS = (
    "status = 'Failed' OR amount >= 100",
    "payment_method <> 'voucher'",
)
PAYMENT_TOTALS = {"txns": "count(*)", "amount": "coalesce(sum(amount), 0)"}

# Charts run by ``metric_query``: chart name -> (SQL expression for the row label, chart spec).
PAYMENT_CHARTS = {
    "by_day": (
        "event_time",
        ChartSpec(
            PAYMENT_TOTALS,
            axis="event_time",
            where=NOTABLE_PAYMENT_FILTERS,
            limit=10_000,
        ),
    ),
    "by_reason": (
        "failure_reason",
        ChartSpec(
            PAYMENT_TOTALS,
            group_by=["failure_reason"],
            where=NOTABLE_PAYMENT_FILTERS,
            order_by=["-txns"],
            limit=10,
        ),
    ),
    "overall": ("'all'", ChartSpec(PAYMENT_TOTALS, where=NOTABLE_PAYMENT_FILTERS)),
    "raw": (
        "transaction_id",
        ChartSpec(
            columns=["transaction_id", "1L AS txns", "amount"],
            where=NOTABLE_PAYMENT_FILTERS,
            order_by=["-amount"],
            limit=20,
        ),
    ),
}

INDUSTRY_OVERVIEW = """
WITH lifetime AS (
    SELECT merchant_id, sum(txn_count) AS txns, sum(success_amount) AS success_amount
    FROM rollup_with_segments
    GROUP BY merchant_id
)
SELECT segments.industry,
       segments.segment,
       count(*) AS merchants,
       count(anomalies.z_score) AS watchlisted,
       coalesce(sum(txns), 0) AS txns,
       coalesce(sum(success_amount), 0) AS success_amount
FROM merchant_segments AS segments
LEFT JOIN lifetime USING (merchant_id)
LEFT JOIN merchant_anomalies AS anomalies USING (merchant_id)
GROUP BY segments.industry, segments.segment
"""


def _load_recent_minutes(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return recent_minute_rollup(Dataset(spark, data_dir).events, as_of, live.LIVE_HOURS)


def minute_counts_from_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return payments, failures and failure rate per full minute over the last three hours."""
    return live.minute_counts_from_rollup(
        _load_recent_minutes(spark, data_dir, as_of), as_of
    )


def volume_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count payments per full minute over the last three hours."""
    return live.volume_per_minute(_load_recent_minutes(spark, data_dir, as_of), as_of)


def failure_rate_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the failure rate per full minute over the last three hours."""
    return live.failure_rate_per_minute(
        _load_recent_minutes(spark, data_dir, as_of), as_of
    )


def active_merchants_per_minute(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the distinct merchant count per full minute over the last three hours."""
    return live.active_merchants_per_minute(
        _load_recent_minutes(spark, data_dir, as_of), as_of
    )


def ingestion_rate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count ingested events per full minute over the last hour."""
    return live.ingestion_rate(_load_recent_minutes(spark, data_dir, as_of), as_of)


def minute_counts_from_events(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count payments and failures per minute from raw events over exactly the last three hours."""
    return live.minute_counts_from_events(Dataset(spark, data_dir).events, as_of)


def ingestion_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the age of the latest event in seconds."""
    return live.ingestion_lag(Dataset(spark, data_dir).events, as_of)


def top_merchants_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 10 merchants by successful volume over the last 24 hours."""
    return live.top_merchants_24h(Dataset(spark, data_dir).events, as_of)


def merchant_events(
    spark: SparkSession,
    data_dir: str,
    merchant_id: str = LARGEST_MERCHANT,
    start: datetime | None = AS_OF - timedelta(days=1),
    end: datetime | None = AS_OF,
) -> DataFrame:
    """Return a merchant's raw events in a time range (default: largest merchant, last 24 hours)."""
    return live.merchant_events(
        Dataset(spark, data_dir).events, merchant_id, start, end
    )


def merchant_hourly_history(
    spark: SparkSession, data_dir: str, merchant_id: str = LARGEST_MERCHANT
) -> DataFrame:
    """Return a merchant's hourly payment count and amount across all its events."""
    return live.merchant_hourly_history(Dataset(spark, data_dir).events, merchant_id)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per month."""
    return history.monthly_volume(Dataset(spark, data_dir).daily)


def monthly_volume_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment count and successful amount per month."""
    return history.monthly_volume_and_amount(Dataset(spark, data_dir).daily)


def daily_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed payments per day."""
    return history.daily_failures(Dataset(spark, data_dir).daily)


def top_merchants_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 merchants by lifetime successful volume."""
    return history.top_merchants_lifetime(Dataset(spark, data_dir).daily)


def top_merchants_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 merchants by successful volume for each quarter."""
    return history.top_merchants_per_quarter(Dataset(spark, data_dir).daily)


def rolling_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active merchants per day and over rolling 7-day and 91-day windows."""
    return history.rolling_active_merchants(Dataset(spark, data_dir).daily)


def metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four chart specs for failed or large payments and union the results."""
    events = Dataset(spark, data_dir).events
    return union_by_name(
        *(
            charts.metric_query(events, spec).selectExpr(
                f"'{name}' AS chart",
                f"string({label_expr}) AS item",
                "txns",
                "CAST(amount AS decimal(38,2)) AS amount",
            )
            for name, (label_expr, spec) in PAYMENT_CHARTS.items()
        )
    )


def operations_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish and return the live dashboard: per-minute metrics, top merchants and watchlist."""
    data = Dataset(spark, data_dir)
    anomalies = anomalies_from_events(data.events, data.merchants, as_of)
    panels_df = panels.operations_panels(
        data.events, _load_recent_minutes(spark, data_dir, as_of), anomalies, as_of
    )
    return dashboards.publish(
        create_scratch_store(spark), dashboards.OPERATIONS_TABLE_NAME, panels_df, as_of
    )


def history_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the history dashboard: volume, failures, top merchants and segments."""
    data = Dataset(spark, data_dir)
    panels_df = panels.history_panels(data.merchants, data.daily)
    return dashboards.publish(
        create_scratch_store(spark), dashboards.HISTORY_TABLE_NAME, panels_df
    )


def monitoring_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Populate a store, then publish and return its ingestion rate, lag and storage metrics."""
    data = Dataset(spark, data_dir)
    store = create_scratch_store(
        spark, merchants=data.merchants, events=data.events, with_rollups=True
    )
    return dashboards.refresh_monitoring(store, as_of)


def register_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register the tables and views, then query them for totals by industry and segment."""
    table_names = ("merchants", "payment_events", "daily_merchant_stats")
    views.register_views(
        spark, *(f"{data_dir}/{name}.parquet" for name in table_names), as_of=as_of
    )
    return spark.sql(INDUSTRY_OVERVIEW)
