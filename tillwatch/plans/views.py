"""Register the tables and analytical views as temporary views for ad hoc SQL.

Views are defined as SQL over the table paths and reuse the operators' expressions. Spark resolves
such views again for each statement, so they always reflect the current data files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch import schemas
from tillwatch.functions.clock import DAY, MINUTE
from tillwatch.functions.measures import SKETCH_BITS
from tillwatch.operators.anomalies import anomalies_sql
from tillwatch.operators.segments import segments_sql
from tillwatch.plans.inventory import storage_report
from tillwatch.schemas import FAILED
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MERCHANTS, MINUTE_STATS

MINUTES_FROM_EVENTS_SQL = f"""
SELECT timestamp_seconds(floor(unix_seconds(event_time) / {MINUTE}) * {MINUTE}) AS minute_start,
       count(*) AS txn_count,
       count_if(status = '{FAILED}') AS failed_count,
       CAST(sum(amount) AS decimal(38,2)) AS amount_sum,
       hll_sketch_estimate(hll_sketch_agg(xxhash64(merchant_id), {SKETCH_BITS})) AS active_merchants
FROM payment_events
GROUP BY 1
"""

MERGED_MINUTES_SQL = """
SELECT minute_start,
       sum(txn_count) AS txn_count,
       sum(failed_count) AS failed_count,
       sum(amount_sum) AS amount_sum,
       hll_sketch_estimate(hll_union_agg(merchant_sketch)) AS active_merchants
FROM minute_subtotals
GROUP BY minute_start
"""

EVENTS_AS_SUBTOTALS_SQL = f"""(
    SELECT date_from_unix_date(floor(unix_seconds(event_time) / {DAY})) AS txn_day, merchant_id,
           1 AS txn_count, bigint(status = '{FAILED}') AS failed_count
    FROM payment_events)"""

ROLLUP_WITH_SEGMENTS_SQL = """
SELECT daily.*, segment
FROM daily_merchant_stats AS daily
JOIN merchant_segments AS segments ON daily.merchant_id = segments.merchant_id
"""


def register_views(
    spark: SparkSession,
    merchants_path: str,
    events_path: str,
    daily_stats_path: str,
    minute_stats_path: str | None = None,
    as_of: datetime | None = None,
) -> None:
    """Create or replace temporary views for the given Parquet tables and the analytical queries.

    If ``minute_stats_path`` is given, both rollups are assumed to include the events. Otherwise,
    the minute rollup and the watchlist baseline are computed from the events alone. If ``as_of``
    is omitted, the watchlist is evaluated as of query time.
    """

    def build_select_sql(path: str, schema) -> str:
        return f"SELECT {', '.join(schema.names)} FROM parquet.`{str(path).replace('`', '``')}`"

    views = {
        "merchants": build_select_sql(merchants_path, schemas.MERCHANTS),
        "payment_events": build_select_sql(events_path, schemas.EVENTS),
        "daily_merchant_stats": build_select_sql(daily_stats_path, schemas.DAILY_STATS),
    }
    if minute_stats_path:
        views["minute_subtotals"] = build_select_sql(
            minute_stats_path, schemas.MINUTE_STATS
        )
    baseline_source = (
        "daily_merchant_stats" if minute_stats_path else EVENTS_AS_SUBTOTALS_SQL
    )
    views |= {
        "minute_rollup": (
            MERGED_MINUTES_SQL if minute_stats_path else MINUTES_FROM_EVENTS_SQL
        ),
        "merchant_segments": segments_sql("merchants", "daily_merchant_stats"),
        "rollup_with_segments": ROLLUP_WITH_SEGMENTS_SQL,
        "merchant_anomalies": anomalies_sql(
            "payment_events", baseline_source, "merchants", as_of
        ),
    }
    for name, statement in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}")


def register_store(store: Store, as_of: datetime | None = None) -> None:
    """Call ``register_views`` with the paths of a store's four core tables."""
    tables = (MERCHANTS, EVENTS, DAILY_STATS, MINUTE_STATS)
    register_views(
        store.spark, *(f"{store.folder.path}/{table.name}" for table in tables), as_of
    )


def run_sql(store: Store, statement: str, as_of: datetime | None = None) -> DataFrame:
    """Run a SQL statement against the current state of the store.

    The statement can reference the views from ``register_views``, ``storage_report``, and any
    stored or published table. Partitioned tables expose an extra ``partition_start`` column;
    filtering on it enables partition pruning.
    """
    for source_store in (store.published, store):
        for table in source_store.tables():
            df = source_store.read(table, partition_as="partition_start")
            df.createOrReplaceTempView(table.name)
    storage_report(store, store.tables()).createOrReplaceTempView("storage_report")
    register_store(store, as_of)
    return store.spark.sql(statement)
