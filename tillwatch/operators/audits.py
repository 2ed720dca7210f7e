"""Data quality audits for unvalidated input: duplicate events, unknown ids and stale profiles."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.clock import in_trailing_window
from tillwatch.functions.measures import (
    failure_count,
    is_failed,
    sum_money,
    safe_divide,
    row_count,
    success_amount,
    total,
)
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.joins import MAX_BROADCAST_KEYS
from tillwatch.operators.rollups import event_subtotals
from tillwatch.session import checkpoint_dataframe

DRIFT_DAYS = 90


def _possibly_resent(events: DataFrame, max_broadcast_keys: int) -> DataFrame:
    """Return events whose id hash occurs more than once, a superset of the true duplicates.

    Only hashes are shuffled to find them. Duplicate hashes are counted and broadcast if there are
    few enough; otherwise the join shuffles the events once and AQE splits skewed partitions.
    """
    id_hash = F.xxhash64("transaction_id")
    hash_counts = events.groupBy(id_hash.alias("_id_hash")).count()
    duplicate_hashes = checkpoint_dataframe(
        hash_counts.where("count > 1").select("_id_hash")
    )
    if duplicate_hashes.count() <= max_broadcast_keys:
        duplicate_hashes = F.broadcast(duplicate_hashes)
    return events.join(duplicate_hashes, id_hash == F.col("_id_hash"), "left_semi")


def resent_event_audit(
    events: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Report duplicated transactions and how much the duplicates inflate payment volume.

    ``versions`` counts the distinct rows per id. Only candidate duplicates are compared, by exact
    match on all columns. Identical rows are pre-aggregated map-side, so a retry storm does not
    overload a single task.
    """
    copies = F.col("copies")
    candidates_df = _possibly_resent(events, max_broadcast_keys)
    versions_df = candidates_df.groupBy(*schemas.EVENTS.names).agg(
        row_count().alias("copies")
    )
    return (
        versions_df.groupBy("transaction_id")
        .agg(
            F.sum(copies).alias("copies"),
            row_count().alias("versions"),
            (F.bool_or(is_failed()) & ~F.bool_and(is_failed())).alias("mixed_status"),
            sum_money(success_amount() * copies).alias("counted_amount"),
            sum_money(success_amount() * (copies - 1)).alias("surplus_amount"),
        )
        .where("copies > 1")
    )


def unknown_merchant_audit(
    events: DataFrame, daily: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Report merchant ids that have traffic but are missing from the dimension table.

    These ids appear in no segment report. ``daily`` and ``events`` are assumed to hold disjoint
    sets of payments, so their amounts are summed.
    """
    traffic_df = union_by_name(
        event_subtotals(events).withColumnRenamed("txn_count", "event_txns"),
        daily.withColumnRenamed("txn_count", "rollup_txns"),
    )
    totals_df = traffic_df.groupBy("merchant_id").agg(
        total("event_txns").alias("event_txns"),
        total("rollup_txns").alias("rollup_txns"),
        sum_money("success_amount").alias("success_amount"),
        F.min("txn_day").alias("first_day"),
        F.max("txn_day").alias("last_day"),
    )
    return totals_df.join(merchants, "merchant_id", "left_anti")


def merchant_profile_drift(
    merchants: DataFrame, events: DataFrame, as_of: datetime, days: int = DRIFT_DAYS
) -> DataFrame:
    """Compute each merchant's observed-to-configured failure rate, ticket size and traffic ratios.

    A ratio of 1 means that recent behaviour matches the profile. Undefined ratios are null.
    """
    observed_df = (
        events.where(in_trailing_window("event_time", as_of, timedelta(days=days)))
        .groupBy("merchant_id")
        .agg(
            row_count().alias("txns"),
            (failure_count() / row_count()).alias("failure_rate"),
            (F.sum("amount").cast("double") / row_count()).alias("mean_amount"),
        )
    )
    weekly_txns = F.col("txns") * 7 / days
    return (
        merchants.join(observed_df, "merchant_id", "left")
        .fillna(0, ["txns"])
        .select(
            "merchant_id",
            "txns",
            safe_divide("failure_rate", "decline_rate").alias("failure_ratio"),
            safe_divide("mean_amount", "avg_ticket_size").alias("ticket_ratio"),
            safe_divide(weekly_txns, "weekly_txn_rate").alias("traffic_ratio"),
        )
    )
