"""Aggregate payments into per-minute and per-merchant daily rollups.

A rollup may contain several partial aggregates for a key, one from each batch that included it.
Readers always re-aggregate, so results do not depend on how events were batched.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import GRAIN_SECONDS, MINUTE, floor_time, utc_day
from tillwatch.functions.measures import (
    failure_count,
    is_failed,
    merchant_sketch,
    sum_money,
    row_count,
    success_amount,
)
from tillwatch.operators.conform import prepare_history
from tillwatch.operators.frames import union_by_name
from tillwatch.session import get_advisory_partition_bytes

DAILY_KEY = ("txn_day", "merchant_id")

# Well above the shuffle partition count, but small enough to add little overhead per shuffled row.
KEY_BUCKETS = 2**16

# Large enough that few keys collide with a hot key, small enough to collect counts to the driver.
HISTOGRAM_BUCKETS = 2**10

# Approximate size of one (day, merchant) key and its sums in an aggregation hash table.
BYTES_PER_KEY = 128

# Row count per histogram bucket.
BucketSizes = Mapping[int, int]


def minute_rollup(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate platform-wide events per minute; ``amount_sum`` includes failed payments.

    Distinct counts are not additive, so active merchants are stored as a mergeable HLL sketch.
    """
    return events.groupBy(
        *by, floor_time("event_time", MINUTE).alias("minute_start")
    ).agg(
        row_count().alias("txn_count"),
        failure_count().alias("failed_count"),
        sum_money("amount").alias("amount_sum"),
        merchant_sketch().alias("merchant_sketch"),
    )


def merge_minute_partials(partials: DataFrame, grain: str = "minute") -> DataFrame:
    """Merge minute partials into one row per minute, hour or day, keyed by its first minute."""
    bucket_start = floor_time("minute_start", GRAIN_SECONDS[grain])
    return partials.groupBy(bucket_start.alias("minute_start")).agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("failed_count").alias("failed_count"),
        F.sum("amount_sum").alias("amount_sum"),
        F.hll_union_agg("merchant_sketch").alias("merchant_sketch"),
    )


def with_active_merchants(merged: DataFrame) -> DataFrame:
    """Replace the HLL sketch in a merged minute rollup with its estimate, ``active_merchants``."""
    estimate = F.hll_sketch_estimate("merchant_sketch")
    return merged.withColumn("active_merchants", estimate).drop("merchant_sketch")


def totals_by_grain(partials: DataFrame) -> DataFrame:
    """Roll minute partials up to minute, hour and day totals, each from the previous grain."""
    grain_totals, merged = [], partials
    for grain in ("minute", "hour", "day"):
        merged = merge_minute_partials(merged, grain)
        grain_totals.append(merged.select(F.lit(grain).alias("grain"), "*"))
    return with_active_merchants(union_by_name(*grain_totals)).withColumnRenamed(
        "minute_start", "bucket_start"
    )


def event_subtotals(events: DataFrame) -> DataFrame:
    """Project each event to the daily rollup schema, for callers that aggregate downstream."""
    return events.select(
        utc_day("event_time").alias("txn_day"),
        "merchant_id",
        F.lit(1).cast("long").alias("txn_count"),
        is_failed().cast("long").alias("failed_count"),
        success_amount().alias("success_amount"),
    )


def daily_rollup(events: DataFrame) -> DataFrame:
    """Aggregate events per UTC day and merchant; ``success_amount`` excludes failed payments."""
    return events.groupBy(utc_day("event_time").alias("txn_day"), "merchant_id").agg(
        row_count().alias("txn_count"),
        failure_count().alias("failed_count"),
        sum_money(success_amount()).alias("success_amount"),
    )


def history_rollup(
    history: DataFrame,
    months: Collection[date] | None = None,
    sizes: BucketSizes | None = None,
) -> DataFrame:
    """Aggregate the valid rows of a history export into the daily rollup schema.

    Passing ``sizes``, the ``count_rows_per_bucket`` result for those rows, can avoid a shuffle.
    """
    agg_exprs = [
        row_count().alias("txn_count"),
        F.count_if("failed").alias("failed_count"),
        sum_money("success_amount").alias("success_amount"),
    ]
    return _sum_by_daily_key(prepare_history(history, months), agg_exprs, sizes)


def _daily_sum_exprs() -> list[Column]:
    return [
        F.sum("txn_count").alias("txn_count"),
        F.sum("failed_count").alias("failed_count"),
        sum_money("success_amount").alias("success_amount"),
    ]


def _bucket(num_buckets: int) -> Column:
    return F.pmod(F.hash(*DAILY_KEY), F.lit(num_buckets))


def count_rows_per_bucket(df: DataFrame) -> BucketSizes:
    """Count rows per hash bucket of day and merchant, to detect key skew."""
    return dict(df.groupBy(_bucket(HISTOGRAM_BUCKETS)).count().collect())


def _repartition_by_daily_key(df: DataFrame) -> DataFrame:
    """Rebalance rows by day and merchant to the advisory partition size before aggregation.

    An aggregation task keeps every distinct key in memory. These rows are only a few bytes on disk
    and rarely share a key, so aggregating in the scan would need gigabytes per task. Shuffling on a
    hash bucket rather than the key itself lets adaptive query execution (AQE) split a hot key.
    """
    bucketed = df.withColumn("_bucket", _bucket(KEY_BUCKETS))
    return bucketed.hint("rebalance", "_bucket").drop("_bucket")


def _sum_by_daily_key(
    df: DataFrame, agg_exprs: Sequence[Column], sizes: BucketSizes | None
) -> DataFrame:
    """Aggregate by day and merchant. ``sizes`` affects the shuffle strategy, never the result.

    Rebalanced rows need a second shuffle, because a key may span partitions. When bucket sizes are
    known, only buckets with a hot key are rebalanced. The rest are shuffled once, on the key, into
    enough partitions that no hash table exceeds the advisory partition size. Each such task holds
    two hash tables, so this path is used only when a task gets at most half of a core's rows.
    """
    spark = df.sparkSession
    total_rows = sum(sizes.values()) if sizes else 0
    keys_per_task = get_advisory_partition_bytes(spark) / BYTES_PER_KEY
    num_partitions = math.ceil(total_rows / keys_per_task)
    if num_partitions < 2 * spark.sparkContext.defaultParallelism:
        return _repartition_by_daily_key(df).groupBy(*DAILY_KEY).agg(*agg_exprs)
    hot_buckets = [
        bucket
        for bucket, size in sizes.items()
        if size > total_rows / HISTOGRAM_BUCKETS + keys_per_task
    ]
    is_hot = _bucket(HISTOGRAM_BUCKETS).isin(hot_buckets)
    subsets = df.where(~is_hot).repartition(
        num_partitions, *DAILY_KEY
    ), _repartition_by_daily_key(df.where(is_hot))
    return union_by_name(
        *(subset.groupBy(*DAILY_KEY).agg(*agg_exprs) for subset in subsets)
    )


def merge_daily_partials(
    partials: DataFrame,
    payments: DataFrame | None = None,
    sizes: BucketSizes | None = None,
) -> DataFrame:
    """Merge daily partials into one row per day and merchant, without deduplicating them.

    ``payments`` adds rows from ``event_subtotals``. Many of those share a key, so they are
    pre-aggregated map-side, before any shuffle. Without ``payments``, passing ``sizes``, the
    ``count_rows_per_bucket`` result for the partials, can avoid a shuffle.
    """
    if payments is None:
        return _sum_by_daily_key(partials, _daily_sum_exprs(), sizes)
    return (
        union_by_name(_repartition_by_daily_key(partials), payments)
        .groupBy(*DAILY_KEY)
        .agg(*_daily_sum_exprs())
    )


def lifetime_subtotals(daily: DataFrame) -> DataFrame:
    """Pre-aggregate the daily rollup to at most two rows per merchant, for reuse across reports.

    Rows with and without a successful payment are grouped separately, each keeping its latest day,
    so lifetime reports return the same results as on the full rollup.
    """
    aggregated = daily.groupBy(
        "merchant_id", F.expr("txn_count > failed_count AS has_success")
    ).agg(F.max("txn_day").alias("txn_day"), *_daily_sum_exprs())
    return aggregated.select(*daily.columns)


def upsert_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Merge the rollup ``after`` an upsert and label each key inserted, updated or unchanged.

    Uses a union and one aggregation, since a join would need two hash tables and two sorts per
    task. Keys present only in ``before`` are dropped, and keys containing a null never match.
    """
    previous_counts = before.dropna(subset=DAILY_KEY).selectExpr(
        *DAILY_KEY, "txn_count AS txns_before"
    )
    combined = _repartition_by_daily_key(
        union_by_name(after.withColumn("is_stored", F.lit(True)), previous_counts)
    )
    compared = combined.groupBy(*DAILY_KEY).agg(
        *_daily_sum_exprs(),
        F.sum("txns_before").alias("txns_before"),
        F.bool_or("is_stored").alias("is_stored"),
    )
    outcome = (
        F.when(F.isnull("txns_before"), "inserted")
        .when(F.col("txn_count") > F.col("txns_before"), "updated")
        .otherwise("unchanged")
    )
    stored = compared.where("is_stored").withColumn("outcome", outcome)
    return stored.drop("txns_before", "is_stored")
