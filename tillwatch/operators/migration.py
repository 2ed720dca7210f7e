"""Month-over-month merchant migration between segments.

All months are segmented together. Broadcast tables have only one row per calendar month.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.measures import row_count
from tillwatch.operators.frames import union_by_name
from tillwatch.operators.ordering import (
    materialize_tile_boundaries,
    tiles_from_boundaries,
)
from tillwatch.operators.segments import (
    SCORE_LEVELS,
    SPLIT_SCORE_ORDERS,
    merchant_lifetime,
    rfm_measures,
    with_id_range,
    with_segment,
)
from tillwatch.session import get_advisory_partition_bytes, checkpoint_dataframe

NO_SEGMENT = "None"

# Conservative estimate of the compressed shuffle size of one merchant-month row.
BYTES_PER_MONTH = 32


def _build_monthly_timelines(
    merchants_df: DataFrame, monthly_totals_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Partition monthly totals by merchant and add a row for each month since the merchant's signup.

    Those rows are exploded after the shuffle, where adaptive query execution cannot account for
    their size, so the partition count is computed explicitly.
    """
    spark = merchants_df.sparkSession
    estimated_bytes = merchants_df.count() * calendar_df.count() * BYTES_PER_MONTH
    num_partitions = max(
        math.ceil(estimated_bytes / get_advisory_partition_bytes(spark)),
        spark.sparkContext.defaultParallelism,
    )
    all_months = calendar_df.agg(F.collect_list("month_start")).scalar()
    months = F.when(F.isnull("signup_date"), F.array("month_start")).otherwise(
        all_months
    )
    return (
        union_by_name(merchants_df, monthly_totals_df)
        .repartition(num_partitions, "merchant_id")
        .withColumn("month_start", F.explode(months))
        .where("signup_date IS NULL OR signup_date <= last_day(month_start)")
    )


def monthly_rfm_base(merchants: DataFrame, daily_rollup: DataFrame) -> DataFrame:
    """Compute RFM metrics as of each month in the rollup, for merchants signed up by month end.

    Monthly totals are accumulated per merchant, so the rollup is read once, not once per month.
    """
    daily_df = daily_rollup.withColumn("month_start", F.trunc("txn_day", "month"))
    calendar_df = checkpoint_dataframe(
        daily_df.groupBy("month_start").agg(F.max("txn_day").alias("latest_day"))
    )
    merchants_df = with_id_range(merchants.select("merchant_id", "signup_date"))
    monthly_totals_df = merchant_lifetime(daily_df, by=["month_start"])
    cumulative_window = Window.partitionBy("merchant_id").orderBy("month_start")
    cumulative_df = _build_monthly_timelines(
        merchants_df, monthly_totals_df, calendar_df
    ).withColumns(
        {
            "last_success_day": F.max("last_success_day").over(cumulative_window),
            "frequency": F.sum("frequency").over(cumulative_window),
            "monetary": F.sum("monetary").over(cumulative_window),
        }
    )
    snapshots_df = cumulative_df.where("signup_date IS NOT NULL").join(
        F.broadcast(calendar_df), "month_start"
    )
    return rfm_measures(snapshots_df, "month_start", "merchant_id", "id_range")


def segment_migration(merchants: DataFrame, daily_rollup: DataFrame) -> DataFrame:
    """Count merchants per month by their previous and current segment.

    The previous month's metrics are added with ``lag`` while the data is still partitioned by
    merchant. Both months are then scored on the same row, which avoids another shuffle.
    """
    merchant_window = Window.partitionBy("merchant_id").orderBy("month_start")
    rfm_struct = F.struct("recency_days", "frequency", "monetary")
    lag_columns = {
        "month_before": F.lag("month_start").over(merchant_window),
        # Keep these non-nullable, or Spark would cast every boundary to their type for every row.
        "before": F.coalesce(F.lag(rfm_struct).over(merchant_window), rfm_struct),
    }
    rfm_df = checkpoint_dataframe(
        monthly_rfm_base(merchants, daily_rollup).withColumns(lag_columns)
    )
    sort_orders = SPLIT_SCORE_ORDERS
    group_cols = ["month_start"]
    boundaries_df = materialize_tile_boundaries(
        rfm_df, sort_orders, SCORE_LEVELS, group_cols
    )

    def assign_segments(df: DataFrame) -> DataFrame:
        return with_segment(
            tiles_from_boundaries(
                df, sort_orders, SCORE_LEVELS, group_cols, boundaries_df
            )
        )

    prev_month_df = assign_segments(rfm_df).selectExpr(
        "month_start AS to_month",
        "segment AS to_segment",
        "month_before AS month_start",
        "merchant_id",
        "id_range",
        "before.*",
    )
    transitions_df = assign_segments(prev_month_df).selectExpr(
        "to_month AS month_start",
        f"if(month_start IS NULL, '{NO_SEGMENT}', segment) AS from_segment",
        "to_segment",
    )
    return transitions_df.groupBy(*transitions_df.columns).agg(
        row_count().alias("merchants")
    )
