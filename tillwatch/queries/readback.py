"""Summaries of a store's tables, used to inspect the output of batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.clock import floor_date, utc_day
from tillwatch.functions.measures import row_count
from tillwatch.operators.frames import union_by_name
from tillwatch.sources.store import Store
from tillwatch.sources.tables import DAILY_STATS, EVENTS, MINUTE_STATS


def sum_by_key(key_cols: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum all non-key columns by ``key_cols``, filling nulls with 0."""
    union_df = union_by_name(*dfs)
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in union_df.columns
        if name not in key_cols
    )
    return union_df.groupBy(*key_cols).agg(*sum_exprs)


def count_raw_events(store: Store, *key_cols: Column | str) -> DataFrame:
    """Count the stored events by ``key_cols``, as ``raw_count``."""
    return store.read(EVENTS).groupBy(*key_cols).agg(row_count().alias("raw_count"))


def table_totals(store: Store, grain: str, period_col: str) -> DataFrame:
    """Return totals from the raw table and both rollups, with one row per day or month."""
    minute_df = store.read(MINUTE_STATS).select(
        floor_date(utc_day("minute_start"), grain).alias(period_col),
        F.col("txn_count").alias("minute_txns"),
        F.col("failed_count").alias("minute_failed"),
        "amount_sum",
    )
    daily_df = (
        store.read(DAILY_STATS)
        .groupBy(floor_date("txn_day", grain).alias(period_col))
        .agg(
            F.sum("txn_count").alias("daily_txns"),
            F.sum("failed_count").alias("daily_failed"),
            F.sum("success_amount").alias("success_amount"),
            F.count_distinct("merchant_id").alias("merchants"),
        )
    )
    raw_df = count_raw_events(
        store, floor_date(utc_day("event_time"), grain).alias(period_col)
    )
    return sum_by_key([period_col], raw_df, minute_df, daily_df)
