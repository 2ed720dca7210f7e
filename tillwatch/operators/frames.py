"""Helpers for combining DataFrames without joins and sorting small results."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_missing_groups(df: DataFrame, **keys: Iterable) -> DataFrame:
    """Append a null-filled row per combination of ``keys`` so empty groups are also reported."""
    padding_df = df.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in keys.items():
        padding_df = padding_df.withColumn(name, F.explode(F.lit(list(values))))
    return union_by_name(df, padding_df)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    union_df = union_by_name(*dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def in_order(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a small aggregate, with one row per time bucket or segment, in a single partition.

    The input to the aggregate can be any size: partial aggregation still runs in parallel, and one
    task then merges and sorts the few partial results. ``orderBy`` would add a shuffle and a job to
    sample its range boundaries.
    """
    return report.coalesce(1).sortWithinPartitions(*order)
