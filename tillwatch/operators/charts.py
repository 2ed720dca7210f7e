"""Declarative chart specifications and a generic query builder for them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch import schemas
from tillwatch.functions.clock import (
    CALENDAR_GRAINS,
    GRAIN_SECONDS,
    floor_date,
    floor_time,
    utc_day,
)


@dataclass(frozen=True)
class ChartSpec:
    """A chart of either ``metrics`` (by time, by category or overall) or raw ``columns``.

    ``metrics`` maps names to SQL aggregates, and the SQL predicates in ``where`` are combined with
    AND. ``axis`` is a date or timestamp column, truncated to ``grain`` in UTC. ``order_by`` names
    output columns, with a leading minus for descending. Without a ``limit`` every row is returned.
    """

    metrics: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ()
    axis: str | None = None
    grain: str = "day"
    group_by: Sequence[str] = ()
    where: Sequence[str] = ()
    order_by: Sequence[str] = ()
    limit: int | None = None

    def __post_init__(self) -> None:
        if bool(self.metrics) == bool(self.columns):
            raise ValueError("a chart has either metrics or raw columns")
        if self.columns and (self.axis or self.group_by):
            raise ValueError("a chart of raw columns cannot be grouped")
        if self.grain not in (*GRAIN_SECONDS, *CALENDAR_GRAINS):
            raise ValueError(f"unknown time grain {self.grain!r}")


def metric_query(df: DataFrame, chart: ChartSpec) -> DataFrame:
    """Build a chart's query. The remaining columns break sort ties, so a limit is deterministic."""
    for condition in chart.where:
        df = df.where(condition)
    if chart.columns:
        result_df = df.selectExpr(*chart.columns)
    else:
        axis_cols = (
            [_bucket(df, chart.axis, chart.grain).alias(chart.axis)]
            if chart.axis
            else []
        )
        metrics = (F.expr(sql).alias(name) for name, sql in chart.metrics.items())
        result_df = df.groupBy(*axis_cols, *map(F.expr, chart.group_by)).agg(*metrics)

    ascending = {
        name.removeprefix("-"): not name.startswith("-") for name in chart.order_by
    }
    ascending |= {name: True for name in result_df.columns if name not in ascending}
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in ascending]
    sorted_df = result_df.orderBy(quoted_cols, ascending=list(ascending.values()))
    return sorted_df if chart.limit is None else sorted_df.limit(chart.limit)


def _bucket(df: DataFrame, axis: str, grain: str) -> Column:
    if df.schema[axis].dataType == schemas.DATE:
        return floor_date(axis, grain)
    if grain in CALENDAR_GRAINS:
        return floor_date(utc_day(axis), grain)
    return floor_time(axis, GRAIN_SECONDS[grain])
