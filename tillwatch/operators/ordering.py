"""Exact ranks, running totals, gaps and medians without moving a table to a single partition.

A window function with no partition key, or with a skewed one, sorts its rows in a single task.
These operators compute the same results using a distributed sort or bounded blocks.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.measures import row_count
from tillwatch.session import checkpoint_dataframe

BLOCK_ROWS = 250_000

# Maps output column names to SQL sort keys. All keys are structs of the same type and unique per
# row. Their first field, ``cell``, is a coarse bucket with at most a few thousand distinct values.
SortOrders = Mapping[str, str]


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row index ordered by ``order_by``, which must have no ties.

    Spark range-partitions on the full sort key, so a skewed value in the leading column is also
    split across partitions. The pandas API's distributed-sequence index then offsets each partition
    by the sizes of the preceding ones. It runs in the JVM, stays lazy and preserves lineage.
    """
    with warnings.catch_warnings():
        warnings.filterwarnings("ignore", message=".*PYARROW_IGNORE_TIMEZONE")
        from pyspark.pandas import option_context

    with option_context("compute.default_index_type", "distributed-sequence"):
        return df.orderBy(*order_by).pandas_api().to_spark(index_col=output_col)


def _tile_offsets_sql(num_tiles: int) -> list[str]:
    """Build SQL for the zero-based start offset of each tile after the first, given ``_size`` rows.

    As with ``ntile``, larger tiles come first.
    """
    return [
        f"{n} * (_size div {num_tiles}) + least({n}, _size % {num_tiles})"
        for n in range(1, num_tiles)
    ]


def _tile_number_sql(value_expr: str, boundaries: Iterable[str]) -> str:
    """Build SQL for a value's tile number: 1 plus the count of ``boundaries`` at or below it."""
    return " + ".join(
        ["1L", *(f"if({value_expr} >= {boundary}, 1, 0)" for boundary in boundaries)]
    )


def _explode_sort_keys_sql(sort_orders: SortOrders) -> str:
    return f"posexplode(array({', '.join(sort_orders.values())})) AS (_order, _key)"


def _collect_boundaries_sql(sort_orders: SortOrders) -> str:
    """Build SQL that collects the tile boundary keys into one array per sort order."""
    array_exprs = (
        f"collect_list(_key) FILTER (WHERE _order = {i}) AS {name}"
        for i, name in enumerate(sort_orders)
    )
    return f"struct({', '.join(array_exprs)}) AS _boundaries"


def _tile_columns_sql(sort_orders: SortOrders, num_tiles: int) -> list[str]:
    """Build SQL that derives a row's tile number in each sort order from ``_boundaries``."""
    return [
        f"{_tile_number_sql(key, (f'get(_boundaries.{name}, {n})' for n in range(num_tiles - 1)))} AS {name}"
        for name, key in sort_orders.items()
    ]


def with_tiles(
    df: DataFrame, id_col: str, sort_orders: SortOrders, num_tiles: int
) -> DataFrame:
    """Add an exact ``ntile`` column for each of ``sort_orders``, using the fewest stages.

    The keys of all sort orders are ranked in one global sort, then regrouped by the unique column
    ``id_col``. The full row is shuffled with its first key only, and is pruned if the caller selects
    just the tiles. Prefer ``tiles_from_boundaries`` for very large tables, as it shuffles far less.
    """
    exploded_df = df.selectExpr(
        id_col, "struct(*) AS _row", _explode_sort_keys_sql(sort_orders)
    )
    keys_df = exploded_df.withColumn("_row", F.expr("if(_order = 0, _row, NULL)"))
    # Sort on a numeric prefix first, which Spark compares much faster than a struct.
    sort_prefix = F.expr("_order * 1e12 + coalesce(_key.cell, -1e11)")
    ranked_df = with_row_index(keys_df, [sort_prefix, "_key"], "_position")
    sizes_df = df.selectExpr("count(*) AS _size").selectExpr(
        "_size", f"explode(sequence(0, {len(sort_orders) - 1})) AS _order"
    )
    joined_df = ranked_df.join(F.broadcast(sizes_df), "_order")
    tiled_df = joined_df.selectExpr(
        "*",
        f"{_tile_number_sql('_position % _size', _tile_offsets_sql(num_tiles))} AS _tile",
    )
    pivot_exprs = (
        f"max(if(_order = {index}, _tile, 0)) AS {name}"
        for index, name in enumerate(sort_orders)
    )
    original_row = F.any_value("_row", True).alias("_row")
    return (
        tiled_df.groupBy(id_col)
        .agg(original_row, *map(F.expr, pivot_exprs))
        .select("_row.*", *sort_orders)
    )


def tiles_sql(table_name: str, sort_orders: SortOrders, num_tiles: int) -> str:
    """Build the SQL equivalent of ``with_tiles`` over a named table, for use in a view.

    Only the keys are sorted, range-partitioned on the full key so that skewed values are also split.
    Per-partition row counts identify the boundary keys, and the table's rows are compared with those
    few keys without being shuffled. Spark computes ``_sorted`` once for both of its references, as it
    does for any non-deterministic common table expression.
    """
    boundaries_sql = f"""
        WITH _sorted AS (
            SELECT *, spark_partition_id() AS _range, monotonically_increasing_id() AS _id
            FROM (SELECT {_explode_sort_keys_sql(sort_orders)} FROM {table_name} ORDER BY _order, _key)),
        _ranges AS (
            SELECT /*+ COALESCE(1) */ _order, _range, min(_id) AS _first, count(*) AS _rows
            FROM _sorted GROUP BY _order, _range),
        _placed AS (
            SELECT _first, _rows, sum(_rows) OVER (PARTITION BY _order) AS _size,
                   sum(_rows) OVER (PARTITION BY _order ORDER BY _range) - _rows AS _before
            FROM _ranges),
        _starts AS (
            SELECT _first + _place - _before AS _id
            FROM _placed LATERAL VIEW explode(array({", ".join(_tile_offsets_sql(num_tiles))})) AS _place
            WHERE _place >= _before AND _place < _before + _rows)
        SELECT /*+ BROADCAST(_starts) */ {_collect_boundaries_sql(sort_orders)}
        FROM _sorted JOIN _starts USING (_id)"""
    return f"""
        SELECT * EXCEPT (_boundaries), {", ".join(_tile_columns_sql(sort_orders, num_tiles))}
        FROM (SELECT *, ({boundaries_sql}) AS _boundaries FROM {table_name})"""


def _tile_boundaries(
    df: DataFrame, sort_orders: SortOrders, num_tiles: int, by: Sequence[str] = ()
) -> DataFrame:
    """Find the exact start key of each tile after the first, as one array per sort order and group.

    This sorts far less data than ``with_tiles`` but takes more stages. A histogram of the keys' cells
    identifies the few cells that contain a boundary, and only their rows are sorted. That sort is
    still distributed, since one cell may be heavily skewed. ``by`` should have low cardinality, such
    as months, but its groups can be any size.
    """
    keys_df = df.selectExpr(*by, _explode_sort_keys_sql(sort_orders)).selectExpr(
        "*", "_key.cell AS _cell"
    )
    cell_cols = [*by, "_order", "_cell"]
    partition_clause = f"PARTITION BY {', '.join(cell_cols[:-1])}"
    histogram_df = keys_df.groupBy(*cell_cols).agg(row_count().alias("_rows"))
    cell_offsets_df = histogram_df.selectExpr(
        "*",
        f"sum(_rows) OVER ({partition_clause}) AS _size",
        f"sum(_rows) OVER ({partition_clause} ORDER BY _cell) - _rows AS _first",
    )

    # At most ``num_tiles - 1`` cells per sort order and group contain a boundary. ``_shift`` converts
    # a row index within these cells back to an offset within the whole group.
    offsets_sql = ", ".join(_tile_offsets_sql(num_tiles))
    offsets_in_cell_sql = (
        f"filter(array({offsets_sql}), _at -> _at >= _first AND _at < _first + _rows)"
    )
    shift_sql = (
        f"_first + _rows - sum(_rows) OVER (ORDER BY {', '.join(cell_cols)}) AS _shift"
    )
    boundary_cells_df = cell_offsets_df.withColumn(
        "_starts", F.expr(offsets_in_cell_sql)
    ).where("size(_starts) > 0")
    candidates_df = keys_df.join(
        F.broadcast(boundary_cells_df.selectExpr(*cell_cols, "_starts", shift_sql)),
        cell_cols,
    )
    ranked_df = with_row_index(candidates_df, [*by, "_order", "_key"], "_position")
    boundary_keys_df = ranked_df.where("array_contains(_starts, _position + _shift)")
    return boundary_keys_df.groupBy(*by).agg(
        F.expr(_collect_boundaries_sql(sort_orders))
    )


def materialize_tile_boundaries(
    df: DataFrame, sort_orders: SortOrders, num_tiles: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute and checkpoint tile boundaries for reuse across ``tiles_from_boundaries`` calls."""
    return checkpoint_dataframe(_tile_boundaries(df, sort_orders, num_tiles, by))


def tiles_from_boundaries(
    df: DataFrame,
    sort_orders: SortOrders,
    num_tiles: int,
    by: Sequence[str] = (),
    boundaries: DataFrame | None = None,
) -> DataFrame:
    """Add exact ``ntile`` columns to ``df``, which is read three times and should be checkpointed.

    Only one row per group is broadcast. If ``boundaries`` is given, it is used instead of computing
    the boundaries from ``df``.
    """
    if boundaries is None:
        boundaries = materialize_tile_boundaries(df, sort_orders, num_tiles, by)
    if by:
        with_boundaries_df = df.join(F.broadcast(boundaries), list(by), "left")
    else:
        with_boundaries_df = df.withColumn("_boundaries", boundaries.scalar())
    return with_boundaries_df.selectExpr(
        *df.columns, *_tile_columns_sql(sort_orders, num_tiles)
    )


def with_running_total(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` ordered by ``order_by``, which must have no ties."""
    indexed_df = with_row_index(df, order_by, "_position")
    blocks_df = checkpoint_dataframe(
        indexed_df.withColumn("_block", F.expr(f"_position div {block_rows}"))
    )
    subtotals_df = blocks_df.groupBy("_block").agg(F.sum(value_col).alias("_subtotal"))
    prior_blocks_sum = F.sum("_subtotal").over(Window.orderBy("_block")) - F.col(
        "_subtotal"
    )
    within_block_sum = F.sum(value_col).over(
        Window.partitionBy("_block").orderBy("_position")
    )
    return blocks_df.join(
        subtotals_df.select("_block", prior_blocks_sum.alias("_before")), "_block"
    ).select(*df.columns, (F.col("_before") + within_block_sum).alias(output_col))


def pair_consecutive_times(
    df: DataFrame, time_col: str, block_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Pair each distinct timestamp (``later``) with the previous one (``earlier``), per ``by``.

    Timestamps are paired within fixed time blocks, and only each block's first and last timestamps
    are compared across blocks. The data sorted by one task is therefore bounded by the time range
    rather than by event volume.
    """
    block = F.floor(F.unix_seconds("later") / block_seconds)
    times_df = (
        df.select(*by, F.col(time_col).alias("later"))
        .distinct()
        .withColumn("block", block)
    )
    prev_time = F.lag("later").over(Window.partitionBy(*by, "block").orderBy("later"))
    within_block_df = times_df.select(*by, prev_time.alias("earlier"), "later")
    block_bounds_df = times_df.groupBy(*by, "block").agg(
        F.min("later").alias("later"), F.max("later").alias("last")
    )
    prev_block_end = F.lag("last").over(Window.partitionBy(*by).orderBy("block"))
    cross_block_df = block_bounds_df.select(
        *by, prev_block_end.alias("earlier"), "later"
    )
    return within_block_df.union(cross_block_df).where("earlier IS NOT NULL")


def with_median(
    histogram_df: DataFrame, by: str, value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add each group's exact median to a histogram with one row per group and distinct value.

    For an even count, the median is the mean of the two middle values. ``k`` distinct non-negative
    integers sum to at least ``k * (k - 1) / 2``, so a histogram of sizes or durations stays small
    even for a skewed group.
    """
    group_window = Window.partitionBy(by)
    cumulative_weight = F.col("_through")
    total_weight = F.col("_size")
    lower_median = F.min(
        F.when(2 * cumulative_weight >= total_weight, F.col(value_col))
    ).over(group_window)
    upper_median = F.min(
        F.when(2 * cumulative_weight > total_weight, F.col(value_col))
    ).over(group_window)
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum(weight_col).over(group_window.orderBy(value_col)),
            "_size": F.sum(weight_col).over(group_window),
        }
    )
    return cumulative_df.withColumn(
        output_col, lower_median / 2 + upper_median / 2
    ).drop("_through", "_size")
