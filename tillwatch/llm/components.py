"""Connected components: distributed in Spark for any graph size, and task-local in NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import checkpoint_dataframe


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``member, root`` for each non-root vertex of a two-column edge list.

    ``root`` is the smallest ID in the component. In each iteration, every vertex takes its smallest
    neighbour as its parent. Parent edges are then redirected to the grandparent (pointer jumping),
    which halves every path, and all other edges move to the parents of their endpoints. Parents are
    computed with partial aggregation and checkpointed, so adaptive query execution can split the
    skewed join when one vertex has a third of all edges.
    """
    edges_df = checkpoint_dataframe(
        _orient_edges(pairs_df.toDF("one", "other")).distinct()
    )
    converged = edges_df.isEmpty()
    while not converged:
        parents_df = checkpoint_dataframe(edges_df.groupBy("high").agg(F.min("low")))
        joined_df = edges_df.join(parents_df.toDF("high", "above_high"), "high").join(
            parents_df.toDF("low", "above_low"), "low", "left"
        )
        rewired_df = joined_df.selectExpr(
            "if(low = above_high, high, above_high) AS one",
            "coalesce(above_low, low) AS other",
            "low != above_high OR above_low IS NOT NULL AS moved",
        )
        grouped_edges = _orient_edges(rewired_df, "moved").groupBy("high", "low")
        edges_df = checkpoint_dataframe(
            grouped_edges.agg(F.max("moved").alias("moved"))
        )
        converged = not edges_df.where("moved").count()
    return edges_df.selectExpr("high AS member", "low AS root")


def _orient_edges(edges_df: DataFrame, *extra_cols: str) -> DataFrame:
    endpoint_exprs = ("greatest(one, other) AS high", "least(one, other) AS low")
    return edges_df.where("one != other").selectExpr(*endpoint_exprs, *extra_cols)


def relabel_with_roots(
    df: DataFrame, id_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace each ID in ``id_col`` with the root of its component."""
    joined_df = df.join(components_df.toDF(id_col, "_root"), id_col, "left")
    return joined_df.withColumn(id_col, F.coalesce("_root", id_col)).select(*df.columns)


def local_connected_components(
    num_vertices: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each vertex with the smallest vertex in its component, given edges ``(src, dst)``."""
    roots = np.arange(num_vertices)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
