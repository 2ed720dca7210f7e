"""K-means clustering of merchants, used to validate the rule-based segments.

Centroids are initialised from the segments and each iteration only reduces within-cluster variance,
so the clusters fit at least as well as the segments do. MLlib's DataFrame API does not accept
initial centroids, so each iteration is implemented here as one aggregation over all merchants.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillwatch.functions.measures import row_count
from tillwatch.session import checkpoint_dataframe

NUM_CLUSTERS = 6
RFM_COLUMNS = ("recency_days", "frequency", "monetary")
FEATURE_COLUMNS = ("x", "y", "z")

# Warm-start histogram grid: 33 cells per axis, each a quarter of a standard deviation wide.
CELLS_PER_UNIT = 4
MAX_CELL_INDEX = 16

# Squared distances below this are floating-point error from averaging identical points.
SQUARED_DISTANCE_EPSILON = 1e-24

Point = Sequence[float]


def rfm_clusters(
    segments: DataFrame, tolerance: float = 0.015, max_steps: int = 200
) -> DataFrame:
    """Assign each merchant a ``cluster_id`` from 1 to 6, ordered by ascending mean monetary value.

    K-means converges when the fraction of merchants closer to another cluster's centroid than to
    their own is at most ``tolerance``. Fewer than six clusters are returned only if there are fewer
    than six distinct feature vectors.
    """
    features_df = _standardise_features(
        segments.select("merchant_id", *RFM_COLUMNS, "segment")
    )
    cluster_id = F.lit(None)
    if centroids := _warm_start_centroids(features_df, max_steps):
        assignment, clusters = _run_kmeans(features_df, centroids, tolerance, max_steps)
        sorted_clusters = sorted(clusters, key=lambda c: (c.mean_monetary, c.centre))
        cluster_id = F.array_position(
            F.lit([c.label for c in sorted_clusters]), assignment
        )
    return features_df.withColumn("cluster_id", cluster_id.cast("long")).drop(
        *FEATURE_COLUMNS
    )


def _standardise_features(rfm_df: DataFrame) -> DataFrame:
    """Add z-scores of the log-transformed RFM metrics. A constant feature is set to 0."""
    log_exprs = (
        f"log1p(greatest(double({name}), 0)) AS {feature}"
        for name, feature in zip(RFM_COLUMNS, FEATURE_COLUMNS)
    )
    features_df = checkpoint_dataframe(rfm_df.selectExpr("*", *log_exprs))
    stat_exprs = (
        f"array(avg({feature}), stddev_pop({feature}))" for feature in FEATURE_COLUMNS
    )
    return features_df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(
                FEATURE_COLUMNS, features_df.selectExpr(*stat_exprs).first()
            )
        }
    )


def _warm_start_centroids(features_df: DataFrame, max_steps: int) -> list[Point]:
    """Refine the segment centroids with weighted k-means on a histogram of the features.

    This runs on the driver and saves most passes over the full data. The grid bounds the size of
    the histogram regardless of the number of merchants.
    """
    cell_exprs = (
        f"least(greatest(floor({feature} * {CELLS_PER_UNIT}), -{MAX_CELL_INDEX}), {MAX_CELL_INDEX})"
        for feature in FEATURE_COLUMNS
    )
    cells = _summarise_clusters(
        features_df, F.expr(f"struct(segment, {', '.join(cell_exprs)})")
    )
    if not cells:
        return []
    points = np.array([c.centre for c in cells])
    weights = np.array([c.size for c in cells])
    _, labels = np.unique([c.label.segment for c in cells], return_inverse=True)
    for _ in range(max_steps):
        masks = (labels == label for label in np.unique(labels))
        centroids = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
        )
        labels, prev_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
            axis=1
        ), labels
        if (labels == prev_labels).all():
            break
    return centroids.tolist()


def _run_kmeans(
    features_df: DataFrame, centroids: list[Point], tolerance: float, max_steps: int
) -> tuple[Column, list[Row]]:
    """Run Lloyd's algorithm and return the cluster assignment and per-cluster summaries.

    The result is the first assignment that the next iteration changes by at most ``tolerance``.
    """
    assignment = _nearest_centroid_label(centroids)
    clusters = _summarise_clusters(features_df, assignment)
    for _ in range(max_steps):
        centroids = [cluster.centre for cluster in clusters]
        if len(centroids) < NUM_CLUSTERS:
            centroids += _farthest_point(features_df, centroids)
        next_assignment = _nearest_centroid_label(centroids)
        next_clusters = _summarise_clusters(
            features_df, next_assignment, moved=next_assignment != assignment
        )
        moved_fraction = sum(c.moved for c in next_clusters) / sum(
            c.size for c in next_clusters
        )
        if len(centroids) == len(clusters) and moved_fraction <= tolerance:
            return assignment, clusters
        assignment, clusters = next_assignment, next_clusters
    raise RuntimeError(f"the groups did not settle within {max_steps} steps")


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``label``."""
    candidates = []
    for label, centroid in enumerate(centroids):
        squared_diffs = (
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(FEATURE_COLUMNS, centroid)
        )
        candidates.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {label} AS label)"
        )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def _nearest_centroid_label(centroids: list[Point]) -> Column:
    return _nearest_centroid(centroids)["label"]


def _farthest_point(features_df: DataFrame, centroids: list[Point]) -> list[Point]:
    """Return the point farthest from its nearest centroid, to seed an empty cluster.

    The list is empty if every point coincides with a centroid.
    """
    distance = _nearest_centroid(centroids)["distance"]
    return (
        features_df.where(distance > SQUARED_DISTANCE_EPSILON)
        .orderBy(distance.desc(), *FEATURE_COLUMNS)
        .select(*FEATURE_COLUMNS)
        .take(1)
    )


def _summarise_clusters(
    features_df: DataFrame, label: Column, moved: Column | bool = False
) -> list[Row]:
    """Collect each cluster's size, ``moved`` count, mean monetary value and centroid."""
    summary_df = features_df.groupBy(label.alias("label")).agg(
        row_count().alias("size"),
        F.count_if(F.lit(moved)).alias("moved"),
        F.avg(F.col("monetary").cast("double")).alias("mean_monetary"),
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("centre"),
    )
    return sorted(summary_df.collect(), key=lambda cluster: cluster.label)
