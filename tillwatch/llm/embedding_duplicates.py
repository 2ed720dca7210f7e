"""Near-duplicate detection for embeddings, using multi-pass sorted random projections (LSH).

Each pass computes a random-hyperplane hash for every vector, sorts the vectors by that hash, splits
them into fixed-size windows, and compares the vectors within each window. A run (vectors with the
same hash prefix) that crosses a window boundary is also compared across it, one pair of windows,
or tile, at a time. Clusters larger than a window therefore lose no links, and the probability of
finding a pair is known.

Each tile is first prefiltered on compact sketches. Full vectors are shuffled only to the tiles in
which their sketch has a candidate match, and links are then verified by exact cosine similarity.

Links from all passes are merged without materialising the edge list: a pair is counted in the first
pass that compares it, and each task returns only counts and a spanning forest. Vectors within half
the threshold angle of a common centre form a clique, so their links are counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import to_binary_array, flatten_bytes, distinct
from tillwatch.llm.components import (
    connected_components,
    local_connected_components,
    relabel_with_roots,
)
from tillwatch.llm.minhash import bands_needed, min_matching_hashes
from tillwatch.llm.rows import KeyFilter, with_row_id
from tillwatch.llm.tasks import Columns, column, map_groups, map_partitions
from tillwatch.operators.ordering import with_row_index
from tillwatch.session import checkpoint_dataframe

HASH_BITS = 48
MIN_RUN_BITS = 4

# Fraction of the false-negative budget allocated to the sketch prefilter. The passes get the rest.
SKETCH_MISS_FRACTION = 1e-3

TILE_KEYS = ("pass", "low", "high")

# Two 64-bit hashes serve as a compact key for a vector where only its identity matters.
DIGEST_EXPR = "struct(xxhash64(embedding), xxhash64(1, embedding)) AS digest"

# Sample size and minimum cluster size for finding clique centres. These only affect performance.
CENTRE_SAMPLE, LEAST_CROWD = 2048, 3
NO_CLIQUE = -1

VALID_VECTOR_PREDICATE = """
    coalesce(
        vec_id IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
        AND exists(embedding, x -> x != 0),
        false)
"""

# Windows to compare a vector against: all those in its run, except any filled by its own clique.
PAIRED_WINDOWS_EXPR = f"""
    if(clique = {NO_CLIQUE},
       sequence(first, last),
       array_union(sequence(first, clique_first), sequence(clique_last, last)))
"""


@dataclass(frozen=True)
class RandomProjectionConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    The number of passes is chosen so that a pair exactly at ``min_cosine`` is missed with at most
    ``miss_probability``, regardless of the number of vectors. Each pass shuffles a sketch of every
    vector, so only ``passes_per_job`` passes run at once. Longer sketches prune more vectors before
    the exact comparison, which helps when even unrelated vectors are fairly similar.
    """

    min_cosine: float = 0.9
    miss_probability: float = 1e-3
    window: int = 2048
    passes_per_job: int = 8
    seed: int = 0
    sketch_bytes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_cosine must lie in (0, 1] and miss_probability in (0, 1)"
            )
        if min(self.window, self.passes_per_job, self.sketch_bytes) < 1:
            raise ValueError("windows, jobs and sketches cannot be empty")

    @property
    def bit_agrees(self) -> float:
        """The probability that a pair at ``min_cosine`` agrees on a random-hyperplane bit."""
        return 1 - math.acos(self.min_cosine) / math.pi

    def run_bits(self, num_vectors: int) -> int:
        """Return the hash prefix length at which a run of unrelated vectors fills half a window."""
        return max(MIN_RUN_BITS, (2 * num_vectors // self.window).bit_length())

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed to stay within the false-negative budget."""
        miss_budget = self.miss_probability * (1 - SKETCH_MISS_FRACTION)
        return bands_needed(self.bit_agrees, self.run_bits(num_vectors), miss_budget)

    def least_equal_bits(self) -> int:
        """Return how many sketch bits must match, from the binomial tail at ``min_cosine``."""
        miss_budget = self.miss_probability * SKETCH_MISS_FRACTION
        return min_matching_hashes(
            8 * self.sketch_bytes - 1, self.bit_agrees, miss_budget
        )

    def sketches(self, matrix: np.ndarray) -> np.ndarray:
        """Return each row's random-hyperplane sign bits, packed into bytes."""
        return np.packbits(
            _hyperplane_bits(matrix, 8 * self.sketch_bytes, [self.seed, 0, 1]), axis=1
        )


def find_embedding_duplicates(
    embeddings: DataFrame,
    projections: RandomProjectionConfig = RandomProjectionConfig(),
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Cosine similarity is computed in double precision. ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id in the connected component, and the row with that
    id is kept. Identical vectors are compared once, and repeated rows count as ordinary duplicates.
    Rows with a null id are never linked, nor are vectors that are null, empty, zero, or contain a
    null or non-finite value. Vectors of different lengths are never linked to each other. Empty
    input returns an empty result.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding")
    valid_rows = rows.where(VALID_VECTOR_PREDICATE).selectExpr("*", DIGEST_EXPR)
    by_vector = valid_rows.groupBy("digest", "embedding")
    nodes = with_row_id(
        by_vector.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "node"
    )
    edges = _run_all_passes(nodes.drop("digest"), projections)

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats = nodes.join(link_counts, "node", "left").selectExpr(
        "digest", "coalesce(links, 0) + copies - 1 AS n_links", "id AS component_id"
    )
    components = connected_components(edges.select("id", "root"))
    labelled_rows = valid_rows.join(
        relabel_with_roots(node_stats, "component_id", components), "digest"
    ).drop("digest")
    invalid_rows = rows.where(f"NOT {VALID_VECTOR_PREDICATE}").selectExpr(
        "*", "0L AS n_links", "vec_id AS component_id"
    )
    return labelled_rows.unionByName(invalid_rows).selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )


def _run_all_passes(nodes: DataFrame, projections: RandomProjectionConfig) -> DataFrame:
    """Run all passes and return ``node, id, links, root`` per node and tile with a new link."""
    num_nodes = nodes.count()
    schema = "node long, id long, copies long, sketch binary"
    sketches = map_partitions(nodes, partial(_compute_sketches, projections), schema)
    windowed_nodes = checkpoint_dataframe(
        sketches.join(_assign_windows(nodes, num_nodes, projections), "node")
    )
    job_starts = range(0, projections.passes(num_nodes), projections.passes_per_job)
    assignments = reduce(
        DataFrame.union,
        (
            _find_candidate_assignments(windowed_nodes, n, projections)
            for n in job_starts
        ),
    )

    candidate_filter = KeyFilter(assignments.select("node"))
    vectors = candidate_filter.sift(windowed_nodes).join(
        candidate_filter.sift(nodes.select("node", "embedding")), "node"
    )
    earlier_expr = (
        "concat(slice(places.run, 1, pass), slice(places.window, 1, pass)) AS earlier"
    )
    tile_rows = assignments.join(vectors, "node").selectExpr(
        *assignments.columns, "id", "copies", "clique", "embedding", earlier_expr
    )
    compare = partial(_compare_tile, projections.min_cosine)
    edges = map_groups(
        tile_rows, TILE_KEYS, compare, "node long, id long, links long, root long"
    )
    return checkpoint_dataframe(edges.union(_get_clique_edges(windowed_nodes)))


def _find_candidate_assignments(
    windowed_nodes: DataFrame, first_pass: int, projections: RandomProjectionConfig
) -> DataFrame:
    """Run one job's passes on sketches and checkpoint each node's candidate tile assignments."""
    node_passes = windowed_nodes.selectExpr(
        "node",
        "clique",
        "sketch",
        "places.run AS runs",
        f"inline(slice(places, {first_pass + 1}, {projections.passes_per_job}))",
    )
    assignments = node_passes.withColumn(
        "opposite", F.explode(F.expr(PAIRED_WINDOWS_EXPR))
    ).selectExpr(
        "node",
        "clique",
        "sketch",
        "slice(runs, 1, pass) AS earlier",
        "window",
        "pass",
        "least(window, opposite) AS low",
        "greatest(window, opposite) AS high",
    )
    prefilter = partial(_prefilter_tile, projections.least_equal_bits())
    schema = "pass int, low int, high int, window int, node long"
    return checkpoint_dataframe(map_groups(assignments, TILE_KEYS, prefilter, schema))


def _get_clique_edges(windowed_nodes: DataFrame) -> DataFrame:
    members = windowed_nodes.where(f"clique != {NO_CLIQUE}")
    clique_stats = members.groupBy("clique").agg(F.sum("copies"), F.min("id"))
    members_with_stats = members.join(
        F.broadcast(clique_stats.toDF("clique", "size", "root")), "clique"
    )
    return members_with_stats.selectExpr("node", "id", "size - copies AS links", "root")


@dataclass(frozen=True)
class CliqueCentres:
    """Unit centroids of large, dense clusters, with the dimensionality of each one's vectors."""

    directions: np.ndarray
    lengths: np.ndarray
    least_cosine: float

    @classmethod
    def find(cls, nodes: DataFrame, min_cosine: float) -> CliqueCentres:
        """Greedily cluster a sample, densest neighbourhood first, and return the centroids."""
        # The margin keeps rounding error from linking a pair that is just below the threshold.
        min_centre_cosine = math.cos(math.acos(min_cosine) / 2) + 1e-9
        sample_ids = (
            nodes.select("node").orderBy(F.xxhash64("node")).limit(CENTRE_SAMPLE)
        )
        sample = nodes.join(F.broadcast(sample_ids), "node").toArrow()
        matrix, lengths = _to_scaled_matrix(sample["embedding"].combine_chunks())
        unit_vectors = _l2_normalize(matrix)
        adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
            lengths[:, None] == lengths
        )
        clusters = []
        for pivot in np.argsort(-adjacency.sum(axis=1)):
            if len(cluster := np.flatnonzero(adjacency[pivot])) >= LEAST_CROWD:
                clusters.append(cluster)
                adjacency[cluster] = adjacency[:, cluster] = False
        centroids = np.array(
            [unit_vectors[cluster].mean(axis=0) for cluster in clusters]
        )
        directions = _l2_normalize(
            centroids.reshape(len(clusters), unit_vectors.shape[1])
        )
        return cls(
            directions, lengths[[cluster[0] for cluster in clusters]], min_centre_cosine
        )

    def cliques(self, matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the index of a nearby centre for each vector, or ``NO_CLIQUE`` if it has none."""
        width = min(matrix.shape[1], self.directions.shape[1])
        is_member = (
            _l2_normalize(matrix)[:, :width] @ self.directions[:, :width].T
            >= self.least_cosine
        )
        is_member &= lengths[:, None] == self.lengths
        return np.where(is_member, np.arange(len(self.lengths)), NO_CLIQUE).max(
            1, initial=NO_CLIQUE
        )


def _assign_windows(
    nodes: DataFrame, num_nodes: int, projections: RandomProjectionConfig
) -> DataFrame:
    """Assign each node a clique and, per pass, a window, a run, and run and clique bounds."""
    centres = CliqueCentres.find(nodes, projections.min_cosine)
    project = partial(
        _project, projections.passes(num_nodes), projections.seed, centres
    )
    schema = "pass int, bits long, clique int, id long, node long"
    hash_prefix = F.expr(
        f"int(shiftright(bits, {HASH_BITS - projections.run_bits(num_nodes)}))"
    )
    sort_keys = checkpoint_dataframe(
        map_partitions(nodes.drop("copies"), project, schema).withColumn(
            "run", hash_prefix
        )
    )

    ordered = with_row_index(
        sort_keys, ["pass", "run", "clique", "bits", "id", "node"], "position"
    )
    window_expr = (
        f"int(position % {max(num_nodes, 1)} div {projections.window}) AS window"
    )
    node_windows = checkpoint_dataframe(
        ordered.selectExpr("node", "pass", "run", "clique", window_expr)
    )
    clique_bounds = node_windows.groupBy("pass", "run", "clique").agg(
        F.min("window").alias("clique_first"), F.max("window").alias("clique_last")
    )
    run_bounds = clique_bounds.selectExpr(
        "*",
        "min(clique_first) OVER (PARTITION BY pass, run) AS first",
        "max(clique_last) OVER (PARTITION BY pass, run) AS last",
    )
    placement = F.struct(
        "pass", "window", "run", "first", "last", "clique_first", "clique_last"
    )
    by_node = node_windows.join(
        checkpoint_dataframe(run_bounds), ["pass", "run", "clique"]
    ).groupBy("node", "clique")
    return by_node.agg(F.array_sort(F.collect_list(placement)).alias("places"))


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as zero-padded rows, losslessly scaled to below 1, and their lengths."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(matrix, -exponents), lengths


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _hyperplane_bits(
    matrix: np.ndarray, num_planes: int, seed: list[int]
) -> np.ndarray:
    # Sampled row by row, so a dimension's coefficients do not depend on the number of dimensions.
    return (
        matrix @ np.random.default_rng(seed).normal(size=(matrix.shape[1], num_planes))
        > 0
    )


def _compute_sketches(
    projections: RandomProjectionConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        sketches = projections.sketches(_to_scaled_matrix(batch["embedding"])[0])
        offsets = np.arange(len(batch) + 1) * projections.sketch_bytes
        passthrough = {name: batch[name] for name in ("node", "id", "copies")}
        yield {**passthrough, "sketch": to_binary_array(sketches.ravel(), offsets)}


def _project(
    passes: int, seed: int, centres: CliqueCentres, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    bit_weights = 1 << np.arange(HASH_BITS)
    for batch in batches:
        matrix, lengths = _to_scaled_matrix(batch["embedding"])
        cliques = centres.cliques(matrix, lengths)
        for pass_idx in range(passes):
            yield {
                "pass": np.full(len(batch), pass_idx),
                "bits": _hyperplane_bits(matrix, HASH_BITS, [seed, pass_idx])
                @ bit_weights,
                "clique": cliques,
                "id": batch["id"],
                "node": batch["node"],
            }


def _find_new_pairs(
    tile: pa.RecordBatch, is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return similar pairs from a tile's two windows that share no clique or ``earlier`` bucket."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    window = column(tile, "window")
    clique = column(tile, "clique")
    left = np.flatnonzero(window == low)
    right = np.flatnonzero(window == high)
    left_idx, right_idx = np.nonzero(is_similar(left, right))

    src, dst = left[left_idx], right[right_idx]
    is_new = (src < dst) | (low < high)
    is_new &= (clique[src] != clique[dst]) | (clique[src] == NO_CLIQUE)
    src, dst = src[is_new], dst[is_new]
    for bucket in tile["earlier"].flatten().to_numpy().reshape(len(tile), -1).T:
        is_new = bucket[src] != bucket[dst]
        src, dst = src[is_new], dst[is_new]
    return src, dst


def _prefilter_tile(least_equal_bits: int, tile: pa.RecordBatch) -> Columns:
    """Keep rows whose sketch is similar to that of a node they shared no earlier run with."""
    bits = np.unpackbits(flatten_bytes(tile["sketch"])[0]).reshape(len(tile), -1)
    signs = 2 * bits.astype(np.float32) - 1
    min_dot_product = 2 * least_equal_bits - bits.shape[1]
    pairs = _find_new_pairs(
        tile, lambda left, right: signs[left] @ signs[right].T >= min_dot_product
    )
    candidate_idx = distinct(np.concatenate(pairs))
    return {
        name: tile[name].take(candidate_idx) for name in (*TILE_KEYS, "window", "node")
    }


def _compare_tile(min_cosine: float, tile: pa.RecordBatch) -> Columns:
    """Find links by exact cosine within one window, or between a run's parts in two windows."""
    tile = tile.sort_by("id")
    matrix, lengths = _to_scaled_matrix(tile["embedding"])
    norms = np.sqrt((matrix * matrix).sum(axis=1))

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cosines = matrix[left] @ matrix[right].T
        cosines /= np.outer(norms[left], norms[right])
        return (cosines >= min_cosine) & (lengths[left, None] == lengths[right])

    src, dst = _find_new_pairs(tile, is_similar)
    copies = column(tile, "copies")
    ids = column(tile, "id")
    link_counts = np.bincount(src, copies[dst], len(tile))
    link_counts += np.bincount(dst, copies[src], len(tile))
    linked_idx = np.flatnonzero(link_counts)
    return {
        "node": column(tile, "node")[linked_idx],
        "id": ids[linked_idx],
        "links": link_counts[linked_idx].astype(np.int64),
        "root": ids[local_connected_components(len(tile), src, dst)[linked_idx]],
    }
