"""Near-duplicate detection using MinHash LSH, a sequential Bayesian test and exact verification.

Documents with identical shingle sets collapse into one node. Nodes that match in a band share a
bucket and are candidate pairs. Only connected components are needed, so two passes suffice:

1. Compare each node with the leader (the most central node) of each of its buckets. This connects
   a cluster of near duplicates of any size in linear work.
2. In buckets that still span multiple components, compare all cross-component pairs. Buckets that
   hold the same cluster in many bands are merged into a bucket group (the ``circle`` column), so
   each pair is compared once rather than once per band.

Both passes run on tiles of bounded size. Each tile is first prefiltered on signatures alone,
dropping pairs whose posterior similarity is too low. Texts are joined only to nodes that remain in
a candidate pair, and an edge requires the exact Jaccard similarity of the full shingle sets to
meet the threshold. Neither bucket size nor the number of candidates per node is capped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    flatten_bytes,
    distinct,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sums,
)
from tillwatch.llm.components import connected_components, relabel_with_roots
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.rows import (
    KeyFilter,
    with_row_id,
    alias_passthrough_columns,
    select_texts,
    restore_passthrough_columns,
)
from tillwatch.llm.tasks import Columns, column, map_groups, map_texts
from tillwatch.llm.words import split_words
from tillwatch.session import checkpoint_dataframe

# Approximate node limit per tile side. A long text counts as one node per BYTES_PER_LOAD_UNIT.
MAX_NODES_PER_TILE = 400
BYTES_PER_LOAD_UNIT = 8192

SKETCH_SCHEMA = "doc_id long, text_hash long, load long, n_shingles long, digest binary, signature binary"


def find_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    tile_size: int = MAX_NODES_PER_TILE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each row.

    Words are split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id
    in the connected component, and the row with that id is kept. A text shorter than a shingle
    counts as one shingle. Rows with a null or blank text or a null id never match and are always
    kept. Duplicate rows get the same result. Different texts that share an id are evaluated
    independently. Empty input gives an empty result.
    """
    return _flag_duplicates(documents, minhash, tile_size).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    join_keys = ["doc_id", "text_hash"]
    duplicate_keys = checkpoint_dataframe(
        _flag_duplicates(documents, minhash, MAX_NODES_PER_TILE)
        .where("NOT kept")[join_keys]
        .distinct()
    )
    texts = _with_text_hash(
        select_texts(documents, *alias_passthrough_columns(documents.columns))
    )
    flagged = KeyFilter(duplicate_keys).mark(texts, "suspect")
    false_positives = flagged.where("suspect").join(
        duplicate_keys, join_keys, "left_anti"
    )
    return (
        flagged.where("NOT suspect")
        .unionByName(false_positives)
        .select(*restore_passthrough_columns(documents.columns))
    )


def _with_text_hash(texts: DataFrame) -> DataFrame:
    """Add ``text_hash`` to distinguish different texts that share a ``doc_id``."""
    return texts.withColumn("text_hash", F.xxhash64("text"))


def _flag_duplicates(
    documents: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    texts = _with_text_hash(select_texts(documents))
    sketches = checkpoint_dataframe(
        map_texts(texts, partial(_compute_sketches, minhash), SKETCH_SCHEMA)
    )
    is_eligible = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")

    first_doc = F.min(F.struct("doc_id", "text_hash", "load", "signature")).alias(
        "first"
    )
    unique_sets = (
        sketches.where(is_eligible)
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )
    nodes = with_row_id(unique_sets, "node")
    components = _find_components(nodes, texts, minhash, tile_size)

    relabelled = checkpoint_dataframe(
        relabel_with_roots(nodes.select("digest", "doc_id", "node"), "node", components)
    )
    min_doc_ids = checkpoint_dataframe(
        relabelled.groupBy("node").agg(F.min("doc_id").alias("component_id"))
    )
    component_ids = relabelled.join(min_doc_ids, "node").select(
        "digest", "component_id"
    )
    eligible = sketches.where(is_eligible).join(component_ids, "digest")
    ineligible = sketches.where(~is_eligible).withColumn(
        "component_id", F.col("doc_id")
    )
    return eligible.unionByName(ineligible).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "text_hash",
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    members = _find_shared_buckets(nodes, minhash)
    candidates = _join_texts(nodes.join(members, "node", "left_semi"), texts)

    def find_edges(
        assignments: DataFrame, prefilter: Callable[[MinHash, pa.RecordBatch], Columns]
    ) -> DataFrame:
        with_signatures = assignments.join(
            candidates.select("node", "signature"), "node"
        )
        schema = "tile long, node long, component long, partners array<long>"
        prefiltered = map_groups(
            with_signatures, ["tile"], partial(prefilter, minhash), schema
        )
        with_texts = prefiltered.join(candidates.select("node", "text"), "node")
        return map_groups(
            with_texts,
            ["tile"],
            partial(_verify_candidates, minhash),
            "one long, other long",
        )

    followers = _assign_bucket_leaders(members, minhash, tile_size)
    components = connected_components(
        find_edges(_assign_leader_tiles(followers, tile_size), _prefilter_leader_tile)
    )

    singletons = followers.drop("leader").withColumn("component", F.col("node"))
    relabelled = checkpoint_dataframe(
        relabel_with_roots(singletons, "component", components)
    )
    cross_edges = checkpoint_dataframe(
        find_edges(
            _assign_cross_component_tiles(relabelled, tile_size), _prefilter_block_tile
        )
    )
    return (
        components
        if cross_edges.isEmpty()
        else connected_components(components.union(cross_edges))
    )


def _find_shared_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of LSH buckets that contain at least two nodes.

    ``company`` is the total load of all such buckets that a node belongs to.
    """
    band_size = minhash.rows_per_band
    banded = nodes.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
    )
    members = banded.selectExpr(
        f"xxhash64(band, substring(signature, band * {band_size} + 1, {band_size})) AS bucket",
        "band",
        "node",
        "load",
    )
    bucket_sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"), F.sum("load").alias("total")
    )
    shared_buckets = checkpoint_dataframe(bucket_sizes.where("size > 1").drop("size"))
    shared_members = (
        KeyFilter(shared_buckets.select("bucket"))
        .sift(members)
        .join(shared_buckets, "bucket")
    )
    total_bucket_load = F.sum("total").over(Window.partitionBy("node"))
    return checkpoint_dataframe(
        shared_members.withColumn("company", total_bucket_load).drop("total")
    )


def _assign_bucket_leaders(
    members: DataFrame, minhash: MinHash, tile_size: int
) -> DataFrame:
    """Assign each bucket a leader and a group (``circle``); return each follower once per group.

    A leader's buckets are merged into one group if they fit in a tile, or overlap so much that
    their union has fewer pairs than the separate buckets. Otherwise, as happens with shared
    boilerplate, each bucket is its own group.
    """
    buckets = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("leader"),
        (F.avg("company") / F.sum("load")).alias("overlap"),
    )
    should_merge = (
        f"leader.company <= {tile_size} OR overlap * overlap >= {minhash.bands}"
    )
    group_expr = f"if({should_merge}, xxhash64(leader.node), bucket) AS circle"
    with_leaders = members.join(
        checkpoint_dataframe(buckets.selectExpr("bucket", "leader", group_expr)),
        "bucket",
    )
    grouped_followers = with_leaders.where("node != leader.node").groupBy(
        "circle", "leader", "node", "load"
    )
    return checkpoint_dataframe(
        grouped_followers.agg(F.collect_list("band").alias("bands"))
    )


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Checkpoint ``node, signature, text``, prefiltering to avoid shuffling unneeded texts."""
    join_keys = ["doc_id", "text_hash"]
    candidates = checkpoint_dataframe(nodes.select(*join_keys, "node", "signature"))
    candidate_texts = (
        KeyFilter(candidates.select(*join_keys)).sift(texts).dropDuplicates(join_keys)
    )
    return checkpoint_dataframe(
        candidate_texts.join(candidates, join_keys).drop(*join_keys)
    )


def _assign_leader_tiles(followers: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each leader's followers into tiles, replicating the leader opposite them."""
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("leader.company") / tile_size))
    tiled = followers.withColumn("tile", F.xxhash64("leader.node", salt))
    assignments = tiled.selectExpr(
        "tile", "stack(2, node, 1, leader.node, -1) AS (node, side)"
    )
    return assignments.distinct().withColumn("component", F.col("node"))


def _assign_cross_component_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split bucket groups that span multiple components into blocks, with a tile per block pair.

    The largest component gets separate blocks, which need not be compared with each other. ``side``
    is -1 or 1 in a tile of two blocks, and 0 when a block is compared with itself.
    """
    loads = members.groupBy("circle", "component").agg(F.sum("load").alias("load"))
    block_counts = loads.groupBy("circle").agg(
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.max("load") / tile_size).alias("inner"),
        F.ceil((F.sum("load") - F.max("load")) / tile_size).alias("outer"),
    )
    blocks = members.join(
        checkpoint_dataframe(block_counts.where("outer > 0")), "circle"
    ).selectExpr(
        "*",
        "if(component = largest, outer + pmod(hash(node), inner), pmod(hash(node), outer)) AS own",
        "explode(sequence(0, outer - 1 + if(component = largest, 0, inner))) AS opposite",
    )
    return blocks.selectExpr(
        "xxhash64(circle, least(own, opposite), greatest(own, opposite)) AS tile",
        "bands",
        "node",
        "component",
        "int(sign(own - opposite)) AS side",
    )


def _compute_sketches(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"], lower=True)
    hashes = words.shingle_hashes(minhash.shingle_words)
    shingle_sets = list(
        map(
            distinct,
            np.split(hashes, words.shingle_offsets(minhash.shingle_words)[1:-1]),
        )
    )
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "load": 1 + np.diff(flatten_bytes(batch["text"])[1]) // BYTES_PER_LOAD_UNIT,
        "n_shingles": list(map(len, shingle_sets)),
        "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
        "signature": list(map(minhash.signature, shingle_sets)),
    }


def _prefilter_leader_tile(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    """Prefilter leader-follower pairs with the sequential signature test."""
    return _build_candidate_lists(
        tile,
        *minhash.plausible(
            _signature_matrix(tile), *np.nonzero(_comparison_mask(tile))
        ),
    )


def _prefilter_block_tile(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    """Prefilter pairs sharing a bucket, keeping each only in its first matching band's group."""
    in_band = np.zeros((len(tile), minhash.bands), np.float32)
    in_band[tile["bands"].value_parent_indices(), tile["bands"].flatten()] = 1
    signatures = _signature_matrix(tile)
    candidate_mask = _comparison_mask(tile) & (in_band @ in_band.T > 0)
    left_idx, right_idx = minhash.plausible(signatures, *np.nonzero(candidate_mask))
    has_first_band = (
        in_band[
            left_idx, minhash.first_band(signatures[left_idx], signatures[right_idx])
        ]
        > 0
    )
    return _build_candidate_lists(
        tile, left_idx[has_first_band], right_idx[has_first_band]
    )


def _signature_matrix(tile: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(tile["signature"])[0].reshape(len(tile), -1)


def _comparison_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of row pairs to compare: each pair once, and never within a component."""
    side = column(tile, "side")
    component = column(tile, "component")
    if side.any():
        return (side[:, None] < side) & (component[:, None] != component)
    return component[:, None] < component


def _build_candidate_lists(
    tile: pa.RecordBatch, left_idx: np.ndarray, right_idx: np.ndarray
) -> Columns:
    """Return the nodes in candidate pairs, with each right node in its left node's ``partners``."""
    paired_idx = distinct(np.concatenate((left_idx, right_idx)))
    offsets = lengths_to_offsets(np.bincount(left_idx, minlength=len(tile))[paired_idx])
    partners = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tile["node"].take(right_idx)
    )
    columns = {
        name: column(tile, name)[paired_idx] for name in ("tile", "node", "component")
    }
    return {**columns, "partners": partners}


def _verify_candidates(minhash: MinHash, tile: pa.RecordBatch) -> Columns:
    """Return component edges verified by exact Jaccard similarity, skipping connected pairs."""
    tile = tile.sort_by("node")
    words = split_words(tile["text"], lower=True)
    codes = words.shingle_codes(minhash.shingle_words)
    num_codes = codes.max() + 1
    row_shingle_keys = distinct(
        offsets_to_parent_indices(words.shingle_offsets(minhash.shingle_words))
        * num_codes
        + codes
    )
    shingles = row_shingle_keys % num_codes
    sizes = np.bincount(row_shingle_keys // num_codes)
    starts = lengths_to_offsets(sizes)

    partner_idx = np.searchsorted(
        column(tile, "node"), tile["partners"].values.to_numpy()
    )
    partner_offsets = tile["partners"].offsets.to_numpy()
    component = column(tile, "component").copy()
    edges: dict[str, list[int]] = {"one": [], "other": []}
    for left_idx in np.flatnonzero(np.diff(partner_offsets)):
        right_idx = partner_idx[
            partner_offsets[left_idx] : partner_offsets[left_idx + 1]
        ]
        right_idx = right_idx[component[right_idx] != component[left_idx]]
        in_left = np.zeros(num_codes, bool)
        in_left[shingles[starts[left_idx] : starts[left_idx + 1]]] = True
        right_shingles = shingles[concat_ranges(starts[right_idx], sizes[right_idx])]
        intersection = sums(
            in_left[right_shingles], lengths_to_offsets(sizes[right_idx])
        )
        is_similar = 100 * intersection >= minhash.min_percent * (
            sizes[left_idx] + sizes[right_idx] - intersection
        )
        for right_component in distinct(component[right_idx[is_similar]]):
            edges["one"].append(component[left_idx])
            edges["other"].append(right_component)
            component[component == right_component] = component[left_idx]
    return edges
