"""Tests for embedding near-duplicate detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import collect_multiset
from tillwatch.llm.embedding_duplicates import (
    RandomProjectionConfig,
    find_embedding_duplicates,
)


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def make_test_vectors():
    """Strangers, a crowd of a third of all rows, exact copies, and pairs around the threshold."""
    rng = np.random.default_rng(5)
    unrelated = rng.normal(size=(260, 32))
    cluster = unrelated[0] + rng.normal(0, 0.2, (250, 32))
    near_threshold = unrelated[:200] + rng.normal(0, 0.47, (200, 32))
    duplicates = (cluster[:20], near_threshold[:20])
    return rng.permutation(
        np.vstack((unrelated, cluster, 7 * near_threshold, *duplicates))
    )


@pytest.mark.parametrize("window, sketch_bytes", [(2048, 32), (64, 32), (256, 1)])
def test_link_counts_and_components_match_brute_force(spark, window, sketch_bytes):
    vectors = make_test_vectors()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in roots.items()
    ]

    df = embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = find_embedding_duplicates(
        df, RandomProjectionConfig(window=window, sketch_bytes=sketch_bytes)
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_counts_links_in_dense_cluster_too_large_for_pairwise_comparison(spark):
    jitter_expr = "transform(sequence(1, 8), n -> 1 + hash(id, n) / 2e10)"
    df = spark.range(60_000).selectExpr("id AS vec_id", f"{jitter_expr} AS embedding")
    result_df = find_embedding_duplicates(
        df, RandomProjectionConfig(miss_probability=0.5, window=256)
    )
    assert collect_multiset(result_df.select("n_links", "component_id").distinct()) == {
        (59_999, 0): 1
    }


def test_invalid_vectors_are_unlinked_and_repeated_rows_are_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1.0, 0.0])] * 2,
        (21, [1e300, 1e299]),
        (22, [1e-300, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    singletons = {(vec_id, 0, vec_id, True): 1 for vec_id in (*range(12), 23, 24, None)}
    clustered = {(20, 3, 20, True): 2, (21, 3, 20, False): 1, (22, 3, 20, False): 1}
    assert (
        collect_multiset(find_embedding_duplicates(embeddings(spark, rows)))
        == singletons | clustered
    )


def test_duplicates_differing_by_signed_zero_each_return_one_row(spark):
    df = embeddings(spark, [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [0.0, 1.0])])
    expected = {(1, 1, 1, True): 1, (2, 1, 1, False): 1, (3, 0, 3, True): 1}
    assert collect_multiset(find_embedding_duplicates(df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, [])).collect() == []


@pytest.mark.parametrize("vectors", [10, 10**6, 10**10])
def test_miss_probability_is_bounded_at_any_scale(vectors):
    config = RandomProjectionConfig()
    collision_probability = (1 - math.acos(0.9) / math.pi) ** config.run_bits(vectors)
    assert (1 - collision_probability) ** config.passes(
        vectors
    ) <= config.miss_probability
    assert vectors / 2 ** config.run_bits(vectors) <= config.window / 2


@pytest.mark.parametrize("cosine, survivors", [(0.9, 20_000), (0.0, 0)])
def test_sketches_keep_pairs_at_threshold_and_prune_unrelated_pairs(cosine, survivors):
    config = RandomProjectionConfig()
    bases, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(20_000, 64, 2)))
    left = bases[..., 0]
    right = bases @ [cosine, math.sqrt(1 - cosine**2)]
    matching_bits = np.bitwise_count(
        ~(config.sketches(left) ^ config.sketches(right))
    ).sum(axis=1)
    assert (matching_bits >= config.least_equal_bits()).sum() == survivors
