"""Tests for near-duplicate document detection against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    random_text,
    replace_random_words,
    words_of,
)
from tests.support import simulate_cluster, collect_multiset
from tillwatch.llm.arrays import splitmix64
from tillwatch.llm.minhash import MinHash, min_matching_hashes
from tillwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def brute_force_near_duplicates(texts, width):
    def shingles(words):
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [shingles(words_of(text)) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    roots = reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_edge_case_corpus(width):
    """Build a dense cluster, a near-threshold cluster, a chain, and exact boundary cases."""
    dense_cluster = [
        replace_random_words(random_text("crowd", 200), 1, seed) for seed in range(150)
    ]
    near_threshold = [
        replace_random_words(random_text("hover", 40 * width), 1 + seed % 5, seed)
        for seed in range(80)
    ]
    chain_words = random_text("chain", 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    boilerplate = [
        f"{random_text('shared', 70)} {random_text(seed, 5 + seed)}"
        for seed in range(40)
    ]
    at_threshold = [random_text("on", 79 + width), random_text("on", 99 + width)]
    below_threshold = [
        random_text("below", 79 + width),
        random_text("below", 100 + width),
    ]
    special_cases = [
        "ONE",
        "One\n",
        "É",
        "é",
        replace_random_words(EDGE_CASE_TEXTS[-1], 500, 0),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *dense_cluster,
        *near_threshold,
        *chain,
        *boilerplate,
        *at_threshold,
        *below_threshold,
        *special_cases,
    ]
    return [texts[index] for index in np.random.default_rng(0).permutation(len(texts))]


@pytest.mark.parametrize("width, tile_nodes", [(2, 400), (5, 8)])
def test_components_match_brute_force(spark, width, tile_nodes):
    texts = make_edge_case_corpus(width)
    with simulate_cluster(spark):
        result_df = find_near_duplicates(
            documents(spark, texts, clashing=True), MinHash(width), tile_nodes
        )
    assert sorted(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        texts, width
    )


def test_drop_near_duplicates_preserves_repeated_null_id_and_blank_rows(spark):
    text = random_text(1, 100)
    other_text = random_text(2, 100)
    expected_rows = [
        (1, text),
        (1, text),
        (2, other_text),
        (None, text),
        (4, None),
        (5, " "),
    ]
    docs = documents(
        spark, [*expected_rows, (2, replace_random_words(text, 1, 0))], clashing=True
    )
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        documents(spark, expected_rows, clashing=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_min_matching_hashes_is_smallest_count_reaching_posterior_cutoff():
    grid = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = min_matching_hashes(64, 0.8, 1e-4)
    assert posterior(min_matches - 1) < 1e-4 <= posterior(min_matches)


@pytest.mark.parametrize("shift, survivors", [(10, 300), (45, 0)])
def test_signatures_keep_pairs_at_threshold_and_prune_dissimilar_pairs(
    shift, survivors
):
    minhash = MinHash()
    shingle_sets = [
        splitmix64(np.arange(90) + 1000 * pair + offset)
        for pair in range(300)
        for offset in (0, shift)
    ]
    signatures = np.frombuffer(
        b"".join(map(minhash.signature, shingle_sets)), np.uint8
    ).reshape(600, -1)
    candidates, _ = minhash.plausible(
        signatures, np.arange(0, 600, 2), np.arange(1, 600, 2)
    )
    assert len(candidates) == survivors
    assert (1 - 0.8**minhash.rows_per_band) ** minhash.bands <= minhash.miss_probability
