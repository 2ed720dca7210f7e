"""Tests for word splitting, batch slicing, key filters and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_components, words_of
from tillwatch.llm.components import connected_components, local_connected_components
from tillwatch.llm.rows import KeyFilter
from tillwatch.llm.tasks import slice_text_batches
from tillwatch.llm.words import split_words

TEXTS = st.lists(st.none() | st.text("aAbÉ漢 \t\n\v\x1c \x00", max_size=14), max_size=7)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_words_and_shingles_match_python_reference(texts, width):
    words = split_words(
        pa.array(["left out", *texts], pa.string()).slice(1), lower=True
    )
    decoded = words.vocabulary.take(words.codes).to_pylist()
    expected = list(map(words_of, texts))
    assert [
        decoded[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ] == expected

    shingles = [
        tuple(doc_words[start : start + width])
        for doc_words in expected
        for start in range(max(len(doc_words) - width + 1, bool(doc_words)))
    ]
    assert words.shingle_offsets(width)[-1] == len(shingles)
    for shingle_ids in (words.shingle_hashes(width), words.shingle_codes(width)):
        assert (
            len(set(zip(shingles, shingle_ids, strict=True)))
            == len(set(shingles))
            == len(set(shingle_ids))
        )


def test_batch_slicing_preserves_rows_and_order():
    texts = ["ab", None, "c" * 50, "", "de", "fg", "hi"]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_text_batches(batches, slice_bytes=4)
    ]
    assert slices == [texts[:3], texts[3:6], texts[6:]]


@pytest.mark.parametrize("words, most", [(1, 5000), (1 << 20, 505)])
def test_key_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(5000)
    matched_keys = {
        key for (key,) in KeyFilter(df.where("id % 10 = 3"), words).sift(df).collect()
    }
    assert set(range(3, 5000, 10)) <= matched_keys and len(matched_keys) <= most


def make_test_graph():
    """Build edges for a long shuffled chain, a star around a high id, and a sparse random graph."""
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(400, 700)]
    sparse = [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(200)]
    return [*zip(chain, chain[1:]), *star, *sparse, (350, 350)]


def test_connected_components_match_python_reference(spark):
    actual = connected_components(
        spark.createDataFrame(make_test_graph() * 2, "a long, b long")
    ).collect()
    expected = reference_components(range(1001), make_test_graph())
    assert sorted(map(tuple, actual)) == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]


def test_local_connected_components_match_python_reference():
    roots = local_connected_components(1001, *np.array(make_test_graph()).T)
    assert roots.tolist() == list(
        reference_components(range(1001), make_test_graph()).values()
    )
