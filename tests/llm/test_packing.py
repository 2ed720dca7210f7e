"""Tests for tokenization and packing against the tokenizer library and a naive best fit."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_token_ids,
)
from tillwatch.llm import packing
from tillwatch.llm.queries import TOKENIZER_FILE
from tillwatch.llm.tokens import TOKEN_ID_DTYPE, Encoder, Tokenization


@pytest.fixture(scope="module")
def tokenization():
    return Tokenization.named(TOKENIZER_FILE, end_id=2)


def unpack_token_ids(payload):
    return np.frombuffer(payload, TOKEN_ID_DTYPE).tolist()


def split_by_offsets(ids, offsets):
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(deadline=None, max_examples=15)
@given(
    st.lists(st.text(max_size=30) | st.text("Aaσ Σ'st́\n.1", max_size=12), max_size=40)
)
def test_per_word_encoding_matches_full_text_encoding(tokenization, texts):
    assert split_by_offsets(
        *tokenization.encode(pa.array(texts, pa.string()))
    ) == reference_token_ids(texts, 2)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_with_small_cache_matches_reference_for_each_tokenizer(name, by_word):
    encoder = Encoder(Tokenization.named(name, 0).path, capacity=50)
    assert encoder.by_word == by_word
    for seed in range(4):
        texts = [*EDGE_CASE_TEXTS[:-1], random_text(seed, 200), random_text(0, 30)]
        expected = [ids[:-1] for ids in reference_token_ids(texts, 0, name)]
        assert split_by_offsets(*encoder.encode(pa.array(texts))) == expected


@given(
    st.integers(1, 40).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_best_fit_selects_fullest_sequence_with_room(case):
    capacity, lengths = case
    fill_levels = []
    for length, sequence_id, offset in zip(
        lengths, *packing.best_fit(lengths, capacity)
    ):
        candidates = [level for level in fill_levels if level + length <= capacity]
        fill_levels += [] if candidates else [0]
        assert offset == fill_levels[sequence_id] == max(candidates, default=0)
        fill_levels[sequence_id] += length


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_fit([9], 8)


def test_packing_preserves_tokens_and_fills_sequences_without_gaps(spark, tokenization):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, rng.randrange(1, 120)) for seed in range(600)),
    ]
    pieces_df = packing.split_into_pieces(
        documents(spark, texts, clashing=True), tokenization, 256
    )
    packed_rows = packing.place_pieces(
        pieces_df.repartition(40), 256, block_pieces=500
    ).collect()

    tokens_by_doc = defaultdict(list)
    fill_levels = Counter()
    for piece in sorted(packed_rows, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.length == min(256, piece.doc_tokens - piece.start)
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    assert tokens_by_doc == dict(enumerate(reference_token_ids(texts, 2)))
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == fill_levels[piece.sequence_id]
        fill_levels[piece.sequence_id] += piece.length
    assert max(fill_levels.values()) == 256 and fill_levels.total() > 0.98 * 256 * len(
        fill_levels
    )

    rerun_rows = packing.place_pieces(
        pieces_df.repartition(40), 256, block_pieces=500
    ).collect()
    assert sorted(rerun_rows) == sorted(packed_rows)


def test_blocks_in_same_partition_do_not_share_sequences(spark):
    pieces_df = spark.range(0, 1000, numPartitions=1).selectExpr("id % 7 + 1 AS length")
    by_sequence = packing.place_pieces(pieces_df, 8, block_pieces=140).groupBy(
        "sequence_id"
    )
    sizes = [size for _, size in by_sequence.sum("length").collect()]
    assert max(sizes) == 8 and sum(sizes) == 3997 and len(sizes) == 500


def test_duplicate_and_null_id_rows_are_packed_and_padded(spark, tokenization):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c")]
    packed_df = packing.pack_documents(documents(spark, rows), tokenization, capacity=7)
    sequences = packing.assemble_sequences(
        packed_df, pad_id=70_000, capacity=7
    ).collect()
    long_ids, short_ids = reference_token_ids(["a b c d e", "a b c"], 2)
    assert [
        (row.doc_ids, row.offsets, unpack_token_ids(row.ids))
        for row in sorted(sequences)
    ] == [
        ([7], [0], [*long_ids, 70_000]),
        ([7], [0], [*long_ids, 70_000]),
        ([None], [0], short_ids),
    ]


def test_empty_input_returns_no_pieces(spark, tokenization):
    assert packing.pack_documents(documents(spark, []), tokenization).collect() == []
