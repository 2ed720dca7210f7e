"""Tests that tokenizer output round-trips through the token store unchanged."""

from itertools import accumulate

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    reference_token_ids,
)
from tests.support import simulate_cluster
from tillwatch.llm.arrays import splitmix64
from tillwatch.llm.perfect_hash import hash_to_bucket, find_pilots, hash_to_slot
from tillwatch.llm.queries import TOKENIZER_FILE
from tillwatch.llm.token_store import TokenStore, write_token_store
from tillwatch.llm.tokens import TOKEN_ID_DTYPE, Tokenization


def write_test_store(spark, rows, store_dir, end_id=1, **options):
    tokenization = Tokenization.named(TOKENIZER_FILE, end_id)
    return write_token_store(
        documents(spark, rows, True), tokenization, str(store_dir), **options
    )


@pytest.mark.parametrize("keys", [1, 2, 3, 4, 7, 64, 100_000])
def test_hash_is_perfect_and_minimal(keys):
    hashes = splitmix64(np.arange(keys) * 1024)
    slots = hash_to_slot(
        hashes, find_pilots(hashes)[hash_to_bucket(hashes, keys)], keys
    )
    assert np.array_equal(np.sort(slots), np.arange(keys))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(splitmix64(np.array([5, 5])))


def test_shards_store_token_ids_in_order_and_support_key_lookup(spark, tmp_path):
    doc_ids = [-(2**63), *range(-50, 250, 2), 2**63 - 1]
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(key, key % 40) for key in doc_ids[len(EDGE_CASE_TEXTS) :]),
    ]
    with simulate_cluster(spark):
        write_test_store(
            spark, list(zip(doc_ids, texts))[::-1], tmp_path, keys_per_part=20
        )
    (tmp_path / "shard-000000-of-a-lost-task.bin").write_bytes(b"\1\0")
    store = TokenStore.open(str(tmp_path))
    expected = reference_token_ids(texts, 1)

    assert len(store.shards) > 2 and len(store.parts) > 2
    shard_bytes = b"".join(
        (tmp_path / name).read_bytes() for name, _ in store.shards.values()
    )
    assert np.frombuffer(shard_bytes, "<u2").tolist() == sum(expected, [])
    assert [store.get(key).tolist() for key in doc_ids] == expected
    assert all(store.get(key) is None for key in range(-51, 250, 2))

    fetched = sorted(
        store.read(documents(spark, [(key, "") for key in (*doc_ids, 1, 0)])).collect()
    )
    offsets = accumulate(map(len, expected), initial=0)
    assert [row[:3] for row in fetched] == list(
        zip(doc_ids, offsets, map(len, expected))
    )
    assert [
        np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist() for row in fetched
    ] == expected


def test_stores_duplicate_rows_null_keys_and_large_token_ids(spark, tmp_path):
    rows = [(None, "c"), (1, "a"), (1, "a"), (2, "b")]
    store = write_test_store(spark, rows, tmp_path, end_id=100_000)
    assert sum(token_count for _, token_count in store.shards.values()) == 8
    assert store.get(2).tolist() == reference_token_ids(["b"], 100_000)[0]
    fetched = store.read(documents(spark, rows)).collect()
    assert sorted(row[:3] for row in fetched) == [(1, 0, 2), (2, 4, 2)]


def test_empty_store_returns_no_matches_and_is_not_overwritten(spark, tmp_path):
    store = write_test_store(spark, [], tmp_path)
    assert store.get(0) is None and store.read(documents(spark, ["a"])).collect() == []
    with pytest.raises(FileExistsError):
        write_test_store(spark, ["a"], tmp_path)
