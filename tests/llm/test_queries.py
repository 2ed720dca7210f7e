"""Tests for the corpus queries and pipeline, using generated tables and edge-case inputs."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    documents,
    random_text,
    replace_random_words,
    reference_token_ids,
)
from tests.support import collect_multiset
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.tokens import TOKEN_ID_DTYPE


def checksum(ids):
    return zlib.crc32(np.array(ids, TOKEN_ID_DTYPE))


def fold_of(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def table(spark, sample_dir):
    return lambda name: queries.read_table(spark, sample_dir, name)


@pytest.fixture(scope="module")
def texts(table):
    return dict(sorted(table("documents").select("doc_id", "text").collect()))


def test_packed_piece_checksums_match_token_ids(spark, sample_dir, texts):
    ids_by_doc = dict(zip(texts, reference_token_ids(texts.values(), 2)))
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, ids_by_doc.values()))
    assert total_tokens > 0.99 * 4096 * len({piece.sequence_id for piece in pieces})


def test_stored_tokens_match_tokenizer_output(spark, sample_dir, texts):
    ids = reference_token_ids(texts.values(), 1)
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert collect_multiset(queries.stored_tokens(spark, sample_dir)) == Counter(
        expected
    )


def test_exact_duplicate_groups_match_sql(spark, sample_dir, table):
    expected = query_duckdb(
        queries_sql.EXACT_DUPLICATE_GROUPS, documents=table("documents")
    )
    assert collect_multiset(
        queries.exact_duplicate_groups(spark, sample_dir)
    ) == Counter(expected)


def test_url_verdicts_follow_rules_and_cover_every_page(spark, sample_dir, table):
    expected = sorted(query_duckdb(queries_sql.URL_RULE_VERDICTS, pages=table("pages")))
    actual = sorted(queries.url_verdicts(spark, sample_dir).collect())
    assert [(*row[:4], row.rule and row.verdict) for row in actual] == expected
    spam_labels = ("casino-win", "free-bets", "cheap-pills", "ads-track")
    model_verdicts = {
        (row.host.split(".")[-3] in spam_labels, row.verdict)
        for row in actual
        if not row.rule
    }
    assert model_verdicts == {(False, "allow"), (True, "block")}


def test_toxicity_model_is_accurate_on_held_out_documents(spark, sample_dir, table):
    scored = (
        queries.toxicity_scores(spark, sample_dir)
        .join(table("labels"), "doc_id")
        .collect()
    )
    assert all(row.held_out == (fold_of(row.doc_id) == 0) for row in scored)
    assert (
        np.mean([row.predicted == row.toxic for row in scored if row.held_out]) > 0.95
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scored = queries.language_model_scores(spark, sample_dir).collect()
    assert all(row.held_out == (fold_of(row.doc_id) == 1) for row in scored)
    assert scored[0].train_tokens == sum(
        row.n_known for row in scored if not row.held_out
    )
    assert (
        np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.95
    )


def write_corpus_tables(spark, tmp_path, rows, toxicity_labels):
    documents(spark, rows, clashing=True).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(
        list(toxicity_labels.items()), "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    # The insults are synthetic test data.
    clean = [(n, random_text(n, 120), "abc"[n % 3]) for n in range(90)]
    toxic = [
        (n, f"{random_text(n, 100)} you stupid worthless idiot", "a")
        for n in range(100, 130)
    ]
    exact_duplicates = [(200, clean[0][1].replace(" ", "", 1), "a"), clean[1]]
    near_duplicates = [(300, replace_random_words(clean[2][1], 1, 0), "b")]
    edge_cases = [
        (400, None, None),
        (None, "nameless", "a"),
        (401, EDGE_CASE_TEXTS[4], None),
    ]
    labels = {n: int(n >= 100) for n, *_ in clean + toxic}
    corpus_dir = write_corpus_tables(
        spark,
        tmp_path,
        clean + toxic + exact_duplicates + near_duplicates + edge_cases,
        labels,
    )

    stage_dfs = [queries.read_table(spark, corpus_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{corpus_dir}/{name}"))
    *filtered_dfs, mixed_df, packed_df = stage_dfs
    assert all(df.schema == stage_dfs[0].schema for df in (*filtered_dfs, mixed_df))
    for before_df, after_df, removed_rows in zip(
        filtered_dfs, filtered_dfs[1:], (toxic, exact_duplicates, near_duplicates)
    ):
        assert collect_multiset(before_df) == collect_multiset(
            after_df
        ) + collect_multiset(documents(spark, removed_rows, clashing=True))
    assert (
        collect_multiset(mixed_df).keys() <= collect_multiset(filtered_dfs[-1]).keys()
        and max(collect_multiset(mixed_df).values()) == 2
    )
    doc_ids, texts = zip(*mixed_df.select("doc_id", "text").collect())
    checksums = map(checksum, reference_token_ids(texts, 2))
    assert collect_multiset(packed_df, "doc_id", "ids_crc32") == Counter(
        zip(doc_ids, checksums)
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_tables(spark, tmp_path, [], {})
        ).collect()
        == []
    )
