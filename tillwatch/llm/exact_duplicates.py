"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are duplicates if they are identical after removing all ASCII whitespace. Documents are
grouped by normalised length, then by prefix hash, and a full SHA-256 is computed only for those
that collide on both. Text is never shuffled unless the caller requests it as a passthrough column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.rows import (
    KEY_FILTER_WORDS,
    KeyFilter,
    with_row_id,
    alias_passthrough_columns,
    select_texts,
    restore_passthrough_columns,
)
from tillwatch.llm.words import WHITESPACE
from tillwatch.session import checkpoint_dataframe

PREFIX_LENGTH = 128

OUTPUT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def remove_whitespace(text: Column | str) -> Column:
    """Remove ASCII whitespace for comparison. Six literal replacements are faster than a regex."""
    non_null_text = F.coalesce(text, F.lit(""))
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, non_null_text
    )


def find_exact_duplicates(
    documents: DataFrame,
    carry: Sequence[str] = (),
    prefix_characters: int = PREFIX_LENGTH,
    filter_words: int = KEY_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` for each row, followed by the ``carry`` columns.

    Each duplicate group keeps the row with the most code points in its original text, breaking ties
    by smallest id, nulls last. Exactly one row per group is kept, even if entire rows are repeated.
    Null, empty and blank texts form one group. A ``carry`` column whose name collides with an
    output column is omitted. Empty input returns an empty result.
    """
    flagged = _flag_duplicates(documents, carry, prefix_characters, filter_words)
    return flagged.select(
        *OUTPUT_COLUMNS, *restore_passthrough_columns(carry, OUTPUT_COLUMNS)
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns unchanged."""
    flagged = _flag_duplicates(
        documents, documents.columns, PREFIX_LENGTH, KEY_FILTER_WORDS
    )
    return flagged.where("kept").select(*restore_passthrough_columns(documents.columns))


def _flag_duplicates(
    documents: DataFrame,
    carry: Sequence[str],
    prefix_characters: int,
    filter_words: int,
) -> DataFrame:
    def build_duplicate_key_filter(keys: DataFrame) -> KeyFilter:
        duplicate_keys = keys.groupBy(*keys.columns).count().where("count > 1")
        return KeyFilter(duplicate_keys.drop("count"), filter_words)

    texts = select_texts(documents, *alias_passthrough_columns(carry)).withColumn(
        "bare", remove_whitespace("text")
    )
    keyed_texts = texts.withColumns(
        {
            "length": F.octet_length("bare"),
            "prefix": F.xxhash64(F.substring("bare", 1, prefix_characters)),
        }
    )
    blocking_keys = checkpoint_dataframe(keyed_texts.select("length", "prefix"))
    same_length_keys = build_duplicate_key_filter(blocking_keys.select("length")).sift(
        blocking_keys
    )
    marked = build_duplicate_key_filter(same_length_keys).mark(keyed_texts, "contested")

    digest = F.when(F.col("contested"), F.unhex(F.sha2("bare", 256)))
    hashed = marked.withColumns({"digest": digest, "characters": F.length("text")})
    rows = with_row_id(hashed.drop("text", "bare", "length", "prefix"))

    unique_rows = rows.where("NOT contested").withColumns(
        {
            "keep_id": F.col("doc_id"),
            "keep_row": F.col("row"),
            "group_size": F.lit(1).cast("long"),
        }
    )
    candidates = rows.where("contested")
    with_canonical = candidates.join(
        checkpoint_dataframe(_select_canonical_rows(candidates)), "digest"
    )
    return with_canonical.unionByName(unique_rows).withColumn(
        "kept", F.expr("row = keep_row")
    )


def _select_canonical_rows(rows: DataFrame) -> DataFrame:
    """Select one row per digest, using partial aggregation so that groups can be of any size."""
    canonical_expr = "min(struct(-characters AS shortness, doc_id IS NULL AS nameless, doc_id, row)) AS best"
    groups = rows.groupBy("digest").agg(
        F.expr(canonical_expr), F.expr("count(*) AS group_size")
    )
    return groups.selectExpr(
        "digest", "best.doc_id AS keep_id", "best.row AS keep_row", "group_size"
    )
