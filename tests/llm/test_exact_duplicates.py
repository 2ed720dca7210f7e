"""Tests for exact deduplication against the reference SQL query."""

from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, query_duckdb, documents, random_text
from tests.support import collect_multiset, get_executed_plan
from tillwatch.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tillwatch.llm.queries_sql import EXACT_DUPLICATE_GROUPS

SHARED_PREFIX = random_text(1, 60)
TEXTS = [
    *EDGE_CASE_TEXTS,
    EDGE_CASE_TEXTS[-1].replace(" ", "\n\n"),
    *("ab c", "a bc", "abc", "ABC", "a bc", "xyz", "🙂 🙂", "🙂\t\v🙂"),
    *(SHARED_PREFIX + suffix for suffix in (" x", " y", "\fy")),
    *["a third of all rows"] * 12,
]
ROWS = [
    *enumerate(TEXTS),
    (90, "twice"),
    (90, "twice"),
    (None, "xyz"),
    (None, "nameless"),
]


@pytest.mark.parametrize("options", [{}, {"prefix_characters": 1, "filter_words": 1}])
def test_duplicate_groups_and_kept_rows_match_sql(spark, options):
    docs = documents(spark, ROWS, clashing=True)
    result_df = find_exact_duplicates(docs, carry=["kept"], **options)
    expected = query_duckdb(
        EXACT_DUPLICATE_GROUPS, documents=docs.select("doc_id", "text")
    )
    assert collect_multiset(result_df) == Counter(row[:4] for row in expected)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (4, "")], clashing=True
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        docs.where("doc_id IN (1, 3)").distinct().collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
