"""Tests for URL rules against SQL and the URL classifier on unseen URLs. All URLs are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import query_duckdb, random_text, with_conflicting_columns
from tests.support import collect_multiset
from tillwatch.llm.queries import URL_RULES
from tillwatch.llm.queries_sql import URL_RULE_VERDICTS
from tillwatch.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    shannon_entropies,
    fit_url_model,
    classify_urls,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://example.net",
    "http://net/",
    "HTTP://A.EXAMPLE.NET/en/x",
    "http://example.net/EN/x",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://examplenet/",
    "http://example.net:80/en/",
    "http://É.org/fr/?q=http://example.com/de/",
    "http://example.com?/de/",
    "http://example.com/de/\n#x?y",
    "x?next=ftp://example.com/de/" + "a" * 100_000,
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def url(seed):
    """Generate a URL. Odd seeds give spam: a spam TLD, tracking parameters or a random host."""
    rng = random.Random(seed)
    domain, path = random_text(seed, 2).split()
    benign_url = f"https://{domain}.example/{path}"
    tracking_url = (
        benign_url + "?" + "&".join(f"p{n}={rng.randrange(999)}" for n in range(4))
    )
    random_host_url = f"https://{rng.getrandbits(64):x}.example/"
    spam_urls = (f"https://{domain}.invalid/{path}", tracking_url, random_host_url)
    return (
        rng.choice(spam_urls)
        if seed % 2
        else benign_url + rng.choice(("", "?page=2", ".html"))
    )


def test_rule_verdicts_match_sql(spark):
    pages_df = pages(spark, list(enumerate(EDGE_CASE_URLS)))
    expected = query_duckdb(URL_RULE_VERDICTS, pages=pages_df)
    assert collect_multiset(apply_rules(pages_df, URL_RULES).drop("url")) == Counter(
        expected
    )
    assert len({rule for *_, rule, _ in expected}) == 5


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    training_rows = [(url(n), BLOCK if n % 2 else ALLOW) for n in range(600)]
    training_rows += [(None, ALLOW), ("x", None)]
    model = fit_url_model(
        spark.createDataFrame(training_rows * 2, "url string, verdict string"), 500
    )
    unseen_df = pages(spark, [(n, url(n)) for n in range(1000, 1400)])
    predictions = classify_urls(unseen_df, [], model).collect()
    assert (
        np.mean([(row.verdict == BLOCK) == row.page_id % 2 for row in predictions])
        >= 0.98
    )

    allowlisted_df = classify_urls(unseen_df, [Rule(ALLOW, "invalid")], model).where(
        "rule IS NOT NULL"
    )
    assert {
        (row.verdict, row.block_score > 0.5) for row in allowlisted_df.collect()
    } == {(ALLOW, True)}


def test_model_without_training_data_allows_edge_case_and_duplicate_urls(spark):
    model = fit_url_model(spark.createDataFrame([], "url string, verdict string"))
    pages_df = pages(spark, [(None, page_url) for page_url in EDGE_CASE_URLS] * 2)
    assert collect_multiset(
        classify_urls(pages_df, [], model), "page_id", "verdict"
    ) == {(None, ALLOW): 32}
    assert classify_urls(pages(spark, []), URL_RULES, model).collect() == []


def test_entropy_is_in_bits():
    assert shannon_entropies(pa.array(["", "aaa", "abab", None, "abcd"])).tolist() == [
        0,
        0,
        1,
        0,
        2,
    ]
