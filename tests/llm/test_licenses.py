"""Tests for the license scan against a brute-force search for every notice at every position."""

import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    replace_random_words,
)
from tillwatch.llm.license_notices import NOTICES
from tillwatch.llm.licenses import (
    MatchConfig,
    find_notices,
    index_notices,
    scan_licenses,
)


def match_notices(texts, notices=NOTICES):
    return find_notices(pa.array(texts), index_notices(notices, MatchConfig()), 3)


def contains(text, notice):
    def shingles(words):
        return set(zip(words, words[1:], words[2:]))

    words = text.split()
    notice_shingles = shingles(notice.split())
    window_size = len(notice.split())
    windows = (
        shingles(words[start : start + window_size]) for start in range(len(words))
    )
    return any(
        100 * len(window & notice_shingles) >= 80 * len(notice_shingles)
        for window in windows
    )


def test_matches_agree_with_sliding_window_reference():
    # Embed synthetic notices in random text, with up to five words replaced.
    notices = {
        f"of-{num_words}": [random_text(num_words, num_words)]
        for num_words in (3, 4, 7, 11, 19, 35, 66, 130)
    }
    rng, texts = random.Random(4), []
    for seed in range(400):
        (notice,) = rng.choice(list(notices.values()))
        mutated_notice = replace_random_words(
            notice, min(seed % 6, 1 + len(notice) // 60), seed
        )
        texts.append(
            f"{random_text(-seed - 0.5, seed % 70)} {mutated_notice} {random_text(seed + 0.25, seed % 9)}"
        )
    expected = [
        [name for name, (notice,) in notices.items() if contains(text, notice)]
        for text in texts
    ]
    assert [
        [match[0] for match in matches] for matches in match_notices(texts, notices)
    ] == expected
    assert 100 < sum(map(bool, expected)) < 300


def test_each_builtin_notice_matches_only_its_own_license():
    cases = [
        (name, notice) for name, variants in NOTICES.items() for notice in variants
    ]
    texts = [
        f"{random_text(n, n)} 🙂 {case[1].upper()}. {random_text(n, 9)}"
        for n, case in enumerate(cases)
    ]
    for (name, notice), text, matches in zip(cases, texts, match_notices(texts)):
        assert [(*match[:2], text[match[2] : match[3]]) for match in matches] == [
            (name, 1.0, notice.upper())
        ]


def test_notice_split_across_texts_or_scattered_does_not_match():
    scattered = f"Licensed under the Apache License {random_text(0, 40)} Apache License, Version 2.0"
    texts = [
        "Licensed under the Apache License",
        "Apache License, Version 2.0",
        scattered,
    ]
    assert match_notices(texts) == [[], [], []]


def test_rejects_notice_shorter_than_shingle():
    with pytest.raises(ValueError, match="shorter"):
        index_notices({"short": ["two words"]}, MatchConfig())


def test_scans_full_text_and_handles_edge_case_rows(spark):
    two_notice_text = f"All rights reserved. {EDGE_CASE_TEXTS[-1] * 3}\nReleased under the MIT License."
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, two_notice_text), (None, two_notice_text)],
        clashing=True,
    )
    actual = [(row.doc_id, row.licenses) for row in scan_licenses(docs).collect()]
    unmatched = [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert actual == unmatched + [(None, ["All-Rights-Reserved", "MIT"])] * 2
    assert scan_licenses(documents(spark, [])).collect() == []
