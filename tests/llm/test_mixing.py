"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding."""

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words_of
from tests.support import collect_multiset
from tillwatch.llm.mixing import MixtureConfig, mix_sources, plan_mixture, round_rates
from tillwatch.llm.queries import MIXTURE


def reference_capped_targets(sizes, weights):
    """Cap targets at twice the source size and redistribute the excess until none is over the cap."""
    capped = set()
    while True:
        remaining_words = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        remaining_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                2 * sizes[s]
                if s in capped
                else remaining_words * weights[s] / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@given(st.lists(st.integers(0, 10_000), min_size=6, max_size=6))
def test_targets_match_iterative_redistribution(counts):
    weights = {"": 3, "Z": 1, "a": 2, "～": 3, "🙂": 1, None: 2}
    sizes = dict(zip(reversed(weights), counts))
    assert MIXTURE.targets(sizes) == pytest.approx(
        reference_capped_targets(sizes, weights)
    )


@given(
    st.lists(st.tuples(st.floats(0, 2), st.integers(1, 5000)), min_size=1, max_size=50)
)
def test_rates_round_to_floor_or_ceil_with_total_error_within_half_a_document(rows):
    rates, sizes = map(np.array, zip(*rows))
    copies = round_rates(rates, sizes)
    assert np.all((copies == np.floor(rates)) | (copies == np.ceil(rates)))
    assert abs((copies - rates) @ sizes) <= sizes.max() / 2 + 1e-6


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    sources = ["hot"] * 900 + ["b"] * 500 + ["c"] * 400 + [None] * 300 + ["tiny"] * 3
    rows = [
        (i, "word " * int(rng.lognormvariate(4, 1)), source)
        for i, source in enumerate(sources)
    ]
    return (
        rows
        + [(-1 - i, text, "hot") for i, text in enumerate(EDGE_CASE_TEXTS)]
        + [(-99, "", "mute")]
    )


def test_plan_meets_source_targets_with_tilted_rates_and_is_deterministic(
    spark, corpus
):
    docs = documents(spark, corpus, clashing=True)
    plan = plan_mixture(docs, MIXTURE, block_documents=600).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(words_of(text)) for doc_id, text, _ in corpus
    }

    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
        assert row.taken == row.copies * row.size and row.copies in (0, 1, 2)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in MIXTURE.targets(sizes).items():
        source_rows = by_source[source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (sizes[source], target)
        }
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=2e-3)
        unsaturated_rows = [row for row in source_rows if 0.01 < row.rate < 1.99]
        tilts = [
            np.log(row.rate / (2 - row.rate)) / row.size for row in unsaturated_rows
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    assert sorted(plan_mixture(docs.repartition(5), MIXTURE, 600).collect()) == sorted(
        plan
    )


def test_zero_length_power_gives_uniform_rate_per_source(spark, corpus):
    plan = plan_mixture(documents(spark, corpus), replace(MIXTURE, length_power=0))
    for row in plan.where("size > 0").collect():
        assert row.rate == pytest.approx(row.target / row.source_size, rel=1e-5)


def test_mix_sources_upsamples_full_rows_and_drops_unweighted_sources(spark):
    sampled_rows = [(1, "a b", None), (1, "a b", None), (None, "c d", None)]
    docs = documents(
        spark,
        [*sampled_rows, (2, None, None), (3, "e f g h i j", "other")],
        clashing=True,
    )
    assert collect_multiset(
        mix_sources(docs, MixtureConfig({None: 1}))
    ) == collect_multiset(documents(spark, sampled_rows * 2, True))


def test_empty_input_returns_no_rows(spark):
    assert plan_mixture(documents(spark, []), MIXTURE).collect() == []
