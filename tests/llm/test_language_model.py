"""Tests for the language model's counts, gradient, normalization and held-out performance."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    documents,
    random_text,
    words_of,
)
from tillwatch.llm.language_model import (
    END_TOKEN,
    TrainingConfig,
    fit_language_model,
    score_texts,
)
from tillwatch.llm.log_bilinear import LogBilinear
from tillwatch.llm.queries_sql import UNIGRAM_SCORES

COMMON_WORDS = random_text("common", 30).split()


def chained(seed):
    """Generate Markov chain text with two likely successors per word, plus some rare words."""
    rng, state, words = random.Random(seed), seed, []
    for _ in range(150):
        state += rng.choice((1, 7))
        words.append(
            COMMON_WORDS[state % 30]
            if rng.random() < 0.95
            else random_text(rng.random(), 1)
        )
    return " ".join(words)


TRAINING_TEXTS = [*map(chained, range(300)), *EDGE_CASE_TEXTS[:-1]]


@pytest.fixture(scope="module")
def model(spark):
    config = TrainingConfig(own_symbols=40, ending_symbols=20, batch_tokens=512)
    return fit_language_model(
        documents(spark, TRAINING_TEXTS, clashing=True).repartition(2), config
    )


@pytest.fixture
def network():
    untrained = LogBilinear.untrained(
        np.array([0.4, 0.3, 0.2, 0.1]), context=2, dimensions=3, seed=0
    )
    return replace(
        untrained, flat=np.random.default_rng(1).normal(0, 0.5, len(untrained.flat))
    )


def test_gradient_matches_finite_differences_of_contrastive_loss(network):
    histories = np.array([[4, 0, 3], [4, 4, 0]])
    symbols = np.array([0, 3, 1])
    noise = np.array([[1, 1, 2], [0, 2, 3]])

    def loss(params):
        inputs, positions, outputs, biases = replace(network, flat=params).parts()
        predicted = sum(
            inputs[context_ids] @ matrix
            for context_ids, matrix in zip(histories, positions)
        )
        odds = np.exp(predicted @ outputs.T + biases).T / len(noise)
        data_probs = odds / (1 + odds)
        label_probs = np.vstack(
            (data_probs[symbols, range(3)], 1 - data_probs[noise, range(3)])
        )
        return -np.log(label_probs).sum() / 3

    steps = np.eye(len(network.flat)) * 1e-6
    numerical_gradient = [
        (loss(network.flat + step) - loss(network.flat - step)) / 2e-6 for step in steps
    ]
    assert network.gradient(histories, symbols, noise) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_score_is_sum_of_normalized_log_probabilities(spark, model):
    counts = dict(model.counts.collect())
    word_symbols = model.symbols.of(pa.array(list(counts)))
    num_symbols = len(model.symbols)
    context_size = model.network.context
    history = [num_symbols] * context_size
    expected = 0.0
    text = f"{chained(5)[:80]} neverseen"
    for word in [*words_of(text), END_TOKEN]:
        histories = np.tile(np.array(history)[:, None], num_symbols)
        symbol_probs = np.exp(
            model.network.log_probabilities(histories, np.arange(num_symbols))
        )
        prob_per_count = symbol_probs / model.masses
        known_mass = prob_per_count[word_symbols] @ (
            np.array(list(counts.values())) + 0.5
        )
        unknown_mass = 0.5 * prob_per_count[len(model.symbols.words) :].sum()
        assert known_mass + unknown_mass == pytest.approx(1, abs=1e-5)
        (symbol,) = model.symbols.of(pa.array([word]))
        expected += np.log10(prob_per_count[symbol] * (counts.get(word, 0) + 0.5))
        history = [symbol, *history[:-1]]
    scored_row = score_texts(documents(spark, [text]), model, shipped_words=10).first()
    assert scored_row.score == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("shipped_words", [5, 100_000])
def test_counts_and_base_scores_match_sql(spark, model, shipped_words):
    docs = documents(
        spark,
        [*TRAINING_TEXTS, chained(777).upper(), EDGE_CASE_TEXTS[-1]],
        clashing=True,
    )
    folds = docs.selectExpr("doc_id", f"doc_id >= {len(TRAINING_TEXTS)} AS held_out")
    expected = sorted(query_duckdb(UNIGRAM_SCORES, documents=docs, folds=folds))
    actual = sorted(score_texts(docs, model, shipped_words).collect())
    assert [(*row[1:3], model.tokens) for row in actual] == [
        row[2:5] for row in expected
    ]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], 1e-10
    )


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark, model):
    text = " ".join(map(chained, range(1000, 1010)))
    shuffled_text = " ".join(random.Random(0).sample(text.split(), 1500))
    docs = documents(spark, [(None, text), (None, text), (1, shuffled_text)])
    worst, fluent, duplicate = sorted(
        score_texts(docs, model).collect(), key=lambda row: row.score
    )
    assert worst.doc_id == 1 and worst.score < worst.base_score
    assert (
        fluent.score == pytest.approx(duplicate.score)
        and fluent.score > 0.6 * fluent.base_score
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert tuple(
        score_texts(documents(spark, ["a b"]), empty_model).first()
    ) == pytest.approx((0, 3, 0, 0, 0, 1))
    assert score_texts(documents(spark, []), empty_model).collect() == []
