"""The trees, their calibration and the toxicity model. All abuse here is made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import collect_multiset
from tillwatch.llm.boosting import GradientBoosting, IsotonicCalibrator
from tillwatch.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tillwatch.llm.toxicity_features import FEATURE_NAMES, Lexicon, extract_features

# The last three are not in any built-in word list, so the model must learn them.
TOXIC_WORDS = ("idiot", "moron", "zorklump", "wexfazz", "quibnock")


def text(seed):
    """Generate random text, inserting three toxic words when the seed is a multiple of six."""
    rng = random.Random(seed)
    words = random_text(seed, rng.randrange(20, 300)).split()
    for word in rng.choices(TOXIC_WORDS, k=3 * (seed % 6 == 0)):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    original = f"{random_text('copied', 400)} zorklump moron"
    near_duplicates = [
        (1000 + n, replace_random_words(original, 1, n)) for n in range(200)
    ]
    rows = [
        *((n, text(n)) for n in range(400)),
        (0, text(0)),
        (900, None),
        (None, "x"),
        *near_duplicates,
    ]
    valid_labels = [(n, int(n % 6 == 0)) for n in range(400)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    edge_case_labels = [(0, 0), (None, 1), (1, None), (900, 0), (99_999, 1)]
    return fit_toxicity(
        documents(spark, rows, clashing=True),
        labels(spark, valid_labels + edge_case_labels),
    )


def test_gradient_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 4))
    targets = (features[:, 0] > 0.2) ^ (features[:, 1] > -0.3)
    ensemble = GradientBoosting().fit(features[:2000], targets[:2000].astype(int))
    assert np.mean((ensemble.margins(features[2000:]) > 0) == targets[2000:]) > 0.97


def test_isotonic_calibration_pools_adjacent_violators():
    calibrator = IsotonicCalibrator.fit(
        np.array([1.0, 2, 3, 3, 4, 5]), np.array([0, 1, 0, 0, 1, 1])
    )
    assert calibrator.shares.tolist() == [0, 1 / 3, 1]
    assert calibrator(np.array([-9, 8 / 3, 9])).tolist() == [0, 1 / 3, 1]


def test_features_detect_obfuscation_and_second_person_within_each_text():
    texts = pa.array(["so you are an Id10t!", "moron and m.o.r.o.n", "YOU", None])
    rows = [
        dict(zip(FEATURE_NAMES, row))
        for row in extract_features(texts, Lexicon([], np.zeros(0)))
    ]
    checked_features = (
        "hit_density",
        "obfuscated_hit_density",
        "addressed_hit_density",
        "shouted_word_rate",
    )
    assert [[row[name] for name in checked_features] for row in rows[:3]] == [
        [1 / 5, 1 / 5, 1 / 5, 0],
        [2 / 3, 1 / 3, 0, 0],
        [0, 0, 0, 1],
    ]
    assert rows[0]["second_person_closeness"] == 1 / 3 / 5 and not any(rows[3].values())


def test_classifies_unseen_documents_accurately(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(n, text(n)) for n in range(2000, 2300)]), model
    )
    rows = scored_df.collect()
    assert np.mean([row.predicted == (row.doc_id % 6 == 0) for row in rows]) >= 0.98
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_near_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(model):
    assert {term for term in model.lexicon.terms if not term.endswith("-")} == set(
        TOXIC_WORDS
    )


def test_drop_toxic_preserves_edge_case_rows_and_scans_full_text(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "nameless")]
    toxic_suffix_row = (50, random_text("late", 3000) + " wexfazz you moron" * 30)
    filtered_df = drop_toxic(
        documents(spark, [*clean_rows, toxic_suffix_row], clashing=True), model
    )
    assert collect_multiset(filtered_df) == collect_multiset(
        documents(spark, clean_rows, clashing=True)
    )


def test_model_without_training_data_scores_zero(spark):
    empty_model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert empty_model.scores(pa.array(["idiot", None])).tolist() == [0, 0]
    assert score_toxicity(documents(spark, []), empty_model).collect() == []
