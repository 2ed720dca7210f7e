"""Toxicity scoring with gradient-boosted trees on dense features and isotonic calibration.

Spark counts the words and stems associated with toxic documents and extracts features. The trees
are fitted on those features alone. A lexicon leaks the labels of the documents it was fitted on,
so each training document is featurized with an out-of-fold lexicon, and the calibrator is fitted
only on out-of-fold margins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import distinct, offsets_to_parent_indices
from tillwatch.llm.boosting import GradientBoosting, TreeEnsemble, IsotonicCalibrator
from tillwatch.llm.rows import (
    alias_passthrough_columns,
    select_texts,
    restore_passthrough_columns,
)
from tillwatch.llm.tasks import Columns, column, map_texts
from tillwatch.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_features,
    normalize_words,
    extract_stems,
)
from tillwatch.llm.words import split_words
from tillwatch.session import checkpoint_dataframe

MAX_EXAMPLES = 50_000
MAX_TERMS = 20_000
NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5

# A term enters the lexicon only if the toxic fraction of its documents, and the log-likelihood
# ratio of that fraction against the base rate, both reach these thresholds. Fewer than one term
# in 50,000 passes by chance.
MIN_TOXIC_FRACTION = 0.5
MIN_EVIDENCE = 11.0

# One document count column per (fold, label) pair, indexed by ``cell = fold * 2 + label``.
LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, tree ensemble and calibrator. Scores depend only on the input text."""

    lexicon: Lexicon
    forest: TreeEnsemble
    calibration: IsotonicCalibrator

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is toxic."""
        return self.calibration(
            self.forest.margins(extract_features(texts, self.lexicon))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: GradientBoosting = GradientBoosting(),
) -> ToxicityModel:
    """Fit a model on the documents in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` documents are sampled by id hash, and their texts are deduplicated.
    Null ids and labels are ignored; an id with conflicting labels is treated as toxic. If all
    examples share one label, every score equals that label. With no examples, every score is 0.
    """
    examples_df = _sample_examples(select_texts(documents), labels, max_examples)
    lexicon, *out_of_fold_lexicons = _fit_lexicons(examples_df)

    features_df = map_texts(
        examples_df,
        partial(_featurize_examples, out_of_fold_lexicons),
        "family long, cell int, values binary",
    )
    table = features_df.toArrow().sort_by(
        [("family", "ascending"), ("cell", "ascending")]
    )
    features = np.frombuffer(b"".join(table["values"].to_pylist())).reshape(
        -1, len(FEATURE_NAMES)
    )
    fold_ids, targets = np.divmod(column(table, "cell"), 2)

    out_of_fold_margins = np.zeros(len(targets))
    for held_out in (fold_ids == fold for fold in range(NUM_FOLDS)):
        out_of_fold_margins[held_out] = boosting.fit(
            features[~held_out], targets[~held_out]
        ).margins(features[held_out])
    return ToxicityModel(
        lexicon,
        boosting.fit(features, targets),
        IsotonicCalibrator.fit(out_of_fold_margins, targets),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, predicted`` for each row, without a shuffle.

    Null texts are scored as empty strings. Duplicate rows and null ids are preserved.
    Empty input produces an empty result.
    """
    scored_df = _with_scores(select_texts(documents), model)
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored_df = _with_scores(
        select_texts(documents, *alias_passthrough_columns(documents.columns)), model
    )
    return scored_df.where(F.col("score") < threshold).select(
        *restore_passthrough_columns(documents.columns)
    )


def _with_scores(texts_df: DataFrame, model: ToxicityModel) -> DataFrame:
    passthrough_schema = texts_df.drop("text").schema

    def score_batch(batch: pa.RecordBatch) -> Columns:
        columns = {name: batch[name] for name in passthrough_schema.names}
        return {**columns, "score": model.scores(batch["text"])}

    return map_texts(
        texts_df, score_batch, f"{passthrough_schema.toDDL()}, score double"
    )


def _sample_examples(
    texts_df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a checkpointed ``family, cell, text`` sample, broadcasting only bounded id lists.

    Each group of exact and near duplicates (``family``) keeps one text per label. Otherwise every
    rare word in a heavily duplicated toxic text would look toxic, and duplicates would leak across
    folds.
    """
    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        (F.max("toxic") > 0).cast("int").alias("toxic")
    )
    sample_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    keyed_df = texts_df.withColumn("key", F.xxhash64("doc_id", "text"))
    labeled_df = keyed_df.join(
        F.broadcast(checkpoint_dataframe(sample_df)), "doc_id"
    ).select("key", "toxic", "text")

    groups_df = map_texts(
        labeled_df, _assign_duplicate_groups, "key long, toxic int, family long"
    )
    representatives_df = groups_df.groupBy("family", "toxic").agg(
        F.min("key").alias("key")
    )
    cell = F.expr(f"int(pmod(hash(family), {NUM_FOLDS}) * 2 + toxic) AS cell")
    selected_keys_df = checkpoint_dataframe(
        representatives_df.orderBy("key")
        .limit(max_examples)
        .select("key", "family", cell)
    )
    deduplicated_df = keyed_df.join(
        F.broadcast(selected_keys_df), "key"
    ).dropDuplicates(["key"])
    return checkpoint_dataframe(deduplicated_df.select("family", "cell", "text"))


def _assign_duplicate_groups(batch: pa.RecordBatch) -> Columns:
    """Set ``family`` to the MinHash of five-word shingles, which near duplicates tend to share."""
    words = split_words(batch["text"], lower=True)
    shingles = np.split(
        words.shingle_hashes(5).view(np.int64), words.shingle_offsets(5)[1:-1]
    )
    group_ids = [hashes.min() if len(hashes) else 0 for hashes in shingles]
    return {"key": batch["key"], "toxic": batch["toxic"], "family": group_ids}


def _fit_lexicons(examples_df: DataFrame) -> list[Lexicon]:
    """Return a lexicon fitted on all examples, followed by one out-of-fold lexicon per fold."""
    doc_counts = np.zeros((NUM_FOLDS, 2))
    for cell, count in examples_df.groupBy("cell").count().collect():
        doc_counts[divmod(cell, 2)] = count
    schema = ", ".join(
        ["term string", *(f"{name} long" for name in LABEL_FOLD_COLUMNS)]
    )
    by_term = map_texts(examples_df, _count_terms, schema).groupBy("term")
    totals_df = by_term.agg(*(F.sum(name).alias(name) for name in LABEL_FOLD_COLUMNS))
    clean_count, toxic_count = (
        sum(map(F.col, LABEL_FOLD_COLUMNS[label::2])) for label in (0, 1)
    )
    candidates_df = totals_df.where(
        (toxic_count > 1)
        & (2 * toxic_count >= clean_count)
        & ~F.col("term").isin("", "-")
    )
    table = (
        candidates_df.orderBy((toxic_count - clean_count).desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )

    terms = column(table, "term")
    term_counts = np.column_stack(
        [column(table, name) for name in LABEL_FOLD_COLUMNS]
    ).reshape(-1, NUM_FOLDS, 2)
    fold_masks = [
        np.arange(NUM_FOLDS) != held_out_fold for held_out_fold in range(-1, NUM_FOLDS)
    ]
    return [
        _select_terms(
            terms, term_counts[:, mask].sum(axis=1), doc_counts[mask].sum(axis=0)
        )
        for mask in fold_masks
    ]


def _count_terms(batch: pa.RecordBatch) -> Columns:
    """Compute each normalized word's document frequency per fold and label.

    A stem's count is the sum of its words' counts, so a stem can be learned from a few documents
    that each use several of its variants.
    """
    words = split_words(batch["text"], lower=True)
    normalized = normalize_words(words.vocabulary).dictionary_encode()
    doc_word_pairs = distinct(
        offsets_to_parent_indices(words.offsets) << 32
        | normalized.indices.to_numpy()[words.codes]
    )
    doc_indices, word_indices = np.divmod(doc_word_pairs, 1 << 32)
    terms = pa.concat_arrays(
        [normalized.dictionary, extract_stems(normalized.dictionary)]
    ).dictionary_encode()
    term_indices = terms.indices.to_numpy().reshape(2, -1)[:, word_indices].ravel()
    cells = np.tile(column(batch, "cell")[doc_indices], 2)
    num_terms = len(terms.dictionary)
    counts = {
        name: np.bincount(term_indices[cells == i], minlength=num_terms)
        for i, name in enumerate(LABEL_FOLD_COLUMNS)
    }
    return {"term": terms.dictionary, **counts}


def _select_terms(
    terms: np.ndarray, term_counts: np.ndarray, doc_counts: np.ndarray
) -> Lexicon:
    """Build a lexicon of the terms that are significantly associated with toxic documents.

    ``term_counts`` holds (clean, toxic) document counts per term; ``doc_counts`` holds the totals.
    """
    priors = (doc_counts + 1) / (doc_counts.sum() + 2)
    observed = term_counts / np.maximum(term_counts.sum(axis=1, keepdims=True), 1)
    log_likelihood_ratio = (
        term_counts * np.log(np.where(term_counts, observed, 1) / priors)
    ).sum(axis=1)
    toxic_fractions = (term_counts[:, 1] + priors[1]) / (term_counts.sum(axis=1) + 1)
    is_selected = (toxic_fractions >= max(MIN_TOXIC_FRACTION, (1 + priors[1]) / 2)) & (
        log_likelihood_ratio >= MIN_EVIDENCE
    )
    return Lexicon(terms[is_selected].tolist(), toxic_fractions[is_selected])


def _featurize_examples(without_fold: list[Lexicon], batch: pa.RecordBatch) -> Columns:
    features = np.zeros((len(batch), len(FEATURE_NAMES)))
    for fold, lexicon in enumerate(without_fold):
        fold_mask = column(batch, "cell") // 2 == fold
        features[fold_mask] = extract_features(batch["text"].filter(fold_mask), lexicon)
    values = [row.tobytes() for row in features]
    return {"family": batch["family"], "cell": batch["cell"], "values": values}
