"""Text scoring with a log-bilinear language model trained on the corpus.

Texts are split on ASCII whitespace, lowercased (A to Z only), and terminated with an end token. The
output is class-factored, which keeps exact normalisation cheap for any vocabulary size::

    P(word | history) = P(symbol of the word | history) * P(word | its symbol)

Each frequent word has its own symbol (class); other words share a symbol by two-character suffix.
The first factor is the neural model. The second comes from exact counts of all words, which stay
in a DataFrame: counts for the most frequent words are broadcast, and the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import lengths_to_offsets, lookup_indices, concat_ranges, sums
from tillwatch.llm.log_bilinear import LogBilinear, Trainer
from tillwatch.llm.rows import with_row_id, select_texts
from tillwatch.llm.tasks import (
    Columns,
    column,
    map_partitions,
    map_texts,
    slice_text_batches,
)
from tillwatch.llm.words import split_words
from tillwatch.session import checkpoint_dataframe

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""

SUFFIX_LENGTH = 2
PSEUDOCOUNT = 0.5

# Limits on the broadcast word counts: the number of words, and the length of each in bytes.
MAX_BROADCAST_WORDS = 200_000
MAX_BROADCAST_WORD_BYTES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    All training documents are used, split by hash into ``stages``. In each stage, every task starts
    from the same parameters and trains on its own partition, and the results are averaged. A corpus
    with fewer than ``least_tokens`` tokens is trained on for up to ``most_passes`` epochs.
    """

    own_symbols: int = 192
    ending_symbols: int = 128
    context: int = 4
    dimensions: int = 16
    noise_samples: int = 4
    batch_tokens: int = 8192
    learning_rate: float = 0.02
    stages: int = 3
    least_tokens: int = 1_000_000
    most_passes: int = 4
    seed: int = 0


@dataclass(frozen=True)
class SymbolTable:
    """Maps words to symbol ids: ``words`` first, then ``endings`` (suffixes), then a catch-all."""

    words: list[str]
    endings: list[str]

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 1

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the symbol id of each word."""
        word_idx = lookup_indices(vocabulary, pa.array(self.words, pa.string()))
        suffixes = pc.utf8_slice_codeunits(vocabulary, -SUFFIX_LENGTH)
        suffix_idx = lookup_indices(suffixes, pa.array(self.endings, pa.string()))
        return np.where(
            word_idx >= 0,
            word_idx,
            len(self.words) + suffix_idx % (len(self.endings) + 1),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` has ``word, count`` for each of the ``distinct`` training tokens.

    ``masses`` holds the total smoothed count of each symbol's words. Shared symbols include one
    extra pseudocount for an out-of-vocabulary word.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    symbols: SymbolTable
    masses: np.ndarray
    network: LogBilinear


def fit_language_model(
    documents: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a model on every row's full text. Nulls count as empty text; empty input is allowed."""
    texts = select_texts(documents)
    partial_counts = map_texts(
        texts.select("text"), _count_words, "word string, count long"
    )
    counts = checkpoint_dataframe(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    symbols, masses = _build_symbol_table(
        counts, num_tokens + PSEUDOCOUNT * vocab_size, training
    )

    unigram_probs = masses / masses.sum()
    network = LogBilinear.untrained(
        unigram_probs, training.context, training.dimensions, training.seed
    )
    passes = min(-(-training.least_tokens // max(num_tokens, 1)), training.most_passes)
    for stage in range(training.stages):
        stage_texts = texts.where(
            F.pmod(F.xxhash64("doc_id"), training.stages) == stage
        ).select("text")
        train_partition = partial(
            _learn, network, symbols, training, stage, max(passes, 1)
        )
        partition_params = map_partitions(
            stage_texts, train_partition, "place int, value double, tokens long"
        )
        mean_params = partition_params.groupBy("place").agg(
            F.expr("sum(value * tokens) / sum(tokens) AS value")
        )
        if params_table := mean_params.toArrow().sort_by("place"):
            network = replace(
                network, flat=column(params_table, "value").astype(np.float32)
            )
    return LanguageModel(counts, num_tokens, vocab_size, symbols, masses, network)


def score_texts(
    documents: DataFrame, model: LanguageModel, shipped_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

    ``score`` is the model's log10 probability of the full text. ``base_score`` is the unigram
    baseline, with a pseudocount of 0.5 for each word and for one unknown word. A null or empty text
    is scored as just the end token. Duplicate rows and null ids are scored normally. Empty input
    returns an empty result.
    """
    # At most 100 * shipped_words words can reach this count, which bounds the size of the sort.
    frequent_words = model.counts.where(
        F.col("count") >= model.tokens / (100 * shipped_words)
    )
    top_words = _most_frequent_words(frequent_words, shipped_words).toArrow()
    broadcast_counts = documents.sparkSession.sparkContext.broadcast(top_words)
    score_batch = partial(_score_batch, model.symbols, model.masses, model.network)
    schema = "doc_id long, n_tokens long, log_symbols double, log_counts double, rare array<string>"
    texts = select_texts(documents)
    rows = with_row_id(
        map_texts(
            texts, lambda batch: score_batch(broadcast_counts.value, batch), schema
        )
    )

    rare_counts = rows.select("row", F.explode("rare").alias("word")).join(
        model.counts, "word"
    )
    corrections = rare_counts.groupBy("row").agg(
        F.count("*").alias("found"),
        F.sum(F.log10(F.col("count") / PSEUDOCOUNT + 1)).alias("gain"),
    )
    scored = rows.withColumn("rare", F.size("rare")).join(corrections, "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
    log_total = math.log10(model.tokens + PSEUDOCOUNT * (model.distinct + 1))
    return scored.select(
        "doc_id",
        "n_tokens",
        F.expr("n_tokens - rare + coalesce(found, 0) AS n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_symbols")).alias("score"),
    ).withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def _most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    short_words = counts.where(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    return short_words.orderBy(F.desc("count"), "word").limit(limit)


def _build_symbol_table(
    counts: DataFrame, total_mass: float, training: TrainingConfig
) -> tuple[SymbolTable, np.ndarray]:
    top_words = dict(_most_frequent_words(counts, training.own_symbols).collect())
    other_words = counts.where(~F.col("word").isin(list(top_words)))
    by_suffix = other_words.groupBy(F.right("word", F.lit(SUFFIX_LENGTH)).alias("word"))
    smoothed_counts = by_suffix.agg(F.sum(F.col("count") + PSEUDOCOUNT).alias("count"))
    top_suffixes = dict(
        _most_frequent_words(smoothed_counts, training.ending_symbols).collect()
    )
    remaining_mass = (
        total_mass
        - sum(top_words.values())
        - PSEUDOCOUNT * len(top_words)
        - sum(top_suffixes.values())
    )
    masses = (
        np.array([*top_words.values(), *top_suffixes.values(), remaining_mass])
        + PSEUDOCOUNT
    )
    return SymbolTable(list(top_words), list(top_suffixes)), masses


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's vocabulary, dictionary-encoded tokens, and per-text token offsets."""
    words = split_words(batch["text"], lower=True)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([END_TOKEN], pa.large_string())]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return vocabulary, codes, words.offsets + np.arange(len(words.offsets))


def _build_contexts(
    network: LogBilinear, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the symbols preceding each token, without crossing text boundaries."""
    positions = concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))
    lags = range(1, network.context + 1)
    return np.array(
        [
            np.where(positions >= n, np.roll(symbols, n), len(network.shares))
            for n in lags
        ]
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    vocabulary, codes, _ = _tokenize_batch(batch)
    return {"word": vocabulary, "count": np.bincount(codes)}


def _learn(
    network: LogBilinear,
    symbols: SymbolTable,
    training: TrainingConfig,
    stage: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    seed = [training.seed, stage, TaskContext.get().partitionId()]
    trainer = Trainer(
        network, training.learning_rate / 3**stage, training.noise_samples, seed
    )
    num_tokens = 0
    for batch in slice_text_batches(batches):
        vocabulary, codes, offsets = _tokenize_batch(batch)
        symbol_ids = symbols.of(vocabulary)[codes]
        histories = _build_contexts(network, symbol_ids, offsets)
        for _ in range(passes):
            trainer.learn(histories, symbol_ids, training.batch_tokens)
        num_tokens += len(codes)
    if num_tokens:
        params = trainer.model.flat
        yield {
            "place": np.arange(len(params)),
            "value": params,
            "tokens": np.full(len(params), num_tokens),
        }


def _score_batch(
    symbols: SymbolTable,
    masses: np.ndarray,
    network: LogBilinear,
    commonest: pa.Table,
    batch: pa.RecordBatch,
) -> Columns:
    """Score a batch, treating words outside ``commonest`` as unknown, and list those words."""
    vocabulary, codes, offsets = _tokenize_batch(batch)
    symbol_ids = symbols.of(vocabulary)[codes]
    log_probs = network.log_probabilities(
        _build_contexts(network, symbol_ids, offsets), symbol_ids
    )
    word_idx = lookup_indices(vocabulary, commonest["word"].combine_chunks())
    counts = np.append(column(commonest, "count"), 0)[word_idx]
    is_rare = (word_idx < 0)[codes]
    rare_offsets = lengths_to_offsets(is_rare)[offsets].astype(np.int32)
    return {
        "doc_id": batch["doc_id"],
        "n_tokens": np.diff(offsets),
        "log_symbols": sums(log_probs - np.log(masses)[symbol_ids], offsets)
        / math.log(10),
        "log_counts": sums(np.log10(counts + PSEUDOCOUNT)[codes], offsets),
        "rare": pa.ListArray.from_arrays(rare_offsets, vocabulary.take(codes[is_rare])),
    }
