"""URL filtering with curated rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import (
    flatten_bytes,
    offsets_to_parent_indices,
    lookup_indices,
)
from tillwatch.llm.boosting import GradientBoosting, TreeEnsemble, sigmoid
from tillwatch.llm.tasks import Columns, column, map_partitions

ALLOW, BLOCK = "allow", "block"

MAX_EXAMPLES = 100_000
NUM_FOLDS = 5

# Hostname keywords that indicate gambling, pharmacy, adult, piracy and advertising sites.
SPAM_WORDS = (
    "ads",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "slots",
    "viagra",
    "warez",
    "xxx",
)

# Lexical features as SQL expressions over ``url, host, path, query``.
LEXICAL_FEATURE_EXPRS = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "host_hyphens": "regexp_count(host, '-')",
    "parameters": "regexp_count(query, '[^&]+')",
    "escapes": "regexp_count(url, '[%@]')",
    "secure": "int(url ILIKE 'https:%')",
}

# Suffixes to target-encode from the labelled URLs. DNS labels are limited to 63 characters.
SUFFIX_EXPRS = {
    "top_level": "right(substring_index(host, '.', -1), 63)",
    "domain": "right(substring_index(host, '.', -2), 127)",
    "extension": "regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$', 1)",
}

FEATURE_SCHEMA = (
    f"lexical array<double>, {', '.join(f'{name} string' for name in SUFFIX_EXPRS)}"
)
VERDICT_SCHEMA = "page_id long, host string, path string, rule string, verdict string, block_score double"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule says {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The host and the path, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self) -> Column:
        """Return a predicate for rows whose ``host`` and ``path`` match this rule."""
        host_matches = (F.col("host") == self.host) | F.col("host").endswith(
            f".{self.host}"
        )
        return host_matches & F.col("path").startswith(self.path)


@dataclass(frozen=True)
class SuffixStats:
    """Total and blocked counts of labelled URLs per suffix."""

    suffixes: pa.Array
    seen: np.ndarray
    blocked: np.ndarray

    @classmethod
    def count(cls, suffixes: pa.Array, labels: np.ndarray) -> SuffixStats:
        """Build counts from one suffix and label per URL. The last entry is for unseen suffixes."""
        encoded = suffixes.dictionary_encode()
        codes = encoded.indices.to_numpy()
        num_bins = len(encoded.dictionary) + 1
        url_counts = np.bincount(codes, minlength=num_bins)
        return cls(encoded.dictionary, url_counts, np.bincount(codes, labels, num_bins))

    def features(self, suffixes: pa.Array) -> np.ndarray:
        """Return each suffix's block rate, smoothed towards the global rate, and its frequency."""
        indices = lookup_indices(suffixes, self.suffixes)
        total = self.seen.sum() + 1
        block_rate = (self.blocked[indices] + 2 * self.blocked.sum() / total) / (
            self.seen[indices] + 2
        )
        return np.column_stack((block_rate, self.seen[indices] / total))


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree ensemble and the suffix statistics from its training data."""

    records: dict[str, SuffixStats]
    forest: TreeEnsemble

    def scores(self, features: Columns) -> np.ndarray:
        """Predict the probability that each URL should be blocked."""
        return sigmoid(
            self.forest.margins(_build_feature_matrix(features, self.records))
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Match URLs against ``rules`` and return ``page_id, url, host, path, rule, verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path from there to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``. The longest matching rule takes precedence, with ties broken by list order.
    ``rule`` and ``verdict`` are null if no rule matches.
    """
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = (
        F.when(rule.fits(), F.struct(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted_rules
    )
    decision = F.coalesce(*rule_matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )
    decisions_df = _parse_urls(pages, "page_id").withColumn("decision", decision)
    return decisions_df.select("page_id", "url", "host", "path", "decision.*")


def label_by_keywords(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak ``url, verdict`` labels for training when no reviewed labels exist yet.

    A URL is blocked if any alphabetic token in its host is one of ``keywords``.
    """
    has_keyword = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    return _parse_urls(pages).select(
        "url", F.when(has_keyword, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting: GradientBoosting = GradientBoosting(depth=4),
) -> UrlModel:
    """Train a model on ``url, verdict`` rows, ignoring verdicts other than allow and block.

    At most ``max_examples`` distinct URLs are sampled by hash. A URL with both verdicts counts
    as blocked. Suffix statistics are computed out-of-fold to prevent target leakage.
    With no training examples, the model allows every URL.
    """
    valid_df = labelled_df.where(F.col("verdict").isin(ALLOW, BLOCK)).selectExpr(
        "url", "verdict", "xxhash64(url) AS draw"
    )
    # Pre-filter by hash so only about twice the sample size is shuffled, whatever the input size.
    fraction = (
        2
        * max_examples
        / max(valid_df.agg(F.approx_count_distinct("draw")).first()[0], 1)
    )
    grouped = valid_df.where(F.col("draw") / 2.0**64 + 0.5 <= fraction).groupBy(
        "url", "draw"
    )
    labels_df = grouped.agg(
        F.max(F.col("verdict") == BLOCK).cast("int").alias("blocked")
    )
    sample_df = labels_df.orderBy("draw").limit(max_examples)
    features_df = map_partitions(
        _with_url_features(sample_df, "blocked", "draw"),
        _extract_lexical_features,
        f"blocked int, draw long, {FEATURE_SCHEMA}",
    )
    table = features_df.toArrow().sort_by("draw")
    labels = column(table, "blocked")
    fold_ids = column(table, "draw") % NUM_FOLDS

    def filter_rows(mask: np.ndarray) -> Columns:
        return {
            name: table[name].filter(mask).combine_chunks()
            for name in table.column_names
        }

    def compute_suffix_stats(mask: np.ndarray) -> dict[str, SuffixStats]:
        return {
            name: SuffixStats.count(filter_rows(mask)[name], labels[mask])
            for name in SUFFIX_EXPRS
        }

    fold_masks = [fold_ids == fold_id for fold_id in range(NUM_FOLDS)]
    features = np.vstack(
        [
            _build_feature_matrix(filter_rows(holdout), compute_suffix_stats(~holdout))
            for holdout in fold_masks
        ]
    )
    ensemble = boosting.fit(
        features, np.concatenate([labels[holdout] for holdout in fold_masks])
    )
    return UrlModel(compute_suffix_stats(np.ones(len(fold_ids), bool)), ensemble)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, block_score`` for each row, without a shuffle.

    A matching rule sets the verdict (see ``apply_rules``); otherwise the URL is blocked if its
    score is at least ``threshold``. A null URL is scored as an empty string. Duplicate rows and
    null ids are preserved. Empty input produces an empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for features in _extract_lexical_features(batches):
            yield {**features, "block_score": model.scores(features)}

    features_df = _with_url_features(
        apply_rules(pages, rules), F.col("page_id").cast("long"), "rule", "verdict"
    )
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return map_partitions(features_df, score_batches, VERDICT_SCHEMA).withColumn(
        "verdict", F.coalesce("verdict", model_verdict)
    )


def _parse_urls(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    def extract_component(group: int) -> Column:
        return F.regexp_extract("url", "://([^/?#]*)([^?#]*)[?]?([^#]*)", group)

    host = F.translate(
        extract_component(1), string.ascii_uppercase, string.ascii_lowercase
    )
    urls_df = df.select(
        *extra_cols, F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")
    )
    return urls_df.withColumns(
        {"host": host, "path": extract_component(2), "query": extract_component(3)}
    )


def _with_url_features(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    sql_features = F.array(
        *(F.expr(sql).cast("double") for sql in LEXICAL_FEATURE_EXPRS.values())
    )
    suffixes = {name: F.expr(sql) for name, sql in SUFFIX_EXPRS.items()}
    return _parse_urls(df, *extra_cols).withColumns(
        {"measures": sql_features, **suffixes}
    )


def _extract_lexical_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Add a ``lexical`` vector of the features computed in Spark plus URL and host entropy."""
    for batch in batches:
        sql_features = (
            batch["measures"]
            .flatten()
            .to_numpy()
            .reshape(-1, len(LEXICAL_FEATURE_EXPRS))
        )
        lexical = np.column_stack(
            (
                sql_features,
                shannon_entropies(batch["url"]),
                shannon_entropies(batch["host"]),
            )
        )
        vectors = pa.FixedSizeListArray.from_arrays(lexical.ravel(), lexical.shape[1])
        yield {**dict(zip(batch.schema.names, batch.columns)), "lexical": vectors}


def _build_feature_matrix(
    features: Columns, suffix_stats: dict[str, SuffixStats]
) -> np.ndarray:
    lexical = (
        features["lexical"]
        .flatten()
        .to_numpy()
        .reshape(-1, len(LEXICAL_FEATURE_EXPRS) + 2)
    )
    return np.hstack(
        [
            lexical,
            *(suffix_stats[name].features(features[name]) for name in SUFFIX_EXPRS),
        ]
    )


def shannon_entropies(strings: pa.Array) -> np.ndarray:
    """Compute the Shannon entropy of each string's bytes, in bits."""
    data, offsets = flatten_bytes(strings)
    row_byte_keys, counts = np.unique(
        offsets_to_parent_indices(offsets) << 8 | data, return_counts=True
    )
    probs = counts / np.diff(offsets)[row_byte_keys >> 8]
    return np.bincount(row_byte_keys >> 8, -probs * np.log2(probs), len(strings))
