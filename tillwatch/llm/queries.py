"""Queries that run each corpus operator with production settings on a Parquet data directory."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.embedding_duplicates import find_embedding_duplicates
from tillwatch.llm.exact_duplicates import find_exact_duplicates, remove_whitespace
from tillwatch.llm.language_model import fit_language_model, score_texts
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.minhash import MinHash
from tillwatch.llm.mixing import MixtureConfig, Source, Weights, plan_mixture
from tillwatch.llm.near_duplicates import find_near_duplicates
from tillwatch.llm.packing import split_into_pieces, place_pieces
from tillwatch.llm.rows import in_fold
from tillwatch.llm.token_store import write_token_store
from tillwatch.llm.tokens import Tokenization
from tillwatch.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillwatch.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    label_by_keywords,
)
from tillwatch.sources.scratch import allocate_temp_dir

TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_END_ID = 2
STORE_END_ID = 1

# The fold (20% of documents) that each model holds out from training for evaluation.
TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _round_robin_weights(sources: list[Source]) -> Weights:
    return dict(zip(sources, cycle((3, 1, 2))))


MIXTURE = MixtureConfig(_round_robin_weights, scale=1.5, max_copies=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the test fold."""
    labels = read_table(spark, data_dir, "labels").where(~in_fold(TOXICITY_TEST_FOLD))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    tokenization = Tokenization.named(TOKENIZER_FILE, PACKING_END_ID)
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"), tokenization)
    checksum = F.crc32("ids").alias("ids_crc32")
    return place_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(documents, train_toxicity_model(spark, data_dir))
    held_out = in_fold(TOXICITY_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_language_model(documents.where(~in_fold(LANGUAGE_TEST_FOLD)))
    return score_texts(documents, model).select(
        "doc_id",
        in_fold(LANGUAGE_TEST_FOLD).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page, falling back to a spam host classifier when no rule matches."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, URL_RULES, fit_url_model(label_by_keywords(pages)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and add each normalised text's SHA-256."""
    digest = F.sha2(remove_whitespace("text"), 256).alias("text_sha256")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", digest
    )
    return find_exact_duplicates(documents, carry=["text_sha256"])


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mixture at 150% of the corpus size, with source weights cycling through 3, 1, 2."""
    return plan_mixture(read_table(spark, data_dir, "documents"), MIXTURE)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read each back by key, and return its checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenization = Tokenization.named(TOKENIZER_FILE, STORE_END_ID)
    fetched = write_token_store(documents, tokenization, allocate_temp_dir(spark)).read(
        documents
    )
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
