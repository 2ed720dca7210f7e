"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the input
table directory. Every stage except the last preserves the schema of ``docs``. See each stage's
operator for how it handles nulls, empty texts, duplicate rows and empty tables.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm.exact_duplicates import drop_exact_duplicates
from tillwatch.llm.mixing import mix_sources
from tillwatch.llm.near_duplicates import drop_near_duplicates
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.queries import (
    MIXTURE,
    PACKING_END_ID,
    TOKENIZER_FILE,
    read_table,
    train_toxicity_model,
)
from tillwatch.llm.tokens import Tokenization
from tillwatch.llm.toxicity import drop_toxic
from tillwatch.session import build_session
from tillwatch.sources.scratch import allocate_temp_dir


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``.

    Null text is treated as empty.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Blank and null texts are deduplicated too."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, similarity >= 80%).

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the source weights. Copies keep their id.

    A null source is treated as a regular source. Rows with no words are dropped.
    """
    return mix_sources(docs, MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ids and sequence position.

    A document sampled twice is packed twice. Null text encodes to just the end token id.
    """
    pieces = pack_documents(docs, Tokenization.named(TOKENIZER_FILE, PACKING_END_ID))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    staging_dir = allocate_temp_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
