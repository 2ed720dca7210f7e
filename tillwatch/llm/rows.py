"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.ordering import with_row_index
from tillwatch.session import checkpoint_dataframe

# Maximum number of 64-bit words in a key filter: 16 MB including the word indices.
KEY_FILTER_WORDS = 1 << 20


def select_texts(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any extra columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long"), text.alias("text"), *extra_cols
    )


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_row_id(df: DataFrame, col_name: str = "row") -> DataFrame:
    """Add a unique id to every row, including duplicates, and checkpoint to keep the ids stable."""
    return checkpoint_dataframe(
        df.withColumn(col_name, F.monotonically_increasing_id())
    )


def with_block_id(
    df: DataFrame, order_by: Sequence[Column | str], rows_per_block: int
) -> DataFrame:
    """Add a ``block`` id per ``rows_per_block`` consecutive rows. The ordering must have no ties."""
    indexed_df = with_row_index(df, order_by, "block")
    return indexed_df.withColumn("block", F.expr(f"block div {rows_per_block}"))


def alias_passthrough_columns(names: Sequence[str]) -> list[Column]:
    """Alias passthrough columns to avoid name collisions with an operator's own columns."""
    escaped_names = (name.replace("`", "``") for name in names)
    return [
        F.col(f"`{name}`").alias(f"carried_{i}") for i, name in enumerate(escaped_names)
    ]


def restore_passthrough_columns(
    names: Sequence[str], reserved_names: Sequence[str] = ()
) -> list[Column]:
    """Restore passthrough column names, dropping any that are reserved for output columns."""
    return [
        F.col(f"carried_{i}").alias(name)
        for i, name in enumerate(names)
        if name.lower() not in reserved_names
    ]


class KeyFilter:
    """A fixed-size, single-hash Bloom filter that tests rows for key membership without a shuffle.

    There are no false negatives. Beyond roughly ten million keys the false positive rate climbs,
    which adds work but does not affect results, since an exact match always follows.
    """

    def __init__(self, keys: DataFrame, num_words: int = KEY_FILTER_WORDS):
        bit_index = F.pmod(F.xxhash64(*keys.columns), F.lit(64 * num_words))
        self._word = F.shiftright(bit_index, 6)
        self._bit = (bit_index % 64).cast("int")
        bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), self._bit))
        self._bitmap = checkpoint_dataframe(
            keys.groupBy(self._word.alias("_word")).agg(bits.alias("_bits"))
        )

    def mark(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add a boolean column that is false only if the row's key is definitely absent."""
        joined_df = df.withColumn("_word", self._word).join(
            F.broadcast(self._bitmap), "_word", "left"
        )
        return joined_df.select(
            *df.columns, F.bit_get("_bits", self._bit).eqNullSafe(1).alias(col_name)
        )

    def sift(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose key is definitely absent."""
        return self.mark(df, "_passes").where("_passes").drop("_passes")
