"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.llm.arrays import lengths_to_offsets
from tillwatch.sources.shipping import distribute_package

# Intermediate arrays use roughly 20x the memory of the input text.
SLICE_BYTES = 4 << 20

# Spark's default limit is 64 MB, and each in-flight batch has several off-heap copies.
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into at most ``slice_bytes`` of text plus one row each."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        boundaries = [
            *np.flatnonzero(np.diff(byte_offsets // slice_bytes, prepend=-1)),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)
            pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields mappings of column name to values."""
    arrow_schema = _prepare_arrow_output(df, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of whole rows. ``df`` must have a ``text`` column."""
    return map_partitions(
        df, lambda batches: map(func, slice_text_batches(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding the group size."""
    arrow_schema = _prepare_arrow_output(df, schema)

    def process_group(group):
        (batch,) = group.combine_chunks().to_batches()
        return pa.Table.from_pydict(func(batch), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def column(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return batch[name].to_numpy(zero_copy_only=False)


def _prepare_arrow_output(df: DataFrame, schema: str) -> pa.Schema:
    spark = df.sparkSession
    distribute_package(spark)
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))
