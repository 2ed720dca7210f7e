"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity, into full-length pieces and one
remainder. Pieces are packed within each partition, in blocks of a few thousand. Each block wastes
about one sequence, so the padding ratio is independent of corpus size and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from tillwatch.llm.rows import (
    alias_passthrough_columns,
    select_texts,
    restore_passthrough_columns,
)
from tillwatch.llm.tasks import Columns, column, map_partitions, map_texts
from tillwatch.llm.tokens import TOKEN_ID_DTYPE, Tokenization
from tillwatch.session import checkpoint_dataframe

SEQUENCE_CAPACITY = 4096

# At the default capacity, a block's token ids use at most 80 MB.
PIECES_PER_BLOCK = 5000

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_documents(
    documents: DataFrame, tokenization: Tokenization, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Split and pack all documents; see ``split_into_pieces`` and ``place_pieces``."""
    return place_pieces(split_into_pieces(documents, tokenization, capacity), capacity)


def split_into_pieces(
    documents: DataFrame, tokenization: Tokenization, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenise each row and return its pieces as ``doc_id, start, length, doc_tokens, ids``.

    ``start`` is the piece's token offset within the document. A null or empty text yields one piece
    containing only the EOS token. Every row is treated as a document: duplicates are packed once
    per occurrence, and a null ``doc_id`` is passed through. Empty input gives no pieces.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokenization.encode(batch["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }

    return map_texts(select_texts(documents), split_batch, PIECE_SCHEMA)


def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    block_pieces: int = PIECES_PER_BLOCK,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece based on its ``length`` column.

    Pieces in a sequence are contiguous from offset 0. Sequence ids are unique but not consecutive.
    The input is checkpointed first so that task retries produce the same packing. Partitions too
    small to fill a block are coalesced.
    """
    checkpointed = checkpoint_dataframe(
        pieces.select("length", *alias_passthrough_columns(pieces.columns))
    )
    coalesced = checkpointed.coalesce(max(checkpointed.count() // block_pieces, 1))
    schema = f"{checkpointed.schema.toDDL()}, sequence_id long, offset long"
    packed = map_partitions(
        coalesced, partial(_pack_partition, capacity, block_pieces), schema
    )
    return packed.select(
        *restore_passthrough_columns(pieces.columns, PLACEMENT_COLUMNS),
        *PLACEMENT_COLUMNS,
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, n_tokens, doc_ids, offsets, ids``.

    ``offsets`` marks where each document starts, for attention masks. ``ids`` is padded to
    ``capacity``, unless the sequence length is a power of two and so fits a smaller batch shape.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_size = (
        F.expr(f"int(if(bit_count(n_tokens) = 1, n_tokens, {capacity}))")
        * TOKEN_ID_DTYPE.itemsize
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(concatenated_ids, padded_size, padding).alias("ids"),
    )


class FreeSpaceIndex:
    """Segment tree that indexes partially filled sequences by their free space.

    Leaf ``r`` is set if some sequence has exactly ``r`` free slots, and an internal node is set if
    any leaf below it is, so a best-fit lookup takes O(log capacity) time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._set = [False] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence_id: int, free_space: int) -> None:
        """Add a sequence with ``free_space`` unused token slots to the index."""
        self._by_room[free_space].append(sequence_id)
        node = self._leaves + free_space
        while node and not self._set[node]:
            self._set[node] = True
            node //= 2

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as ``(sequence_id, free_space)``, or return None."""
        node = self._leaves + length
        while not self._set[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._set[2 * node])

        free_space = node - self._leaves
        sequence_id = self._by_room[free_space].pop()
        self._set[node] = bool(self._by_room[free_space])
        while node > 1 and not (self._set[node] or self._set[node ^ 1]):
            node //= 2
            self._set[node] = False
        return sequence_id, free_space


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack the lengths in order using best fit, and return their sequence ids and offsets."""
    open_sequences = FreeSpaceIndex(capacity)
    next_id = 0
    sequence_ids, offsets = [], []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        sequence_id, free_space = open_sequences.take(length) or (next_id, capacity)
        next_id += sequence_id == next_id
        sequence_ids.append(sequence_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            open_sequences.put(sequence_id, free_space - length)
    return sequence_ids, offsets


def _pack_partition(
    capacity: int, block_pieces: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    base_id = TaskContext.get().partitionId() << 32
    for block in _iter_blocks(batches, block_pieces):
        pieces = block.sort_by([("length", "descending")])
        sequence_ids, offsets = best_fit(column(pieces, "length").tolist(), capacity)
        packed = pieces.append_column(
            "sequence_id", pa.array(base_id + np.array(sequence_ids))
        )
        for batch in packed.append_column("offset", pa.array(offsets)).to_batches(1024):
            yield dict(zip(batch.schema.names, batch.columns))
        base_id += max(sequence_ids) + 1


def _iter_blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Yield blocks of ``size`` rows, merging a remainder of up to half that into the last block."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.concat_tables([buffer, pa.table(batch)]) if buffer else pa.table(batch)
        )
        while len(buffer) > size * 3 // 2:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer
