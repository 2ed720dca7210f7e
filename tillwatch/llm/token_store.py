"""Sharded binary storage for token ids, with a perfect-hash index for lookup by document id.

A store is a directory with three kinds of files. All binary data is little-endian::

    shard-*.bin     raw token ids (16-bit if the vocabulary fits, else 32-bit), sorted by doc_id
    index-*.bin     one index partition: its pilots, then one INDEX_ENTRY_DTYPE record per slot
    manifest.json   the token id dtype, and the names and sizes of shards and partitions, in order

A key's fingerprint determines its index partition. The fingerprint is a bijective 64-bit hash, so
lookups have no false positives. Fetching a document takes three reads regardless of store size.

Each task attempt writes to a unique file name, and the manifest, written last, lists only the
attempts that Spark accepted. Executor loss and speculative execution cannot corrupt a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import to_binary_array, splitmix64, lengths_to_offsets
from tillwatch.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    hash_to_bucket,
    find_pilots,
    hash_to_slot,
)
from tillwatch.llm.rows import select_texts
from tillwatch.llm.tasks import (
    Columns,
    column,
    map_groups,
    map_partitions,
    slice_text_batches,
)
from tillwatch.llm.tokens import TOKEN_ID_DTYPE, Tokenization
from tillwatch.session import checkpoint_dataframe

MANIFEST_FILE = "manifest.json"
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("length", "<u4"), ("shard", "<u4")]
)

KEYS_PER_PART = 200_000
TOKENS_PER_BATCH = 2_000_000

LOCATION_SCHEMA = "doc_id long, shard long, offset long, length long"


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store.

    ``shards`` maps each shard id to ``(file name, token count)``, and ``parts`` maps each index
    partition id to ``(file name, key count)``.
    """

    folder: str
    id_type: str
    part_count: int
    shards: dict[int, tuple[str, int]]
    parts: dict[int, tuple[str, int]]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open a store by reading the manifest in ``folder``."""
        with _open_input(folder, MANIFEST_FILE) as file:
            manifest = json.loads(file.read())
        shards, parts = (
            {int(file_id): tuple(entry) for file_id, entry in manifest[section].items()}
            for section in ("shards", "parts")
        )
        return cls(folder, manifest["id_type"], manifest["part_count"], shards, parts)

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return one document's token ids without using Spark, or None if it is not found."""
        fingerprint = splitmix64(np.array([doc_id], np.int64))
        file_name, num_keys = self.parts.get(
            int(fingerprint[0]) % self.part_count, (None, 0)
        )
        if not num_keys:
            return None
        with _open_input(self.folder, file_name) as index_file:
            pilot = _read_array(
                index_file, PILOT_DTYPE, hash_to_bucket(fingerprint, num_keys)[0], 1
            )
            slot = hash_to_slot(fingerprint, pilot, num_keys)[0]
            (entry,) = _read_array(
                index_file,
                INDEX_ENTRY_DTYPE,
                slot,
                1,
                skip=bucket_count(num_keys) * PILOT_DTYPE.itemsize,
            )
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with _open_input(self.folder, self.shards[entry["shard"]][0]) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), entry["offset"], entry["length"]
            )

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each distinct ``doc_id`` found in the store.

        ``start`` is the document's global token offset. Keys are range-partitioned and sorted by
        index partition and then by shard offset, so each task reads a few files sequentially.
        """
        broadcast_store = keys_df.sparkSession.sparkContext.broadcast(self)
        doc_ids_df = keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        by_part_df = _with_index_part(
            doc_ids_df, self.part_count, "doc_id long"
        ).orderBy("part", "doc_id")
        locations_df = map_partitions(
            by_part_df,
            lambda batches: broadcast_store.value._locate(batches),
            LOCATION_SCHEMA,
        )
        # Location rows are far smaller than their tokens, so AQE must not coalesce these partitions.
        by_shard_df = checkpoint_dataframe(locations_df).repartitionByRange(
            max(len(self.shards), 1), "shard", "offset"
        )
        return map_partitions(
            by_shard_df.sortWithinPartitions("shard", "offset"),
            lambda batches: broadcast_store.value._fetch(batches),
            "doc_id long, start long, n_tokens long, ids binary",
        )

    @cached_property
    def _shard_starts(self) -> dict[int, int]:
        shard_ids = sorted(self.shards)
        return dict(
            zip(
                shard_ids,
                lengths_to_offsets(
                    [self.shards[shard_id][1] for shard_id in shard_ids]
                ),
            )
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            doc_ids = column(batch, "doc_id")
            part_ids = column(batch, "part")
            for part_id in self.parts.keys() & set(part_ids.tolist()):
                file_name, num_keys = self.parts[part_id]
                with _open_input(self.folder, file_name) as index_file:
                    pilots = _read_array(
                        index_file, PILOT_DTYPE, 0, bucket_count(num_keys)
                    )
                    hash_table = _read_array(
                        index_file, INDEX_ENTRY_DTYPE, 0, num_keys, skip=pilots.nbytes
                    )
                lookup_ids = doc_ids[part_ids == part_id]
                fingerprints = splitmix64(lookup_ids)
                entries = hash_table[
                    hash_to_slot(
                        fingerprints,
                        pilots[hash_to_bucket(fingerprints, num_keys)],
                        num_keys,
                    )
                ]
                is_match = entries["fingerprint"] == fingerprints
                locations = {
                    field: entries[field][is_match]
                    for field in ("shard", "offset", "length")
                }
                yield {"doc_id": lookup_ids[is_match], **locations}

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shard_ids, offsets, lengths = (
                column(batch, name) for name in ("shard", "offset", "length")
            )
            chunk_ids = np.cumsum(lengths) // TOKENS_PER_BATCH
            boundaries = np.flatnonzero(np.diff(shard_ids) | np.diff(chunk_ids)) + 1
            for row_indices in np.split(np.arange(len(batch)), boundaries):
                shard_id = shard_ids[row_indices[0]]
                with _open_input(self.folder, self.shards[shard_id][0]) as shard_file:
                    read_tokens = partial(
                        _read_array, shard_file, np.dtype(self.id_type)
                    )
                    token_ids = np.concatenate(
                        list(
                            map(read_tokens, offsets[row_indices], lengths[row_indices])
                        )
                    )
                yield {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": self._shard_starts[shard_id] + offsets[row_indices],
                    "n_tokens": lengths[row_indices],
                    "ids": to_binary_array(
                        token_ids.astype(TOKEN_ID_DTYPE),
                        lengths_to_offsets(lengths[row_indices]),
                    ),
                }


def write_token_store(
    documents: DataFrame,
    tokenization: Tokenization,
    folder: str,
    keys_per_part: int = KEYS_PER_PART,
) -> TokenStore:
    """Tokenize all documents into a new store, writing one shard per sorted range partition.

    ``folder`` must be an absolute path or a URI that pyarrow can access from every executor.
    Raises ``FileExistsError`` if it already contains a store.

    Every row is written. A null or empty text is stored as just the end-of-document token. For
    duplicate ids, the index points to the row with the lowest text hash. Rows with a null id are
    written last and are not indexed. Empty input produces an empty store.
    """
    filesystem, root = fs.FileSystem.from_uri(folder)
    if filesystem.get_file_info(f"{root}/{MANIFEST_FILE}").type != fs.FileType.NotFound:
        raise FileExistsError(f"{folder} already holds a token store")
    filesystem.create_dir(root)
    id_type = "<u2" if tokenization.largest_id() < 1 << 16 else "<u4"

    # Salt the sort key with the source partition id so heavily duplicated rows can be split up.
    texts_df = select_texts(documents, F.spark_partition_id().alias("origin"))
    sorted_df = texts_df.orderBy(
        F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    )
    write_shard = partial(_write_shard, tokenization, folder, id_type)
    written_df = checkpoint_dataframe(
        map_partitions(sorted_df, write_shard, f"{LOCATION_SCHEMA}, file string")
    )
    shard_stats = (
        written_df.groupBy("shard", "file")
        .agg(F.sum("length"), F.count("doc_id"))
        .collect()
    )

    part_count = sum(num_keys for *_, num_keys in shard_stats) // keys_per_part + 1
    first_location = F.min(F.struct("shard", "offset", "length")).alias("first")
    locations_df = (
        written_df.dropna()
        .groupBy("doc_id")
        .agg(first_location)
        .select("doc_id", "first.*")
    )
    parts_df = map_groups(
        _with_index_part(locations_df, part_count, LOCATION_SCHEMA),
        ["part"],
        partial(_write_index_part, folder),
        "part long, file string, keys long",
    )
    manifest = {
        "id_type": id_type,
        "part_count": part_count,
        "shards": {
            shard_id: (file_name, num_tokens)
            for shard_id, file_name, num_tokens, _ in sorted(shard_stats)
        },
        "parts": {
            part_id: (file_name, num_keys)
            for part_id, file_name, num_keys in sorted(parts_df.collect())
        },
    }
    with _open_output(folder, MANIFEST_FILE) as file:
        file.write(json.dumps(manifest).encode())
    return TokenStore.open(folder)


def _write_shard(
    tokenization: Tokenization,
    folder: str,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.bin"
    tokens_written = 0
    with _open_output(folder, file_name) as file:
        for batch in slice_text_batches(chain([first_batch], batches)):
            token_ids, offsets = tokenization.encode(batch["text"])
            file.write(token_ids.astype(id_type))
            yield {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), shard_id),
                "offset": tokens_written + offsets[:-1],
                "length": np.diff(offsets),
                "file": pa.repeat(file_name, len(batch)),
            }
            tokens_written += len(token_ids)


def _with_index_part(df: DataFrame, part_count: int, schema: str) -> DataFrame:
    def add_part_column(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            part_ids = splitmix64(column(batch, "doc_id")) % np.uint64(part_count)
            yield {**dict(zip(batch.schema.names, batch.columns)), "part": part_ids}

    return map_partitions(df, add_part_column, f"{schema}, part long")


def _write_index_part(folder: str, part: pa.RecordBatch) -> Columns:
    num_keys = len(part)
    fingerprints = splitmix64(column(part, "doc_id"))
    pilots = find_pilots(fingerprints)
    slots = hash_to_slot(
        fingerprints, pilots[hash_to_bucket(fingerprints, num_keys)], num_keys
    )
    hash_table = np.empty(num_keys, INDEX_ENTRY_DTYPE)
    hash_table["fingerprint"][slots] = fingerprints
    for field in ("shard", "offset", "length"):
        hash_table[field][slots] = column(part, field)

    part_id = part["part"][0].as_py()
    file_name = f"index-{part_id:06d}-{uuid.uuid4().hex}.bin"
    with _open_output(folder, file_name) as file:
        file.write(pilots.tobytes() + hash_table.tobytes())
    return {"part": [part_id], "file": [file_name], "keys": [num_keys]}


def _open_input(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem.open_input_file(f"{root}/{file_name}")


def _open_output(folder: str, file_name: str) -> pa.NativeFile:
    filesystem, root = fs.FileSystem.from_uri(folder)
    return filesystem.open_output_stream(f"{root}/{file_name}")


def _read_array(
    file: pa.NativeFile, kind: np.dtype, first: int, count: int, skip: int = 0
) -> np.ndarray:
    """Read ``count`` items from index ``first`` of an array stored at byte offset ``skip``."""
    buffer = file.read_at(int(count) * kind.itemsize, skip + int(first) * kind.itemsize)
    return np.frombuffer(buffer, kind, int(count))
