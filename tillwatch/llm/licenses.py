"""Licence notice detection using sliding-window MinHash LSH, verified by exact containment.

Notices are grouped by stride: their shingle count rounded up to a power of two. Windows are two
strides long and start at every stride, so any notice-length passage is fully contained in some
window. This gives a lower bound on the Jaccard similarity of a matching window, which determines
the number of LSH bands needed to retrieve the notice with the target probability.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import flatten_bytes, distinct, concat_ranges
from tillwatch.llm.license_notices import NOTICES
from tillwatch.llm.minhash import bands_needed, hash_multipliers
from tillwatch.llm.rows import select_texts
from tillwatch.llm.tasks import Columns, map_texts
from tillwatch.llm.words import (
    NON_SPACE_OR_PUNCTUATION_MASK,
    TokenizedTexts,
    split_words,
)

# Number of shingles hashed at once, sized to fit in the CPU cache.
SHINGLES_PER_STEP = 1 << 17

MATCHES_TYPE = (
    "array<struct<license: string, containment: double, start: long, end: long>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Shingling, threshold and LSH settings for notice matching.

    A window matches if it contains at least ``min_percent`` of a notice's shingles, each
    ``shingle_words`` words long. LSH misses such a window with at most ``miss_probability``.
    """

    shingle_words: int = 3
    min_percent: int = 80
    miss_probability: float = 1e-4
    rows_per_band: int = 2

    def needed(self, num_shingles: int) -> int:
        """Return how many of a notice's distinct shingles are required for a match."""
        return -(-num_shingles * self.min_percent // 100)

    def least_similarity(self, num_shingles: int, stride: int) -> float:
        """Return the minimum Jaccard similarity between a notice and a matching full window."""
        return self.needed(num_shingles) / (
            2 * stride + num_shingles - self.needed(num_shingles)
        )


class NoticeMatch(NamedTuple):
    """A verified match, with its first and last shingle in the batch. Better matches sort last."""

    containment: float
    shingles: int
    license: str
    first: int
    last: int


class NoticeIndex:
    """An LSH index of band keys for the notices that share a stride."""

    def __init__(
        self, notices: list[tuple[str, np.ndarray]], stride: int, config: MatchConfig
    ):
        self.notices = notices
        self.stride = stride
        self._matching = config
        min_similarity = min(
            config.least_similarity(len(shingles), stride) for _, shingles in notices
        )
        num_bands = bands_needed(
            min_similarity, config.rows_per_band, config.miss_probability
        )
        self._bands = hash_multipliers(num_bands * config.rows_per_band).reshape(
            num_bands, -1
        )
        signatures = [
            (self._bands[..., None] * s.astype(np.uint32)).min(axis=2)
            for _, s in notices
        ]
        band_keys = np.bitwise_xor.reduce(signatures, axis=2).T
        self._order = np.argsort(band_keys, axis=1)
        self._keys = np.sort(band_keys, axis=1)

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Return ``window, notice`` pairs that share a band key. Window n starts at n * stride."""
        num_blocks = len(shingles) // self.stride + 2
        pad_length = num_blocks * self.stride - len(shingles)
        padded = np.pad(shingles.astype(np.uint32), (0, pad_length), "edge")
        blocks = padded.reshape(num_blocks, self.stride)
        step = -(-SHINGLES_PER_STEP // self.stride)
        encoded_pairs = [
            (start + windows) * len(self.notices) + notices
            for start in range(0, num_blocks - 1, step)
            for windows, notices in self._collisions(
                blocks[start : start + step + 1].T.copy()
            )
        ]
        return np.column_stack(
            np.divmod(distinct(np.concatenate(encoded_pairs)), len(self.notices))
        )

    def _collisions(
        self, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the colliding window and notice indices for each band.

        Each block (a column) is hashed once; a window's MinHash is the minimum over its two blocks.
        """
        permuted = np.empty_like(blocks)
        for band, notice_keys, order in zip(self._bands, self._keys, self._order):
            window_keys = np.uint32(0)
            for multiplier in band:
                minhashes = np.multiply(blocks, multiplier, out=permuted).min(axis=0)
                window_keys = window_keys ^ np.minimum(minhashes[:-1], minhashes[1:])
            low_bits_filter = np.zeros(1 << 16, bool)
            low_bits_filter[notice_keys.astype(np.uint16)] = True
            windows = np.flatnonzero(
                low_bits_filter.take(window_keys.astype(np.uint16))
            )
            starts = np.searchsorted(notice_keys, window_keys[windows])
            counts = (
                np.searchsorted(notice_keys, window_keys[windows], side="right")
                - starts
            )
            yield np.repeat(windows, counts), order[concat_ranges(starts, counts)]

    def matches(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, NoticeMatch]]:
        """Yield verified matches, checking each text separately when a window spans several."""
        candidates = self.candidates(shingles)
        for notice_idx in distinct(candidates[:, 1]):
            name, notice = self.notices[notice_idx]
            min_overlap = self._matching.needed(len(notice))
            starts = candidates[candidates[:, 1] == notice_idx, :1] * self.stride
            positions = np.minimum(
                starts + np.arange(2 * self.stride), len(shingles) - 1
            )
            hits = np.isin(shingles[positions], notice)
            for window in np.flatnonzero(hits.sum(axis=1) >= min_overlap):
                hit_positions = positions[window, hits[window]]
                text_indices = np.searchsorted(offsets, hit_positions, side="right") - 1
                for text_idx in distinct(text_indices):
                    text_hits = hit_positions[text_indices == text_idx]
                    overlap = len(distinct(shingles[text_hits]))
                    if overlap >= min_overlap:
                        yield text_idx, NoticeMatch(
                            overlap / len(notice),
                            len(notice),
                            name,
                            text_hits[0],
                            text_hits[-1],
                        )


def index_notices(
    notices: Mapping[str, Sequence[str]], config: MatchConfig
) -> list[NoticeIndex]:
    """Group the notice texts by stride and build one index per group."""
    by_stride = defaultdict(list)
    for name, variants in notices.items():
        for variant in variants:
            words = _tokenize(pa.array([variant]))
            if len(words.codes) < config.shingle_words:
                raise ValueError(f"{variant!r} is shorter than a shingle")
            shingles = words.shingle_hashes(config.shingle_words)
            by_stride[1 << (len(shingles) - 1).bit_length()].append(
                (name, distinct(shingles))
            )
    return [NoticeIndex(group, stride, config) for stride, group in by_stride.items()]


def scan_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Scan each row's full text and return ``doc_id, licenses, matches``, without a shuffle.

    ASCII punctuation, whitespace and case are ignored. Each match holds the licence, the fraction
    of the notice's shingles found, and its span in code points (end exclusive). Overlapping matches
    are resolved by highest containment, then longest notice, then last name in sort order.
    ``licenses`` lists the sorted distinct names. Both arrays are empty for a null or empty text.
    Duplicate rows and null ids are preserved. Empty input returns an empty result.
    """
    broadcast_indexes = documents.sparkSession.sparkContext.broadcast(
        index_notices(notices, config)
    )

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        matches = find_notices(
            batch["text"], broadcast_indexes.value, config.shingle_words
        )
        return {"doc_id": batch["doc_id"], "matches": matches}

    scanned = map_texts(
        select_texts(documents), scan_batch, f"doc_id long, matches {MATCHES_TYPE}"
    )
    licenses = F.array_sort(F.array_distinct("matches.license"))
    return scanned.select("doc_id", licenses.alias("licenses"), "matches")


def find_notices(
    texts: pa.Array, indexes: list[NoticeIndex], shingle_size: int
) -> list[list[tuple]]:
    """Return each text's matches as ``license, containment, start, end``, sorted by position."""
    words = _tokenize(texts)
    shingles = words.shingle_hashes(shingle_size)
    offsets = words.shingle_offsets(shingle_size)
    matches_by_text = defaultdict(list)
    for index in indexes if len(shingles) else ():
        for text_idx, match in index.matches(shingles, offsets):
            matches_by_text[text_idx].append(match)

    data, byte_offsets = flatten_bytes(texts)
    results: list[list[tuple]] = [[] for _ in range(len(texts))]
    covered = np.zeros(len(shingles), bool)
    for text_idx, matches in matches_by_text.items():
        # A UTF-8 byte starts a code point unless its top bits are 10 (a continuation byte).
        char_starts = byte_offsets[text_idx] + np.flatnonzero(
            data[byte_offsets[text_idx] : byte_offsets[text_idx + 1]] >> 6 != 2
        )
        word_shift = words.offsets[text_idx] - offsets[text_idx]
        for match in sorted(matches, reverse=True):
            if covered[match.first : match.last + 1].any():
                continue
            covered[match.first : match.last + 1] = True
            last_word = match.last + word_shift + shingle_size - 1
            end_byte = (
                words.starts[last_word]
                + words.vocabulary[words.codes[last_word]].as_buffer().size
            )
            span = np.searchsorted(
                char_starts, [words.starts[match.first + word_shift], end_byte]
            )
            results[text_idx].append((match.license, match.containment, *span.tolist()))
        results[text_idx].sort(key=lambda result: result[2])
    return results


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, lower=True, word_bytes=NON_SPACE_OR_PUNCTUATION_MASK)
