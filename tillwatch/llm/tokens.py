"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillwatch.llm.arrays import lengths_to_offsets, lookup_indices, concat_ranges
from tillwatch.llm.words import WHITESPACE, split_words

# DataFrames store a token id sequence as a binary value of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Each worker caches the token ids of this many words, using about 50 MB.
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32

TEXTS_PER_CALL = 4096

# A varied sample of words, used to detect whether tokenization depends on surrounding whitespace.
PROBE_WORDS = (
    "The",
    "of",
    "the",
    "it",
    "'s",
    "12",
    "3.5,",
    "(é)",
    "́a",
    "漢字",
    "!",
    "?",
)


@dataclass(frozen=True)
class Tokenization:
    """A tokenizer file path, which every executor must be able to read, and an end-of-document id.

    No other special tokens are added. Special-token strings in the input are encoded as plain text.
    """

    path: str
    end_id: int

    @classmethod
    def named(
        cls, file_name: str, end_id: int, folder: str | None = None
    ) -> Tokenization:
        """Create a configuration for a tokenizer file in ``folder`` (default: ``$TOKENIZER_DIR``)."""
        return cls(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), end_id
        )

    def largest_id(self) -> int:
        """Return the largest possible token id, including ``end_id``."""
        return max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets, with ``end_id`` appended to each full text."""
        ids, offsets = _get_encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Encodes with a per-word cache if the tokenizer discards whitespace, otherwise per text.

    For such a tokenizer, a text's token ids are the concatenation of its words' token ids. Most
    words are cache hits, which makes this many times faster than encoding full texts.
    """

    def __init__(self, path: str, capacity: int = MAX_CACHED_WORDS):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._capacity = capacity
        self._known = _WordCache.none()
        per_word_ids, _ = self._encode_each(pa.array(PROBE_WORDS))
        self.by_word = all(
            np.array_equal(
                per_word_ids,
                self._encode_each(pa.array([sep + sep.join(PROBE_WORDS)]))[0],
            )
            for sep in (*WHITESPACE, WHITESPACE)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Nulls are treated as empty strings."""
        if not self.by_word:
            ids, lengths = self._encode_each(texts.fill_null(""))
            return ids, lengths_to_offsets(lengths)
        self._known = self._known.within(self._capacity)
        words = split_words(texts, lower=False)
        cache_indices = self._learn(words.vocabulary)
        cache = self._known
        starts = cache.offsets[cache_indices]
        lengths = (cache.offsets[cache_indices + 1] - starts)[words.codes]
        return (
            cache.ids[concat_ranges(starts[words.codes], lengths)],
            lengths_to_offsets(lengths)[words.offsets],
        )

    def _learn(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any new words, and return the cache index of every vocabulary word."""
        cache = self._known
        vocab_indices = lookup_indices(cache.words, vocabulary)
        hits = np.flatnonzero(vocab_indices >= 0)
        cache.uses[hits] += 1
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache.words) + np.arange(len(misses))
        new_words = vocabulary.take(misses)
        self._known = cache.extended(new_words, *self._encode_each(new_words))
        return cache_indices

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, TOKEN_ID_DTYPE)], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            chunk = (
                texts.slice(start, TEXTS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), np.array(lengths, np.int64)


@dataclass(frozen=True)
class _WordCache:
    """Cached words, their concatenated token ids, and the number of batches each appeared in."""

    words: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    uses: np.ndarray

    @classmethod
    def none(cls) -> _WordCache:
        empty = np.empty(0, TOKEN_ID_DTYPE)
        return cls(pa.array([], pa.large_string()), empty, np.zeros(1, np.int64), empty)

    def extended(
        self, words: pa.Array, ids: np.ndarray, lengths: np.ndarray
    ) -> _WordCache:
        return _WordCache(
            pa.concat_arrays([self.words, words]),
            np.concatenate((self.ids, ids)),
            np.concatenate((self.offsets, self.offsets[-1] + np.cumsum(lengths))),
            np.concatenate((self.uses, np.ones(len(words), self.uses.dtype))),
        )

    def within(self, capacity: int) -> _WordCache:
        """Evict long and least frequently used words if the word or byte limit is exceeded."""
        if (
            len(self.words) <= capacity
            and self.words.nbytes + self.ids.nbytes <= 64 * capacity
        ):
            return self
        lengths = np.diff(self.offsets)
        short_indices = np.flatnonzero(lengths <= MAX_CACHED_WORD_LENGTH)
        ranked_indices = short_indices[
            np.argsort(self.uses[short_indices], kind="stable")[::-1]
        ]
        keep_mask = np.zeros(len(lengths), bool)
        keep_mask[ranked_indices[: len(lengths) * 2 // 3]] = True
        ids = self.ids[np.repeat(keep_mask, lengths)]
        return _WordCache(
            self.words.filter(keep_mask),
            ids,
            lengths_to_offsets(lengths[keep_mask]),
            self.uses[keep_mask],
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> Encoder:
    return Encoder(path)
