"""Vectorized word tokenization and shingling that avoids creating a Python object per token."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillwatch.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word delimiters: space and the control characters from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"

# Lookup tables indicating whether each UTF-8 byte value is part of a word.
NON_SPACE_MASK = np.array([chr(byte) not in WHITESPACE for byte in range(256)])
NON_SPACE_OR_PUNCTUATION_MASK = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, dictionary-encoded as ``codes`` into a per-batch ``vocabulary``.

    The tokens of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``. ``starts`` holds each
    token's byte offset in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def shingle_offsets(self, width: int) -> np.ndarray:
        """Return per-text shingle offsets. Texts under ``width`` words have one, or none if empty."""
        token_counts = np.diff(self.offsets)
        return lengths_to_offsets(
            np.maximum(token_counts - width + 1, token_counts > 0)
        )

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of each shingle of ``width`` words, stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        hashes = np.uint64(0)
        for token_hashes in self._shingle_words(vocab_hashes[self.codes], width):
            hashes = splitmix64(hashes ^ token_hashes)
        return hashes

    def shingle_codes(self, width: int) -> np.ndarray:
        """Dictionary-encode this batch's shingles as zero-based, collision-free ids."""
        shingle_ids = np.int64(0)
        for token_ids in self._shingle_words(self.codes.astype(np.int64) + 1, width):
            prefix_keys = pa.array(shingle_ids * (len(self.vocabulary) + 1) + token_ids)
            shingle_ids = (
                prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
        return shingle_ids

    def _shingle_words(self, values: np.ndarray, width: int) -> Iterator[np.ndarray]:
        """Yield the token values at each shingle position, zero-padded past the end of the text."""
        shingle_counts = np.diff(self.shingle_offsets(width))
        start_indices = concat_ranges(self.offsets[:-1], shingle_counts)
        text_lengths = np.repeat(np.diff(self.offsets), shingle_counts)
        for position in range(width):
            yield values.take(start_indices + position, mode="clip") * (
                position < text_lengths
            )


def split_words(
    texts: pa.Array, *, lower: bool, word_bytes: np.ndarray = NON_SPACE_MASK
) -> TokenizedTexts:
    """Split texts into words, optionally lowercasing ASCII letters. Null texts have no words."""
    data, text_offsets = flatten_bytes(texts)
    is_word_byte = word_bytes[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    token_bytes = data[is_word_byte]
    if lower:
        token_bytes = np.frombuffer(token_bytes.tobytes().lower(), np.uint8)
    encoded = to_binary_array(
        token_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.view(pa.large_string())
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, text_offsets),
        starts,
    )
