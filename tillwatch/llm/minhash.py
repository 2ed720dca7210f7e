"""MinHash signatures, LSH band count for a target miss rate, and a sequential signature test."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillwatch.llm.arrays import splitmix64

# Hash shingles in chunks of this size so the intermediate products fit in the CPU cache.
SHINGLES_PER_STEP = 512


def hash_multipliers(count: int) -> np.ndarray:
    """Return odd 32-bit multipliers, each defining a MinHash permutation of the shingle hashes."""
    return splitmix64(np.arange(count)).astype(np.uint32) | np.uint32(1)


def bands_needed(similarity: float, rows_per_band: int, miss_probability: float) -> int:
    """Return the fewest LSH bands that miss a pair at ``similarity`` with at most the given rate."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )


def min_matching_hashes(
    num_hashes: int, similarity: float, min_posterior: float
) -> int:
    """Return the fewest matches for which P(Jaccard >= ``similarity``) reaches ``min_posterior``.

    With a uniform prior, ``m`` matches in ``n`` give a Beta(m + 1, n - m + 1) posterior. Its mass
    above ``s`` is the binomial CDF at ``m`` for ``n + 1`` trials with success probability ``s``.
    """
    trials, posterior = num_hashes + 1, 0.0
    if similarity >= 1:
        return num_hashes
    for matches in range(trials):
        log_comb = math.log(math.comb(trials, matches))
        log_prob = matches * math.log(similarity) + (trials - matches) * math.log1p(
            -similarity
        )
        posterior += math.exp(log_comb + log_prob)
        if posterior >= min_posterior:
            return matches
    return num_hashes


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings: the near-duplicate threshold and the allowed false negative rate.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent`` percent. Banding misses a pair at that threshold with
    probability at most ``miss_probability``. The sequential test has a separate error budget of
    the same size, split across its batches.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-5
    rows_per_band: int = 6
    hashes_per_batch: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must lie in (0, 100] and miss_probability in (0, 1)"
            )
        if min(self.shingle_words, self.rows_per_band, self.hashes_per_batch) < 1:
            raise ValueError("shingles, bands and batches cannot be empty")

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands."""
        return bands_needed(
            self.min_percent / 100, self.rows_per_band, self.miss_probability
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return hash_multipliers(self.bands * self.rows_per_band)[:, None]

    @cached_property
    def _batches(self) -> list[tuple[slice, int]]:
        """The signature slice of each batch and the cumulative matches required to pass it."""
        num_hashes = self.bands * self.rows_per_band
        boundaries = [*range(0, num_hashes, self.hashes_per_batch), num_hashes]
        min_posterior = self.miss_probability / (len(boundaries) - 1)
        return [
            (
                slice(start, stop),
                min_matching_hashes(stop, self.min_percent / 100, min_posterior),
            )
            for start, stop in zip(boundaries, boundaries[1:])
        ]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute a signature with one byte per hash. Byte collisions only add false candidates."""
        values = shingles.astype(np.uint32)
        minima = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_STEP):
            permuted = self._multipliers * values[start : start + SHINGLES_PER_STEP]
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return splitmix64(minima).astype(np.uint8).tobytes()

    def plausible(
        self, signatures: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidate pairs batch by batch, pruning each as soon as it has too few matches."""
        matches = np.zeros(len(left_idx), np.int64)
        for cols, min_matches in self._batches:
            if not len(left_idx):
                break
            matches += (signatures[left_idx, cols] == signatures[right_idx, cols]).sum(
                axis=1
            )
            passed = matches >= min_matches
            left_idx = left_idx[passed]
            right_idx = right_idx[passed]
            matches = matches[passed]
        return left_idx, right_idx

    def first_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching band per signature pair, assuming one exists."""
        is_equal = (left == right).reshape(-1, self.bands, self.rows_per_band)
        return is_equal.all(axis=2).argmax(axis=1)
