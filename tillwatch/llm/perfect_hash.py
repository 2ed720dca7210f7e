"""Minimal perfect hashing via hash-and-displace, mapping ``n`` keys to slots 0 to ``n - 1``.

Buckets hold two keys on average. Each bucket stores a pilot: a seed that hashes all its keys to
free slots or, for a single-key bucket, the bitwise complement of a remaining free slot. This costs
two bytes per key, and a lookup reads only one pilot.
"""

from __future__ import annotations

import numpy as np

from tillwatch.llm.arrays import splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_keys`` keys."""
    return num_keys // 2 + 1


def hash_to_bucket(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return the bucket index of each key hash."""
    return (splitmix64(hashes) % np.uint64(bucket_count(num_keys))).astype(np.int64)


def hash_to_slot(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key hash's slot, given its bucket's pilot. Unknown keys get an arbitrary slot."""
    seeded_slots = (
        splitmix64(hashes ^ splitmix64(pilots)) % np.uint64(num_keys)
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, seeded_slots)


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots for distinct key hashes, placing equal-sized buckets together, largest first."""
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = hash_to_bucket(hashes, num_keys)
    order = np.argsort(buckets)
    bucket_sizes = np.bincount(buckets)[buckets[order]]
    pilots = np.zeros(bucket_count(num_keys), PILOT_DTYPE)
    is_free = np.ones(num_keys, bool)
    slot_owner = np.empty(num_keys, np.int64)

    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = order[bucket_sizes == size].reshape(-1, size)
        seed = np.zeros(1, PILOT_DTYPE)
        while len(pending):
            slots = hash_to_slot(hashes[pending], seed, num_keys)
            slot_owner[slots] = pending
            is_placed = (is_free[slots] & (slot_owner[slots] == pending)).all(axis=1)
            is_free[slots[is_placed]] = False
            pilots[buckets[pending[is_placed, 0]]] = seed
            pending, seed = pending[~is_placed], seed + 1
    pilots[buckets[order[bucket_sizes == 1]]] = ~np.flatnonzero(is_free)
    return pilots
