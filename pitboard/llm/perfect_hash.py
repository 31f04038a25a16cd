"""Minimal perfect hashing using hash-and-displace: n keys map to distinct slots 0 to n - 1.

The first hash assigns a key to a bucket of about two keys. The bucket's *pilot* determines how the
second hash maps to a slot, so a lookup takes one array access regardless of the number of keys.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from pitboard.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for a table of ``num_keys`` keys."""
    return num_keys // 2 + 1


def get_bucket_indices(bucket_hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket index into the pilot array."""
    return (bucket_hashes % np.uint64(bucket_count(num_keys))).astype(np.int64)


def get_slot_indices(
    pilots: np.ndarray, slot_hashes: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. A negative pilot encodes a slot directly."""
    displaced = mix64(
        slot_hashes + pilots.astype(np.uint64) * GOLDEN_GAMMA
    ) % np.uint64(num_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(bucket_hashes: np.ndarray, slot_hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map every key to a distinct slot, placing the largest buckets first."""
    num_keys = len(bucket_hashes)
    buckets = get_bucket_indices(bucket_hashes, num_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    sorted_hashes = slot_hashes[np.lexsort((slot_hashes, buckets))]
    starts = lengths_to_bounds(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(sizes == size)
        hashes = sorted_hashes[starts[pending_buckets, None] + np.arange(size)]
        if (hashes[:, 1:] == hashes[:, :-1]).any():
            raise ValueError("two keys have the same hashes")
        for pilot in count():
            if not len(pending_buckets):
                break
            slots = get_slot_indices(np.array([pilot]), hashes, num_keys)
            placed = ~occupied[slots].any(axis=1)
            placed[placed] = _is_first_occurrence(slots[placed]).all(axis=1)
            occupied[slots[placed]], pilots[pending_buckets[placed]] = True, pilot
            pending_buckets = pending_buckets[~placed]
            hashes = hashes[~placed]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _is_first_occurrence(slots: np.ndarray) -> np.ndarray:
    is_first = np.zeros(slots.shape, bool)
    is_first.flat[np.unique(slots, return_index=True)[1]] = True
    return is_first
