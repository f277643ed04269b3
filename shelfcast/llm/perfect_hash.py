"""Minimal perfect hashing by hash and displace: maps n distinct keys to slots 0 to n - 1.

Keys are hashed into buckets with an average size of two. Each bucket stores a pilot, the first
seed that hashes all its keys to free slots. The largest buckets are placed first, while most slots
are free. A single-key bucket stores a remaining slot directly, encoded as a negative pilot. See
Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (2009).
"""

from itertools import count

import numpy as np

from shelfcast.llm.arrays import sizes_to_offsets, distinct
from shelfcast.llm.hashing import mix

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``n_keys`` keys."""
    return n_keys // 2 + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (mix(keys) % bucket_count(n_keys)).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys collide with known keys."""
    displaced = (mix(keys.astype(np.uint64) ^ mix(pilots)) % n_keys).astype(np.int64)
    return np.where(pilots < 0, ~pilots, displaced)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots for distinct 64-bit keys, vectorising the search over equal-sized buckets."""
    n_keys = len(keys)
    if len(distinct(keys)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = compute_buckets(keys, n_keys)
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    grouped_keys = keys[np.argsort(buckets)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    key_by_slot = np.empty(n_keys, keys.dtype)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        for pilot in count():
            if not len(pending):
                break
            bucket_keys = grouped_keys[offsets[pending, None] + np.arange(size)]
            slots = compute_slots(bucket_keys, np.array([pilot]), n_keys)
            key_by_slot[slots] = bucket_keys
            collision_free = (
                (key_by_slot[slots] == bucket_keys) & ~occupied[slots]
            ).all(axis=1)
            pilots[pending[collision_free]] = pilot
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
