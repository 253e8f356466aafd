"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are bucketed by hash. Each bucket, largest first, is assigned the first seed that maps all its
keys to free slots. Single-key buckets are then assigned the remaining slots, so that n keys fill
exactly n slots.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sparkworks.llm.arrays import GOLDEN_GAMMA, hash_strings, mix


class PerfectHash:
    """Maps byte strings to their indices in a fixed list, with one probe per lookup."""

    def __init__(self, keys: Sequence[bytes]) -> None:
        key_array = pa.array(keys, pa.binary())
        hashes = hash_strings(key_array)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("need at least one key, and keys whose hashes all differ")
        # One displacement per bucket: a seed, or the bitwise complement of a slot.
        self._moves = _compute_displacements(hashes)
        self._places = np.argsort(self.slots(hashes)).astype(np.int32)
        self._keys = key_array.take(self._places)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot for each hash. The stored keys map one-to-one onto the slots."""
        displacements = self._moves[hashes % len(self._moves)]
        return np.where(
            displacements < 0,
            ~displacements,
            _seeded_slots(hashes, displacements, len(self._moves)),
        )

    def find(self, lookup_keys: pa.Array) -> np.ndarray:
        """Return the index of each byte string in the key list, or -1 if it is not found."""
        slots = self.slots(hash_strings(lookup_keys))
        is_found = pc.equal(self._keys.take(slots), lookup_keys).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_found, self._places[slots], -1)


def _seeded_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix(hashes + seeds.astype(np.uint64) * GOLDEN_GAMMA) % size).astype(
        np.int64
    )


def _compute_displacements(hashes: np.ndarray) -> np.ndarray:
    size = len(hashes)
    hashes = hashes[np.argsort(hashes % size)]
    buckets = (hashes % size).astype(np.int64)
    bucket_sizes = np.bincount(buckets, minlength=size)
    displacements = np.zeros(size, dtype=np.int32)
    is_occupied = np.zeros(size, dtype=bool)

    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = hashes[bucket_sizes[buckets] == bucket_size].reshape(-1, bucket_size)
        seeds = count(1)
        while len(pending):
            seed = np.array([next(seeds)])
            slots = _seeded_slots(pending, seed, size)
            has_collision = np.bincount(slots.ravel(), minlength=size) > 1
            can_place = ~(is_occupied[slots] | has_collision[slots]).any(axis=1)
            (
                displacements[pending[can_place, 0] % size],
                is_occupied[slots[can_place]],
            ) = (seed, True)
            pending = pending[~can_place]
    displacements[bucket_sizes == 1] = ~np.flatnonzero(~is_occupied)
    return displacements
