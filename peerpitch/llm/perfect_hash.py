"""A minimal perfect hash over byte strings, built with the hash-and-displace algorithm."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from peerpitch.llm.arrays import GOLDEN_GAMMA, mix64, hash_strings


def _displaced_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes + seeds.astype(np.uint64) * GOLDEN_GAMMA) % size).astype(
        np.int64
    )


@dataclass(frozen=True)
class PerfectHash:
    """Maps each of ``n`` keys to a unique slot from 0 to ``n - 1``. ``keys`` is stored in slot order.

    Each key hashes to one of ``n`` buckets. A multi-key bucket stores a seed that maps all of its keys to free slots.
    A single-key bucket stores the bitwise complement of its key's slot, so the remaining slots can be assigned directly.
    """

    keys: pa.Array
    seeds: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array) -> "PerfectHash":
        hashes, size = hash_strings(keys), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("a perfect hash needs keys, all with different hashes")
        buckets = (hashes % size).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
        seeds = np.zeros(size, np.int64)
        slot_to_key = np.full(size, -1)
        for n_keys in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == n_keys)
            candidate_seeds = count(1)
            while len(pending):
                seeds[buckets[pending]] = next(candidate_seeds)
                slots = _displaced_slots(hashes[pending], seeds[buckets[pending]], size)
                has_collision = (slot_to_key[slots] >= 0) | (
                    np.bincount(slots, minlength=size)[slots] > 1
                )
                failed = np.isin(buckets[pending], buckets[pending[has_collision]])
                slot_to_key[slots[~failed]] = pending[~failed]
                pending = pending[failed]
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(slot_to_key < 0)
        slot_to_key[free_slots], seeds[buckets[singletons]] = singletons, ~free_slots
        return cls(keys.take(slot_to_key), seeds)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string, or -1 if it is not a key."""
        hashes = hash_strings(strings)
        size = len(self.keys)
        seeds = self.seeds[hashes % size]
        slots = np.where(seeds < 0, ~seeds, _displaced_slots(hashes, seeds, size))
        return np.where(
            pc.equal(self.keys.take(slots), strings).to_numpy(zero_copy_only=False),
            slots,
            -1,
        )
