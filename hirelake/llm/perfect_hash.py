"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

The n keys are hashed into n buckets. For each bucket, largest first, a seed is found that maps its
keys to free slots. A bucket with a single key stores one of the remaining slots directly.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
from xxhash import xxh3_64_intdigest

from hirelake.llm.batches import mix_hashes, find_runs


class MinimalPerfectHash:
    """Maps n distinct byte strings one-to-one onto the slots 0 to n - 1."""

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("A perfect hash needs one or more keys, all distinct")
        self._size = np.uint64(len(keys))
        # Each entry is a seed or, for a singleton bucket, the bitwise complement of its slot.
        self._displacements = np.zeros(len(keys), np.int32)

        hashes = hashes[np.argsort(hashes % self._size)]
        buckets = hashes % self._size
        occupied_slots, singleton_buckets = set(), []
        for start, end in sorted(find_runs(buckets), key=lambda run: run[0] - run[1]):
            if end - start == 1:
                singleton_buckets.append(buckets[start])
                continue
            for seed in count():
                slots = set(self._seeded(hashes[start:end], np.uint64(seed)).tolist())
                if len(slots) == end - start and occupied_slots.isdisjoint(slots):
                    self._displacements[buckets[start]] = seed
                    occupied_slots |= slots
                    break
        free_slots = [slot for slot in range(len(keys)) if slot not in occupied_slots]
        self._displacements[singleton_buckets] = ~np.array(free_slots, np.int32)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key.

        Unknown keys also map to a slot, so callers must compare against the key stored there.
        """
        hashes = _hash_keys(keys)
        displacements = self._displacements[hashes % self._size]
        seeded_slots = self._seeded(hashes, displacements.astype(np.uint64))
        return np.where(displacements < 0, ~displacements, seeded_slots)

    def _seeded(self, hashes: np.ndarray, seeds: np.ndarray | np.uint64) -> np.ndarray:
        return (mix_hashes(hashes + seeds) % self._size).astype(np.int32)


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
