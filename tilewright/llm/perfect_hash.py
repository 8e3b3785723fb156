"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewright.llm.arrays import flatten_bytes
from tilewright.llm.hashing import PrefixHashes, mix64


class PerfectHash:
    """Maps ``n`` distinct, well-mixed 64-bit keys to ``n`` slots without collisions.

    Keys are hashed into buckets, and each bucket stores a displacement that maps its keys to free
    slots: a seed found by brute-force search or, for a single key, the slot's bitwise complement.
    """

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("a perfect hash needs distinct keys")
        self._size = max(len(keys), 1)
        self._displacements = np.zeros(self._size, np.int64)
        self._numbers = np.full(self._size, -1, np.int32)
        buckets = self._reduce(keys)
        bucket_sizes = np.bincount(buckets, minlength=self._size)[buckets]
        for n_keys in range(bucket_sizes.max(initial=0), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == n_keys)
            self._place(
                keys, key_indices[np.argsort(buckets[key_indices])].reshape(-1, n_keys)
            )
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._numbers < 0)[: len(singletons)]
        self._displacements[buckets[singletons]], self._numbers[free_slots] = (
            ~free_slots,
            singletons,
        )
        self._keys = np.append(keys, np.uint64(0))[self._numbers]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the original key array, or -1 if not found."""
        displacements = self._displacements[self._reduce(keys)]
        slots = np.where(
            displacements < 0, ~displacements, self._displace(keys, displacements)
        )
        return np.where(self._keys[slots] == keys, self._numbers[slots], np.int32(-1))

    def _place(self, keys: np.ndarray, buckets: np.ndarray) -> None:
        """Find seeds for a batch of equal-sized buckets, each given as a row of key indices."""
        for seed in count(1):
            if not buckets.size:
                return
            slots = self._displace(keys[buckets], np.array([seed]))
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            can_place = (is_first_occurrence & (self._numbers[slots] < 0)).all(axis=1)
            self._numbers[slots[can_place]] = buckets[can_place]
            self._displacements[self._reduce(keys[buckets[can_place, 0]])] = seed
            buckets = buckets[~can_place]

    def _displace(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._reduce(mix64(keys + seeds.view(np.uint64)))

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        shift = np.uint64(32)
        return ((hashes >> shift) * np.uint64(self._size) >> shift).view(np.int64)


class StringIndex:
    """A static index of distinct byte strings. Each lookup takes one probe and one comparison."""

    def __init__(self, strings: pa.Array):
        self._strings = strings
        self._hash = PerfectHash(_fingerprints(strings))

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in the original array, or -1 if not found."""
        indices = self._hash.find(_fingerprints(strings))
        hits = np.flatnonzero(indices >= 0)
        is_mismatch = pc.not_equal(
            self._strings.take(indices[hits]), strings.take(hits)
        )
        indices[hits[is_mismatch.to_numpy(zero_copy_only=False)]] = -1
        return indices


def _fingerprints(strings: pa.Array) -> np.ndarray:
    data, bounds = flatten_bytes(strings)
    lengths = np.diff(bounds)
    return mix64(PrefixHashes(data).of(bounds[:-1], lengths) + lengths.view(np.uint64))
