"""Merge sort suffixes, comparing them with prefix hashes.

A comparison finds the longest common prefix (LCP) of two suffixes by binary search over hashes and
compares the next byte, so it takes logarithmic time. Each step is vectorized over all pending
comparisons. The result is verified against the raw bytes, and a hash collision triggers a retry
with a different base.
"""

from typing import NamedTuple

import numpy as np

from tilewright.llm.arrays import key_change_mask, group_bounds, concat_ranges
from tilewright.llm.hashing import PrefixHashes

# At 1024 bytes or longer, some strings collide under every base modulo 2 ** 64.
MAX_DEPTH = 512
_MAX_ATTEMPTS = 16
_LEADING_BYTES = 8


class SuffixArray(NamedTuple):
    """Suffix offsets in sorted order, with a mask of suffixes that differ from their predecessor."""

    starts: np.ndarray
    is_new: np.ndarray


class _SuffixComparator:
    """Compares suffixes by their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int, seed: int):
        self._data, self._depth = data, depth
        self._hashes = PrefixHashes(data, seed)
        self.whole = self._hashes.of_windows(depth)

    def comes_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_greater = self.whole[left] != self.whole[right]
        left, right = left[is_greater], right[is_greater]
        lcp = self._common_extension(left, right)
        is_greater[is_greater.copy()] = self._data[left + lcp] > self._data[right + lcp]
        return is_greater

    def _common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self._depth)
            is_match = self._hashes.of(left, candidate_lcp) == self._hashes.of(
                right, candidate_lcp
            )
            lcp = np.where(is_match, candidate_lcp, lcp)
        return lcp


def sliding_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view of ``data`` as overlapping ``length``-byte strings, indexed by start offset."""
    return np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> SuffixArray:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes within each group.

    ``groups`` must be non-decreasing, and every suffix must have at least ``depth`` bytes.
    """
    bucketed, is_bucket_start = _bucket_by_leading_bytes(data, starts, groups, depth)
    for seed in range(_MAX_ATTEMPTS):
        comparator = _SuffixComparator(data, depth, seed)
        sorted_starts = _merge_sort(bucketed.copy(), is_bucket_start, comparator)
        suffixes = SuffixArray(
            sorted_starts,
            is_bucket_start | key_change_mask(comparator.whole[sorted_starts]),
        )
        if _is_correctly_sorted(
            suffixes, is_bucket_start, sliding_byte_windows(data, depth)
        ):
            return suffixes
    raise RuntimeError(
        f"hashes of suffixes collided under {_MAX_ATTEMPTS} bases in a row"
    )


def _bucket_by_leading_bytes(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Presort suffixes by their first machine word, leaving many small buckets to merge sort."""
    padded = np.pad(data, (0, _LEADING_BYTES))
    prefixes = np.ndarray(len(data), ">u8", padded, strides=(1,))[starts]
    prefixes = prefixes >> np.uint64(8 * max(_LEADING_BYTES - depth, 0))
    order = np.argsort(prefixes)
    downcast_groups = groups.astype(np.min_scalar_type(groups.max(initial=0)))
    order = order[np.argsort(downcast_groups[order], kind="stable")]
    return starts[order], key_change_mask(groups, prefixes[order])


def _merge_sort(
    suffixes: np.ndarray, is_bucket_start: np.ndarray, comparator: _SuffixComparator
) -> np.ndarray:
    """Merge each bucket's ascending runs pairwise until a single run remains."""
    interior_indices = np.flatnonzero(~is_bucket_start)
    is_run_start = is_bucket_start.copy()
    is_run_start[interior_indices] = comparator.comes_after(
        suffixes[interior_indices - 1], suffixes[interior_indices]
    )
    run_bounds = group_bounds(is_run_start)
    starts = run_bounds[:-1]
    ends = run_bounds[1:].copy()
    while not (is_first_run := is_bucket_start[starts]).all():
        run_indices = np.arange(len(starts))
        rank = run_indices - np.maximum.accumulate(run_indices * is_first_run)
        right = np.flatnonzero(rank & 1)
        _merge_runs(suffixes, starts[right - 1], starts[right], ends[right], comparator)
        ends[right - 1] = ends[right]
        is_only_run = is_first_run & np.append(is_first_run[1:], True)
        pending = (rank & 1 == 0) & ~is_only_run
        starts, ends = starts[pending], ends[pending]
    return suffixes


def _merge_runs(
    suffixes: np.ndarray,
    starts: np.ndarray,
    mids: np.ndarray,
    ends: np.ndarray,
    comparator: _SuffixComparator,
) -> None:
    """Merge adjacent run pairs in place, binary searching the left run for each right suffix."""
    right_sizes = ends - mids
    right_indices = concat_ranges(mids, right_sizes)
    right_starts = np.repeat(mids, right_sizes)
    left = suffixes[concat_ranges(starts, mids - starts)]
    right = suffixes[right_indices]
    low = np.repeat(starts, right_sizes)
    high = right_starts.copy()
    while (pending := np.flatnonzero(low < high)).size:
        probe = (low[pending] + high[pending]) >> 1
        is_greater = comparator.comes_after(suffixes[probe], right[pending])
        high[pending[is_greater]] = probe[is_greater]
        low[pending[~is_greater]] = probe[~is_greater] + 1
    merged_indices = concat_ranges(starts, ends - starts)
    suffixes[merged_indices] = -1
    suffixes[low + right_indices - right_starts] = right
    suffixes[merged_indices[suffixes[merged_indices] < 0]] = left


def _is_correctly_sorted(
    suffixes: SuffixArray, is_bucket_start: np.ndarray, windows: np.ndarray
) -> bool:
    """Check that adjacent suffixes in a bucket are equal if their hashes match, else ascending."""
    sorted_windows = windows[suffixes.starts]
    change_indices = np.flatnonzero(suffixes.is_new & ~is_bucket_start)
    is_collision_free = (sorted_windows[1:] == sorted_windows[:-1]) | suffixes.is_new[
        1:
    ]
    return bool(
        is_collision_free.all()
        and (sorted_windows[change_indices - 1] < sorted_windows[change_indices]).all()
    )
