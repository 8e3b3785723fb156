"""Apply byte pair encoding (BPE) merges to pre-tokens, lowest rank first and leftmost on ties.

The parts of a pre-token are stored in a doubly linked list, and a heap tracks the merge rank of
each adjacent pair, so merging ``n`` bytes takes ``O(n log n)`` time.
"""

import heapq

import numpy as np
import pyarrow as pa

from tilewright.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    owners,
    chunk_slices,
    concat_ranges,
)
from tilewright.llm.hashing import mix64
from tilewright.llm.perfect_hash import PerfectHash, StringIndex

_REMOVED = -1
_NO_MERGE = np.iinfo(np.int32).max
# Size classes for vectorized merging. Longer pre-tokens are too rare to be worth batching.
_HEAP_SIZES = (8, 16, 32, 64)
_BYTES_PER_BATCH = 1 << 17
MAX_TOKENS = _NO_MERGE // _HEAP_SIZES[-1]


class BytePairMerger:
    """Merges adjacent tokens whenever their concatenation is in the vocabulary."""

    def __init__(self, tokens: pa.Array, index: StringIndex):
        self._tokens = tokens
        self._of_byte = index.find(
            to_binary_array(np.arange(256, dtype=np.uint8), np.arange(257))
        )
        if (self._of_byte < 0).any():
            raise ValueError("a byte-level vocabulary must hold every single byte")
        data, bounds = flatten_bytes(tokens)
        splits = concat_ranges(bounds[:-1] + 1, np.maximum(np.diff(bounds) - 1, 0))
        merged_ranks = owners(bounds)[splits]
        left, right = (
            index.find(
                to_binary_array(
                    data[concat_ranges(start, end - start)],
                    lengths_to_bounds(end - start),
                )
            )
            for start, end in (
                (bounds[merged_ranks], splits),
                (splits, bounds[merged_ranks + 1]),
            )
        )
        is_valid = (left >= 0) & (right >= 0)
        self._pairs = PerfectHash(_pair_keys(left[is_valid], right[is_valid]))
        self._ranks = np.append(merged_ranks[is_valid], _REMOVED).astype(np.int32)
        self._by_spelling = None

    def merge(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the flattened token ranks and each pre-token's bounds."""
        data, bounds = flatten_bytes(pretokens)
        parts = self._of_byte[data]
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        size_classes = np.searchsorted(_HEAP_SIZES, lengths)
        for size_class, size in enumerate(_HEAP_SIZES):
            indices = np.flatnonzero(size_classes == size_class)
            for batch in chunk_slices(
                np.arange(len(indices) + 1) * size, _BYTES_PER_BATCH
            ):
                positions = concat_ranges(
                    starts[indices[batch]], lengths[indices[batch]]
                )
                parts[positions] = self._merge_side_by_side(
                    parts[positions], lengths[indices[batch]], size
                )
        for i in np.flatnonzero(size_classes == len(_HEAP_SIZES)):
            parts[starts[i] : bounds[i + 1]] = self._merge_one(pretokens[i].as_py())
        remaining = np.flatnonzero(parts != _REMOVED)
        return parts[remaining], np.searchsorted(remaining, bounds)

    def _merge_side_by_side(
        self, ranks: np.ndarray, lengths: np.ndarray, size: int
    ) -> np.ndarray:
        """Merge a batch of pre-tokens, applying one merge to each per vectorized iteration.

        A merged token is stored at the position of its first byte.
        """
        n_positions = len(lengths) * size
        positions = concat_ranges(np.arange(len(lengths)) * size, lengths)
        # Pointers past either end of a pre-token refer to an extra, empty sentinel slot.
        parts = np.full(n_positions + 1, _REMOVED, np.int32)
        parts[positions] = ranks
        next_pos = np.arange(1, n_positions + 2)
        prev_pos = np.arange(-1, n_positions)
        next_pos[np.arange(len(lengths)) * size + lengths - 1] = prev_pos[::size] = (
            n_positions
        )

        def get_merge_ranks(places: np.ndarray) -> np.ndarray:
            pairs = _pair_keys(parts[places], parts[next_pos[places]])
            return self._ranks[self._pairs.find(pairs)]

        heaps = _TournamentHeaps(
            len(lengths), size, positions, get_merge_ranks(positions)
        )
        while (best_merges := heaps.tops())[0].size:
            left, merged_ranks = best_merges
            right = next_pos[left]
            parts[left], parts[right] = merged_ranks, _REMOVED
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            predecessors = prev_pos[left][prev_pos[left] < n_positions]
            changed = np.concatenate([left, predecessors])
            new_ranks = np.concatenate([get_merge_ranks(changed), parts[right]])
            heaps.update(np.concatenate([changed, right]), new_ranks)
        return parts[positions]

    def _merge_one(self, pretoken: bytes) -> list[int]:
        """Merge a single long pre-token using a heap with lazy deletion of stale entries."""
        if self._by_spelling is None:
            self._by_spelling = {
                token: rank for rank, token in enumerate(self._tokens.to_pylist())
            }
        size = len(pretoken)
        parts = self._of_byte[np.frombuffer(pretoken, np.uint8)].tolist()
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = []

        def push_candidate(left: int) -> None:
            end = next_pos[next_pos[left]]
            if (
                end <= size
                and (rank := self._by_spelling.get(pretoken[left:end])) is not None
            ):
                heapq.heappush(heap, (rank, left, end))

        for position in range(size):
            push_candidate(position)
        while heap:
            rank, left, end = heapq.heappop(heap)
            if parts[left] != _REMOVED and next_pos[next_pos[left]] == end:
                parts[left], parts[next_pos[left]] = rank, _REMOVED
                next_pos[left], prev_pos[end] = end, left
                push_candidate(left)
                if left:
                    push_candidate(prev_pos[left])
        return parts


class _TournamentHeaps:
    """One tournament heap per pre-token, with a leaf for each byte position.

    Node ``n`` stores the minimum of nodes ``2n`` and ``2n + 1``. Each entry packs the rank into the
    high bits and the position into the low bits, so ties resolve to the leftmost position.
    """

    def __init__(self, n_heaps: int, size: int, places: np.ndarray, ranks: np.ndarray):
        self._size = size
        self._height = size.bit_length() - 1
        self._busy = np.arange(n_heaps)
        nodes = np.full((n_heaps, 2 * size), _NO_MERGE, np.int32)
        self._nodes = nodes.ravel()
        self._set_leaves(places, ranks)
        for width in (size >> level for level in range(1, self._height + 1)):
            children = nodes[:, 2 * width : 4 * width]
            nodes[:, width : 2 * width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

    def tops(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and rank of the best merge in each non-empty heap."""
        entries = self._nodes[self._busy * 2 * self._size + 1]
        self._busy, entries = (
            self._busy[entries != _NO_MERGE],
            entries[entries != _NO_MERGE],
        )
        return (
            self._busy * self._size + (entries & (self._size - 1)),
            entries >> self._height,
        )

    def update(self, places: np.ndarray, ranks: np.ndarray) -> None:
        """Set the merge ranks at the given positions and recompute their ancestor nodes."""
        heap_starts, nodes = self._set_leaves(places, ranks)
        for _ in range(self._height):
            indices = heap_starts + nodes
            nodes >>= 1
            self._nodes[heap_starts + nodes] = np.minimum(
                self._nodes[indices], self._nodes[indices ^ 1]
            )

    def _set_leaves(
        self, places: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        offsets = places & (self._size - 1)
        heap_starts = 2 * (places - offsets)
        leaves = offsets + self._size
        entries = np.where(
            ranks == _REMOVED, _NO_MERGE, ranks << self._height | offsets
        )
        self._nodes[heap_starts + leaves] = entries
        return heap_starts, leaves


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left.astype(np.int64) << 32 | right.view(np.uint32))
