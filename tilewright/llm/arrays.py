"""Helpers for ragged arrays, stored as flat values plus boundary offsets (``bounds``).

Sequence ``n`` is ``values[bounds[n] : bounds[n + 1]]``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Runs(NamedTuple):
    """Half-open intervals in a flat array, with ``bounds`` grouping the intervals by sequence."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to boundary offsets."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans."""
    totals = np.zeros(len(bounds) - 1, np.int64)
    non_empty = np.diff(bounds) > 0
    totals[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=np.int64)
    return totals


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def group_bounds(is_start: np.ndarray) -> np.ndarray:
    """Return the bounds of the sequences that begin where ``is_start`` is true."""
    return np.append(np.flatnonzero(is_start), len(is_start))


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> Runs:
    """Find the maximal runs of true values in ``mask``. Runs never cross a sequence boundary."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[bounds] = False
    starts = np.flatnonzero(mask & ~continues[:-1])
    return Runs(
        starts,
        np.flatnonzero(mask & ~continues[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def chunk_slices(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices that group sequences into chunks of at most ``max_size`` values.

    A sequence longer than ``max_size`` gets its own chunk.
    """
    start = 0
    while start < len(bounds) - 1:
        end = max(
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of an Arrow string or binary array that has no nulls."""
    texts = _combine_chunks(texts.cast(pa.large_binary()))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and bounds of numeric Arrow lists, treating null lists as empty."""
    lists = _combine_chunks(lists)
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds. Inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and bounds. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
