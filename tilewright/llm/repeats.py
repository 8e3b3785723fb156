"""Deduplicate exact substrings across documents using suffix sorting.

A *window* is the first ``min_bytes`` bytes of a suffix. Its *anchor* (minimizer) is the smallest
hash among its k-grams, so equal windows always share an anchor and adjacent windows usually do.

1. Hash-partition the documents into blocks. All three passes over the text reuse this shuffle.
2. Summarize each block's anchors. An anchor that occurs more than once in the corpus is assigned a
   *route*, a key encoding its first position. All other text is unique and is not shuffled again.
3. Shuffle segments of consecutive windows with the same route to that route's bucket, and sort
   their suffixes. Equal windows become adjacent, and all but those with the smallest id are repeats.
4. To handle skew, salt the bucket of a frequent anchor into slices. Then compare first occurrences
   across the slices, which takes one entry per slice and distinct window.
5. Shuffle the repeated spans back to their blocks and remove them.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tilewright.functions.columns import quoted
from tilewright.llm.arrays import (
    Runs,
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    key_change_mask,
    dense_codes,
    find_runs,
    flatten_bytes,
    flatten_lists,
    group_bounds,
    owners,
    concat_ranges,
    sums,
)
from tilewright.llm.batches import map_group_batches
from tilewright.llm.hashing import PrefixHashes, mix64
from tilewright.llm.suffix_sort import MAX_DEPTH, sort_suffixes, sliding_byte_windows
from tilewright.llm.words import is_continuation
from tilewright.runtime import get_parallelism, get_setting

_BLOCK_BYTES = 8 << 20
_ANCHORS_PER_SLICE = 512
# Anchors that first appear within the same 256 bytes of a block share a route.
_POSITION_SHIFT = 8
# Windows within the same 4096 bytes of a block go to the same slice.
_SALT_SHIFT = 12
# The low bits of a route store log2 of its slice count.
_SLICE_BITS = 6
_HASH_BATCH_SIZE = 1 << 16

_ANCHORS_SCHEMA = "shard int, block int, fingerprints array<int>, places array<smallint>, counts array<int>"
_ROUTES_SCHEMA = "block int, shard int, fingerprints array<int>, routes array<bigint>"
_SEGMENTS_SCHEMA = (
    "bucket bigint, sliced boolean, block int, start bigint, id bigint, bytes binary"
)
_SPANS_SCHEMA = "block int, start bigint, end bigint"
_MATCHES_SCHEMA = (
    f"shard int, spans array<struct<{_SPANS_SCHEMA}, id bigint, window binary>>"
)
_DEDUPLICATED_SCHEMA = (
    "kept binary, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class _SearchConfig:
    min_bytes: int
    n_shards: int
    anchors_per_slice: int

    @property
    def reach(self) -> int:
        """Number of candidate k-grams per window. Larger values give fewer but shorter anchors."""
        return 2 * self.min_bytes // 5 + 1


class _Block:
    """A block's documents, sorted deterministically so byte offsets are stable across passes."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("id", "ascending"), ("bytes", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.bounds = flatten_bytes(self.rows["bytes"].fill_null(b""))


class _AnchorRuns(NamedTuple):
    """Short runs of consecutive windows sharing an anchor key (``shard << 32 | fingerprint``)."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def remove_repeats(
    documents: DataFrame, min_bytes: int = 50, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove all ``min_bytes``-byte substrings that also occur in a document with a smaller ``key``.

    Returns every row with ``text`` deduplicated, ``n_bytes`` (its original length) and ``removed``
    (the maximal removed spans, as half-open byte ranges). These replace columns of the same names.
    Substrings are matched against the original input and never cross documents. Binary ``text`` is
    cut at exact byte offsets; in a string, a character is removed only if all its bytes are.

    ``key`` is an integer column, and null is treated as the largest value. Rows with equal keys
    are not deduplicated against each other. Null, empty and short texts are returned unchanged.
    """
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 1 and {MAX_DEPTH}")
    spark = documents.sparkSession
    column_names = [
        name for name in documents.columns if name.lower() not in ("n_bytes", "removed")
    ]
    rows = documents.select(
        coalesce(col(quoted(key)).cast("bigint"), lit(2**63 - 1)).alias("id"),
        col(quoted(text)).cast("binary").alias("bytes"),
        struct(*[quoted(name) for name in column_names if name != text]).alias("rest"),
    )
    total_bytes = rows.agg(F.sum(octet_length("bytes"))).first()[0] or 0
    n_blocks = max(
        total_bytes // get_setting(spark, "textBlockBytes", _BLOCK_BYTES),
        4 * get_parallelism(spark),
    )
    search = _SearchConfig(
        min_bytes, n_blocks, get_setting(spark, "rowsPerSlice", _ANCHORS_PER_SLICE)
    )
    block_id = pmod(xxhash64("id", "bytes"), lit(n_blocks)).cast("int")
    blocks = rows.withColumn("block", block_id).groupBy("block")

    anchors = blocks.applyInArrow(
        lambda texts: _summarize_anchors(texts, search), _ANCHORS_SCHEMA
    )
    routes = anchors.groupBy("shard").applyInArrow(
        lambda shard: _route_anchors(shard, search), _ROUTES_SCHEMA
    )
    segments = blocks.cogroup(routes.groupBy("block")).applyInArrow(
        lambda texts, block_routes: _extract_segments(texts, block_routes, search),
        _SEGMENTS_SCHEMA,
    )
    find_repeats = partial(_find_repeats, search=search)
    matches = map_group_batches(
        segments, "bucket", "bytes", find_repeats, _MATCHES_SCHEMA
    )
    spans = matches.groupBy("shard").applyInArrow(
        _resolve_cross_slice_spans, _SPANS_SCHEMA
    )

    is_binary = isinstance(documents.schema[text].dataType, BinaryType)
    deduplicated = blocks.cogroup(spans.groupBy("block")).applyInArrow(
        lambda texts, block_spans: _remove_spans(
            texts, block_spans, whole_characters=not is_binary
        ),
        f"{rows.select('rest').schema.toDDL()}, {_DEDUPLICATED_SCHEMA}",
    )
    retained_text = col("kept").cast("binary" if is_binary else "string")
    columns = [
        (retained_text if name == text else col("rest")[name]).alias(name)
        for name in column_names
    ]
    return deduplicated.select(*columns, "n_bytes", "removed")


def _split_anchor_runs(block: _Block, search: _SearchConfig) -> _AnchorRuns:
    """Split a block into runs of at most ``reach`` consecutive windows that share an anchor."""
    data = block.data
    bounds = block.bounds
    window_size = search.min_bytes
    has_window = np.ones(len(data), bool)
    tail_lengths = np.minimum(np.diff(bounds), window_size - 1)
    has_window[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    run_batches = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        hashes = PrefixHashes(
            data[offset : offset + _HASH_BATCH_SIZE + window_size - 1]
        )
        min_hashes = _sliding_minimum(
            hashes.of_windows(window_size - search.reach + 1), search.reach
        )
        is_valid = has_window[offset : offset + len(min_hashes)]
        is_run_start = key_change_mask(min_hashes, is_valid)
        # Only periodic text keeps the same anchor for more than `reach` windows.
        is_run_start[search.reach :: search.reach] |= ~key_change_mask(
            min_hashes[:: search.reach]
        )[1:]
        run_bounds = group_bounds(is_run_start)
        starts = run_bounds[:-1]
        runs = np.stack(
            [
                starts + offset,
                np.diff(run_bounds),
                mix64(min_hashes[starts]).view(np.int64),
            ]
        )
        run_batches.append(runs[:, is_valid[starts]])
    starts, n_windows, hashes = np.concatenate(run_batches, axis=1)
    return _AnchorRuns(
        starts, n_windows, _pack_anchor_keys((hashes >> 32) % search.n_shards, hashes)
    )


def _pack_anchor_keys(shards: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return shards.astype(np.int64) << 32 | fingerprints.astype(np.uint32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _summarize_anchors(texts: pa.Table, search: _SearchConfig) -> pa.Table:
    """Return a block's distinct anchors with their first positions and counts, one row per shard."""
    block = _Block(texts)
    runs = _split_anchor_runs(block, search)
    order = np.argsort(runs.anchors)
    anchor_bounds = group_bounds(key_change_mask(runs.anchors[order]))
    anchors = runs.anchors[order[anchor_bounds[:-1]]]
    first_positions = (
        np.minimum.reduceat(runs.starts[order], anchor_bounds[:-1]) >> _POSITION_SHIFT
    )
    shard_bounds = group_bounds(key_change_mask(anchors >> 32))
    return pa.table(
        {
            "shard": (anchors[shard_bounds[:-1]] >> 32).astype(np.int32),
            "block": np.full(len(shard_bounds) - 1, block.number, np.int32),
            "fingerprints": to_list_array(anchors.astype(np.int32), shard_bounds),
            "places": to_list_array(first_positions.astype(np.int16), shard_bounds),
            "counts": to_list_array(
                np.diff(anchor_bounds).astype(np.int32), shard_bounds
            ),
        }
    )


def _route_anchors(shard: pa.Table, search: _SearchConfig) -> pa.Table:
    """Assign routes to anchors that occur more than once in the corpus, and return them by block."""
    fingerprints, row_bounds = flatten_lists(shard["fingerprints"])
    blocks = np.repeat(shard["block"].to_numpy().astype(np.int64), np.diff(row_bounds))
    positions = blocks << 16 | flatten_lists(shard["places"])[0].view(np.uint16)
    order = np.argsort(fingerprints)
    anchor_bounds = group_bounds(key_change_mask(fingerprints[order]))
    counts = sums(flatten_lists(shard["counts"])[0][order], anchor_bounds)
    log2_slices = np.ceil(
        np.log2(np.maximum(counts / search.anchors_per_slice, 1))
    ).astype(np.int64)
    anchor_routes = (
        np.minimum.reduceat(positions[order], anchor_bounds[:-1]) << _SLICE_BITS
        | log2_slices
    )
    routes = np.empty(len(order), np.int64)
    routes[order] = np.repeat(
        np.where(counts > 1, anchor_routes, -1), np.diff(anchor_bounds)
    )
    routed_indices = np.flatnonzero(routes >= 0)
    route_bounds = np.searchsorted(routed_indices, row_bounds)
    columns = {
        "block": shard["block"],
        "shard": shard["shard"],
        "fingerprints": to_list_array(fingerprints[routed_indices], route_bounds),
        "routes": to_list_array(routes[routed_indices], route_bounds),
    }
    return pa.table(columns).filter(np.diff(route_bounds) > 0)


def _extract_segments(
    texts: pa.Table, block_routes: pa.Table, search: _SearchConfig
) -> pa.Table:
    """Extract the text of each segment of consecutive windows routed to the same bucket."""
    block = _Block(texts)
    runs = _split_anchor_runs(block, search)
    fingerprints, route_bounds = flatten_lists(block_routes["fingerprints"])
    routed_anchors = _pack_anchor_keys(
        np.repeat(block_routes["shard"].to_numpy(), np.diff(route_bounds)), fingerprints
    )
    route_index = (
        pc.index_in(runs.anchors, pa.array(routed_anchors)).fill_null(-1).to_numpy()
    )
    starts = runs.starts[route_index >= 0]
    n_windows = runs.n_windows[route_index >= 0]
    routes = flatten_lists(block_routes["routes"])[0][route_index[route_index >= 0]]

    n_slices = 1 << (routes & ((1 << _SLICE_BITS) - 1))
    salts = mix64(block.number << 32 | starts >> _SALT_SHIFT).view(np.int64) & (
        n_slices - 1
    )
    buckets = mix64(routes).view(np.int64) + salts
    rows = np.searchsorted(block.bounds, starts, "right") - 1
    n_skipped = starts - lengths_to_bounds(n_windows)[:-1]
    segment_bounds = group_bounds(key_change_mask(buckets, rows, n_skipped))
    first_runs = segment_bounds[:-1]
    lengths = sums(n_windows, segment_bounds) + search.min_bytes - 1
    return pa.table(
        {
            "bucket": buckets[first_runs],
            "sliced": n_slices[first_runs] > 1,
            "block": np.full(len(first_runs), block.number, np.int32),
            "start": starts[first_runs],
            "id": block.rows["id"].to_numpy()[rows[first_runs]],
            "bytes": to_binary_array(
                block.data[concat_ranges(starts[first_runs], lengths)],
                lengths_to_bounds(lengths),
            ),
        }
    )


def _find_repeats(stretches: pa.Table, search: _SearchConfig) -> pa.Table:
    """Find repeated spans in the segments of complete buckets, returning one row per shard.

    Spans with a non-null ``window`` are only candidates: they occur first in their slice, but
    another slice may contain the window with a smaller id. Equal windows go to the same shard.
    """
    min_bytes = search.min_bytes
    data, bounds = flatten_bytes(stretches["bytes"])
    blocks = stretches["block"].to_numpy()
    ids = stretches["id"].to_numpy()
    byte_to_row = owners(bounds)
    block_offsets = stretches["start"].to_numpy() - bounds[:-1]
    starts = concat_ranges(bounds[:-1], np.diff(bounds) - min_bytes + 1)
    buckets = np.cumsum(key_change_mask(stretches["bucket"].to_numpy()))
    suffixes = sort_suffixes(data, starts, buckets[byte_to_row[starts]], min_bytes)

    def build_spans(first: np.ndarray, last: np.ndarray, windows: pa.Array) -> pa.Table:
        return pa.table(
            {
                "block": blocks[byte_to_row[first]],
                "start": first + block_offsets[byte_to_row[first]],
                "end": last + block_offsets[byte_to_row[last]] + min_bytes,
                "id": ids[byte_to_row[first]],
                "window": windows,
            }
        )

    rows = byte_to_row[suffixes.starts]
    match_bounds = group_bounds(suffixes.is_new)
    is_repeat = ids[rows] > np.repeat(
        np.minimum.reduceat(ids[rows], match_bounds[:-1]), np.diff(match_bounds)
    )
    is_repeat_start = np.zeros(len(data), bool)
    is_repeat_start[suffixes.starts[is_repeat]] = True
    repeat_runs = find_runs(is_repeat_start, bounds)
    confirmed = build_spans(
        repeat_runs.starts,
        repeat_runs.ends - 1,
        pa.nulls(len(repeat_runs.starts), pa.binary()),
    )

    candidates = np.flatnonzero(~is_repeat & stretches["sliced"].to_numpy()[rows])
    positions = suffixes.starts[candidates]
    rows = rows[candidates]
    window_codes = np.searchsorted(match_bounds, candidates, "right")
    first, last = _find_overlap_chains(
        positions + block_offsets[rows], min_bytes, blocks[rows], window_codes
    )
    windows = sliding_byte_windows(data, min_bytes)[positions[first]].view(np.uint8)
    window_bounds = np.arange(len(first) + 1) * min_bytes
    spans = pa.concat_tables(
        [
            confirmed,
            build_spans(
                positions[first],
                positions[last],
                to_binary_array(windows, window_bounds),
            ),
        ]
    )
    candidate_shards = (
        mix64(PrefixHashes(windows).of(window_bounds[:-1], min_bytes)) % search.n_shards
    )
    return _group_spans_by_shard(
        spans, np.append(confirmed["block"], candidate_shards.astype(np.int32))
    )


def _group_spans_by_shard(spans: pa.Table, shards: np.ndarray) -> pa.Table:
    order = np.argsort(shards, kind="stable")
    shard_bounds = group_bounds(key_change_mask(shards[order]))
    span_structs = to_struct_array(
        **{name: spans[name].combine_chunks() for name in spans.column_names}
    )
    span_lists = to_list_array(span_structs.take(order), shard_bounds)
    return pa.table({"shard": shards[order[shard_bounds[:-1]]], "spans": span_lists})


def _find_overlap_chains(
    starts: np.ndarray, window_size: int, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the first and last index of each chain of overlapping windows with equal keys."""
    order = np.lexsort((starts, *keys))
    is_chain_start = key_change_mask(*[key[order] for key in keys])
    is_chain_start[1:] |= np.diff(starts[order]) > window_size
    chain_bounds = group_bounds(is_chain_start)
    return order[chain_bounds[:-1]], order[chain_bounds[1:] - 1]


def _resolve_cross_slice_spans(shard: pa.Table) -> pa.Table:
    """Keep confirmed spans, plus candidates whose window has a smaller id in another slice."""
    spans = pa.Table.from_struct_array(pc.list_flatten(shard["spans"]))
    candidates = spans.drop_null()
    window_codes = dense_codes(candidates["window"].combine_chunks())
    ids = candidates["id"].to_numpy()
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, window_codes, ids)
    repeats = [
        spans.filter(spans["window"].is_null()),
        candidates.filter(ids > min_ids[window_codes]),
    ]
    return pa.concat_tables(repeats).select(["block", "start", "end"]).combine_chunks()


def _remove_spans(texts: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    block = _Block(texts)
    is_removed = _coverage_mask(
        spans["start"].to_numpy(), spans["end"].to_numpy(), len(block.data)
    )
    removed = find_runs(is_removed, block.bounds)
    if whole_characters:
        is_removed = _coverage_mask(
            *_align_to_char_boundaries(removed, block.data), len(block.data)
        )
        removed = find_runs(is_removed, block.bounds)
    n_bytes = np.diff(block.bounds)
    n_retained = n_bytes - sums(removed.ends - removed.starts, removed.bounds)
    retained_texts = to_binary_array(
        block.data[~is_removed], lengths_to_bounds(n_retained)
    )
    doc_starts = block.bounds[owners(removed.bounds)]
    relative_spans = to_struct_array(
        start=removed.starts - doc_starts, end=removed.ends - doc_starts
    )
    return pa.table(
        {
            "rest": block.rows["rest"],
            "kept": pc.if_else(block.rows["bytes"].is_valid(), retained_texts, None),
            "n_bytes": n_bytes,
            "removed": to_list_array(relative_spans, removed.bounds),
        }
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    depth = np.zeros(size + 1, np.int32)
    np.add.at(depth, starts, np.int32(1))
    np.add.at(depth, ends, np.int32(-1))
    return np.cumsum(depth, out=depth)[:-1] > 0


def _align_to_char_boundaries(
    spans: Runs, data: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink spans to the UTF-8 characters they fully cover. A character has up to four bytes."""
    continuation_mask = np.append(is_continuation(data), False)
    starts, ends = spans.starts, spans.ends
    for _ in range(3):
        starts = starts + continuation_mask[starts]
        ends = ends - continuation_mask[ends]
    return starts, np.maximum(starts, ends)
