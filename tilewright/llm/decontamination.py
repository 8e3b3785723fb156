"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

Items are indexed in blocks of bounded size, and each block's index is broadcast and matched against
all documents, so the documents are never shuffled. Within a task:

1. Slide an item-sized window over the words. Prune windows with too few distinct words or benchmark
   bigrams to be within the edit distance of any item. This filter has no false negatives.
2. Embed the remaining windows and look them up in the LSH index; see :mod:`tilewright.llm.cgk`.
3. Verify each candidate item by its exact edit distance to the text around the window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, octet_length, pmod, xxhash64

from tilewright.functions.columns import quoted
from tilewright.llm.arrays import (
    to_list_array,
    to_struct_array,
    key_change_mask,
    find_runs,
    flatten_bytes,
    concat_ranges,
)
from tilewright.llm.batches import map_texts, text_or_empty
from tilewright.llm.cgk import WalkHasher, WindowIndex, substring_distances
from tilewright.llm.hashing import mix64
from tilewright.llm.words import LETTER, NUMBER, character_classes, word_hashes
from tilewright.operators.joins import drop_matched
from tilewright.runtime import materialize, get_setting

# Scripts that are written without spaces; each character is tokenized as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_ITEM_BYTES_PER_BLOCK = 1 << 20
# Longer items are split into several windows, since walks that drift far apart don't resynchronize.
_MAX_WINDOW_SIZE = 64
_PAIR_BITS = 23
_CELLS_PER_BATCH = 1 << 20


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
    key: str = "doc_id",
    item_key: str = "item_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per (document, item) match, with both keys, ``n_words`` and ``n_edits``.

    Texts are lowercased and tokenized into words, which are runs of letters and digits. A document
    matches an item if the word-level edit distance between one of its spans and the whole item is
    at most ``max_edit_rate`` times the item's word count. Exact matches are always found, and
    matches at the maximum distance are found with probability at least ``recall``. Every match is
    verified; ``n_edits`` is the minimum distance found.

    Null texts and texts without words match nothing. Null keys are preserved, duplicate documents
    produce duplicate rows, items are deduplicated, and other columns are ignored.
    """
    if not (0 <= max_edit_rate < 0.5 and 0 < recall < 1):
        raise ValueError("max_edit_rate must be in [0, 0.5) and recall in (0, 1)")
    spark = documents.sparkSession
    items = items.select(col(quoted(item_key)).alias("id"), text_or_empty(quoted(text)))
    items = items.toDF("id", "text").distinct()
    item_type = items.schema["id"].dataType.simpleString()
    n_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    n_blocks = (
        n_bytes // get_setting(spark, "itemBlockBytes", _ITEM_BYTES_PER_BLOCK) + 1
    )

    def find_matches(broadcast_index: Broadcast) -> DataFrame:
        return_type = (
            f"array<struct<item: {item_type}, n_words: bigint, n_edits: bigint>>"
        )
        matches = map_texts(
            quoted(text), lambda texts: broadcast_index.value.search(texts), return_type
        )
        with_matches = documents.select(
            col(quoted(key)).alias("id"), matches.alias("found")
        )
        return with_matches.select("id", inline("found")).toDF(
            key, item_key, "n_words", "n_edits"
        )

    results = []
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("id", "text"), lit(n_blocks)) == block
        ).toArrow()
        index = spark.sparkContext.broadcast(
            _ItemIndex(block_items, max_edit_rate, recall)
        )
        results.append(materialize(find_matches(index)))
        index.destroy()
    return reduce(DataFrame.union, results)


def drop_contaminated(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", **options
) -> DataFrame:
    """Drop rows whose key is flagged by :func:`find_contamination`, preserving all columns.

    Rows that share a key are kept or dropped together. Null keys are treated as equal.
    """
    return drop_matched(
        documents, find_contamination(documents, items, key=key, **options), [key]
    )


@dataclass(frozen=True)
class _WindowGroup:
    """Equal-sized windows covering a set of items, with each window's item and start offset.

    Every matching item has at least one window with at most ``n_edits`` edits.
    """

    size: int
    n_edits: int
    least_variety: int
    items: np.ndarray
    offsets: np.ndarray
    index: WindowIndex


class _ItemIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, items: pa.Table, max_edit_rate: float, recall: float):
        self._ids = items["id"].combine_chunks()
        self._words, self._bounds = self._read_words(items["text"])
        self._lengths = np.diff(self._bounds)
        self._allowed = np.floor(self._lengths * max_edit_rate + 1e-9).astype(np.int64)
        self._has_pair = np.zeros(1 << _PAIR_BITS, bool)
        self._has_pair[_pair_slots(self._words)] = True
        sizes = _window_sizes(self._lengths)
        self._size_classes = [
            self._index_items(np.flatnonzero(sizes == size), size, recall)
            for size in np.unique(sizes[sizes > 0]).tolist()
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the matching items for each text."""
        words, bounds = self._read_words(texts)
        symbols = _hashes_to_symbols(words)
        cumulative_hits = np.zeros(len(words), np.int32)
        np.cumsum(self._has_pair[_pair_slots(words)], out=cumulative_hits[1:])
        verified = [np.empty((3, 0), np.int64)]
        for group in self._size_classes:
            for starts, windows in _iter_candidate_windows(
                symbols, cumulative_hits, bounds, group
            ):
                query_ids, indexed_ids = group.index.collisions(windows)
                rows = np.searchsorted(bounds, starts[query_ids], "right") - 1
                anchors = starts[query_ids] - group.offsets[indexed_ids]
                verified += self._verify(
                    words, bounds, rows, group.items[indexed_ids], anchors
                )
        rows, items, n_edits = np.unique(np.concatenate(verified, axis=1), axis=1)
        is_best = key_change_mask(rows, items)
        matches = to_struct_array(
            item=self._ids.take(items[is_best]),
            n_words=self._lengths[items[is_best]],
            n_edits=n_edits[is_best],
        )
        return to_list_array(
            matches, np.searchsorted(rows[is_best], np.arange(len(bounds)))
        )

    def _read_words(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        data, bounds = flatten_bytes(casefolded)
        if (data >= 0xE0).any():
            data, bounds = flatten_bytes(
                pc.replace_substring_regex(casefolded, _UNSPACED_SCRIPTS, r" \0 ")
            )
        classes = character_classes(data)
        words = find_runs((classes == LETTER) | (classes == NUMBER), bounds)
        return word_hashes(data, words), words.bounds

    def _index_items(self, items: np.ndarray, size: int, recall: float) -> _WindowGroup:
        """Split items into windows and index them. The last window overlaps to end with its item."""
        lengths = self._lengths[items]
        n_windows = -(-lengths // size)
        offsets = concat_ranges(np.zeros_like(items), n_windows) * size
        offsets = np.minimum(offsets, np.repeat(lengths, n_windows) - size)
        # Pigeonhole principle: some non-overlapping window has at most an equal share of the edits.
        n_edits = int((self._allowed[items] // (lengths // size)).max())
        items = np.repeat(items, n_windows)
        windows = _hashes_to_symbols(
            self._words[(self._bounds[items] + offsets)[:, None] + np.arange(size)]
        )
        expected_edits = -(-self._allowed[items] * size // self._lengths[items])
        hasher = WalkHasher.for_recall(size, int(expected_edits.max()), recall)
        min_distinct = int(_count_distinct_symbols(windows).min())
        return _WindowGroup(
            size, n_edits, min_distinct, items, offsets, WindowIndex(windows, hasher)
        )

    def _verify(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        rows: np.ndarray,
        items: np.ndarray,
        anchors: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the rows, items and edit distances of candidates that match near their collision."""
        # Bucket collisions by item length so that nearby ones share one span of four item lengths.
        anchors = anchors - (anchors - bounds[rows]) % self._lengths[items]
        candidates = np.unique(np.stack([rows, items, anchors]), axis=1)
        max_length = int(self._lengths[items].max(initial=1))
        batch_size = max(_CELLS_PER_BATCH // (4 * max_length), 1)
        verified = []
        for batch_start in range(0, candidates.shape[1], batch_size):
            rows, items, anchors = candidates[:, batch_start : batch_start + batch_size]
            starts = np.maximum(anchors - self._lengths[items], bounds[rows])
            ends = np.minimum(anchors + 3 * self._lengths[items], bounds[rows + 1])
            positions = starts[:, None] + np.arange((ends - starts).max())
            spans = np.where(
                positions < ends[:, None], words.take(positions, mode="clip"), 0
            )
            patterns = self._words.take(
                self._bounds[items, None] + np.arange(max_length), mode="clip"
            )
            n_edits = substring_distances(patterns, self._lengths[items], spans)
            verified.append(
                np.stack([rows, items, n_edits])[:, n_edits <= self._allowed[items]]
            )
        return verified


def _iter_candidate_windows(
    symbols: np.ndarray,
    cumulative_hits: np.ndarray,
    bounds: np.ndarray,
    group: _WindowGroup,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and symbols of candidate windows in bounded batches.

    Each edit removes at most two bigram hits and one distinct word from a window. A window may
    extend past the end of its text, to allow for items shortened by deletions.
    """
    hits_at_end = np.append(
        cumulative_hits, np.repeat(cumulative_hits[-1:], group.size - 1)
    )[group.size - 1 :]
    starts = np.flatnonzero(
        hits_at_end - cumulative_hits >= group.size - 1 - 2 * group.n_edits
    )
    n_remaining = bounds[np.searchsorted(bounds, starts, "right")] - starts
    starts = starts[n_remaining >= group.size - group.n_edits]
    for batch in np.array_split(
        starts, len(starts) * group.size // _CELLS_PER_BATCH + 1
    ):
        windows = symbols.take(batch[:, None] + np.arange(group.size), mode="clip")
        has_enough_distinct = (
            _count_distinct_symbols(windows) >= group.least_variety - group.n_edits
        )
        yield batch[has_enough_distinct], windows[has_enough_distinct]


def _count_distinct_symbols(windows: np.ndarray) -> np.ndarray:
    return np.count_nonzero(np.diff(np.sort(windows)), axis=1) + 1


def _window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Round capped lengths down to three significant bits so similar items share a window size."""
    capped = np.minimum(lengths, _MAX_WINDOW_SIZE)
    shift = np.maximum(np.frexp(capped)[1] - 3, 0)
    return capped >> shift << shift


def _pair_slots(words: np.ndarray) -> np.ndarray:
    return (mix64(words[:-1] - words[1:]) >> np.uint64(64 - _PAIR_BITS)).view(np.int64)


def _hashes_to_symbols(words: np.ndarray) -> np.ndarray:
    return words.astype(np.uint32) | np.uint32(1)
