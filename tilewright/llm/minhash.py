"""Word shingling, MinHash sketches and tensored banding for locality-sensitive hashing (LSH).

Standard banding computes independent minhashes for each table. Tensored banding (Andoni and Indyk,
2006) computes a small set of half keys and builds one table per pair of them, so the number of
minhashes grows with the square root of the number of tables.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, posexplode, xxhash64

from tilewright.functions.columns import ColumnOrName
from tilewright.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    key_change_mask,
    flatten_bytes,
    owners,
    concat_ranges,
    sums,
)
from tilewright.llm.batches import map_texts
from tilewright.llm.hashing import PrefixHashes, mix64, random_odd_multipliers
from tilewright.llm.words import split_words, window_codes, word_codes, word_hashes

_MAX_HASHES_PER_HALF = 4
# Limit the half-key width so keys match with at least this probability at the threshold.
_MIN_AGREEMENT = 0.4


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with ``n_halves`` half keys of ``half_width`` minhashes, one table per pair."""

    half_width: int
    n_halves: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "TensoredBanding":
        """Return the smallest banding that does not exceed ``miss_rate`` at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
        widths = range(1, _MAX_HASHES_PER_HALF + 1)
        banding = cls(
            max((n for n in widths if threshold**n >= _MIN_AGREEMENT), default=1), 2
        )
        while banding.miss_rate(threshold) > miss_rate:
            banding = cls(banding.half_width, banding.n_halves + 1)
        return banding

    @property
    def n_tables(self) -> int:
        """The number of LSH tables, which is also the number of table keys per document."""
        return math.comb(self.n_halves, 2)

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share at most one half key."""
        match_prob = similarity**self.half_width
        return (1 - match_prob) ** (self.n_halves - 1) * (
            1 + (self.n_halves - 1) * match_prob
        )

    def half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one row of half keys per shingle set. Each key's hash includes its position."""
        multipliers = random_odd_multipliers(
            1, (self.n_halves, self.half_width), np.uint32
        )
        hashes32 = (shingles >> np.uint64(32)).astype(np.uint32)
        minhashes = np.array(
            [np.minimum.reduceat(hashes32 * m, starts) for m in multipliers.flat]
        )
        positions = np.arange(multipliers.size, dtype=np.uint64)[:, None] << np.uint64(
            32
        )
        mixed_hashes = mix64(positions | minhashes).reshape(
            *multipliers.shape, len(starts)
        )
        return mixed_hashes.sum(axis=1).view(np.int64).T


def sketch(text: ColumnOrName, shingle_words: int, banding: TensoredBanding) -> Column:
    """Return a struct of the distinct shingle count (``n_shingles``) and half keys (``halves``).

    ``halves`` is empty for a text with no shingles.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, bounds = _hashed_shingle_sets(texts, shingle_words)
        sizes = np.diff(bounds)
        half_keys = banding.half_keys(shingles, bounds[:-1][sizes > 0]).ravel()
        half_keys = to_list_array(
            half_keys, lengths_to_bounds((sizes > 0) * banding.n_halves)
        )
        return to_struct_array(n_shingles=sizes, halves=half_keys)

    return map_texts(
        text, sketch_batch, "struct<n_shingles: bigint, halves: array<bigint>>"
    )


def shingle_hashes(text: ColumnOrName, shingle_words: int) -> Column:
    """Return each text's distinct shingles as an array of 64-bit hashes."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        shingles, bounds = _hashed_shingle_sets(texts, shingle_words)
        return to_list_array(shingles.view(np.int64), bounds)

    return map_texts(text, hash_batch, "array<bigint>")


def explode_table_keys(rows: DataFrame) -> DataFrame:
    """Explode the sorted ``halves`` array into one ``table_key`` row per pair of half keys."""
    other_cols = [name for name in rows.columns if name != "halves"]
    exploded_df = rows.select("*", posexplode("halves").alias("place", "first"))
    remaining_keys = F.slice("halves", col("place") + 2, array_size("halves"))
    pairs_df = exploded_df.select(
        *other_cols, "first", explode(remaining_keys).alias("second")
    )
    return pairs_df.select(*other_cols, xxhash64("first", "second").alias("table_key"))


def shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full shingle sets as collision-free integer codes, with per-text bounds."""
    data, text_bounds = flatten_bytes(pc.ascii_lower(texts))
    words = split_words(data, text_bounds)
    symbols, starts, bounds = _pad_and_locate_shingles(
        word_codes(data, words), words.bounds, shingle_words
    )
    entries = np.sort(
        owners(bounds) << 32 | window_codes(symbols, shingle_words)[starts]
    )
    distinct_mask = key_change_mask(entries)
    return entries[distinct_mask] & 0xFFFFFFFF, lengths_to_bounds(
        sums(distinct_mask, bounds)
    )


def _hashed_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    data, text_bounds = flatten_bytes(pc.ascii_lower(texts))
    words = split_words(data, text_bounds)
    symbols, starts, bounds = _pad_and_locate_shingles(
        word_hashes(data, words), words.bounds, shingle_words
    )
    shingles = mix64(PrefixHashes(symbols).of_windows(shingle_words)[starts])
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = key_change_mask(shingles, owners(bounds))
    return shingles[distinct_mask], lengths_to_bounds(sums(distinct_mask, bounds))


def _pad_and_locate_shingles(
    symbols: np.ndarray, bounds: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Pad short, non-empty texts to the length of one shingle.

    Returns the padded symbols, the shingle start offsets and the per-text shingle bounds.
    """
    n_words = np.diff(bounds)
    pad_lengths = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    padded = np.insert(symbols, np.repeat(bounds[1:], pad_lengths), 0)
    n_shingles = np.maximum(n_words + pad_lengths - shingle_words + 1, 0)
    return (
        padded,
        concat_ranges(lengths_to_bounds(n_words + pad_lengths)[:-1], n_shingles),
        lengths_to_bounds(n_shingles),
    )
