"""A DataFrame-backed Bloom filter for key sets too large to broadcast directly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    get,
    lit,
    pmod,
    shiftright,
    when,
)

_WORDS_PER_ROW = 16
# Size of a row's words plus the per-row overhead of a broadcast hash table.
_ROW_BYTES = 8 * _WORDS_PER_ROW + 56
_KEYS_PER_ROW = 48
_MIN_ROWS = 16


class KeyBloomFilter:
    """Bloom filter built from a single-column DataFrame of ``n_hashes`` 64-bit key hashes.

    Its size is capped at ``max_bytes``, with a 3 KB minimum. Beyond one key per byte the false
    positive rate keeps rising, but there are never false negatives.
    """

    def __init__(self, hashes: DataFrame, n_hashes: int, max_bytes: int):
        self._n_rows = max(
            min(n_hashes // _KEYS_PER_ROW, max_bytes // _ROW_BYTES), _MIN_ROWS
        )
        row_idx, word_idx, mask = self._locate(hashes[0])
        words = [
            bit_or(when(word_idx == i, mask).otherwise(0))
            for i in range(_WORDS_PER_ROW)
        ]
        self._table = hashes.groupBy(row_idx.alias("_filter_row")).agg(
            array(*words).alias("_words")
        )

    def passing(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose ``key_hash`` may be in the filter."""
        return self._join(df, key_hash, "left_semi")

    def failing(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose ``key_hash`` is definitely not in the filter."""
        return self._join(df, key_hash, "left_anti")

    def _join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        row_idx, word_idx, mask = self._locate(key_hash)
        table = broadcast(self._table)
        all_bits_set = get(table["_words"], word_idx).bitwiseAND(mask) == mask
        return df.join(table, (row_idx == table["_filter_row"]) & all_bits_set, how)

    def _locate(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Return the row index, word index and three-bit mask for a key hash."""
        bit1, bit2, bit3 = (
            call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                _extract_hash_bits(key_hash, shift, 64),
            )
            for shift in (0, 6, 12)
        )
        mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
        return (
            _extract_hash_bits(key_hash, 22, self._n_rows),
            _extract_hash_bits(key_hash, 18, _WORDS_PER_ROW),
            mask,
        )


def _extract_hash_bits(key_hash: Column, shift: int, n_buckets: int) -> Column:
    return pmod(shiftright(key_hash, shift), lit(n_buckets)).cast("int")
