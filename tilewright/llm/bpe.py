r"""Byte-level byte-pair encoding (BPE) and decoding of text columns, using a token rank file.

Each text is first split into pre-tokens, equivalent to matching the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Pre-tokens that are already in the vocabulary are looked up with a minimal perfect hash. BPE merges
run only on the rest, once per distinct pre-token in each chunk of texts.
"""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from tilewright.formats.files import read_file
from tilewright.functions.columns import ColumnOrName
from tilewright.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    key_change_mask,
    flatten_bytes,
    concat_ranges,
)
from tilewright.llm.batches import map_chunks, map_texts
from tilewright.llm.merges import MAX_TOKENS, BytePairMerger
from tilewright.llm.perfect_hash import StringIndex
from tilewright.llm.words import SPACE, character_classes, is_continuation

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Larger chunks deduplicate better, since a smaller fraction of their pre-tokens is distinct.
_CHUNK_BYTES = 4 << 20


class Vocabulary:
    """Unique tokens ordered by rank. A token's rank is also its ID."""

    def __init__(self, tokens: list[bytes]):
        if len(tokens) > MAX_TOKENS:
            raise ValueError(f"a vocabulary may have at most {MAX_TOKENS} tokens")
        self._tokens = pa.array(tokens, pa.binary())
        self._index = StringIndex(self._tokens)
        self._merger = BytePairMerger(self._tokens, self._index)

    @classmethod
    def parse(cls, content: bytes) -> "Vocabulary":
        """Parse one Base64 token and its rank per line. Ranks must be contiguous from 0."""
        fields = content.split()
        ranks = np.array(fields[1::2]).astype(np.int64)
        order = np.argsort(ranks)
        if len(fields) % 2 or (ranks[order] != np.arange(len(ranks))).any():
            raise ValueError(
                "each line must hold a token and a rank, from 0 on without a gap"
            )
        return cls([base64.b64decode(fields[2 * line]) for line in order.tolist()])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, bounds = flatten_bytes(texts)
        splits = _pretoken_bounds(data, bounds, character_classes(data))
        pretokens = to_binary_array(data, splits).dictionary_encode()
        vocab_ids = self._index.find(pretokens.dictionary)
        misses = np.flatnonzero(vocab_ids < 0)
        merged_ids, merged_bounds = self._merger.merge(
            pretokens.dictionary.take(misses)
        )

        ids = np.concatenate([vocab_ids, merged_ids])
        starts = np.arange(len(vocab_ids))
        counts = np.ones(len(vocab_ids), np.int64)
        starts[misses], counts[misses] = len(vocab_ids) + merged_bounds[:-1], np.diff(
            merged_bounds
        )
        dict_indices = pretokens.indices.to_numpy()
        starts = starts[dict_indices]
        counts = counts[dict_indices]
        return to_list_array(
            ids[concat_ranges(starts, counts)],
            lengths_to_bounds(counts)[splits.searchsorted(bounds)],
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        tokens = self._tokens.take(ids.flatten()).fill_null(b"")
        return pc.binary_join(
            to_list_array(tokens, lengths_to_bounds(lengths)), pa.scalar(b"")
        )


class BytePairTokenizer:
    """Column functions for a ``.tiktoken`` vocabulary, which is broadcast to the executors.

    Special tokens are not supported and are encoded as ordinary text. ``version`` combines the
    file name and a hash of its content.
    """

    def __init__(self, spark: SparkSession, path: str):
        content = read_file(path)
        name = path.rpartition("/")[2].removesuffix(".tiktoken")
        self.version = f"{name}@{hashlib.sha256(content).hexdigest()[:12]}"
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary.parse(content))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode a whole text as token IDs. Null or empty text produces an empty array."""
        vocab_bc = self._vocabulary
        return map_texts(
            text, lambda texts: vocab_bc.value.encode(texts), "array<int>", _CHUNK_BYTES
        )

    def count(self, text: ColumnOrName) -> Column:
        """Count the tokens that :meth:`encode` produces."""
        vocab_bc = self._vocabulary

        def count_tokens(texts: pa.Array) -> pa.Array:
            return vocab_bc.value.encode(texts).value_lengths().cast(pa.int64())

        return map_texts(text, count_tokens, "bigint", _CHUNK_BYTES)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode token IDs to bytes. Null decodes to empty bytes; an unknown ID raises an error."""
        vocab_bc = self._vocabulary
        return map_chunks(
            ids, lambda id_lists: vocab_bc.value.decode(id_lists), "binary"
        )

    def encode_checked(self, text: ColumnOrName) -> Column:
        """Return a text's token ``ids`` and whether they round-trip to that text, in one pass."""
        vocab_bc = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocab_bc.value.encode(texts)
            round_trips = pc.equal(vocab_bc.value.decode(ids), texts.cast(pa.binary()))
            return to_struct_array(ids=ids, decodes_to_text=round_trips)

        return_type = "struct<ids: array<int>, decodes_to_text: boolean>"
        return map_texts(text, encode_and_decode, return_type, _CHUNK_BYTES)


def _pretoken_bounds(
    data: np.ndarray, bounds: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return the start offset of each pre-token, followed by the end offset of the last one."""
    is_start = np.append(key_change_mask(char_classes), True)
    is_text_start = np.zeros(len(is_start), bool)
    is_text_start[bounds] = True

    # Split off the last whitespace character before non-whitespace. If it is a literal space, it
    # becomes the prefix of the next pre-token.
    is_space = char_classes == SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    for _ in range(2):
        last_spaces -= is_continuation(data[last_spaces])
    is_start[last_spaces] = True
    is_start |= is_text_start

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    remaining_bytes = (
        bounds[np.searchsorted(bounds, apostrophes, "right")] - apostrophes
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_bytes > len(suffix)]
        for offset, byte in enumerate(suffix, 1):
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_start)
