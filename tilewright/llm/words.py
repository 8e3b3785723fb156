"""Vectorized word tokenization and character classification for batches of UTF-8 text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tilewright.llm.arrays import (
    Runs,
    to_binary_array,
    lengths_to_bounds,
    dense_codes,
    find_runs,
    group_bounds,
)
from tilewright.llm.hashing import PrefixHashes, mix64

OTHER, SPACE, LETTER, NUMBER = range(4)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space and tab to carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def split_words(data: np.ndarray, bounds: np.ndarray) -> Runs:
    """Split texts into words on ASCII whitespace."""
    return find_runs(is_word_byte(data), bounds)


def word_hashes(data: np.ndarray, words: Runs) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    lengths = words.ends - words.starts
    return mix64(PrefixHashes(data).of(words.starts, lengths) + lengths.view(np.uint64))


def word_codes(data: np.ndarray, words: Runs) -> np.ndarray:
    """Dictionary-encode the words from :func:`split_words` as collision-free codes from 1 up."""
    tokens = to_binary_array(
        data[is_word_byte(data)], lengths_to_bounds(words.ends - words.starts)
    )
    return dense_codes(tokens) + 1


def window_codes(codes: np.ndarray, length: int) -> np.ndarray:
    """Dictionary-encode each sliding window of ``length`` codes as one collision-free code."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        codes = dense_codes(codes[:-step] << 32 | codes[step:])
        window_size += step
    return codes


def character_classes(data: np.ndarray) -> np.ndarray:
    """Return the Unicode class of the character each byte belongs to. Requires valid UTF-8."""
    ascii_bytes = np.arange(0x80, dtype=np.uint8)
    ascii_classes = _classify_characters(ascii_bytes)
    # Unlike Unicode, Arrow also treats four ASCII separator characters as whitespace.
    ascii_classes[(ascii_classes == SPACE) & is_word_byte(ascii_bytes)] = OTHER
    classes = ascii_classes.take(data, mode="clip")
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    classes[non_ascii_indices] = _classify_characters(data[non_ascii_indices])
    return classes


def _classify_characters(data: np.ndarray) -> np.ndarray:
    bounds = group_bounds(~is_continuation(data))
    characters = to_binary_array(data, bounds).view(pa.string())
    checks = {
        SPACE: pc.utf8_is_space,
        LETTER: pc.utf8_is_alpha,
        NUMBER: pc.utf8_is_numeric,
    }
    masks = [
        check(characters).to_numpy(zero_copy_only=False) for check in checks.values()
    ]
    return np.repeat(
        np.select(masks, list(checks), OTHER).astype(np.uint8), np.diff(bounds)
    )
