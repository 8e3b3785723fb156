"""Per-document text statistics (counts and ratios) and sampling of labelled training examples."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tilewright.functions.columns import ColumnOrName, quoted
from tilewright.llm.arrays import (
    Runs,
    to_binary_array,
    to_struct_array,
    lengths_to_bounds,
    key_change_mask,
    dense_codes,
    find_runs,
    flatten_bytes,
    owners,
    concat_ranges,
    sums,
)
from tilewright.llm.batches import map_texts
from tilewright.llm.words import (
    is_continuation,
    is_word_byte,
    split_words,
    window_codes,
    word_codes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW_WORDS = 8
MAX_TRAINING_ROWS = 50_000

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_punctuation",
    "n_capitals",
    "n_digits",
    "n_short_words",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)
# Ratio features for the quality models, as (numerator, denominator) counts.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURE_NAMES = (*FEATURES, "n_words")
_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNTS), *(f"{name} double" for name in FEATURES)]
)


class Examples(NamedTuple):
    """Training examples: one row of :data:`FEATURE_NAMES` and a boolean quality label per text."""

    features: np.ndarray
    is_good: np.ndarray


def text_statistics(text: ColumnOrName) -> Column:
    """Return a struct of :data:`COUNTS` and :data:`FEATURES`; all are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only ASCII
    punctuation, capitals and digits are counted. Lines are split on line feeds and counted only if
    they contain a word; ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words``
    counts the words in 8-grams that occur more than once in the text, including the first occurrence.
    """
    return map_texts(text, measure_texts, _SCHEMA)


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute :func:`text_statistics` for an in-memory Arrow array."""
    data, bounds = flatten_bytes(texts)
    words = split_words(data, bounds)
    counts = _count_characters(data, bounds) | _count_words(data, words)
    counts |= _count_lines(data, bounds, words)
    ratios = {
        name: counts[num] / np.maximum(counts[denom], 1)
        for name, (num, denom) in FEATURES.items()
    }
    return to_struct_array(**{name: counts[name] for name in COUNTS}, **ratios)


def feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    """Return a matrix with one row of :data:`FEATURE_NAMES` per text."""
    return np.column_stack(
        [statistics.field(name).to_numpy() for name in FEATURE_NAMES]
    )


def labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    key: str = "doc_id",
    text: str = "text",
) -> Examples:
    """Sample up to ``max_rows`` documents whose ``label`` is 1 (good) or 0 and compute features.

    Sampling is by key hash, so it is independent of row order and partitioning. Null keys and other
    label values are dropped, and a key with both labels is treated as 0.
    """
    key = col(quoted(key))
    label = col(quoted(label)).cast("int")
    valid_labels = labels.filter(key.isNotNull() & label.isin(0, 1))
    valid_labels = valid_labels.groupBy(key.alias("id")).agg(
        F.min(label).alias("label")
    )
    sample_key = pmod(xxhash64("id"), lit(1 << 40)) / (1 << 40)
    # Downsample first so the top-k does not collect max_rows rows from every partition.
    downsampled = valid_labels.filter(
        sample_key < (2 * max_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = downsampled.orderBy(sample_key, "id").limit(max_rows)
    texts = documents.select(key.alias("id"), col(quoted(text)).alias("text"))
    with_statistics = texts.join(broadcast(sampled_labels), "id").select(
        sample_key.alias("draw"), "label", text_statistics("text").alias("statistics")
    )
    sample = with_statistics.orderBy("draw", "statistics").limit(max_rows).toArrow()
    features = feature_matrix(sample["statistics"].combine_chunks())
    return Examples(features, sample["label"].to_numpy() == 1)


def _count_characters(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    def in_range(first: str, last: str) -> np.ndarray:
        return (data >= ord(first)) & (data <= ord(last))

    is_upper = in_range("A", "Z")
    is_digit = in_range("0", "9")
    masks = {
        "word_chars": is_word_byte(data) & ~is_continuation(data),
        "n_symbols": np.logical_or.reduce([data == byte for byte in SYMBOLS]),
        "n_punctuation": in_range("!", "~")
        & ~(is_upper | is_digit | in_range("a", "z")),
        "n_capitals": is_upper,
        "n_digits": is_digit,
    }
    return {name: sums(mask, bounds) for name, mask in masks.items()}


def _count_words(data: np.ndarray, words: Runs) -> dict[str, np.ndarray]:
    n_words = np.diff(words.bounds)
    # Include the text index in each code so words and windows never match across texts.
    codes = dense_codes(owners(words.bounds) << 32 | word_codes(data, words))
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(n_words - REPEAT_WINDOW_WORDS + 1, 0)
    )
    windows = window_codes(codes, REPEAT_WINDOW_WORDS)[starts]
    repeat_starts = starts[np.bincount(windows)[windows] > 1]
    in_repeat = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        in_repeat[repeat_starts + offset] = True
    return {
        "n_words": n_words,
        "n_short_words": sums(words.ends - words.starts <= 3, words.bounds),
        "n_distinct_words": sums(_is_first_occurrence(codes), words.bounds),
        "n_doubled_words": sums(~key_change_mask(codes), words.bounds),
        "n_repeat_words": sums(in_repeat, words.bounds),
    }


def _count_lines(
    data: np.ndarray, bounds: np.ndarray, words: Runs
) -> dict[str, np.ndarray]:
    in_line = data != ord("\n")
    lines = find_runs(in_line, bounds)
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    line_texts = to_binary_array(
        data[in_line], lengths_to_bounds(lines.ends - lines.starts)
    )
    codes = dense_codes(owners(lines.bounds) << 32 | dense_codes(line_texts))
    return {
        "n_lines": sums(has_word, lines.bounds),
        "n_dup_lines": sums(has_word & ~_is_first_occurrence(codes), lines.bounds),
    }


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. ``codes`` must come from :func:`dense_codes`."""
    return key_change_mask(np.maximum.accumulate(codes))
