"""Test suffix sorting and repeated passage removal against brute-force references."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_text,
    words,
)
from tilewright.llm import queries, suffix_sort
from tilewright.llm.hashing import PrefixHashes
from tilewright.llm.repeats import remove_repeats


def assert_sorted(data, depth):
    starts = np.arange(len(data) - depth + 1)
    groups = starts // 150
    result = suffix_sort.sort_suffixes(
        np.frombuffer(data, np.uint8), starts, groups, depth
    )
    keys = [(groups[start], data[start : start + depth]) for start in result.starts]
    assert keys == sorted(keys) and sorted(result.starts) == starts.tolist()
    assert result.is_new.tolist() == [a != b for a, b in zip(keys, [None, *keys])]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"abababab", b"aaaaaaaaaaaa"]), min_size=50
    ),
    st.integers(1, 50),
)
def test_sorts_suffixes(parts, depth):
    assert_sorted(b"".join(parts), depth)


def test_hash_collision_triggers_retry_with_new_base(monkeypatch):
    seeds = []

    def collide_on_first_attempt(data, seed):
        seeds.append(seed)
        return PrefixHashes(data if seed else np.zeros_like(data), seed)

    monkeypatch.setattr(suffix_sort, "PrefixHashes", collide_on_first_attempt)
    assert_sorted(b"common start B, common start A, and more", 16)
    assert seeds == [0, 1]


def test_query_matches_brute_force(spark, corpus):
    rows = [
        (doc_id, text.encode())
        for doc_id, text in corpus.rows("documents", "doc_id", "text")
    ]
    sizes = {doc_id: len(data) for doc_id, data in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, remaining, spans in brute_force.remove_repeated_spans(rows, 50)
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus.folder), expected)


@pytest.mark.parametrize("min_bytes, per_slice", [(50, 1024), (50, 2), (7, 3), (1, 64)])
def test_edge_case_texts_match_brute_force_regardless_of_slice_size(
    spark, limits, min_bytes, per_slice
):
    limits(rowsPerSlice=per_slice)
    line = make_text(1, 14)
    alphanumeric = "0123456789" * 2 + "abcdefghijklmnopqrstuvwxyzABCD"
    texts = [
        f"{make_text(seed, 9)} {line} {make_text(-seed, 9)}" for seed in range(2, 40)
    ]
    texts += [
        " ".join(apply_random_edits(words(50, 90), 2, seed)) for seed in range(12)
    ]
    texts += [
        "a" * 9000,
        "a" * 49,
        "a" * 50,
        "ab" * 3000,
        "ba" * 40,
        *EDGE_CASE_TEXTS[1:] * 2,
    ]
    texts += [
        alphanumeric,
        alphanumeric,
        alphanumeric[:49],
        alphanumeric[:25],
        alphanumeric[25:],
        make_text(60, 14_000) + line,
    ]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts, -3), (5, line + " again"), (5, line + " again")]
    df = documents(spark, rows).withColumn("text", col("text").cast("binary"))
    result_rows = collect_rows(
        remove_repeats(df, min_bytes).select("doc_id", "text", "removed")
    )
    actual = [
        (doc_id, remaining, [tuple(span.values()) for span in spans])
        for doc_id, remaining, spans in result_rows
    ]
    encoded = [(doc_id, text.encode()) for doc_id, text in rows]
    assert sorted(actual) == sorted(
        brute_force.remove_repeated_spans(encoded, min_bytes)
    )


def test_preserves_multibyte_characters_and_extra_columns(spark):
    # Each pair of accented letters shares the UTF-8 byte adjacent to the repeated passage.
    rows = [(1, "é0123456789é"), (2, "ĩ0123456789è!"), (None, "0123456789"), (4, None)]
    df = documents(spark, rows, "block", "id", "kept", "a.b", "removed")
    result_df = remove_repeats(df, 10)
    assert result_df.columns == [
        "doc_id",
        "text",
        "block",
        "id",
        "kept",
        "a.b",
        "n_bytes",
        "removed",
    ]
    expected = [rows[0], (2, "ĩè!"), (None, ""), (4, None)]
    assert_same_rows(
        result_df.select("doc_id", "text", "block"),
        [(*row, "extra") for row in expected],
    )


def test_texts_are_shuffled_once(spark, corpus):
    result_df = queries.repeated_passages(spark, corpus.folder)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


def test_empty_table(spark):
    assert collect_rows(remove_repeats(documents(spark, []))) == []
