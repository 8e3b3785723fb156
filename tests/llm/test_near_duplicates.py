"""Test near-duplicate detection against a brute-force reference."""

import random

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_text,
    words,
)
from tilewright.llm import near_duplicates, queries
from tilewright.llm.minhash import TensoredBanding
from tilewright.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def edge_case_texts():
    base_doc = words(1, 120)
    long_doc = words(2, 30_000)
    unique_words = [f"w{n}" for n in range(400)]
    near_threshold = [
        apply_random_edits(base_doc, seed % 7, seed) for seed in range(90)
    ]
    chain = [unique_words[start : start + 100] for start in range(0, 200, 6)]
    # These have 100, 85 and 72 three-word shingles: Jaccard similarity of 0.85, then just under.
    nested = [unique_words[::-1][:count] for count in (102, 87, 74)]
    word_lists = [
        *near_threshold,
        *chain,
        *nested,
        long_doc,
        apply_random_edits(long_doc, 200, 3),
    ]
    short_texts = ["a b", "A\tB", "a b c", "b a", "É", "é", "go " * 50, "go go go"]
    texts = [
        *map(" ".join, word_lists),
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        *[make_text(4, 40)] * 30,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, -5))


def test_query_matches_brute_force(spark, corpus):
    expected = brute_force.near_duplicate_groups(
        corpus.rows("documents", "doc_id", "text"), 0.85, 3
    )
    assert sum(not is_kept for *_, is_kept in expected) > 50
    assert_same_rows(queries.near_duplicates(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    "threshold, length, block_weight", [(0.85, 3, 4000), (0.8, 5, 1 << 18)]
)
def test_finds_all_near_duplicates_regardless_of_block_size(
    spark, limits, threshold, length, block_weight
):
    limits(shinglesPerBlock=block_weight)
    rows = edge_case_texts()
    df = documents(spark, rows, "id", "digest", "kept", "pivot")
    expected = brute_force.near_duplicate_groups(rows, threshold, length)
    assert_same_rows(near_duplicate_groups(df, threshold, length), expected)


def test_shared_passage_scales_linearly_without_missing_duplicates(
    spark, limits, monkeypatch
):
    def confirm_spy(texts, cells, **options):
        assignment_counts.append(cells.count())
        return original_confirm(texts, cells, **options)

    assignment_counts = []
    original_confirm = near_duplicates._confirmed_links
    monkeypatch.setattr(near_duplicates, "_confirmed_links", confirm_spy)
    limits(shinglesPerBlock=6000)
    rows = [
        (doc_id, f"{make_text(0, 100)} {make_text(doc_id, 20)}")
        for doc_id in range(1, 901)
    ]
    duplicates = [(doc_id + 1000, f"{text} more") for doc_id, text in rows[::100]]
    dropped_df = near_duplicate_groups(documents(spark, rows + duplicates)).filter(
        "NOT kept"
    )
    assert_same_rows(
        dropped_df.select("doc_id", "component_id"),
        [(n, n - 1000) for n, _ in duplicates],
    )
    assert sum(assignment_counts) < 3 * len(rows)


def test_preserves_null_ids_repeated_rows_and_input_columns(spark):
    text = make_text(5, 30)
    rows = [(None, text), (None, text), (1, text), (1, text), (2, text), (3, None)]
    df = documents(spark, rows, "kept").select("kept", "text", "doc_id")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(None,), (None,), (1,), (1,), (3,)]
    )


def test_empty_table(spark):
    assert collect_rows(near_duplicate_groups(documents(spark, []))) == []


def test_tensored_banding_reuses_minhashes_across_tables():
    banding = TensoredBanding.for_threshold(0.8, 1e-6)
    assert banding.miss_rate(0.8) <= 1e-6 < 0.99 < banding.miss_rate(0.2)
    assert banding.n_halves**2 < 2.2 * banding.n_tables
