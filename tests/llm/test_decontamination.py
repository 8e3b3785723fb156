"""Test that benchmark contamination is detected at the target recall with no false positives."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import tokenize_words, substring_distance
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_text,
    words,
)
from tilewright.llm import queries
from tilewright.llm.cgk import WalkHasher
from tilewright.llm.decontamination import drop_contaminated, find_contamination
from tilewright.runtime import create_small_table

ITEMS_SCHEMA = "item_id bigint, text string"


def test_embedding_preserves_window_similarity():
    windows = np.random.default_rng(0).integers(1, 1 << 32, (3, 40), np.uint32)
    windows[1] = np.append(np.delete(windows[0], 5), 7)
    embedded = WalkHasher(40, 200).embed(windows)
    agreement = (embedded == embedded[..., :1]).mean(axis=(0, 1))
    assert (windows[0] == windows[1]).mean() < 0.2 < 0.6 < agreement[1] and agreement[
        2
    ] < 0.1


def test_query_finds_all_verbatim_matches(spark, corpus):
    items = corpus.rows("benchmark", "item_id", "text")
    expected = [
        (doc_id, item_id)
        for doc_id, text in corpus.rows("documents", "doc_id", "text")
        for item_id, item in items
        if item in text or item.upper() in text
    ]
    matches_df = queries.benchmark_contamination(spark, corpus.folder)
    assert len(expected) > 10
    assert_same_rows(matches_df.select("doc_id", "item_id"), expected)


def test_meets_recall_at_max_edits_and_reports_exact_distances(spark, limits):
    limits(itemBlockBytes=2000)
    items = {
        length: words(length, length) for length in (6, 10, 15, 19, 31, 40, 55, 150)
    }
    rng, rows, expected = random.Random(0), [], set()
    for doc_id in range(400):
        length = rng.choice(list(items))
        passage = apply_random_edits(
            items[length], length // 5 + 2 * (doc_id % 4 == 0), doc_id
        )
        prefix, suffix = (
            words(1000 + doc_id * n, rng.choice([0, 1, 9])) for n in (1, 1000)
        )
        text = prefix + passage + suffix
        rows.append((doc_id, " ".join(text)))
        if (distance := substring_distance(items[length], text)) <= length // 5:
            expected.add((doc_id, length, length, distance))
    items_df = create_small_table(
        spark,
        [(item_id, " ".join(item)) for item_id, item in items.items()],
        ITEMS_SCHEMA,
    )
    actual = set(collect_rows(find_contamination(documents(spark, rows), items_df)))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 280


def test_finds_whole_document_matches_of_any_length(spark):
    lengths = [*range(1, 70), 127, 3000]
    rows = [
        (length, " ".join(f"w{length}x{n}" for n in range(length)))
        for length in lengths
    ]
    matches_df = find_contamination(
        documents(spark, rows), create_small_table(spark, rows, ITEMS_SCHEMA)
    )
    assert_same_rows(matches_df, [(length, length, length, 0) for length in lengths])


def test_handles_case_punctuation_scripts_and_edge_case_rows(spark):
    # These questions are synthetic.
    german = "Wie groß ist die längste Straße, in Metern?"
    japanese = "猫はどこで一日中寝ていますか"
    items = [
        (1, german),
        (1, german),
        (2, japanese),
        (None, "zzz"),
        (4, None),
        (5, "?!"),
    ]
    long_text = (
        f"{make_text(1, 200_000)}\n«{german.upper().replace(' ', ' - ')}»{german}"
    )
    rows = [
        (1, long_text),
        (2, f"質問です{japanese}答え"),
        (None, "a zzz"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    df = documents(spark, rows + rows[1:2], "id", "found", "item_id")
    items = create_small_table(spark, items, ITEMS_SCHEMA)
    expected = [
        (1, 1, len(tokenize_words(german)), 0),
        *[(2, 2, len(japanese), 0)] * 2,
        (None, None, 1, 0),
    ]
    assert_same_rows(find_contamination(df, items), expected)
    assert_same_rows(drop_contaminated(df, items), df.filter("doc_id >= 10"))


def test_match_does_not_span_two_documents(spark):
    item = words(1, 30)
    halves_df = documents(
        spark, [(1, " ".join(item[:15])), (2, " ".join(item[15:]))]
    ).coalesce(1)
    assert not collect_rows(
        find_contamination(
            halves_df, create_small_table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
        )
    )


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b")]), ([(1, "a b")], []), ([(1, "")],) * 2]
)
def test_empty_tables(spark, rows, items):
    assert not collect_rows(
        find_contamination(
            documents(spark, rows), create_small_table(spark, items, ITEMS_SCHEMA)
        )
    )
