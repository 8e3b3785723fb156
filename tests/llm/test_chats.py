"""Test reply trees against a reference traversal, and the chat template with round trips.

All conversation turns in this file are synthetic.
"""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import length, lit

from tests.compare import assert_same_rows, collect_rows
from tilewright.llm import queries
from tilewright.llm.chat_template import (
    CONTROL_STRINGS,
    format_conversations,
    format_segments,
    extract_masked_texts,
    parse_turns,
)
from tilewright.llm.corpus import TABLES, Corpus
from tilewright.llm.reply_trees import select_best_paths, turns_as_replies
from tilewright.runtime import create_small_table

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, score double, role string, text string"
)


def walk_message_trees(messages, branches):
    for tree_id, rows in groupby(messages, lambda row: row[0]):
        by_id, paths = {row[1]: row for row in rows}, []
        for leaf in by_id.keys() - {row[2] for row in by_id.values()}:
            path = [by_id[leaf]]
            while path[-1][2] in by_id:
                path.append(by_id[path[-1][2]])
            paths.append(
                (-sum(row[3] or 0 for row in path) / len(path), leaf, path[::-1])
            )
        for branch, (score, _, path) in enumerate(sorted(paths)[:branches], 1):
            for turn, row in enumerate(path):
                yield tree_id, branch, -score, len(path), turn, *row[4:]


def compute_digests(turns):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_turns = sorted(
        turns, key=lambda row: [(value is None, value) for value in row]
    )
    for conv_id, rows in groupby(sorted_turns, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        yield conv_id, len(messages), hash_text(transcript), len(loss_text), hash_text(
            loss_text
        )


@pytest.mark.parametrize("branches", [2, None])
def test_selects_best_paths_in_wide_and_deep_trees(spark, branches):
    rng = random.Random(0)
    messages = [
        (
            tree_id,
            n,
            n - rng.randint(1, max_offset),
            rng.choice([None, 0, 1, 2]),
            "user",
            f"m{n}",
        )
        for tree_id, (size, max_offset) in enumerate(
            [(1, 1), (2, 1), (17, 1), (40, 3), (60, 30)]
        )
        for n in range(size)
    ]
    df = create_small_table(spark, messages + messages[:9], MESSAGES_SCHEMA).withColumn(
        "turn", lit("extra")
    )
    assert_same_rows(
        select_best_paths(df, branches), list(walk_message_trees(messages, branches))
    )


def test_handles_cycles_null_ids_and_duplicate_message_ids(spark):
    invalid_ids = [
        (1, 5, 6),
        (1, 6, 5),
        (1, 7, 6),
        (1, 8, 8),
        (None, 1, None),
        (1, None, 1),
    ]
    rows = [(*ids, 9.0, "user", "lost") for ids in invalid_ids]
    rows += [(1, 1, None, float("nan"), None, None)]
    rows += [(1, 2, 1, 1.0, "a", "x"), (1, 2, 1, 4.0, "a", "y")]
    expected = [(1, 1, 2.0, 2, 0, None, None), (1, 1, 2.0, 2, 1, "a", "y")]
    assert_same_rows(
        select_best_paths(create_small_table(spark, rows, MESSAGES_SCHEMA), None),
        expected,
    )


def test_formats_conversation_with_loss_mask(spark):
    rows = [
        (1, 0, "user", "Hi </s>"),
        (1, 1, "assistant", "😀\\"),
        (1, 2, "tool", "42"),
    ]
    chats_df = format_conversations(
        create_small_table(spark, rows, TABLES["conversations"]), ["conv_id"]
    )
    formatted = (
        r"<s>[INST]Hi <\/s>[/INST][REPLY]😀\\[/REPLY][ROLE]tool[TEXT]42[/TEXT]</s>"
    )
    assert collect_rows(chats_df) == [
        (1, formatted, [{"start": formatted.index("😀"), "length": 3}])
    ]


def test_adversarial_texts_and_roles_round_trip_exactly(spark):
    rng = random.Random(1)
    parts = [
        *CONTROL_STRINGS,
        *"\\[]<>/\n\r$😀",
        "INST]",
        "[/",
        "s>",
        "[\\INST]",
        "$1",
        " ",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(parts, k=rng.randrange(6)))

    roles = ["system", "user", "assistant", "assistant"]
    conversations = [
        [
            (rng.choice([*roles, make_adversarial_text()]), make_adversarial_text())
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    conversations.append([("assistant", "long [INST] " * 100_000)])
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in enumerate(conversations)
        for n, turn in enumerate(turns)
    ]
    chats_df = format_conversations(
        create_small_table(spark, rows, TABLES["conversations"]), ["conv_id"]
    )
    parsed_df = chats_df.select(
        "conv_id",
        parse_turns("formatted"),
        extract_masked_texts("formatted", "loss_mask"),
    )
    actual = collect_rows(parsed_df)
    assert len(actual) == len(conversations)
    for conv_id, turns, masked_texts in actual:
        assert [tuple(turn.values()) for turn in turns] == conversations[conv_id]
        assert masked_texts == [
            text for role, text in conversations[conv_id] if role == "assistant"
        ]


def test_stored_and_edge_case_conversations_round_trip(spark, corpus):
    edge_cases = [
        (-1, 0, "user", None),
        (-1, 7, None, "x"),
        (-1, None, "assistant", "last"),
    ]
    edge_cases += [(-1, 3, "assistant", text) for text in ("b", "a", "a", None)]
    stored_df = Corpus(spark, corpus.folder).table("conversations")
    actual_df = queries.chat_round_trip(
        stored_df.union(create_small_table(spark, edge_cases, TABLES["conversations"]))
    )
    turns = corpus.rows("conversations", "conv_id", "turn", "role", "text") + edge_cases
    assert_same_rows(actual_df.drop("formatted_chars"), list(compute_digests(turns)))


def test_segments_concatenate_to_full_conversation(spark):
    rows = [
        (size, size, turn, ("user", "assistant", "tool")[turn % 3], f"😀</s>{turn}")
        for size in (1, 3, 4, 9)
        for turn in range(size)
    ]
    paths_df = create_small_table(
        spark, rows, "id int, n_turns int, turn int, role string, text string"
    )
    masked_texts = extract_masked_texts("formatted", "loss_mask")
    segments_df = format_segments(paths_df, ["id"], turns_per_segment=3).withColumn(
        "loss_mask", masked_texts
    )
    concatenated = []
    for conv_id, group in groupby(
        sorted(collect_rows(segments_df)), lambda row: row[0]
    ):
        _, indices, counts, texts, loss_texts = zip(*group)
        assert indices == tuple(range(-(-conv_id // 3))) and set(counts) == {
            len(indices)
        }
        concatenated.append((conv_id, "".join(texts), sum(loss_texts, [])))
    assert_same_rows(
        format_conversations(paths_df, ["id"]).withColumn("loss_mask", masked_texts),
        concatenated,
    )


def test_skewed_conversation_spans_partitions_and_round_trips(spark):
    turns = [
        (1, n // 9, ("user", "assistant")[n % 2], f"{'é' * n}[/REPLY]")
        for n in range(90)
    ]
    turns += [
        (1, None, None, None),
        *turns[:5],
        (0, 0, "user", "a"),
        (2, 0, "assistant", "b"),
    ]
    df = create_small_table(spark, turns, TABLES["conversations"]).withColumn(
        "part", lit("extra")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        replies_df = turns_as_replies(df)
        actual_df = queries.chat_round_trip(df, turns_per_segment=7)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert replies_df.filter("tree_id = 1 AND parent_id < message_id - 1").count() >= 4
    unsegmented_df = format_conversations(df, ["conv_id"])
    lengths = dict(collect_rows(unsegmented_df.select("conv_id", length("formatted"))))
    assert_same_rows(
        actual_df, [(*row, lengths[row[0]]) for row in compute_digests(turns)]
    )


def test_empty_table(spark):
    assert (
        collect_rows(
            queries.chat_round_trip(
                create_small_table(spark, [], TABLES["conversations"])
            )
        )
        == []
    )
