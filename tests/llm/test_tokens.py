"""Test byte-pair encoding against tiktoken, and token totals against a full recomputation."""

import hashlib
import os
import random
import struct
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.brute_force import library_tokenizer
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_text
from tilewright.llm import queries
from tilewright.llm.bpe import Vocabulary
from tilewright.llm.corpus import MULTILINGUAL_RANKS, load_tokenizer
from tilewright.llm.hashing import mix64
from tilewright.llm.perfect_hash import PerfectHash
from tilewright.llm.token_rollup import TokenRollup
from tilewright.runtime import create_small_table
from tilewright.sinks.tables import StoredTable

EDGE_CASE_FRAGMENTS = [
    *"'stmd !1²é漢😀\n\t\r\x1c\x85\xa0\u2003\u0301",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "aaaa",
]
CHANGES_SCHEMA = (
    "op string, doc_id bigint, text string, source string, lang string, n_tokens string"
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.parse(
        (Path(os.environ["TOKENIZER_DIR"]) / MULTILINGUAL_RANKS).read_bytes()
    )


def assert_matches_reference_tokenizer(vocabulary, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    for text, actual in zip(texts, token_ids.to_pylist()):
        assert actual == library_tokenizer().encode_ordinary(text), ascii(text[:80])
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5000])
def test_perfect_hash_finds_known_keys_and_rejects_unknown_keys(count):
    keys = mix64(np.arange(1, 2 * count + 2))
    assert PerfectHash(keys[:count]).find(keys).tolist() == [
        *range(count),
        *[-1] * (count + 1),
    ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_edge_case_texts_match_reference(vocabulary, texts):
    assert_matches_reference_tokenizer(vocabulary, texts)


def test_pretokens_of_varying_length_match_reference(vocabulary):
    letters = make_text(1, 9000).replace(" ", "")
    lengths = [*range(1, 140), len(letters)]
    texts = [
        text[:length]
        for length in lengths
        for text in (letters, "a" * length, " " * length)
    ]
    assert_matches_reference_tokenizer(vocabulary, texts)


def test_unicode_pretokenization_matches_reference(vocabulary):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "'s".join(map(chr, code_points[i : i + 256]))
        for i in range(0, len(code_points), 256)
    ]
    assert_matches_reference_tokenizer(vocabulary, texts)


def test_rejects_invalid_rank_files_and_token_ids(vocabulary):
    for content in (b"YQ== 0\nYg== 2\n", b"YQ== 0\n"):
        with pytest.raises(ValueError):
            Vocabulary.parse(content)
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]]))


def test_round_trip_query_matches_reference(spark, corpus):
    def build_expected_row(doc_id, text):
        token_ids = library_tokenizer().encode_ordinary(text)
        hash_inputs = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        return (
            doc_id,
            len(token_ids),
            *[hashlib.sha256(data).hexdigest() for data in hash_inputs],
        )

    expected = [
        build_expected_row(*row) for row in corpus.rows("documents", "doc_id", "text")
    ]
    assert_same_rows(queries.token_round_trip(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    "texts", [[], [None], EDGE_CASE_TEXTS * 2 + ["<|endoftext|> " * 400_000]]
)
def test_edge_case_rows_round_trip(spark, tokenizer, texts):
    documents_df = documents(spark, list(enumerate(texts)), "ids")
    decoded_df = documents_df.select(
        "doc_id", tokenizer.decode(tokenizer.encode("text"))
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, (text or "").encode()) for doc_id, text in enumerate(texts)],
    )


def recompute_token_counts(rows, *tokenizers):
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, _, text, source, lang in rows:
        for tokenizer in tokenizers:
            reference = library_tokenizer(tokenizer.version.split("@")[0] + ".tiktoken")
            counts = (
                1,
                len((text or "").encode()),
                len(reference.encode_ordinary(text or "")),
            )
            totals[source, lang, tokenizer.version] += counts
    return [(*group, *counts) for group, counts in totals.items()]


def test_rollup_applies_random_changes_and_ignores_replays(spark, tokenizer, tmp_path):
    rng, current_rows = random.Random(3), []
    for batch_id, batch_size in enumerate([30, 0, 20, 20]):
        batch = [
            (
                rng.choice(["insert", "revise", "delete", None]),
                rng.choice([None, *range(15)]),
                rng.choice([*EDGE_CASE_TEXTS, make_text(i, 50)]),
                rng.choice(["web", "books", None]),
                rng.choice(["en", None]),
            )
            for i in range(batch_size)
        ]
        changed_ids = {row[1] for row in batch} - {None}
        current_rows = [row for row in current_rows if row[1] not in changed_ids]
        current_rows += [row for row in batch if row[0] != "delete"]
        rollup = TokenRollup(spark, str(tmp_path), [tokenizer])
        for submitted_batch_id in (batch_id, batch_id, 0):
            rollup.apply(
                create_small_table(spark, batch, CHANGES_SCHEMA), submitted_batch_id
            )
        assert_same_rows(
            rollup.totals(), recompute_token_counts(current_rows, tokenizer)
        )


def test_rollup_recovers_interrupted_batch_and_counts_per_tokenizer_version(
    spark, tokenizer, tmp_path, monkeypatch
):
    def interrupt_merge(*_):
        raise InterruptedError

    first_batch = [
        ("insert", 1, "one", "web", "en"),
        ("insert", 2, "zwei", "web", "de"),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "merge", interrupt_merge)
        TokenRollup(spark, str(tmp_path), [tokenizer]).apply(
            create_small_table(spark, first_batch, CHANGES_SCHEMA), 0
        )
    tokenizers = [tokenizer, load_tokenizer(spark, "byte_bpe_50k.tiktoken")]
    rollup = TokenRollup(spark, str(tmp_path), tokenizers)
    second_batch = [("revise", 2, "deux été", "web", "fr")]
    rollup.apply(create_small_table(spark, second_batch, CHANGES_SCHEMA), 1)
    assert_same_rows(
        rollup.totals(),
        recompute_token_counts(first_batch[:1], tokenizer)
        + recompute_token_counts(second_batch, *tokenizers),
    )
