"""Test running the corpus queries from the command line."""

from collections import Counter

from tests.compare import assert_same_rows
from tests.llm.brute_force import library_tokenizer
from tilewright.llm.__main__ import main
from tilewright.llm.chat_template import format_conversations
from tilewright.llm.corpus import Corpus
from tilewright.sinks.tables import read_table


def test_writes_query_result_as_table(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr("tilewright.llm.__main__.build_session", lambda settings: spark)
    main(["main-texts", corpus.folder, str(tmp_path)])
    assert read_table(spark, tmp_path).count() == len(corpus.rows("pages", "page_id"))


def test_aggregates_token_counts_by_source_and_language(spark, corpus, tmp_path):
    main(["token-counts", corpus.folder, str(tmp_path)])
    expected = Counter()
    for source, lang, text in corpus.rows("documents", "source", "lang", "text"):
        expected[source, lang] += len(library_tokenizer().encode_ordinary(text))
    totals_df = read_table(spark, str(tmp_path)).select("source", "lang", "n_tokens")
    assert_same_rows(
        totals_df, [(*group, n_tokens) for group, n_tokens in expected.items()]
    )


def test_writes_training_chats_with_loss_masks(spark, corpus, tmp_path):
    main(["training-chats", corpus.folder, str(tmp_path)])
    turns_df = Corpus(spark, corpus.folder).table("conversations")
    stored_df = read_table(spark, str(tmp_path)).drop("segment", "n_segments")
    assert_same_rows(stored_df, format_conversations(turns_df, ["conv_id"]))
