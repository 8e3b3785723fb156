"""Test that operators return the same rows when lost shuffle output forces stage recomputation."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.losses import losing_shuffles
from tilewright.llm import queries
from tilewright.llm.corpus import Corpus


def chats(spark, folder):
    return queries.chat_round_trip(Corpus(spark, folder).table("conversations"))


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.repeated_passages, queries.archived_pages, chats],
)
def test_shuffle_loss_does_not_change_results(spark, corpus, query):
    expected = collect_rows(query(spark, corpus.folder))
    with losing_shuffles(spark) as lost_shuffles:
        actual = collect_rows(query(spark, corpus.folder))
    assert len(lost_shuffles) > 1
    assert_same_rows(actual, expected)
