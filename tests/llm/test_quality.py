"""Test text statistics against brute force, and both quality models on held-out examples."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, make_text
from tilewright.llm import queries
from tilewright.llm.additive_model import AdditiveModel
from tilewright.llm.corpus import Corpus
from tilewright.llm.decision_list import Condition, DecisionList, apply_quality_rules
from tilewright.llm.text_statistics import FEATURE_NAMES, Examples, labelled_examples
from tilewright.runtime import create_small_table

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def random_examples(seed, label_fn, noise=0.0):
    rng = np.random.default_rng(seed)
    features = rng.random((3000, len(FEATURE_NAMES)))
    return Examples(features, label_fn(*features.T[:3]) ^ (rng.random(3000) < noise))


def holdout_accuracy(corpus, predictions):
    labels = corpus.rows("labels", "doc_id", "quality")
    held_out = [
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    return np.mean([predictions[doc_id] == label for doc_id, label in held_out])


def with_base_filter_flag(counts):
    return *counts, counts[0] < 20 or 100 * counts[-1] > 30 * counts[0]


def test_statistics_match_brute_force_on_edge_case_texts(spark):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        ngram,
        ngram,
        f"{ngram} x {ngram}",
        "go " * 9,
        "go " * 8,
        "<#*$%&|>!",
    ]
    texts += [
        "one\none\n\n \n \none \none\r\none",
        make_text(1, 60_000) + "\n" + make_text(1, 30),
    ]
    rows = [*enumerate(texts), (None, ngram), (0, None)]
    df = documents(spark, rows, "statistics", "kept", "rule", "n_words")
    evaluated_df = apply_quality_rules(df, DecisionList(()))
    actual_df = evaluated_df.select(
        "doc_id", *[f"statistics.{name}" for name in BASE_STAT_COLUMNS], "base_failed"
    )
    expected = [
        (doc_id, *with_base_filter_flag(brute_force.base_statistics(text)))
        for doc_id, text in rows
    ]
    assert_same_rows(actual_df, expected)


def test_rules_query_counts_exactly_and_agrees_with_held_out_labels(spark, corpus):
    actual = collect_rows(queries.quality_rules(spark, corpus.folder))
    texts = corpus.rows("documents", "doc_id", "text")
    expected = [
        (doc_id, *with_base_filter_flag(brute_force.base_statistics(text)))
        for doc_id, text in texts
    ]
    assert_same_rows([row[:7] for row in actual], expected)
    assert all(
        is_kept == (not failed and rule is None) for *_, failed, is_kept, rule in actual
    )
    assert holdout_accuracy(corpus, {row[0]: row[-1] is None for row in actual}) >= 0.97


def test_scores_query_agrees_with_held_out_labels(spark, corpus):
    actual = collect_rows(queries.quality_scores(spark, corpus.folder))
    for doc_id, held_out, score, predicted in actual:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    assert holdout_accuracy(corpus, {row[0]: row[-1] for row in actual}) >= 0.97


def test_held_out_labels_are_excluded_from_training(spark, corpus):
    doc_ids = [doc_id for (doc_id,) in corpus.rows("labels", "doc_id")]
    n_train = sum(zlib.crc32(str(doc_id).encode()) % 4 != 2 for doc_id in doc_ids)
    assert (
        len(Corpus(spark, corpus.folder).quality_examples().is_good)
        == n_train
        < len(doc_ids)
    )


def test_learning_feature_interaction_requires_pairwise_terms():
    train, test = (
        random_examples(n, lambda a, b, _: (a > 0.5) ^ (b > 0.5)) for n in (1, 2)
    )

    def accuracy(model):
        return np.mean((model.predict(test.features) > 0.5) == test.is_good)

    pairwise_model = AdditiveModel.fit(train)
    assert (0, 1) in pairwise_model.tables
    assert (
        accuracy(AdditiveModel.fit(train, n_pairs=0))
        < 0.6
        < 0.95
        < accuracy(pairwise_model)
    )


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    def is_good(a, b, c):
        return ~(((a > 0.6) & (b <= 0.4)) | (c > 0.9))

    model = DecisionList.fit(random_examples(1, is_good, noise=0.05))
    test = random_examples(2, is_good)
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    df = create_small_table(spark, test.features.tolist(), schema)
    predictions = collect_rows(df.select(model.first_rule(struct("*")).isNull()))
    assert (
        len(model.rules) <= 5 and np.mean(np.ravel(predictions) == test.is_good) > 0.97
    )


def test_reports_first_matching_rule(spark):
    many_symbols = Condition(FEATURE_NAMES.index("symbol_share"), True, 0.5)
    few_words = Condition(FEATURE_NAMES.index("n_words"), False, 2.5)
    df = documents(spark, [(1, "###"), (2, "plain"), (3, "three plain words")])
    evaluated_df = apply_quality_rules(
        df, DecisionList(((many_symbols, few_words), (few_words,))), min_words=0
    )
    expected = [
        (1, "symbol_share > 0.5 AND n_words <= 2.5"),
        (2, "n_words <= 2.5"),
        (3, None),
    ]
    assert_same_rows(evaluated_df.select("doc_id", "rule"), expected)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = documents(
        spark,
        [(doc_id, make_text(doc_id, doc_id)) for doc_id in range(200)],
        "label",
        "draw",
    )
    edge_cases = [(None, 1), (5, None), (6, 7), (999, 1), (7, 1)]
    labels_df = create_small_table(
        spark, [(n, n % 2) for n in range(200)] + edge_cases, "doc_id long, quality int"
    )
    sample_a, sample_b = (
        labelled_examples(df.repartition(n), labels_df, max_rows=50) for n in (1, 3)
    )
    assert (
        49 <= len(sample_a.is_good) <= 50
        and (sample_a.features == sample_b.features).all()
    )


@pytest.mark.parametrize(
    "labels, lean", [([], 0), ([(1, 1)], 1), ([(1, 0), (1, 1)], -1)]
)
def test_too_few_labels_yield_constant_model_and_no_rules(spark, labels, lean):
    df = documents(spark, list(enumerate(EDGE_CASE_TEXTS)))
    examples = labelled_examples(
        df, create_small_table(spark, labels, "doc_id bigint, quality int")
    )
    model = AdditiveModel.fit(examples)
    assert {
        np.sign(score - 0.5)
        for (score,) in collect_rows(df.select(model.score("text")))
    } == {lean}
    assert DecisionList.fit(examples).rules == ()
    empty_df = documents(spark, [])
    assert not collect_rows(
        apply_quality_rules(empty_df, DecisionList(())).select(model.score("text"))
    )
