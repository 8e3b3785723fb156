"""Test that each corpus pipeline stage removes exactly the content it targets."""

import shutil

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import library_tokenizer
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_text,
    words,
)
from tilewright.llm.corpus import TABLES, Corpus
from tilewright.runtime import create_small_table


def test_pipeline_cleans_injected_documents(spark, corpus, tmp_path):
    def make_sentences(seed):
        return "".join(
            f"{make_text(seed * 100 + n, 12).capitalize()} of it.\n" for n in range(12)
        )

    benchmark_item = corpus.rows("benchmark", "text")[0][0]
    passage = make_text(7, 60)
    near_duplicate = " ".join(apply_random_edits(make_sentences(1).split(), 1, 0))
    cases = {
        -9: (make_sentences(1), make_sentences(1)),
        -8: (make_sentences(1), None),
        -7: (near_duplicate, None),
        -6: ("### ".join(words(2, 200)), None),
        -5: (f"{make_sentences(3)}{passage}!",) * 2,
        -4: (f"{passage}?{make_sentences(4)}", f"?{make_sentences(4)}"),
        -3: (f"{make_sentences(5)}{benchmark_item} {make_sentences(6)}", None),
    }
    rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, (text, _) in cases.items()
    ]
    stored_df = Corpus(spark, corpus.folder).table("documents")
    input_df = stored_df.union(create_small_table(spark, rows, TABLES["documents"]))
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        shutil.copy(f"{corpus.folder}/{name}.parquet", tmp_path)

    encoded = collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
    assert all(
        n_tokens == len(ids) and is_exact for _, ids, n_tokens, is_exact in encoded
    )
    decoded = {
        doc_id: library_tokenizer().decode(ids)
        for doc_id, ids, *_ in encoded
        if doc_id < 0
    }
    assert decoded == {
        doc_id: expected for doc_id, (_, expected) in cases.items() if expected
    }
    assert 0.7 < len(encoded) / input_df.count() < 0.85


def test_passage_removal_updates_n_chars_and_drops_only_emptied_documents(spark):
    passage = make_text(1, 20)
    rows = [(1, passage), (2, f"{passage} é"), (3, f"{passage}\n"), (4, " "), (5, None)]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows, "n_chars"), ""
    )
    assert_same_rows(
        result_df,
        [(1, passage, len(passage)), (2, " é", 2), (4, " ", 1), (5, None, None)],
    )


@pytest.mark.parametrize(
    "rows", [[], [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (1, "")]], ids=len
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.PIPELINE_STAGES))
def test_stages_handle_empty_tables_edge_case_rows_and_extra_columns(
    spark, corpus, name, rows
):
    df = documents(spark, rows, "removed", "row", "ids", "kept").withColumn(
        "lang", lit("en")
    )
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](spark, df, corpus.folder)
    actual = collect_rows(result_df)
    if name == "bpe_encoding":
        assert len(actual) == len(rows)
    elif name == "quality_classifier":
        assert result_df.columns == df.columns and set(actual) <= set(collect_rows(df))
    else:
        assert_same_rows(actual, df)
