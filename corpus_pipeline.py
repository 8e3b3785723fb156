"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output DataFrame and the corpus directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, struct

from tilewright.functions.columns import quoted
from tilewright.llm.additive_model import AdditiveModel
from tilewright.llm.corpus import Corpus, load_tokenizer
from tilewright.llm.decontamination import drop_contaminated
from tilewright.llm.near_duplicates import drop_near_duplicates
from tilewright.llm.queries import GOOD_SCORE
from tilewright.llm.repeats import remove_repeats
from tilewright.runtime import spread, materialize_as_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's labelled examples."""
    model = AdditiveModel.fit(Corpus(spark, sf_dir).quality_examples())
    return spread(docs, "doc_id").filter(model.score("text") >= GOOD_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each group's smallest id."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte passages that occur in an earlier document and recompute ``n_chars``.

    A document is dropped only if the removals leave it empty or whitespace-only.
    """
    metadata_cols = [name for name in docs.columns if name != "text"]
    deduped = remove_repeats(
        docs.select("doc_id", "text", struct(*map(quoted, metadata_cols)).alias("row"))
    )
    remaining = deduped.filter((array_size("removed") == 0) | col("text").rlike(r"\S"))
    updated_cols = {"text": col("text"), "n_chars": length("text").cast("bigint")}
    return remaining.select(
        [updated_cols.get(c, col("row")[c]).alias(c) for c in docs.columns]
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning its token ``ids``, token count and round-trip check."""
    encoded = docs.select(
        "doc_id", load_tokenizer(spark).encode_checked("text").alias("tokens")
    )
    n_tokens = array_size("tokens.ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "tokens.ids", n_tokens, "tokens.decodes_to_text")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents, materializing each stage's output as Parquet."""
    docs = Corpus(spark, sf_dir).table("documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
