"""A corpus is a folder with one Parquet file or folder per table, named ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tilewright.llm.bpe import BytePairTokenizer
from tilewright.llm.text_statistics import Examples, labelled_examples
from tilewright.runtime import spread

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


class Corpus:
    """Reads a corpus's tables with explicit schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table without repartitioning it."""
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def documents(self) -> DataFrame:
        """Read the documents with enough partitions to use all cores."""
        return spread(self.table("documents"), "doc_id")

    def pages(self) -> DataFrame:
        """Read the web pages with enough partitions to use all cores."""
        return spread(self.table("pages"), "page_id")

    def quality_examples(self) -> Examples:
        """Return a bounded sample of labelled documents, excluding the holdout set."""
        return labelled_examples(
            self.documents(), self.table("labels").filter(~is_held_out())
        )


def is_held_out() -> Column:
    """Return true for the deterministic 25% holdout, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def load_tokenizer(
    spark: SparkSession, name: str = MULTILINGUAL_RANKS, folder: str | None = None
) -> BytePairTokenizer:
    """Load a tokenizer from a rank file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairTokenizer(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{name}")
