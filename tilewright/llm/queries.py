"""Predefined queries, each applying one operator to a full table of the corpus in ``folder``."""

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    sha2,
    struct,
    when,
)

from tilewright.kernels import map_groups
from tilewright.llm.additive_model import AdditiveModel
from tilewright.llm.arrays import flatten_lists
from tilewright.llm.batches import map_chunks
from tilewright.llm.chat_template import (
    format_segments,
    extract_masked_texts,
    parse_turns,
)
from tilewright.llm.content_store import ContentStore
from tilewright.llm.corpus import Corpus, is_held_out, load_tokenizer
from tilewright.llm.decision_list import DecisionList, apply_quality_rules
from tilewright.llm.decontamination import find_contamination
from tilewright.llm.main_text import MainTextExtractor
from tilewright.llm.near_duplicates import near_duplicate_groups
from tilewright.llm.repeats import remove_repeats
from tilewright.llm.reply_trees import select_best_paths, turns_as_replies
from tilewright.llm.token_rollup import TokenRollup
from tilewright.llm.warc import (
    describe_captures,
    build_page_records,
    read_warc_files,
    write_warc_files,
)
from tilewright.runtime import materialize_with_metrics, new_scratch_folder

# Minimum score for a document to be classified as good.
GOOD_SCORE = 0.7


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose three-word shingle sets are at least 85% similar."""
    return near_duplicate_groups(
        Corpus(spark, folder).documents(), 0.85, shingle_words=3
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with an additive model and flag those held out from training."""
    corpus = Corpus(spark, folder)
    model = AdditiveModel.fit(corpus.quality_examples())
    scored = corpus.documents().select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= GOOD_SCORE).cast("int"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check documents against fixed thresholds and learned rules, reporting any rejecting rule."""
    corpus = Corpus(spark, folder)
    evaluated = apply_quality_rules(
        corpus.documents(), DecisionList.fit(corpus.quality_examples())
    )
    count_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    count_columns = [f"statistics.{name}" for name in count_names]
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Add pages to a content-addressed store, rebuild WARC files and describe their captures."""
    output_dir = new_scratch_folder(spark, "web-archive")
    store = ContentStore(spark, f"{output_dir}/store")
    store.add(build_page_records(Corpus(spark, folder).table("pages")))
    files = write_warc_files(store.records(), f"{output_dir}/files")
    return describe_captures(read_warc_files(files))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document and return per-document statistics."""
    text_bytes = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    deduplicated = remove_repeats(
        Corpus(spark, folder).table("documents").select("doc_id", text_bytes), 50
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("text")).alias("n_removed"),
        array_size("removed").cast("bigint").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, dropping boilerplate."""
    pages = Corpus(spark, folder).pages()
    text = MainTextExtractor.fit(pages).extract("html").alias("text")
    extracted = pages.select("page_id", "url", text)
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    tokenizer = load_tokenizer(spark)
    documents = Corpus(spark, folder).documents()
    return documents.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        _digest_token_ids("ids").alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def _digest_token_ids(ids_column: str) -> Column:
    """Return the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""

    def digest_chunk(id_lists: pa.Array) -> pa.Array:
        values, bounds = flatten_lists(id_lists)
        packed = values.astype("<u4")
        spans = zip(bounds.tolist(), bounds[1:].tolist())
        return pa.array(
            [hashlib.sha256(packed[start:end]).hexdigest() for start, end in spans],
            pa.string(),
        )

    return map_chunks(ids_column, digest_chunk, "string")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents, bytes and tokens by source and language."""
    rollup = TokenRollup(
        spark, new_scratch_folder(spark, "token-rollup"), [load_tokenizer(spark)]
    )
    rollup.apply(
        Corpus(spark, folder).documents().withColumn("op", lit("insert")), batch_id=0
    )
    return rollup.totals()


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its edit distance."""
    corpus = Corpus(spark, folder)
    return find_contamination(corpus.documents(), corpus.table("benchmark"))


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as text with a loss mask, splitting very long ones into segments."""
    return _format_turns(Corpus(spark, folder).table("conversations"))


def _format_turns(turns: DataFrame, **options) -> DataFrame:
    paths = select_best_paths(turns_as_replies(turns)).withColumnRenamed(
        "tree_id", "conv_id"
    )
    return format_segments(paths, ["conv_id"], **options)


def chat_round_trip(turns: DataFrame, **options) -> DataFrame:
    """Format and re-parse conversations, returning digests of the turns and loss-masked text.

    ``options`` are passed to :func:`format_segments`. Single-segment conversations are hashed
    without an extra shuffle; longer ones are hashed incrementally in segment order.
    """
    chats = _format_turns(turns, **options)
    loss_text = array_join(extract_masked_texts("formatted", "loss_mask"), "")
    parsed = chats.withColumns({"turns": parse_turns("formatted"), "loss": loss_text})
    lines = expr(
        r"array_join(transform(turns, it -> concat(it.role, '\n', it.text, '\n')), '')"
    )
    is_single_segment = col("n_segments") == 1
    segments = parsed.select(
        "conv_id",
        array_size("turns").cast("bigint").alias("n_turns"),
        when(is_single_segment, sha2(lines, 256)).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        when(is_single_segment, sha2("loss", 256)).alias("loss_sha256"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        "segment",
        when(~is_single_segment, struct(lines.alias("lines"), "loss")).alias(
            "undigested"
        ),
    )
    segments, n_undigested = materialize_with_metrics(segments, count("undigested"))
    digested = segments.filter("undigested IS NULL").drop("segment", "undigested")
    if not n_undigested:
        return digested
    undigested = segments.filter("undigested IS NOT NULL")
    schema = digested.drop("conv_id").schema.toDDL()
    return digested.unionByName(
        map_groups(undigested, _digest_segments, ["conv_id"], schema, ["segment"])
    )


def _digest_segments(_: dict, segments: Iterator[dict]) -> Iterator[dict]:
    digests = {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
    totals = Counter()
    for segment in segments:
        totals.update(
            {
                name: segment[name]
                for name in ("n_turns", "loss_chars", "formatted_chars")
            }
        )
        for digest, text in zip(digests.values(), segment["undigested"]):
            digest.update(text.encode())
    yield {name: digest.hexdigest() for name, digest in digests.items()} | dict(totals)
