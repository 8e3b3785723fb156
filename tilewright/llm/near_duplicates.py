"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated, keeping the smallest id.
2. Texts are bucketed using tensored MinHash LSH. The most central text in a bucket is its *pivot*,
   and the texts in a pivot's buckets form its *neighbourhood*. Every candidate pair falls within a
   neighbourhood, so pairs are never materialized.
3. A *cell* is a bounded set of texts that one task compares on their full shingle sets, returning
   a spanning forest of the matches. Each text is first assigned to a cell of its most central
   pivot.
4. If a neighbourhood still spans several connected components, texts outside the largest one are
   compared with all the others, block by block. If there are many such texts, a prefix filter first
   splits the neighbourhood by the rare shingles that a matching pair would have to share.

No candidate is dropped. A large group of near duplicates, or of texts with one shared passage,
takes roughly linear work. The cost is quadratic only in the members that could match on frequent
shingles alone but were not matched in step 3.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    unhex,
    when,
    xxhash64,
)

from tilewright.functions.columns import quoted
from tilewright.llm.arrays import key_change_mask, group_bounds, owners
from tilewright.llm.batches import map_group_batches, text_or_empty
from tilewright.llm.minhash import (
    TensoredBanding,
    shingle_hashes,
    shingle_sets,
    sketch,
    explode_table_keys,
)
from tilewright.operators.components import connected_components, label_components
from tilewright.operators.joins import drop_matched, join_lookup
from tilewright.runtime import materialize, materialize_with_metrics, get_setting

# A text's weight is its shingle count plus a fixed overhead, so block weight also caps text count.
_BLOCK_WEIGHT = 1 << 18
_TEXT_WEIGHT = 512
_SHINGLES_PER_PRODUCT = 4096
_SALT_BUCKETS = 64
# Above this limit, scanning an area's shingles is cheaper than replicating texts to every block.
_IS_CROWDED = "n_outside > 4"
# A shingle is frequent in an area if it occurs in more than n_members / divisor texts.
_FREQUENT_SHINGLE_DIVISOR = 64
_MEMBER_COLUMNS = ("area", "id", "weight", "component")


def near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Two documents match if the Jaccard similarity of
    their shingle sets is at least ``threshold``. Every match is verified exactly. ``miss_rate`` is
    the false negative rate at the threshold; more similar pairs are missed far less often.
    ``component_id`` is the smallest key in a document's connected component, and ``kept`` is true
    for the document with that key.

    ``key`` must be an integer column. Rows with a null key, or with text that is null or has no
    words, match nothing and are kept. Rows with the same key share all their matches. Other columns
    are ignored.
    """
    banding = TensoredBanding.for_threshold(threshold, miss_rate)
    texts = documents.select(
        col(quoted(key)).cast("bigint").alias("id"),
        text_or_empty(quoted(text)).alias("text"),
    )
    digest = unhex(sha2("text", 256)).alias("digest")
    nested_sketches_df = texts.select(
        "id", digest, sketch("text", shingle_words, banding).alias("sketch")
    )
    sketches_df = materialize(nested_sketches_df.select("id", "digest", "sketch.*"))
    distinct_df = materialize(_deduplicate_texts(sketches_df))

    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    verify_candidates = partial(
        _confirmed_links, texts, shingle_words=shingle_words, threshold=threshold_ratio
    )
    members_df = materialize(_build_neighbourhoods(distinct_df))
    best_pivots_df = materialize(
        members_df.groupBy("id", "rank", "weight").agg(F.max("pivot").alias("pivot"))
    )
    components_df = materialize(
        connected_components(verify_candidates(_build_pivot_cells(best_pivots_df)))
    )
    unresolved_df, n_oversized_rows = _find_unresolved_areas(
        _build_areas(members_df, best_pivots_df, components_df)
    )
    if n_oversized_rows:
        split_df = _split_by_prefixes(
            unresolved_df.filter(_IS_CROWDED), texts, shingle_words, threshold_ratio
        )
        unsplit_df = unresolved_df.filter(f"NOT {_IS_CROWDED}").select(*_MEMBER_COLUMNS)
        unresolved_df, _ = _find_unresolved_areas(
            materialize(split_df.union(unsplit_df))
        )
    extra_edges_df = verify_candidates(_build_block_pairs(unresolved_df))
    components_df = connected_components(
        components_df.toDF("a", "b").unionByName(extra_edges_df)
    )

    canonical_df = distinct_df.filter("n_copies > 1").select(
        "digest", col("id").alias("original")
    )
    id_mapping_df = join_lookup(
        sketches_df.drop("halves"), canonical_df, ["digest"], "left"
    ).select(
        col("id").alias("own_id"),
        "n_shingles",
        when(col("id").isNotNull(), coalesce("original", "id")).alias("id"),
    )
    component = coalesce("component", "id")
    return join_lookup(id_mapping_df, components_df, ["id"], "left").select(
        col("own_id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("own_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, key: str = "doc_id", **options
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, preserving all input columns."""
    duplicates_df = near_duplicate_groups(documents, key=key, **options).filter(
        "NOT kept"
    )
    return drop_matched(documents, duplicates_df, [key])


def _deduplicate_texts(sketches_df: DataFrame) -> DataFrame:
    valid_df = sketches_df.filter("id IS NOT NULL AND n_shingles > 0")
    return valid_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("n_copies"),
        (first("n_shingles") + _TEXT_WEIGHT).alias("weight"),
        first("halves").alias("halves"),
    )


def _build_neighbourhoods(distinct_df: DataFrame) -> DataFrame:
    """Pair each ``pivot``, identified by its rank, with the texts in its buckets, including itself.

    Texts can only share a table key if they share both half keys, so unshared half keys are dropped
    before table keys are generated.
    """
    half_keys_df = distinct_df.select(
        "id", "weight", "n_copies", explode("halves").alias("half")
    )
    grouped_by_text = _drop_singleton_buckets(half_keys_df, "half").groupBy(
        "id", "weight"
    )
    ranked_df = grouped_by_text.agg(
        _centrality_rank(), sort_array(collect_list("half")).alias("halves")
    )
    candidates_df = _drop_singleton_buckets(
        explode_table_keys(ranked_df), "table_key", F.max("rank").alias("pivot")
    )
    return candidates_df.select("pivot", "id", "rank", "weight").distinct()


def _centrality_rank() -> Column:
    """Build a ``rank`` aggregate that orders texts by half-key collisions, then duplicate count.

    The low 44 bits are a hash of the id, so the rank also identifies the text.
    """
    centrality = floor(log2(F.sum("size")) * 1024) * 8 + least(
        F.max("n_copies"), lit(7)
    )
    return (shiftleft(centrality, 44) + shiftrightunsigned(xxhash64("id"), 20)).alias(
        "rank"
    )


def _drop_singleton_buckets(
    rows: DataFrame, bucket: str, *extra_aggs: Column
) -> DataFrame:
    """Drop single-row buckets and add the bucket ``size`` and ``extra_aggs`` to the other rows.

    The join is salted to handle skew. Each bucket's aggregates are replicated only to the salt
    values that occur in its rows.
    """
    salted_df = rows.withColumn("salt", pmod(F.hash("id"), lit(_SALT_BUCKETS)))
    salt_mask = expr("bit_or(shiftleft(1L, salt))").alias("salts")
    stats_df = salted_df.groupBy(bucket).agg(
        count("*").alias("size"), salt_mask, *extra_aggs
    )
    all_salts = explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    replicated_df = stats_df.filter("size > 1").withColumn("salt", all_salts)
    salted_stats_df = replicated_df.filter("bit_get(salts, salt) = 1").drop("salts")
    return salted_df.join(salted_stats_df.hint("merge"), [bucket, "salt"])


def _n_blocks(rows: DataFrame, weight: Column) -> Column:
    return ceil(
        weight / get_setting(rows.sparkSession, "shinglesPerBlock", _BLOCK_WEIGHT)
    )


def _build_pivot_cells(best_pivots_df: DataFrame) -> DataFrame:
    """Assign each text to a cell keyed by its best pivot.

    Oversized cells are split into blocks, with the pivot replicated to each block.
    """
    n_blocks = _n_blocks(best_pivots_df, F.sum("weight")).alias("n_blocks")
    oversized_df = best_pivots_df.groupBy("pivot").agg(n_blocks).filter("n_blocks > 1")
    sized_df = join_lookup(best_pivots_df, oversized_df, ["pivot"], "left").fillna(
        {"n_blocks": 1}
    )
    blocks_expr = "if(rank = pivot, sequence(0, n_blocks - 1), array(pmod(xxhash64(id), n_blocks)))"
    assigned_df = sized_df.withColumn("block", explode(expr(blocks_expr)))
    return assigned_df.select("id", xxhash64("pivot", "block").alias("cell"))


def _build_areas(
    members_df: DataFrame, best_pivots_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the members of each ``area``, labelled with their current ``component``.

    Pivots in a large cluster have heavily overlapping neighbourhoods, so neighbourhoods whose
    pivots have the same best pivot are merged into one area.
    """
    pivot_areas_df = best_pivots_df.select(
        col("rank").alias("pivot"), col("pivot").alias("area")
    )
    area_members_df = (
        join_lookup(members_df, pivot_areas_df, ["pivot"])
        .select("area", "id", "weight")
        .distinct()
    )
    labelled_df = join_lookup(area_members_df, components_df, ["id"], "left")
    return materialize(labelled_df.withColumn("component", coalesce("component", "id")))


def _find_unresolved_areas(areas_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-component areas and the count of rows matching ``_IS_CROWDED``.

    Each row includes its area's ``largest`` component and the block counts inside and outside it.
    """
    component_stats_df = areas_df.groupBy("area", "component").agg(
        F.sum("weight").alias("weight"),
        F.min("weight").alias("least"),
        count("*").alias("n"),
    )
    area_stats_df = component_stats_df.groupBy("area").agg(
        F.sum("n").alias("n_members"),
        F.min("least").alias("least_weight"),
        max_by("component", "weight").alias("largest"),
        _n_blocks(areas_df, F.max("weight")).alias("n_inside"),
        _n_blocks(areas_df, F.sum("weight") - F.max("weight")).alias("n_outside"),
    )
    unresolved_df = join_lookup(
        areas_df, area_stats_df.filter("n_outside > 0"), ["area"]
    )
    return materialize_with_metrics(unresolved_df, count_if(expr(_IS_CROWDED)))


def _split_by_prefixes(
    members_df: DataFrame, texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Split areas using a prefix filter (Bayardo, 2007), keeping every matching pair together.

    If a match requires an overlap of k shingles, the rarest of them ranks k-th or later by
    descending frequency in both texts. Each text is therefore assigned to an area for every shingle
    from rank k onwards that it shares with another text. Shingles that occur in the same set of
    texts map to the same area, and frequent shingles map to the original area.
    """
    hashed_df = join_lookup(texts, members_df, ["id"]).select(
        *_MEMBER_COLUMNS,
        "n_members",
        "least_weight",
        shingle_hashes("text", shingle_words).alias("set"),
    )
    size = array_size("set").cast("bigint")
    min_size = col("least_weight") - _TEXT_WEIGHT
    num, denom = threshold.as_integer_ratio()
    min_overlap = greatest(size * num / denom, (size + min_size) * num / (num + denom))
    sets_df = materialize(
        hashed_df.withColumns({"needed": min_overlap, "set_hash": xxhash64("set")})
    )
    exploded_df = sets_df.withColumn("shingle", explode("set")).drop("set")
    area_shingles_df = exploded_df.withColumn("shingle", xxhash64("area", "shingle"))
    posting_list_hash = bit_xor(xxhash64("area", "id")).alias("holders")
    shared_df = _drop_singleton_buckets(area_shingles_df, "shingle", posting_list_hash)
    frequency_window = Window.partitionBy("area", "id", "set_hash").orderBy(
        desc("size"), "shingle"
    )
    prefixes_df = shared_df.withColumn("k", dense_rank().over(frequency_window)).filter(
        "k >= needed"
    )
    is_frequent = col("size") * _FREQUENT_SHINGLE_DIVISOR > col("n_members")
    area = when(is_frequent, col("area")).otherwise(col("holders"))
    return prefixes_df.withColumn("area", area).select(*_MEMBER_COLUMNS).distinct()


def _build_block_pairs(unresolved_df: DataFrame) -> DataFrame:
    """Build a cell for each pair of blocks in an area, unless both are in its largest component."""
    in_largest = col("component") == col("largest")
    n_outside = col("n_outside")
    id_hash = xxhash64("id")
    block = when(in_largest, n_outside + pmod(id_hash, "n_inside")).otherwise(
        pmod(id_hash, n_outside)
    )
    n_partners = when(in_largest, n_outside).otherwise(n_outside + col("n_inside"))
    partner = explode(sequence(lit(0), n_partners - 1))
    block_pairs_df = unresolved_df.select(
        "area", "id", block.alias("block"), partner.alias("partner")
    )
    cell = xxhash64("area", least("block", "partner"), greatest("block", "partner"))
    return block_pairs_df.filter("block != partner").select("id", cell.alias("cell"))


def _confirmed_links(
    texts: DataFrame, cells: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the edges (``a``, ``b``) of a forest connecting the verified matches in each cell."""

    def cluster_cells(rows: pa.Table) -> pa.Table:
        shingles, set_bounds = shingle_sets(rows["text"], shingle_words)
        bounds = group_bounds(key_change_mask(rows["cell"].to_numpy())).tolist()
        roots = [
            start
            + _cluster_shingle_sets(shingles, set_bounds[start : end + 1], threshold)
            for start, end in zip(bounds, bounds[1:])
        ]
        ids = rows["id"].to_numpy()
        root_ids = ids[np.concatenate(roots)]
        return pa.table({"a": ids, "b": root_ids}).filter(ids != root_ids)

    cell_texts_df = join_lookup(texts, cells, ["id"])
    return map_group_batches(
        cell_texts_df, "cell", "text", cluster_cells, "a bigint, b bigint"
    )


def _cluster_shingle_sets(
    shingles: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each shingle set in a cell with the smallest index in its connected component."""
    sizes = np.diff(bounds)
    intersection = _intersection_sizes(
        shingles[bounds[0] : bounds[-1]], owners(bounds), len(sizes)
    )
    union = sizes[:, None] + sizes - intersection
    is_match = (intersection > 0) & (
        intersection * threshold.denominator >= union * threshold.numerator
    )
    return label_components(len(sizes), *np.nonzero(is_match))


def _intersection_sizes(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are valid, as shingles that occur in a single set are skipped.
    """
    order = np.argsort(shingles)
    is_run_start = key_change_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    columns = np.cumsum(is_run_start[is_shared]) - 1
    set_ids = set_ids[order[is_shared]]
    n_columns = int(columns.max(initial=-1)) + 1
    intersection = np.zeros((n_sets, n_sets), np.int64)
    for offset in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        width = min(n_columns - offset, _SHINGLES_PER_PRODUCT)
        chunk = slice(*np.searchsorted(columns, [offset, offset + width]))
        incidence = np.zeros((n_sets, width), np.float32)
        incidence[set_ids[chunk], columns[chunk] - offset] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection
