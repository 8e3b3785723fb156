"""Tests that joins return each pair exactly once under every join strategy and handle key skew."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tests import made_up
from tests.compare import assert_same_rows, get_executed_plan, count_shuffled_rows
from tilewright.functions.layers import cells
from tilewright.operators.components import connected_components
from tilewright.operators.joins import (
    drop_matched,
    join_lookup,
    salt_hot_keys,
    with_rank,
)
from tilewright.operators.key_filter import KeyBloomFilter
from tilewright.operators.labels import find_conflicting_features
from tilewright.operators.spatial import overlap_join, parse_valid_shapes
from tilewright.runtime import create_small_table
from tilewright.schemas import EXTENT, TILE_KEY
from tilewright.sources.archive import Archive


def make_skewed_df(spark, id_column, n_rows, key_type="bigint"):
    """Build a DataFrame in which a third of the rows share one key and some keys are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 7 > 0, col("id"))
    return spark.range(n_rows).select(
        key.cast(key_type).alias("key"), col("id").alias(id_column)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_uses_salted_join(spark, as_if_huge, how):
    df = make_skewed_df(spark, "row", 90)
    lookup_df = make_skewed_df(spark, "entry", 30, "int")
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "_left_slice" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("huge", [False, True])
def test_drop_matched_performs_null_safe_anti_join(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    df = make_skewed_df(spark, "row", 90)
    assert_same_rows(
        drop_matched(df, df.where("row < 30"), ["key"]), df.where("key >= 30")
    )


def test_small_lookup_uses_broadcast_join_without_shuffle(spark):
    plan = get_executed_plan(
        join_lookup(
            make_skewed_df(spark, "row", 90),
            make_skewed_df(spark, "entry", 30),
            ["key"],
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_salting_splits_hot_key_into_bounded_groups(spark):
    groups = salt_hot_keys(
        make_skewed_df(spark, "row", 60_000), ["key"], "slice"
    ).groupBy("key", "slice")
    total_rows, max_group_size = (
        groups.count().agg(F.sum("count"), F.max("count")).first()
    )
    assert total_rows == 60_000 and max_group_size < 2500


def test_rank_increases_with_sort_order_across_partitions(spark):
    df = spark.range(300_000).select((xxhash64("id") % 50).alias("key"), "id")
    ranked_df = with_rank(df, ["key", "id"])
    assert ranked_df.rdd.getNumPartitions() > 1
    assert (
        ranked_df.toArrow().to_pandas().sort_values(["key", "id"])["rank"].diff()[1:]
        > 0
    ).all()


@pytest.mark.parametrize("huge", [False, True])
def test_overlap_join_returns_each_pair_once_for_mixed_box_sizes(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rng = np.random.default_rng(1)
    corners = rng.integers(-20, 20, (2, 120, 2)) / 2
    sizes = rng.choice([0, 0, 0.01, 0.5, 1, 4, 30], (2, 120, 2))
    left, right = np.concatenate([corners, corners + sizes], axis=2).tolist()
    tables = [
        create_small_table(
            spark,
            list(enumerate(map(tuple, boxes))),
            f"{name} int, {name}_box {EXTENT}",
        )
        for name, boxes in (("a", left), ("b", right))
    ]
    pairs = overlap_join(*tables, ("a_box", "b_box"), lit(True)).select("a", "b")
    expected = [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]
    ]
    assert "NestedLoop" not in get_executed_plan(
        pairs
    ) and "Cartesian" not in get_executed_plan(pairs)
    assert_same_rows(pairs, expected)


def test_conflict_detection_skips_same_class_overlaps(spark):
    overlapping_features = spark.range(20_000).select(
        col("id").alias("feature_id"),
        (col("id") == 7).cast("bigint").alias("id"),
        lit(made_up.make_point(1, 1)).alias("geometry"),
    )
    assert (
        find_conflicting_features(parse_valid_shapes(overlapping_features)).count()
        == 19_999
    )


def test_large_tile_table_is_deduplicated_without_shuffle(spark, made_up_archive):
    columns = [*TILE_KEY, "crs", cells("b04")]
    expected = Archive(spark, made_up_archive.folder).tiles(["b04"]).select(*columns)
    spark.conf.set("spark.tilewright.bulkyBytes", "0")
    try:
        tiles = Archive(spark, made_up_archive.folder).tiles(["b04"]).select(*columns)
    finally:
        spark.conf.unset("spark.tilewright.bulkyBytes")
    assert "hashpartitioning" not in get_executed_plan(
        tiles
    ) and "b03" not in get_executed_plan(tiles)
    assert_same_rows(tiles, expected)


def test_deduplication_shuffles_few_tiles_when_duplicates_exceed_broadcast_limit(
    spark, tmp_path
):
    unique_tiles = made_up.cut(
        1, {"b04": made_up.make_landcover_layers(0, 60, 60)["b04"]}, size=1
    )
    folder = made_up.write_archive(tmp_path, tiles=unique_tiles + unique_tiles[::20])
    columns = [*TILE_KEY, "crs", cells("b04")]
    conf_overrides = {
        "spark.tilewright.bulkyBytes": "0",
        "spark.tilewright.broadcastBytes": "4000",
    }
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    try:
        tiles = Archive(spark, folder).tiles(["b04"]).select(*columns)
    finally:
        for name in conf_overrides:
            spark.conf.unset(name)
    assert (
        len(unique_tiles[::20]) <= count_shuffled_rows(tiles) < len(unique_tiles) / 10
    )
    assert_same_rows(tiles, Archive(spark, folder).tiles(["b04"]).select(*columns))


@pytest.mark.parametrize(
    ("max_bytes", "most_passing"), [(1 << 20, 10_500), (0, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_passing
):
    df, key = spark.range(100_000), xxhash64("id")
    bloom_filter = KeyBloomFilter(df.where("id < 10000").select(key), 10_000, max_bytes)
    passing_df = bloom_filter.passing(df, key)
    failing_df = bloom_filter.failing(df, key)
    assert failing_df.where("id < 10000").isEmpty()
    assert 100_000 - failing_df.count() == passing_df.count() <= most_passing


def test_connected_components_when_edges_exceed_per_task_limit(spark):
    ids = np.random.default_rng(1).permutation(np.arange(-150, 150)).tolist()
    chain = ids[:150]
    star = ids[150:280]
    pairs = list(zip(ids[280::2], ids[281::2]))
    edges = [*zip(chain, chain[1:]), *[(star[0], node) for node in star], *pairs]
    spark.conf.set("spark.tilewright.linksPerTask", "40")
    try:
        actual = connected_components(
            create_small_table(spark, edges * 2, "a bigint, b bigint")
        )
    finally:
        spark.conf.unset("spark.tilewright.linksPerTask")
    assert_same_rows(
        actual,
        [
            (node, min(component))
            for component in (chain, star, *pairs)
            for node in component
        ],
    )
