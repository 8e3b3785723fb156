"""Test that coarse-grid spatial joins match fine-grid joins with less row replication."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests import made_up
from tests.compare import assert_same_rows
from tests.test_warp_shuffles import total_shuffle_bytes
from tilewright.functions.crs import crs_code
from tilewright.operators import spatial
from tilewright.operators.labels import extract_covered_cells
from tilewright.schemas import RED, WINDOW


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.tilewright.broadcastBytes", 0)
    yield
    spark.conf.unset("spark.tilewright.broadcastBytes")


def make_tiles_df(spark, rows):
    return made_up.make_dataframe(spark, "tiles", rows).withColumn(
        "crs", crs_code("crs")
    )


def make_features_df(spark, rows):
    records = [dict(zip(("feature_id", "id", "geometry"), row)) for row in rows]
    return spatial.parse_valid_shapes(
        made_up.make_dataframe(spark, "label_polygons", records)
    )


def plain(scene_id, scene_size, tile_size):
    return made_up.cut(scene_id, {RED: np.ones((scene_size, scene_size))}, tile_size)


def test_shapes_are_not_reshuffled_per_tile_size(spark, no_broadcasts):
    sizes = (4, 16, 64, 128)
    n_shapes = 10
    n_vertices = 1000
    tiles = make_tiles_df(
        spark, [tile for size in sizes for tile in plain(size, size, size)]
    )
    angles = np.linspace(0, 2 * np.pi, n_vertices, endpoint=False)

    def make_circle(radius):
        vertices = zip(2 + radius * np.cos(angles), 2 + radius * np.sin(angles))
        return made_up.polygon(made_up.make_ring(*vertices))

    features = make_features_df(
        spark, [(n, 0, make_circle(1 + n / 100)) for n in range(n_shapes)]
    )
    bytes_before = total_shuffle_bytes(spark)
    assert extract_covered_cells(
        tiles, features, [RED], ["feature_id"]
    ).count() == 4 * n_shapes * len(sizes)
    # Each shuffled copy of a vertex takes about 20 bytes.
    assert total_shuffle_bytes(spark) - bytes_before < 40 * n_shapes * n_vertices


def test_coarse_grid_join_matches_fine_grid_on_edge_cases(spark, no_broadcasts):
    # Synthetic edge cases: null keys and locations, duplicate IDs, and shapes of varying size.
    tiles_with_nulls = [plain(20, 2, 2)[0] | {name: None} for name in WINDOW]
    tiles = make_tiles_df(spark, made_up.tiles() + tiles_with_nulls)
    small, large, huge = (
        made_up.polygon(made_up.make_square(-n, -n, 3 * n)) for n in (1.3, 30, 900)
    )
    rows = [(1, 0, small), (1, 0, small), (1, 0, large), (None, None, huge)]
    rows += [(2, 0, None), (3, 0, ""), (4, 0, made_up.make_point(3.5, 3.5))]
    features = make_features_df(spark, rows)

    def count_pairs(coarse):
        joined = spatial.join_windows(tiles, features, lit(True), coarse)
        return Counter(
            joined.select(*WINDOW, "feature_id", "id", "shape.bbox").collect()
        )

    expected = count_pairs(coarse=False)
    assert {pair.feature_id for pair in expected} == {1, None, 4}
    assert count_pairs(coarse=True) == expected


def test_covered_cells_are_deduplicated_for_duplicate_or_null_feature_ids(spark):
    shapes = [made_up.polygon(made_up.make_square(n, n, 2)) for n in (0, 0, 1)]
    features = make_features_df(
        spark, [(key, 0, shape) for key in (1, None) for shape in shapes]
    )
    cells = extract_covered_cells(
        make_tiles_df(spark, plain(1, 4, 4)), features, [RED], ["feature_id"]
    )
    assert_same_rows(cells.groupBy("feature_id").count(), [(1, 7), (None, 7)])


@pytest.mark.parametrize(("n_tiles", "n_shapes"), [(0, 1), (1, 0)])
def test_empty_tile_or_shape_input_returns_no_cells(spark, n_tiles, n_shapes):
    tiles = make_tiles_df(spark, plain(1, 4, 4) * n_tiles)
    features = make_features_df(
        spark, [(1, 0, made_up.polygon(made_up.make_square(0, 0, 3)))] * n_shapes
    )
    assert_same_rows(extract_covered_cells(tiles, features, [RED], ["feature_id"]), [])


def test_single_oversized_tile_does_not_coarsen_join_grid(spark):
    def get_grid_level(rows):
        profile = spatial._profile_join_side(
            make_tiles_df(spark, rows).select(*WINDOW), "extent"
        )
        return spatial._coarsest_uncrowded_level(profile)

    small_tiles = plain(1, 30, 1)
    huge_tiles = made_up.cut(2, {RED: np.ones((1, 1))}, cell=500_000)
    assert (
        get_grid_level(small_tiles + huge_tiles)
        == get_grid_level(small_tiles)
        < get_grid_level(huge_tiles)
    )
