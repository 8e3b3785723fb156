"""Test that temporal composites bound task size and match a per-cell reference on edge cases."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests import made_up
from tests.compare import assert_same_rows, collect_rows, count_shuffled_rows
from tests.made_up import NORTH, WEST
from tilewright.operators import ground
from tilewright.schemas import RED, RGB

CLOUD_COVER_BY_SCENE = {1: 30.0, 2: 5.0, 3: 5.0, 4: None, 21: 1.0}
CELLS_PER_TASK = 1000


@pytest.fixture
def small_tasks(spark):
    spark.conf.set("spark.tilewright.cellsPerTask", CELLS_PER_TASK)
    yield
    spark.conf.unset("spark.tilewright.cellsPerTask")


def mosaic_of(tiles):
    scenes = [
        made_up.make_scene(scene_id, cover=cover)
        for scene_id, cover in CLOUD_COVER_BY_SCENE.items()
    ]
    return ground.build_clear_mosaic(
        tiles, made_up.make_dataframe(tiles.sparkSession, "scenes", scenes), RGB
    )


def latest_of(tiles):
    return ground.get_latest_classes(tiles, RGB, col(RED) * 2)


COMPARISONS = [mosaic_of, latest_of]


def make_cloudless_tiles(scene_id, rows, cols, **options):
    layers = {name: np.full((rows, cols), 4) for name in ("scl", *RGB)}
    return made_up.cut(scene_id, layers, **options)


@pytest.fixture(scope="module")
def odd_tiles(spark):
    # Synthetic edge cases: rows with no key, georeferencing or cells, and misaligned grids.
    (base_tile,) = make_cloudless_tiles(20, 2, 3)
    empty_layers = {name: base_tile[name] | {"cells": []} for name in ("scl", *RGB)}
    geographic_grid = {"crs": "EPSG:4326", "cell": 0.1, "west": -0.35, "north": 0.35}
    rows = [
        *made_up.tiles(),
        *[
            base_tile | {name: None}
            for name in ("scene_id", "crs", "extent", "datetime")
        ],
        base_tile | empty_layers | {"dims": {"cols": 3, "rows": 0}},
        base_tile | empty_layers | {"dims": {"cols": 0, "rows": 2}},
        *made_up.cut(
            21,
            made_up.make_landcover_layers(21, 9, 9),
            5,
            west=WEST + 180,
            north=NORTH - 120,
        ),
        *made_up.cut(22, made_up.make_landcover_layers(22, 9, 9), 7, **geographic_grid),
        *made_up.cut(23, made_up.make_landcover_layers(23, 9, 9), 3, **geographic_grid),
    ]
    return made_up.make_dataframe(spark, "tiles", rows)


def group_by_ground_cell(tiles):
    observations_by_cell = defaultdict(list)
    for row in ground.get_clear_observations(
        tiles.dropna(subset="scene_id"), RGB
    ).collect():
        observations_by_cell[row.x, row.y, row.crs].append(row)
    return observations_by_cell.items()


def test_mosaic_uses_least_cloudy_scene_per_cell_on_edge_case_tiles(odd_tiles):
    def cloud_cover_sort_key(row):
        return CLOUD_COVER_BY_SCENE.get(row.scene_id) or np.inf, row.scene_id

    expected = []
    for key, observations in group_by_ground_cell(odd_tiles):
        least_cloudy = min(observations, key=cloud_cover_sort_key)
        expected.append(
            (
                *key,
                least_cloudy.scene_id,
                *[least_cloudy[band] for band in RGB],
                len(observations),
            )
        )
    assert Counter(collect_rows(mosaic_of(odd_tiles))) == Counter(expected)


def test_class_map_uses_latest_scene_per_cell_on_edge_case_tiles(odd_tiles):
    expected = []
    for key, observations in group_by_ground_cell(odd_tiles.dropna(subset="datetime")):
        latest = max(observations, key=lambda row: (row.datetime, -row.scene_id))
        expected.append((*key, latest[RED] * 2, latest.scene_id, latest.datetime))
    assert Counter(collect_rows(latest_of(odd_tiles))) == Counter(expected)


@pytest.mark.parametrize("compare", COMPARISONS)
def test_partition_size_stays_bounded_as_input_grows(spark, small_tasks, compare):
    for rows in (128, 512):
        result_df = compare(
            made_up.make_dataframe(spark, "tiles", make_cloudless_tiles(1, rows, 32))
        )
        partition_sizes = [
            n for _, n in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == rows * 32
            and max(partition_sizes) <= 2 * CELLS_PER_TASK
        )


@pytest.mark.parametrize("compare", COMPARISONS)
def test_shuffles_only_scanlines_with_clear_cells(spark, compare):
    tiles = make_cloudless_tiles(1, 16, 32) + make_cloudless_tiles(2, 16, 32)
    tiles[0]["scl"]["cells"][: 3 * 16] = [9] * 3 * 16
    assert (
        count_shuffled_rows(compare(made_up.make_dataframe(spark, "tiles", tiles)))
        == 4 * 16 - 3
    )


@pytest.mark.parametrize("compare", COMPARISONS)
def test_empty_input_returns_no_rows(spark, compare):
    assert_same_rows(compare(made_up.make_dataframe(spark, "tiles", [])), [])


@pytest.mark.parametrize("compare", COMPARISONS)
@pytest.mark.parametrize("n_cells", [5, 7])
def test_layer_size_mismatch_raises(spark, compare, n_cells):
    # Simulate a corrupt six-cell tile by giving one layer the wrong cell count.
    (tile,) = make_cloudless_tiles(1, 2, 3)
    tile["b04"]["cells"] = [4] * n_cells
    with pytest.raises(Exception, match="does not have the size of its tile"):
        compare(made_up.make_dataframe(spark, "tiles", [tile])).collect()
