"""Test queries on a few cells and geometries against hand-computed results."""

import numpy as np
import pytest

from tests import made_up
from tests.compare import assert_same_rows
from tests.made_up import NORTH, WEST, ZONE
from tilewright.plans import images, labels, landcover, sites, statistics, tiles

# Two acquisitions of the same 2 x 3 grid of 60 m cells. A band value of 0 is NoData.
SCENES = {
    1: {
        "scl": [[4, 9, 4], [0, 5, 6]],
        "b04": [[100, 200, 600], [300, 0, 1100]],
        "b08": [[3000, 3000, 3000], [3000, 3000, 500]],
    },
    2: {
        "scl": [[4, 4, 8], [10, 1, 4]],
        "b04": [[549, 550, 100], [100, 100, 1000]],
        "b08": [[1200, 1200, 1200], [1200, 1200, 1200]],
    },
}
GEOMETRIES = [
    '{"type": "Point", "coordinates": [1, 2]}, "properties": {"id": 1}',
    ' {"type": "Point", "coordinates": [1, 2]}\n',
    made_up.polygon([[0, 0], [4, 4], [4, 0], [0, 3], [0, 0]]),
    made_up.polygon([[1, 1], [3, 3], [3, 1], [1, 3], [1, 1]]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tile_rows = []
    for scene_id, layers in SCENES.items():
        constant_layers = {"b03": np.full((2, 3), 30), "b02": np.full((2, 3), 20)}
        tile_rows += made_up.cut(
            scene_id,
            constant_layers | {k: np.array(v) for k, v in layers.items()},
            size=2,
        )
    indexed_geometries = list(enumerate(GEOMETRIES))
    return made_up.write_archive(
        tmp_path_factory.mktemp("by-hand"),
        tiles=tile_rows + tile_rows[:1],
        scenes=[made_up.make_scene(1, cover=40.0), made_up.make_scene(2, cover=10.0)],
        sites=[
            {"siteid": i, "igbp": 12, "geometry": geojson}
            for i, geojson in indexed_geometries
        ],
        label_polygons=[
            {"feature_id": i, "id": 0, "geometry": geojson}
            for i, geojson in indexed_geometries
        ],
    )


def test_clear_mosaic(spark, folder):
    expected = [
        (ZONE, WEST + 30, NORTH - 30, 2, 549, 30, 20, 2),
        (ZONE, WEST + 90, NORTH - 30, 2, 550, 30, 20, 1),
        (ZONE, WEST + 150, NORTH - 30, 1, 600, 30, 20, 1),
        (ZONE, WEST + 150, NORTH - 90, 2, 1000, 30, 20, 2),
    ]
    assert_same_rows(images.clear_mosaic(spark, folder), expected)


def test_landcover_area(spark, folder):
    scene_classes = [(1, 0), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3)]
    expected = [
        (scene_id, class_id, 1, 0.36, 1 / 3) for scene_id, class_id in scene_classes
    ]
    assert_same_rows(landcover.landcover_area(spark, folder), expected)


def test_band_histogram(spark, folder):
    histogram_df = statistics.band_histogram(spark, folder).filter(
        "band IN ('b03', 'b04')"
    )
    count_by_bin = {0: 4, 5: 1, 10: 1, 22: 2, 25: 1, 45: 1, 49: 1}
    red_bins = [
        ("b04", i, 100.0 + 20 * i, 120.0 + 20 * i, count_by_bin.get(i, 0))
        for i in range(50)
    ]
    assert_same_rows(histogram_df, [("b03", 0, 30.0, 30.0, 12), *red_bins])


def test_scene_cloud_fraction(spark, folder):
    expected = [(1, 6, 5, 1, 4, 20.0, 40.0), (2, 6, 6, 2, 3, 100 / 3, 10.0)]
    assert_same_rows(statistics.scene_cloud_fraction(spark, folder), expected)


def test_scene_retile(spark, folder):
    first_tile, second_tile = sorted(tiles.scene_retile(spark, folder).collect())
    assert (first_tile[:3], second_tile[:3]) == ((1, 0, 0), (2, 0, 0))
    assert first_tile[3:8] == (ZONE, WEST, NORTH - 3000, WEST + 3000, NORTH)
    value_by_index = {0: 100, 1: 200, 2: 600, 50: 300, 52: 1100}
    assert first_tile.cells == [value_by_index.get(index) for index in range(2500)]


def test_geometry_with_trailing_json_members_is_unparsable(spark, folder):
    expected = enumerate(["unparsable", "ok", "ok", "ok"])
    assert_same_rows(labels.label_validation(spark, folder), expected)


def test_centroids_of_self_intersecting_rings(spark, folder):
    # The first ring's edge cross products are -16 and 12; the second ring's sum to zero.
    expected = [
        (0, 12, None, None),
        (1, 12, 1.0, 2.0),
        (2, 12, 20 / 3, 7 / 3),
        (3, 12, 1.0, 1.0),
    ]
    assert_same_rows(sites.geometry_centroid(spark, folder), expected)
