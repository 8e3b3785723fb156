"""Test that results are independent of tile, region and file boundaries."""

from datetime import timedelta

import numpy as np
import pytest

from tests import made_up
from tests.brute_force import geometry
from tests.brute_force import queries as brute_force
from tests.brute_force.images import read_tiff
from tests.brute_force.tables import centres
from tests.compare import assert_same_rows, run_sql
from tilewright.functions.grid import scene_position
from tilewright.operators.cells import explode_tiles
from tilewright.operators.patches import find_patches
from tilewright.operators.pyramid import build_pyramid
from tilewright.operators.smoothing import majority_filter
from tilewright.plans.exports import geotiff_write_any_crs
from tilewright.plans.landcover import LANDCOVER_CHANGE_SQL, landcover_change
from tilewright.schemas import PLACEMENT
from tilewright.sinks.geotiff import write_grids, write_projected, write_rasters
from tilewright.sinks.tables import read_table
from tilewright.sources.archive import Archive


def test_patches_merge_across_multiple_region_levels(spark):
    classes = np.random.default_rng(0).choice([1, 1, 1, 1, 2, 2, np.nan], (70, 90))
    # Add a serpentine patch that spans every row of regions.
    classes[::4], classes[1::8, -1], classes[2::8, -1], classes[3::8, -1] = 3, 3, 3, 3
    classes[5::8, 0] = classes[6::8, 0] = classes[7::8, 0] = 3
    tiles = made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, {"scl": classes}, 7, first=(2, 1))
    )
    patches = brute_force.flood_fill_patches(classes)
    expected = [(1, row + 7, col + 14, *rest) for row, col, *rest in patches]
    assert_same_rows(find_patches(tiles, "scl", region_side=5), expected)


def test_multi_shuffle_pyramid_matches_brute_force(spark, made_up_archive):
    tiles = Archive(spark, made_up_archive.folder).tiles(["b08"])
    cells = explode_tiles(build_pyramid(tiles, "b08", levels_per_shuffle=3)).dropna()
    levels = cells.select("scene_id", "level", *scene_position().values(), "b08")
    assert_same_rows(levels, brute_force.overview_pyramid(made_up_archive))


def test_landcover_change_matches_sql_across_batch_and_spatial_boundaries(
    spark, tmp_path
):
    tile_rows = []
    for scene_id in range(7):
        scene_kwargs = {
            "west": 655000.0 + 120 * scene_id,
            "day": made_up.JUNE_START - timedelta(scene_id // 2),
        }
        tile_rows += made_up.cut(
            scene_id,
            made_up.make_landcover_layers(scene_id, 3, 30),
            5 + scene_id,
            **scene_kwargs
        )
    folder = made_up.write_archive(tmp_path, tiles=tile_rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        assert_same_rows(
            landcover_change(spark, folder), run_sql(folder, LANDCOVER_CHANGE_SQL)[1]
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def _from_sinusoidal(x, y):
    return np.degrees(x / 6371007 / np.cos(y / 6371007)), np.degrees(y / 6371007)


def _to_sinusoidal(lon, lat):
    return 6371007 * np.radians(lon) * np.cos(np.radians(lat)), 6371007 * np.radians(
        lat
    )


@pytest.mark.parametrize(
    ("source", "target", "back"),
    [
        (
            made_up.SINUSOIDAL,
            "EPSG:3857",
            lambda x, y: _to_sinusoidal(*geometry.from_web_mercator(x, y)),
        ),
        (
            made_up.ZONE,
            made_up.SINUSOIDAL,
            lambda x, y: geometry.to_utm(*_from_sinusoidal(x, y), made_up.ZONE),
        ),
    ],
    ids=["from sinusoidal", "to sinusoidal"],
)
def test_reprojection_preserves_linear_gradient(spark, tmp_path, source, target, back):
    rows, cols = np.indices((90, 280))
    layers = {
        "scl": (rows // 3 + cols // 5) % 2 * 4 + 2,
        "b04": 100 + 3 * cols + 7 * rows,
    }
    tile_rows = made_up.cut(1, layers, 32, source) + made_up.cut(
        2, layers, 256, "+proj=robin"
    )
    tiles = made_up.make_dataframe(spark, "tiles", tile_rows).drop(
        *set(made_up.LAYERS) - set(layers)
    )
    write_projected(tiles, tmp_path, target, nearest=["scl"])

    image = read_tiff((tmp_path / "1.tif").read_bytes())
    x, y = back(*centres(image.extent, image.width, image.height))
    col = (x - made_up.WEST) / 60
    row = (made_up.NORTH - y) / 60
    in_bounds = (col > 0) & (col < 280) & (row > 0) & (row < 90)
    assert in_bounds.sum() == pytest.approx(90 * 280, rel=0.02)
    gradient = 100 + 3 * (col - 0.5).clip(0, 279) + 7 * (row - 0.5).clip(0, 89)
    classes = (row // 3 + col // 5) % 2 * 4 + 2
    np.testing.assert_allclose(
        image.cells, np.where(in_bounds, [classes, gradient], np.nan), atol=1e-4
    )
    assert [
        scene.scene_id
        for scene in read_table(spark, tmp_path / "_skipped_scenes").collect()
    ] == [2]


def test_mosaic_prefers_lowest_scene_id_where_scenes_overlap(spark, tmp_path):
    first = np.full((20, 200), 100)
    second = np.full((20, 200), 200)
    first[5, 150] = 0
    tile_rows = made_up.cut(1, {"b04": first}) + made_up.cut(
        2, {"b04": second}, west=606000.0
    )
    columns = ["scene_id", *PLACEMENT, "b04"]
    write_projected(
        made_up.make_dataframe(spark, "tiles", tile_rows).select(*columns),
        tmp_path,
        merge=True,
    )
    expected = np.hstack([np.where(first == 0, 200, first), second[:, 100:]])
    np.testing.assert_allclose(
        read_tiff((tmp_path / "mosaic.tif").read_bytes()).cells[0], expected
    )

    mixed_crs_tiles = made_up.make_dataframe(
        spark, "tiles", tile_rows + made_up.cut(3, {"b04": first}, crs="EPSG:32634")
    )
    with pytest.raises(ValueError, match="one coordinate system"):
        write_projected(mixed_crs_tiles.select(*columns), tmp_path, merge=True)


def test_every_scene_is_exported_in_world_mercator(spark, archive):
    rows = geotiff_write_any_crs(spark, archive.folder).collect()
    exported = {(row.scene_id, row.band): row for row in rows}
    for raster in archive.rasters(made_up.LAYERS):
        for band, cells in zip(made_up.LAYERS, raster.cells):
            row, data = exported.pop((raster.scene_id, band)), cells[~np.isnan(cells)]
            assert row.crs.startswith("+proj=merc")
            assert row.n_data + row.n_nodata == row.width * row.height
            assert row.n_data >= 0.9 * len(data) - 9
            if row.n_data:
                assert data.min() <= row.cell_min <= row.cell_max <= data.max()
    assert not exported


def test_large_raster_is_split_into_aligned_part_files(spark, tmp_path):
    red = made_up.make_landcover_layers(0, 300, 600)["b04"]
    tiles = made_up.make_dataframe(spark, "tiles", made_up.cut(1, {"b04": red}, 100))
    assert write_rasters(tiles, tmp_path, ["b04", "b03"], part_blocks=1).count() == 6
    reassembled = np.full(red.shape, -1.0)
    for image in (read_tiff(path.read_bytes()) for path in tmp_path.glob("*.tif")):
        col = (image.extent[0] - made_up.WEST) / 60
        row = (made_up.NORTH - image.extent[3]) / 60
        reassembled[int(row) :, int(col) :][: image.height, : image.width] = (
            image.cells[0]
        )
        assert np.isnan(image.cells[1]).all()
        assert [image.fields[tag] for tag in (322, 323, 284)] == [(256,), (256,), (2,)]
        assert image.tags == [(1, "BAND_NAME", "b04"), (2, "BAND_NAME", "b03")]
        assert (image.crs, image.cell_type, image.no_data) == (
            made_up.ZONE,
            "uint16",
            "0",
        )
    np.testing.assert_array_equal(np.nan_to_num(reassembled), red)


def test_part_files_share_cell_type_and_nodata_value(spark, tmp_path):
    red = np.full((2, 600), 7)
    red[0, -2:] = 0, 65535
    tiles = made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, {"b04": red}, 100, no_data=None)
    )
    write_rasters(tiles, tmp_path, ["b04"], part_blocks=1)
    images = [read_tiff(path.read_bytes()) for path in tmp_path.glob("*.tif")]
    assert [(image.cell_type, image.no_data) for image in images] == [
        ("int32", str(-(2**31)))
    ] * 3


def test_sparse_multi_region_scene_is_written_to_single_file(spark, tmp_path):
    corner = made_up.make_landcover_layers(0, 130, 2200)["b04"]
    expected = np.full((2230, 6600), np.nan)
    expected[:130, :2200] = expected[2100:, 4400:] = np.where(corner, corner, np.nan)
    tile_groups = [
        made_up.cut(1, {"b04": corner}, 100, first=offset)
        for offset in ((3, 1), (47, 22))
    ]
    write_rasters(
        made_up.make_dataframe(spark, "tiles", sum(tile_groups, [])), tmp_path, ["b04"]
    )
    (image,) = [read_tiff(path.read_bytes()) for path in tmp_path.glob("*.tif")]
    np.testing.assert_array_equal(image.cells[0], expected)
    assert image.extent[::3] == (made_up.WEST + 300 * 60, made_up.NORTH - 100 * 60)


def test_explicit_cell_type_writes_single_file_or_raises_on_overflow(spark, tmp_path):
    layers = made_up.make_landcover_layers(0, 3, 4200)
    tiles = made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, layers, 256, no_data=None)
    )
    assert write_grids(tiles, tmp_path, "int8", ["scl"]).count() == 1
    image = read_tiff((tmp_path / "1.tif").read_bytes())
    np.testing.assert_array_equal(image.cells[0], layers["scl"])
    with pytest.raises(Exception, match="does not fit int8"):
        write_grids(tiles, tmp_path, "int8", ["b04"])


@pytest.mark.parametrize(("tile_size", "region_side"), [(1, 1), (2, 4), (16, 2048)])
def test_smoothing_is_independent_of_tile_and_region_size(
    spark, tile_size, region_side
):
    nodata = np.nan
    classes = np.array([[1, 1, 2, 2, nodata], [1, 3, 2, 5, nodata], [2, 2, 1, 1, 4]])
    expected = np.array([[1, 1, 2, 2, nodata], [1, 1, 2, 2, nodata], [2, 2, 1, 1, 4]])
    tiles = made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, {"scl": classes}, tile_size)
    )
    smoothed = majority_filter(tiles, "scl", region_side)
    cells = explode_tiles(smoothed).select(*scene_position().values(), "scl").dropna()
    assert_same_rows(
        cells, [(c, r, expected[r, c]) for r, c in np.argwhere(expected > 0)]
    )
    assert sum(tile.n_changed for tile in smoothed.collect()) == 2
