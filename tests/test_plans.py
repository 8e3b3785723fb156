"""Tests that jobs avoid unnecessary decoding and shuffles, even when nothing can be broadcast."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tests import made_up
from tests.compare import get_executed_plan, count_shuffled_rows
from tilewright.formats.tiff_read import GeoTiff
from tilewright.jobs.overviews import scene_overviews
from tilewright.jobs.supervised import classify_land_cover
from tilewright.jobs.unsupervised import cluster_land_cover
from tilewright.operators.labels import burn_features
from tilewright.operators.statistics import summarize_tiles
from tilewright.schemas import LAYERS, TILE_KEY
from tilewright.sources.archive import Archive


@pytest.fixture(scope="module")
def wide_scenes(spark, tmp_path_factory):
    """Write one two-tile-wide scene per collection, with labels on the first tile only."""
    scenes = [made_up.make_scene(1, "sentinel2_l2a"), made_up.make_scene(2)]
    layers = made_up.make_landcover_layers(1, 20, 300).values()
    files = made_up.make_band_files(scenes[0], layers) | made_up.make_band_files(
        scenes[1], layers
    )
    return made_up.write_archive(
        tmp_path_factory.mktemp("wide"),
        scenes=scenes,
        raster_files=made_up.make_file_rows(files),
        label_files=made_up.label_files(),
    )


@pytest.mark.parametrize(
    ("job", "wanted"),
    [
        (classify_land_cover, {"0": 24, "256": 12}),
        (cluster_land_cover, {"0": 7, "256": 7}),
        (scene_overviews, {"0": 1, "256": 1, "written": 1}),
    ],
    ids=["supervised", "unsupervised", "overviews"],
)
def test_window_is_decoded_once_per_use(
    spark, wide_scenes, as_if_huge, tmp_path, monkeypatch, job, wanted
):
    log_path = str(tmp_path / "decoded")
    original_window = GeoTiff.window

    def log_and_decode(image, col, *args):
        with open(log_path, "a") as log_file:
            log_file.write(f"{col if image.cell_type == 'uint16' else 'written'}\n")
        return original_window(image, col, *args)

    # Library classes are pickled by value, so the patch also applies on executors.
    monkeypatch.setattr(GeoTiff, "window", log_and_decode)
    job(spark, wide_scenes, tmp_path).collect()
    assert Counter((tmp_path / "decoded").read_text().split()) == wanted


def test_read_windows_does_not_shuffle_before_decoding(spark, wide_scenes):
    archive = Archive(spark, wide_scenes)
    imagery = archive.imagery(verify=False)
    scene = imagery.audit(archive.scenes().filter("scene_id = 2"), ["B4"])
    window_columns = {
        "col": explode(lit([0, 9])),
        "row": lit(0),
        "cols": lit(5),
        "rows": lit(5),
    }
    windows = scene.withColumns(window_columns).withColumn("number", F.col("col"))
    plan = get_executed_plan(imagery.read_windows(windows, ["B4"], ["number"]))
    assert "Exchange hashpartitioning" not in plan.partition("MapInArrow")[2]


def test_tile_statistics_do_not_explode_cells_or_shuffle(spark):
    tiles = made_up.make_dataframe(
        spark, "tiles", made_up.cut(1, made_up.make_landcover_layers(0, 4, 4))
    )
    plan = get_executed_plan(summarize_tiles(tiles, LAYERS, TILE_KEY))
    assert "Exchange" not in plan and plan.count("Generate") == 1


def test_rasterization_shuffles_one_row_per_window_and_feature(spark, tmp_path):
    tiles = made_up.cut(1, made_up.make_landcover_layers(0, 32, 32))
    polygon = made_up.polygon(made_up.make_square(1.2, 1.2, 30))
    features = [{"feature_id": n, "id": n, "geometry": polygon} for n in range(3)]
    archive = Archive(
        spark, made_up.write_archive(tmp_path, tiles=tiles, label_polygons=features)
    )
    assert (
        count_shuffled_rows(burn_features(archive.tiles([]), archive.features()))
        == 4 * 3
    )
