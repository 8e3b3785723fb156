"""Test that warping shuffles little more than the packed input plus the compressed output."""

from pathlib import Path

import numpy as np

from tests import made_up
from tilewright.jobs.overviews import scene_overviews
from tilewright.plans.exports import WORLD_MERCATOR
from tilewright.schemas import PLACEMENT
from tilewright.sinks.geotiff import write_projected


def total_shuffle_bytes(spark):
    """Return the session's cumulative shuffle write size in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()


def total_tiff_bytes(folder):
    return sum(file.stat().st_size for file in Path(folder).rglob("*.tif"))


def test_reprojection_does_not_shuffle_partial_sums_or_warped_cells(spark, tmp_path):
    cells = np.random.default_rng(0).integers(1, 9000, (300, 300))
    tiles = made_up.make_dataframe(spark, "tiles", made_up.cut(1, {"b04": cells}, 32))
    tiles = tiles.select("scene_id", *PLACEMENT, "b04")
    bytes_before = total_shuffle_bytes(spark)
    write_projected(tiles, tmp_path, WORLD_MERCATOR, cell_type="float32")
    assert total_tiff_bytes(tmp_path) > 3 * cells.size
    assert (
        total_shuffle_bytes(spark) - bytes_before
        < total_tiff_bytes(tmp_path) + 5 * cells.size
    )


def test_overview_is_compressed_before_shuffle(spark, tmp_path):
    scene = made_up.make_scene(1)
    files = made_up.make_band_files(
        scene, made_up.make_landcover_layers(1, 40, 40).values()
    )
    source_dir = made_up.write_archive(
        tmp_path, scenes=[scene], raster_files=made_up.make_file_rows(files)
    )
    bytes_before = total_shuffle_bytes(spark)
    bins = scene_overviews(spark, source_dir, tmp_path / "output").collect()
    assert sum(row.n_cells for row in bins) > 60_000
    assert total_shuffle_bytes(spark) - bytes_before < 1.5 * total_tiff_bytes(tmp_path)
