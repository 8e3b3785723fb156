"""Export an archive's tile table as GeoTIFF files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tilewright.functions.columns import any_of
from tilewright.functions.crs import is_utm
from tilewright.functions.layers import has_data
from tilewright.runtime import run_concurrently
from tilewright.schemas import LAYERS, QUALITY, RGB, WINDOW
from tilewright.sinks.chips import chip_path, write_chips
from tilewright.sinks.geotiff import max_part_blocks, write_projected, write_rasters
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive


def export_scenes(
    spark: SparkSession, source: str, output: str, layers: Sequence[str] = LAYERS
) -> DataFrame:
    """Write each UTM scene at full resolution on its native grid and return the manifest.

    Scenes that might be too large for one file are split into parts. Non-UTM scenes are listed in
    ``_skipped_scenes``.
    """
    archive = Archive(spark, source)
    non_utm_scenes = (
        archive.tiles([]).filter(~is_utm("crs")).select("scene_id", "crs").distinct()
    )
    tiles = archive.tiles(layers).filter(is_utm("crs"))
    manifest, _ = run_concurrently(
        spark,
        lambda: write_rasters(tiles, output, part_blocks=max_part_blocks(len(layers))),
        lambda: write_table(non_utm_scenes, f"{output}/_skipped_scenes"),
    )
    return manifest


def export_projected(
    spark: SparkSession,
    source: str,
    output: str,
    layers: Sequence[str] = RGB,
    crs: str | None = None,
    dims: tuple[int, int] | None = None,
    merge: bool = False,
) -> DataFrame:
    """Write each scene reprojected, resized or both, and return the manifest.

    Bands use bilinear resampling and quality classes use nearest neighbour. With ``merge``, all
    scenes are mosaicked into one raster.
    """
    tiles = Archive(spark, source).tiles(layers)
    return write_projected(
        tiles, output, crs, dims, [QUALITY], cell_type="float32", merge=merge
    )


def export_tiles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each UTM tile with RGB data to ``<scene_id>/<tile_row>_<tile_col>.tif``.

    Rerunning an interrupted export resumes it and keeps the completed files. Returns the index.
    """
    tiles = (
        Archive(spark, source)
        .tiles(RGB)
        .filter(is_utm("crs") & any_of(map(has_data, RGB)))
    )
    path = chip_path("scene_id", concat_ws("_", "tile_row", "tile_col")).alias("path")
    chips = tiles.select(path, "scene_id", "datetime", *WINDOW, *RGB)
    return write_chips(chips, output, tags=["scene_id", "datetime"], rgb=True)
