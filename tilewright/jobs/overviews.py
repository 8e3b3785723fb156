"""Imagery previews: lon/lat overviews with histograms, and contrast-stretched thumbnails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilewright.functions.crs import LONLAT_CODE
from tilewright.jobs.scenes import filter_usable_scenes
from tilewright.operators.catalog import LANDSAT_8, SceneSearch
from tilewright.operators.cells import explode_tiles, filter_usable_cells
from tilewright.operators.render import (
    Palette,
    class_image,
    read_palette,
    true_color_image,
)
from tilewright.operators.resample import warp_with_targets
from tilewright.operators.statistics import cell_value_counts, quantiles
from tilewright.operators.targets import projected_grids
from tilewright.runtime import materialize
from tilewright.schemas import COLORS, QUALITY, RGB, TILE_KEY
from tilewright.sinks.geotiff import compute_file_histograms, write_grids
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive


def scene_overviews(
    spark: SparkSession,
    source: str,
    output: str,
    collection: str = LANDSAT_8,
    band: str = "B2",
    dims: tuple[int, int] = (256, 256),
    bins: int = 50,
) -> DataFrame:
    """Write one band of each UTM scene as a downsampled lon/lat GeoTIFF and return the histograms.

    Writes ``overviews``, a ``histograms`` table computed from the written files, and a report of
    skipped scenes.
    """
    archive = Archive(spark, source)
    layer = band.lower()
    imagery = archive.imagery()
    catalog = archive.scenes(SceneSearch(collection))
    report_path = f"{output}/reports/skipped_scenes"
    usable_scenes = filter_usable_scenes(
        imagery, catalog, [band], report_path, utm_only=True
    )
    target_grids = projected_grids(usable_scenes, LONLAT_CODE, dims, points_per_edge=2)
    scenes_with_targets = materialize(usable_scenes.join(target_grids, "scene_id"))
    tiles = imagery.read_tiles(scenes_with_targets, [band], keep=["bounds", "target"])
    warped_tiles = warp_with_targets(tiles, scenes_with_targets, [layer])
    manifest = write_grids(warped_tiles, f"{output}/overviews", "float32", aligned=True)
    histograms = (
        compute_file_histograms(manifest, bins).select("*", "extent.*").drop("extent")
    )
    return write_table(histograms, f"{output}/histograms")


def stretch_composites(
    tiles: DataFrame,
    palette: Palette,
    class_layer: str = QUALITY,
    stretch_quantiles: tuple[float, float] = (0.03, 0.97),
) -> DataFrame:
    """Render a true-colour ``png`` and a ``class_png`` of ``class_layer`` for each tile.

    Tiles with no clear cells are dropped. The contrast stretch uses two quantiles computed over the
    clear cells of all tiles, so the thumbnails are comparable.
    """
    usable_cells = filter_usable_cells(explode_tiles(tiles, [QUALITY, *RGB]), RGB)
    band_quantiles = quantiles(
        cell_value_counts(usable_cells, RGB),
        ["band"],
        dict(zip(("lo", "hi"), stretch_quantiles)),
    )
    bounds_by_band = {row.band: row for row in band_quantiles.collect()}
    bound_columns = {
        f"{color}_{bound}": lit(
            bounds_by_band[band][bound] if bounds_by_band else None
        ).cast("int")
        for band, color in zip(RGB, COLORS)
        for bound in ("lo", "hi")
    }
    stretch_ranges = [(f"{color}_lo", f"{color}_hi") for color in COLORS]
    rendered_tiles = tiles.withColumns(bound_columns).select(
        *TILE_KEY,
        "dims",
        *bound_columns,
        true_color_image(RGB, stretch_ranges, QUALITY).alias("image"),
        class_image(class_layer, palette).png.alias("class_png"),
    )
    composites = rendered_tiles.withColumns(
        {"n_usable": col("image.n_opaque"), "png": col("image.png")}
    )
    return composites.filter(col("n_usable") > 0).drop("image")


def render_composites(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write an archive's contrast-stretched thumbnails and class maps to ``composites``."""
    archive = Archive(spark, source)
    tiles = archive.tiles([QUALITY, *RGB])
    palette = read_palette(archive.table("class_colors"))
    return write_table(stretch_composites(tiles, palette), f"{output}/composites")
