"""Queries that visualise imagery: thumbnails, overviews and a cloud-free mosaic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilewright.functions.grid import width_and_height
from tilewright.functions.layers import layer_max, layer_min
from tilewright.jobs.overviews import (
    render_composites,
    scene_overviews,
    stretch_composites,
)
from tilewright.ml.presets import LAND_COVER_PALETTE, THRESHOLD_TREE
from tilewright.ml.trees import predict_class_layer
from tilewright.operators import ground
from tilewright.operators.joins import join_lookup
from tilewright.operators.render import class_image, read_palette, true_color_image
from tilewright.plans.common import TILE_VIEWS_SQL, Output
from tilewright.runtime import new_scratch_folder
from tilewright.schemas import COLORS, NEAR_INFRARED, QUALITY, RGB, TILE_KEY
from tilewright.sources.archive import Archive


def render_rgb(spark: SparkSession, folder: str) -> DataFrame:
    """Render a true-colour PNG per tile, with a per-scene min-max stretch and no cloud mask."""
    tiles = Archive(spark, folder).tiles(RGB)
    range_cols = [(f"{band}_lo", f"{band}_hi") for band in RGB]
    scene_ranges = tiles.groupBy("scene_id").agg(
        *[F.min(layer_min(band)).alias(low) for band, (low, _) in zip(RGB, range_cols)],
        *[
            F.max(layer_max(band)).alias(high)
            for band, (_, high) in zip(RGB, range_cols)
        ],
    )
    tiles_with_ranges = join_lookup(tiles, scene_ranges, ["scene_id"])
    rendered = tiles_with_ranges.withColumn("image", true_color_image(RGB, range_cols))
    return rendered.select(*TILE_KEY, *width_and_height(), "image.*")


def render_color_ramp(spark: SparkSession, folder: str) -> DataFrame:
    """Render each tile's quality classes as a PNG, using a shared palette."""
    archive = Archive(spark, folder)
    tiles = archive.tiles([QUALITY]).filter(col(QUALITY).isNotNull())
    image = class_image(QUALITY, read_palette(archive.table("class_colors")))
    return tiles.withColumn("image", image).select(
        *TILE_KEY, *width_and_height(), "image.*"
    )


def stretched_composite(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Write cloud-masked true-colour PNGs with a 3-97 percentile stretch, alongside class maps."""
    output = output or new_scratch_folder(spark, "stretched-composite")
    composites = render_composites(spark, folder, output)
    range_cols = [f"{color}_{bound}" for color in COLORS for bound in ("lo", "hi")]
    return composites.select(
        *TILE_KEY, *width_and_height(), "n_usable", *range_cols, "png"
    )


def landcover_thumbnails(spark: SparkSession, folder: str) -> DataFrame:
    """Render predicted land-cover and true-colour PNGs of each tile for visual inspection."""
    tiles = Archive(spark, folder).tiles([QUALITY, *RGB, NEAR_INFRARED])
    classified = tiles.withColumn("prediction", predict_class_layer(THRESHOLD_TREE))
    rendered = stretch_composites(
        classified, LAND_COVER_PALETTE, class_layer="prediction"
    )
    return rendered.select(*TILE_KEY, *width_and_height(), "png", "class_png")


def scene_overview(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Return the histogram of a 256x256 lon/lat overview of each Landsat scene's blue band."""
    output = output or new_scratch_folder(spark, "scene-overview")
    return scene_overviews(spark, folder, output)


def clear_mosaic(spark: SparkSession, folder: str) -> DataFrame:
    """Mosaic all dates, taking each cell's RGB from the least cloudy scene in which it is clear."""
    archive = Archive(spark, folder)
    mosaic = ground.build_clear_mosaic(
        archive.tiles([QUALITY, *RGB]), archive.scenes(), RGB
    )
    color_cols = [col(band).alias(color) for band, color in zip(RGB, COLORS)]
    return mosaic.select("crs", "x", "y", "scene_id", *color_cols, "n_scenes")


CLEAR_MOSAIC_SQL = f"""{TILE_VIEWS_SQL}
SELECT crs, x, y, scene_id, b04 AS red, b03 AS green, b02 AS blue,
       count(*) OVER (PARTITION BY crs, x, y) AS n_scenes
FROM cell LEFT JOIN (SELECT DISTINCT scene_id, eo_cloud_cover FROM scenes) USING (scene_id)
WHERE clear AND b04 IS NOT NULL AND b03 IS NOT NULL AND b02 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crs, x, y ORDER BY eo_cloud_cover NULLS LAST, scene_id) = 1
"""
