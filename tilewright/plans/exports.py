"""Queries that write GeoTIFF files, then read them back and summarise their contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    try_element_at,
)

from tilewright.functions.columns import floor_div
from tilewright.functions.crs import WEB_MERCATOR_CODE, is_utm
from tilewright.functions.grid import scene_position, width_and_height
from tilewright.functions.layers import layer_sum
from tilewright.jobs.export import export_projected, export_scenes, export_tiles
from tilewright.ml.presets import THRESHOLD_TREE
from tilewright.ml.trees import tree_bands, predict_class_layer
from tilewright.operators.cells import explode_tiles
from tilewright.operators.resample import warp, warp_mosaic
from tilewright.operators.statistics import summarize
from tilewright.operators.targets import scene_rasters, downsampled_grids, zone_grids
from tilewright.plans.common import IS_UTM_SQL, TILE_VIEWS_SQL, Output
from tilewright.runtime import new_scratch_folder
from tilewright.schemas import BLUE, COLORS, GREEN, LAYERS, QUALITY, RED, RGB
from tilewright.sinks.chips import read_chips
from tilewright.sinks.geotiff import read_back, write_grids, describe_written_rasters
from tilewright.sources.archive import Archive

WORLD_MERCATOR = "+proj=merc +lon_0=0 +datum=WGS84 +units=m +no_defs"
ZONE_OVERVIEW_DIMS = (558, 507)

# The bounding box of each UTM scene's tiles, in map and cell coordinates.
_RASTER_VIEW_SQL = f"""
raster AS (
    SELECT scene_id, crs, min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax,
           max(ymax) AS ymax, min(scene_col) AS first_col, min(scene_row) AS first_row,
           max(scene_col) - min(scene_col) + 1 AS width,
           max(scene_row) - min(scene_row) + 1 AS height
    FROM cell WHERE {IS_UTM_SQL} GROUP BY scene_id, crs)"""


def geotiff_write(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Write each scene's red band as a full-resolution GeoTIFF and return cell checksums."""
    output = output or new_scratch_folder(spark, "geotiff-write")
    manifest = export_scenes(spark, folder, output, [RED])
    cells = explode_tiles(read_back(manifest, [RED], "int")).withColumns(
        scene_position()
    )
    red = coalesce(RED, lit(0)).cast("bigint")
    checksums = cells.groupBy("scene_id").agg(
        count(RED).alias("n_data"),
        F.sum(red).alias("cell_sum"),
        F.sum(red * col("scene_col")).alias("col_moment"),
        F.sum(red * col("scene_row")).alias("row_moment"),
    )
    # Make the moments relative to the raster origin, which may differ from the grid origin.
    moments = [
        (col(f"{axis}_moment") - col("cell_sum") * col(axis)).alias(f"{axis}_moment")
        for axis in ("col", "row")
    ]
    rasters = describe_written_rasters(manifest).join(checksums, "scene_id")
    return rasters.select(
        "scene_id",
        "crs",
        "extent.*",
        *width_and_height(),
        "n_data",
        "cell_sum",
        *moments,
    )


GEOTIFF_WRITE_SQL = f"""{TILE_VIEWS_SQL}, {_RASTER_VIEW_SQL}
SELECT raster.* EXCLUDE (first_col, first_row), count(b04) AS n_data,
       coalesce(sum(b04), 0)::BIGINT AS cell_sum,
       coalesce(sum(b04::BIGINT * (scene_col - first_col)), 0)::BIGINT AS col_moment,
       coalesce(sum(b04::BIGINT * (scene_row - first_row)), 0)::BIGINT AS row_moment
FROM raster JOIN cell USING (scene_id) GROUP BY ALL
"""


def geotiff_write_multiband(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Write each scene's layers as named bands of one GeoTIFF and return per-band statistics."""
    output = output or new_scratch_folder(spark, "geotiff-write-multiband")
    manifest = export_scenes(spark, folder, output, LAYERS)
    summary = summarize(read_back(manifest, LAYERS, "int"), LAYERS, ["scene_id"])
    bands = describe_written_rasters(manifest).select(
        "scene_id", "dims", posexplode("band_names").alias("index", "band")
    )
    return bands.join(summary, ["scene_id", "band"]).select(
        "scene_id",
        (col("index") + 1).alias("band"),
        col("band").alias("band_name"),
        *width_and_height(),
        "n_data",
        "cell_sum",
        "cell_min",
        "cell_max",
    )


GEOTIFF_WRITE_MULTIBAND_SQL = f"""{TILE_VIEWS_SQL}, {_RASTER_VIEW_SQL}
SELECT scene_id, list_position({list(LAYERS)}, band_name) AS band, band_name,
       raster.width, raster.height, count(value) AS n_data,
       coalesce(sum(value), 0)::BIGINT AS cell_sum, min(value) AS cell_min, max(value) AS cell_max
FROM raster JOIN (FROM cell UNPIVOT INCLUDE NULLS (value FOR band_name IN ({", ".join(LAYERS)})))
    USING (scene_id)
GROUP BY ALL
"""


def geotiff_write_overview(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Write each UTM scene as an RGB GeoTIFF downsampled 4x per axis and return its cells."""
    output = output or new_scratch_folder(spark, "geotiff-write-overview")
    band_aliases = {RED: "red", GREEN: "grn", BLUE: "blu"}
    tiles = (
        Archive(spark, folder)
        .tiles(RGB)
        .filter(is_utm("crs"))
        .withColumnsRenamed(band_aliases)
    )
    colors = list(band_aliases.values())
    downsampled = warp(tiles, downsampled_grids(scene_rasters(tiles), 4), colors)
    manifest = write_grids(downsampled, output, aligned=True)
    position = scene_position()
    return explode_tiles(read_back(manifest, colors)).select(
        "scene_id",
        position["scene_col"].alias("out_col"),
        position["scene_row"].alias("out_row"),
        *colors,
    )


GEOTIFF_WRITE_OVERVIEW_SQL = f"""{TILE_VIEWS_SQL}, {_RASTER_VIEW_SQL},
target AS (
    SELECT scene_id, out_col::INT AS out_col, out_row::INT AS out_row,
           first_col + (out_col + 0.5) * width / greatest(width // 4, 1) - 0.5 AS u,
           first_row + (out_row + 0.5) * height / greatest(height // 4, 1) - 0.5 AS v
    FROM (SELECT *, unnest(range(greatest(width // 4, 1))) AS out_col
          FROM (SELECT *, unnest(range(greatest(height // 4, 1))) AS out_row FROM raster))),
neighbour AS (
    SELECT *, floor(u)::INT + corner % 2 AS scene_col, floor(v)::INT + corner // 2 AS scene_row,
           (1 - abs(u - scene_col)) * (1 - abs(v - scene_row)) AS w
    FROM (SELECT *, unnest(range(4)) AS corner FROM target)),
total AS (
    SELECT scene_id, out_col, out_row,
           sum(w * b04) AS r, sum(w) FILTER (b04 IS NOT NULL) AS rw,
           sum(w * b03) AS g, sum(w) FILTER (b03 IS NOT NULL) AS gw,
           sum(w * b02) AS b, sum(w) FILTER (b02 IS NOT NULL) AS bw
    FROM neighbour LEFT JOIN cell USING (scene_id, scene_col, scene_row) GROUP BY ALL)
SELECT scene_id, out_col, out_row, if(rw >= 1e-6, r / rw, NULL) AS red,
       if(gw >= 1e-6, g / gw, NULL) AS grn, if(bw >= 1e-6, b / bw, NULL) AS blu
FROM total
"""


def geotiff_write_any_crs(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Reproject each scene from any CRS to a World Mercator GeoTIFF and return band statistics."""
    output = output or new_scratch_folder(spark, "geotiff-write-any-crs")
    manifest = export_projected(spark, folder, output, LAYERS, WORLD_MERCATOR)
    summary = summarize(read_back(manifest, LAYERS), LAYERS, ["scene_id"])
    rasters = describe_written_rasters(manifest).select(
        "scene_id", "crs", "extent.*", *width_and_height()
    )
    return rasters.join(summary, "scene_id")


def overview_raster(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Write a Web Mercator GeoTIFF mosaic per UTM zone and return statistics per 32x32 block."""
    output = output or new_scratch_folder(spark, "overview-raster")
    tiles = Archive(spark, folder).tiles([RED]).filter(is_utm("crs"))
    grids = zone_grids(tiles, WEB_MERCATOR_CODE, ZONE_OVERVIEW_DIMS)
    manifest = write_grids(warp_mosaic(tiles, grids, [RED]), output, raster="mosaic")
    cells = explode_tiles(read_back(manifest, [RED])).filter(col(RED).isNotNull())
    position = scene_position()
    return cells.groupBy(
        col("mosaic").alias("crs"),
        floor_div(position["scene_col"], 32).alias("block_col"),
        floor_div(position["scene_row"], 32).alias("block_row"),
    ).agg(count("*").alias("n_data"), avg(RED).alias("mean_value"))


def landcover_overview(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Write a Web Mercator land-cover mosaic per UTM zone and return cell counts per class.

    Nearest-neighbour resampling avoids interpolating class codes. Later scenes fill cloud gaps.
    """
    output = output or new_scratch_folder(spark, "landcover-overview")
    tiles = Archive(spark, folder).tiles([QUALITY, *tree_bands(THRESHOLD_TREE)])
    classified = tiles.withColumn("prediction", predict_class_layer(THRESHOLD_TREE))
    grids = zone_grids(tiles, WEB_MERCATOR_CODE, ZONE_OVERVIEW_DIMS)
    layers = ["prediction"]
    mosaics = warp_mosaic(classified, grids, layers, nearest=layers)
    manifest = write_grids(mosaics, output, "int8", raster="mosaic")
    cells = explode_tiles(read_back(manifest, layers, "int")).filter(
        col("prediction").isNotNull()
    )
    by_class = cells.groupBy(col("mosaic").alias("crs"), "prediction")
    return by_class.agg(count("*").alias("n_cells"))


def tile_files_export(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Write one GeoTIFF per UTM tile that has RGB data and return per-band checksums."""
    output = output or new_scratch_folder(spark, "tile-files-export")
    index = export_tiles(spark, folder, output)
    return read_chips(index.select("path"), output, COLORS, "int").select(
        "path",
        col("tags")["scene_id"].cast("bigint").alias("scene_id"),
        try_element_at("tags", lit("datetime")).cast("timestamp_ntz").alias("datetime"),
        "crs",
        "extent.*",
        *[layer_sum(color, "bigint").alias(f"{color}_sum") for color in COLORS],
    )


TILE_FILES_EXPORT_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id || '/' || tile_row || '_' || tile_col || '.tif' AS path, scene_id, datetime, crs,
       xmin, ymin, xmax, ymax, coalesce(list_sum(b04), 0)::BIGINT AS red_sum,
       coalesce(list_sum(b03), 0)::BIGINT AS green_sum,
       coalesce(list_sum(b02), 0)::BIGINT AS blue_sum
FROM tile WHERE {IS_UTM_SQL} AND coalesce(list_max(b04), list_max(b03), list_max(b02)) IS NOT NULL
"""
