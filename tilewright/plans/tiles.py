"""Queries that describe, filter, transform and reshape tiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from tilewright.functions import layers, quality
from tilewright.functions.crs import LONLAT_CODE, WEB_MERCATOR_CODE, crs_code, is_utm
from tilewright.functions.grid import (
    cell_centre,
    cell_size,
    make_extent,
    scene_position,
    union_extent,
    width_and_height,
)
from tilewright.functions.shapes import projected_outline
from tilewright.functions.topology import meets_extent
from tilewright.operators.catalog import EARLY_JUNE_LANDSAT
from tilewright.operators.cells import assemble_tiles, explode_tiles
from tilewright.operators.joins import join_lookup
from tilewright.operators.pyramid import build_pyramid
from tilewright.operators.regions import retile
from tilewright.operators.sketches import exact_quantiles
from tilewright.plans.common import (
    CRS_CODE_SQL,
    IS_UTM_SQL,
    PIXEL_VIEWS_SQL,
    TILE_VIEWS_SQL,
    count_non_null,
)
from tilewright.schemas import (
    CELL_KEY,
    COLORS,
    LAYERS,
    NEAR_INFRARED,
    QUALITY,
    RED,
    RGB,
    TILE_KEY,
    WINDOW,
)
from tilewright.sources.archive import Archive

# Bounding box (west, south, east, north) that exports are restricted to.
EXPORT_AREA = (-100.0, -30.0, 11.25, 60.0)


def tile_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Build a spatial index of the tile table without reading cell data."""
    present_layers = array(*[when(col(name).cols.isNotNull(), name) for name in LAYERS])
    archive = Archive(spark, folder)
    layer_names = array_compact(present_layers).alias("layers")
    metadata = archive.table("tiles").select(*TILE_KEY, *WINDOW, layer_names)
    tiles = (
        archive.distinct("tiles", metadata, TILE_KEY)
        .withColumn("crs", crs_code("crs"))
        .withColumn("bounds", projected_outline(LONLAT_CODE).bbox)
    )
    bound_aliases = {"xmin": "west", "ymin": "south", "xmax": "east", "ymax": "north"}
    return tiles.select(
        *TILE_KEY,
        "crs",
        "extent.*",
        *width_and_height(),
        cell_size()[0].alias("cell_width"),
        "layers",
        *[col("bounds")[field].alias(alias) for field, alias in bound_aliases.items()],
    )


def crs_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct CRSs in the tile table, to check whether it can be treated as one grid."""
    tiles = Archive(spark, folder).table("tiles").select(*TILE_KEY, "crs").distinct()
    scene_counts = tiles.groupBy(col("crs").alias("spelling"), "scene_id").count()
    crs_counts = scene_counts.groupBy(crs_code("spelling").alias("crs")).agg(
        count_distinct("spelling").alias("n_spellings"),
        count_distinct("scene_id").alias("n_scenes"),
        F.sum("count").alias("n_tiles"),
    )
    return crs_counts.select(
        "crs", is_utm("crs").alias("is_utm"), *crs_counts.columns[1:]
    )


CRS_DISTINCT_SQL = f"""
SELECT crs, {IS_UTM_SQL} AS is_utm, count(DISTINCT spelling) AS n_spellings,
       count(DISTINCT scene_id) AS n_scenes,
       count(DISTINCT (scene_id, tile_col, tile_row)) AS n_tiles
FROM (SELECT scene_id, tile_col, tile_row, crs AS spelling, {CRS_CODE_SQL} AS crs FROM tiles)
GROUP BY crs
"""


def extent_reprojected(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scene's bounding box in Web Mercator, or null outside the UTM zones."""
    tiles = Archive(spark, folder).tiles([])
    bboxes = tiles.select(
        "scene_id", projected_outline(WEB_MERCATOR_CODE).bbox.alias("box")
    )
    scenes = bboxes.groupBy("scene_id").agg(
        count("*").alias("n_tiles"), union_extent("box").alias("box")
    )
    return scenes.select("scene_id", "n_tiles", "box.*")


def tile_space_time_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tiles from early June whose footprint intersects the export area."""
    tiles = Archive(spark, folder).tiles([], where=EARLY_JUNE_LANDSAT.in_dates())
    intersecting_tiles = (
        tiles.withColumn("outline", explode(array(projected_outline(LONLAT_CODE))))
        .withColumn("area", make_extent(*map(lit, EXPORT_AREA)))
        .filter(meets_extent("outline", "area"))
    )
    return intersecting_tiles.select(*TILE_KEY, "datetime", "crs", "extent.*")


def rgb_tile_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the RGB bands, aliased by colour, of tiles with at least one positive red value."""
    tiles = Archive(spark, folder).tiles(RGB).filter(layers.layer_max(RED) > 0)
    color_columns = [
        layers.cells(band).alias(color) for band, color in zip(RGB, COLORS)
    ]
    return tiles.select(*TILE_KEY, *width_and_height(), *color_columns)


RGB_TILE_FILTER_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, tile_col, tile_row, width, height, b04 AS red, b03 AS green, b02 AS blue
FROM tile WHERE list_max(b04) > 0
"""


def cloud_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Build a mask for each tile that is NoData on cloudy, defective and missing cells."""
    tiles = Archive(spark, folder).tiles([QUALITY])
    masks = tiles.select(
        *TILE_KEY, *width_and_height(), quality.cloud_mask().cells.alias("mask")
    )
    return masks.withColumn("n_clear", count_non_null("mask"))


CLOUD_MASK_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, tile_col, tile_row, width, height,
       list(if(clear, 0, NULL) ORDER BY place) AS mask, count(*) FILTER (clear) AS n_clear
FROM cell GROUP BY ALL
"""


def tile_convert_type(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the red band to uint8 with 255 as NoData, and count the cells lost in conversion."""
    tiles = Archive(spark, folder).tiles([RED]).filter(col(RED).isNotNull())
    red_uint8 = layers.with_no_data(
        layers.convert_cell_type(RED, "uint8", divisor=20), 255
    )
    return tiles.withColumn("narrow", red_uint8).select(
        *TILE_KEY,
        "narrow.cell_type",
        "narrow.no_data",
        "narrow.cells",
        (layers.data_count(RED) - count_non_null("narrow.cells")).alias("n_lost"),
    )


TILE_CONVERT_TYPE_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, tile_col, tile_row, 'uint8' AS cell_type, 255 AS no_data,
       list(narrow ORDER BY place) AS cells, count(b04) - count(narrow) AS n_lost
FROM (SELECT *, if(trunc(b04 / 20) BETWEEN 0 AND 254, trunc(b04 / 20), NULL)::INT AS narrow
      FROM cell)
SEMI JOIN (FROM tile WHERE b04 IS NOT NULL) USING (scene_id, tile_col, tile_row)
GROUP BY scene_id, tile_col, tile_row
"""


def tile_clamp(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp the red band to its scene's exact 3rd-97th percentiles to remove glare and shadow."""
    tiles = Archive(spark, folder).tiles([RED]).filter(col(RED).isNotNull())
    bounds = exact_quantiles(tiles, [RED], {"lo": 0.03, "hi": 0.97}, ["scene_id"])
    clamped = layers.clamp(RED, col("lo"), col("hi")).cells.alias("cells")
    return join_lookup(tiles, bounds, ["scene_id"], "left").select(
        *TILE_KEY, "lo", "hi", clamped
    )


TILE_CLAMP_SQL = f"""{TILE_VIEWS_SQL},
bounds AS (
    SELECT scene_id, list(b04 ORDER BY b04)[(3 * count(*) + 99) // 100] AS lo,
           list(b04 ORDER BY b04)[(97 * count(*) + 99) // 100] AS hi
    FROM cell WHERE b04 IS NOT NULL GROUP BY scene_id)
SELECT scene_id, tile_col, tile_row, lo, hi,
       [CASE WHEN v < lo THEN lo WHEN v > hi THEN hi ELSE v END FOR v IN b04] AS cells
FROM tile LEFT JOIN bounds USING (scene_id) WHERE b04 IS NOT NULL
"""


def tile_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Explode tiles into one row per cell, with its position and its value in every layer."""
    cells = explode_tiles(Archive(spark, folder).tiles()).withColumns(cell_centre())
    return cells.select(*CELL_KEY, "x", "y", *LAYERS)


TILE_EXPLODE_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, tile_col, tile_row, column_index, row_index, x, y, {", ".join(LAYERS)} FROM cell
"""


def tile_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble per-cell rows into georeferenced tiles with RGB and label layers."""
    aliases = dict(zip(RGB, ("red", "grn", "blu")), label="label")
    return assemble_tiles(Archive(spark, folder).table("pixels"), list(aliases)).select(
        *TILE_KEY,
        crs_code("crs").alias("crs"),
        "extent.*",
        *width_and_height(),
        *[col(layer).cells.alias(alias) for layer, alias in aliases.items()],
    )


TILE_ASSEMBLE_SQL = f"""{PIXEL_VIEWS_SQL},
slot AS (
    SELECT *, unnest(range(width * height)) AS place
    FROM (SELECT DISTINCT scene_id, tile_col, tile_row, {CRS_CODE_SQL} AS crs, extent.*,
                 dims.cols AS width, dims.rows AS height FROM pixel))
SELECT scene_id, tile_col, tile_row, slot.crs, xmin, ymin, xmax, ymax, width, height,
       list(b04 ORDER BY place) AS red, list(b03 ORDER BY place) AS grn,
       list(b02 ORDER BY place) AS blu, list(label ORDER BY place) AS label
FROM slot LEFT JOIN (SELECT *, row_index * dims.cols + column_index AS place FROM pixel)
    USING (scene_id, tile_col, tile_row, place)
GROUP BY ALL
"""


def scene_retile(spark: SparkSession, folder: str) -> DataFrame:
    """Retile the red band of scenes with mixed tile sizes into tiles of 50x50 cells."""
    return retile(Archive(spark, folder).tiles([RED]), [RED], 50).select(
        "scene_id",
        col("tile_col").alias("new_col"),
        col("tile_row").alias("new_row"),
        "crs",
        "extent.*",
        col(RED).cells.alias("cells"),
    )


SCENE_RETILE_SQL = f"""{TILE_VIEWS_SQL},
moved AS (
    SELECT scene_id, scene_col // 50 AS new_col, scene_row // 50 AS new_row, crs, b04,
           scene_row % 50 * 50 + scene_col % 50 AS place, (xmax - xmin) / width AS side,
           x - (scene_col % 50 + 0.5) * side AS west, y + (scene_row % 50 + 0.5) * side AS north
    FROM cell WHERE b04 IS NOT NULL),
slot AS (
    SELECT *, unnest(range(2500)) AS place
    FROM (SELECT DISTINCT scene_id, new_col, new_row, crs, west AS xmin, north - 50 * side AS ymin,
                 west + 50 * side AS xmax, north AS ymax FROM moved))
SELECT scene_id, new_col, new_row, crs, xmin, ymin, xmax, ymax, list(b04 ORDER BY place) AS cells
FROM slot LEFT JOIN moved USING (scene_id, new_col, new_row, crs, place) GROUP BY ALL
"""


def overview_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Build every overview level of each scene's near-infrared band, down to a single cell."""
    levels = build_pyramid(Archive(spark, folder).tiles([NEAR_INFRARED]), NEAR_INFRARED)
    position = scene_position()
    cells = explode_tiles(levels).filter(col(NEAR_INFRARED).isNotNull())
    return cells.select(
        "scene_id",
        "level",
        position["scene_col"].alias("out_col"),
        position["scene_row"].alias("out_row"),
        col(NEAR_INFRARED).alias("value"),
    )
