"""Queries that read a table as a stream, run the job to completion and return its result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilewright.plans.catalog import CATALOG_BUILD_SQL
from tilewright.plans.common import TILE_VIEWS_SQL, Output
from tilewright.plans.tiles import TILE_ASSEMBLE_SQL
from tilewright.runtime import new_scratch_folder
from tilewright.schemas import TILE_KEY
from tilewright.streaming import runners


def stream_raster_ingest(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Decode incoming files into the tile table and return each file's status and ingest stats."""
    output = output or new_scratch_folder(spark, "stream-raster-ingest")
    return runners.follow_files(spark, folder, output)


def stream_scene_ready(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Return the scenes that have received all their band files and are ready for processing."""
    output = output or new_scratch_folder(spark, "stream-scene-ready")
    return runners.follow_ready_scenes(spark, folder, output)


READY_SCENES_SQL = f"""
SELECT scene_id, min(modified_at) AS first_at, max(modified_at) AS ready_at,
       sum(length(hex(content)) // 2)::BIGINT AS n_bytes
FROM ({CATALOG_BUILD_SQL}) LEFT JOIN raster_files ON path = uri
GROUP BY scene_id HAVING count(path) = count(*)
"""


def stream_best_scene(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Track the least cloudy Landsat scene per cropland or urban site as scenes are published."""
    output = output or new_scratch_folder(spark, "stream-best-scene")
    return runners.follow_best_scenes(spark, folder, output)


def stream_landcover_latest(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Track the latest cloud-free land-cover class per cell location as tiles arrive."""
    output = output or new_scratch_folder(spark, "stream-landcover-latest")
    latest = runners.follow_land_cover(spark, folder, output)
    return latest.select("crs", "x", "y", "prediction", "scene_id", "datetime")


LATEST_LANDCOVER_SQL = f"""{TILE_VIEWS_SQL}
SELECT crs, x, y, prediction, scene_id, datetime FROM scored WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY crs, x, y ORDER BY datetime DESC, scene_id) = 1
"""


def stream_daily_clear_cells(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Count the cloud-free cells received per acquisition day and CRS."""
    output = output or new_scratch_folder(spark, "stream-daily-clear-cells")
    return runners.follow_clear_cells(spark, folder, output)


DAILY_CLEAR_CELLS_SQL = f"""{TILE_VIEWS_SQL}
SELECT datetime::DATE AS day, crs, count(DISTINCT (scene_id, tile_col, tile_row)) AS n_tiles,
       count(*) AS n_cells, count(*) FILTER (clear) AS n_clear
FROM cell WHERE datetime IS NOT NULL GROUP BY ALL
"""


def stream_tile_assemble(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Reassemble red-band tiles from a stream of cells, returning complete and partial tiles."""
    output = output or new_scratch_folder(spark, "stream-tile-assemble")
    return runners.follow_cells(spark, folder, output).select(
        *TILE_KEY,
        "width",
        "height",
        "n_received",
        "complete",
        col("cells").alias("red"),
    )


STREAMED_TILES_SQL = f"""
SELECT scene_id, tile_col, tile_row, width, height, n_received,
       n_received = width * height AS complete, red
FROM ({TILE_ASSEMBLE_SQL})
JOIN (SELECT scene_id, tile_col, tile_row, count(DISTINCT (column_index, row_index)) AS n_received
      FROM pixels GROUP BY ALL) USING (scene_id, tile_col, tile_row)
"""
