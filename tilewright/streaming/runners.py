"""Entry points that run the streaming jobs from an archive to an output location.

Each processes the data that has arrived since its last run and returns the cumulative result. If
``every`` is set to a trigger interval such as "5 minutes", it keeps running at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from tilewright.ml.presets import THRESHOLD_TREE
from tilewright.operators.catalog import CROPLAND_AND_URBAN, LANDSAT_8, SceneSearch
from tilewright.operators.spatial import parse_valid_shapes
from tilewright.schemas import RED
from tilewright.sources.archive import Archive
from tilewright.streaming.cells import TileAssembler
from tilewright.streaming.files import RasterIngest, ReadyScenes
from tilewright.streaming.scenes import BestScenes
from tilewright.streaming.tiles import DailyClearCells, LatestLandCover

Interval = str | None


def follow_files(
    spark: SparkSession, source: str, output: str, every: Interval = None
) -> DataFrame:
    """Decode incoming GeoTIFF files into a tile table."""
    return RasterIngest(spark, output).run(
        Archive(spark, source).stream("raster_files"), every
    )


def follow_ready_scenes(
    spark: SparkSession, source: str, output: str, every: Interval = None
) -> DataFrame:
    """Mark each scene as ready once all its band files have arrived."""
    archive = Archive(spark, source)
    return ReadyScenes(spark, output, archive.scenes()).run(
        archive.stream("raster_files"), every
    )


def follow_best_scenes(
    spark: SparkSession, source: str, output: str, every: Interval = None
) -> DataFrame:
    """Track the least cloudy Landsat scene for each cropland or urban site."""
    archive = Archive(spark, source)
    sites = parse_valid_shapes(archive.sites(CROPLAND_AND_URBAN))
    job = BestScenes(spark, output, sites, SceneSearch(LANDSAT_8, max_cloud_cover=10))
    return job.run(archive.stream("scenes"), every)


def follow_land_cover(
    spark: SparkSession, source: str, output: str, every: Interval = None
) -> DataFrame:
    """Maintain a map of the latest cloud-free land cover class for each ground cell."""
    job = LatestLandCover(spark, output, THRESHOLD_TREE)
    return job.run(Archive(spark, source).stream("tiles"), every)


def follow_clear_cells(
    spark: SparkSession, source: str, output: str, every: Interval = None
) -> DataFrame:
    """Maintain running totals of cloud-free imagery per day and CRS."""
    return DailyClearCells(spark, output).run(
        Archive(spark, source).stream("tiles"), every
    )


def follow_cells(
    spark: SparkSession,
    source: str,
    output: str,
    every: Interval = None,
    band: str = RED,
) -> DataFrame:
    """Assemble one band's tiles from incoming cells."""
    return TileAssembler(spark, output, band).run(
        Archive(spark, source).stream("pixels"), every
    )
