"""Queries on the imagery at field sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilewright.functions.quality import is_clear
from tilewright.functions.shapes import centroid, parse_geometry
from tilewright.jobs.chips import build_chip_dataset
from tilewright.operators.chips import extract_chips, sample_sites
from tilewright.operators.spatial import parse_valid_shapes
from tilewright.plans.common import Output
from tilewright.runtime import new_scratch_folder
from tilewright.schemas import BLUE, COLORS, GREEN, NEAR_INFRARED, QUALITY, RED, RGB
from tilewright.sinks.chips import read_chips
from tilewright.sources.archive import Archive


def geometry_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's centroid, used to centre its chip, or null for an invalid geometry."""
    site_centroid = centroid(parse_geometry("geometry").shape)
    sites = Archive(spark, folder).sites().withColumn("centre", site_centroid)
    return sites.select(
        "siteid", "igbp", col("centre.x").alias("lon"), col("centre.y").alias("lat")
    )


def site_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the band values at each site for every acquisition that covers it."""
    archive = Archive(spark, folder)
    bands = [BLUE, GREEN, RED, NEAR_INFRARED]
    layers = [QUALITY, *bands]
    samples = sample_sites(
        parse_valid_shapes(archive.sites()), archive.tiles(layers), layers
    )
    clear = is_clear(QUALITY).alias("clear")
    return samples.select(
        "siteid", "scene_id", "datetime", "scene_col", "scene_row", clear, *bands
    )


def chip_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract a 50x50 RGB chip around each site from each scene in the tile table."""
    archive = Archive(spark, folder)
    chips = extract_chips(parse_valid_shapes(archive.sites()), archive.tiles(RGB), RGB)
    color_cols = [col(band).cells.alias(color) for band, color in zip(RGB, COLORS)]
    return chips.select("siteid", "scene_id", "crs", "extent.*", *color_cols)


def chip_dataset(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Write a GeoTIFF chip from the best scene for each cropland or urban site and read it back."""
    output = output or new_scratch_folder(spark, "chip-dataset")
    index = build_chip_dataset(spark, folder, output).drop("geometry")
    return read_chips(index, f"{output}/chips", COLORS, "int").select(
        "siteid",
        "igbp",
        "scene_id",
        "datetime",
        "path",
        "crs",
        "extent.*",
        *[col(color).cells.alias(color) for color in COLORS],
    )
