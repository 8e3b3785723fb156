"""Queries that read GeoTIFF and GeoJSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tilewright.functions.grid import width_and_height
from tilewright.functions.shapes import vertices
from tilewright.jobs.ingest import ingest_scenes
from tilewright.jobs.scenes import filter_usable_scenes
from tilewright.operators.catalog import COLLECTION_BANDS, LANDSAT_8, SceneSearch
from tilewright.operators.cells import layer_names
from tilewright.operators.sketches import approximate_quantiles
from tilewright.plans.common import Output
from tilewright.runtime import new_scratch_folder
from tilewright.schemas import TILE_KEY
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive
from tilewright.sources.geojson import read_features, rejected_files
from tilewright.sources.geotiff import describe_files, read_tiles, unreadable_files


def raster_scan(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Read all bands of each GeoTIFF as georeferenced tiles and report unreadable files."""
    output = output or new_scratch_folder(spark, "raster-scan")
    files = Archive(spark, folder).raster_files().select("path", "content")
    write_table(unreadable_files(files), f"{output}/reports/unreadable_files")
    return read_tiles(files).select(
        "path",
        "band",
        "tile_col",
        "tile_row",
        "crs",
        "extent.*",
        *width_and_height(),
        "layer.cell_type",
        "layer.cells",
    )


def raster_metadata_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each band's size, extent, cell type, tags and colour role; band 0 if unreadable."""
    files = describe_files(
        Archive(spark, folder).raster_files().select("path", "content")
    )
    band_numbers = coalesce(sequence(lit(1), "n_bands"), array(lit(0)))
    band = col("band")
    roles = when(col("is_rgb"), lit(["red", "green", "blue"])).otherwise(lit(["gray"]))
    role = when(band > 0, coalesce(get(roles, band - 1), lit("undefined")))

    def format_tags(band_number):
        tags = F.filter("tags", lambda tag: tag.band == band_number)
        return sort_array(
            transform(tags, lambda tag: concat_ws("=", tag["name"], tag.value))
        )

    return files.withColumn("band", explode(band_numbers)).select(
        "path",
        "band",
        *width_and_height(),
        "crs",
        "extent.*",
        "cell_width",
        "cell_height",
        "cell_type",
        "no_data",
        role.alias("color_role"),
        format_tags(0).alias("file_tags"),
        format_tags(band).alias("band_tags"),
    )


def raster_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate contrast-stretch quantiles per file and band, including floating-point bands."""
    tiles = read_tiles(Archive(spark, folder).raster_files().select("path", "content"))
    renamed = tiles.withColumnRenamed("band", "number")
    probabilities = {"q03": 0.03, "q97": 0.97}
    band_quantiles = approximate_quantiles(
        renamed, ["layer"], probabilities, ["path", "number"]
    )
    return band_quantiles.select(
        "path", col("number").alias("band"), "n_data", *probabilities
    )


def raster_catalog_scan(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Read the Landsat band files on demand as aligned seven-layer tiles, without storing them."""
    output = output or new_scratch_folder(spark, "raster-catalog-scan")
    archive = Archive(spark, folder)
    bands = COLLECTION_BANDS[LANDSAT_8]
    imagery = archive.imagery()
    catalog = archive.scenes(SceneSearch(LANDSAT_8))
    scenes = filter_usable_scenes(
        imagery, catalog, bands, f"{output}/reports/skipped_scenes"
    )
    return _flatten_tiles(imagery.read_tiles(scenes, bands, element="int"))


def _flatten_tiles(tiles: DataFrame) -> DataFrame:
    layer_cols = [col(f"{name}.cells").alias(name) for name in layer_names(tiles)]
    return tiles.select(*TILE_KEY, "crs", "extent.*", *width_and_height(), *layer_cols)


def raster_catalog_ingest(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Ingest the Sentinel-2 band files into a table of aligned twelve-layer tiles."""
    output = output or new_scratch_folder(spark, "raster-catalog-ingest")
    return _flatten_tiles(ingest_scenes(spark, folder, output))


def geojson_scan(spark: SparkSession, folder: str, output: Output = None) -> DataFrame:
    """Read label files as one row per feature and report files without a FeatureCollection."""
    output = output or new_scratch_folder(spark, "geojson-scan")
    files = Archive(spark, folder).label_files()
    write_table(rejected_files(files), f"{output}/reports/rejected_files")
    shape = col("geometry.shape")
    return read_features(files, {"id": "bigint", "note": "string"}).select(
        "path",
        "feature_index",
        "id",
        "note",
        col("geometry.type").alias("geometry_type"),
        shape.isNotNull().alias("is_valid"),
        array_size(F.filter(flatten(shape.parts), lambda ring: size(ring) > 1)).alias(
            "n_rings"
        ),
        vertices(shape).x.alias("lons"),
        vertices(shape).y.alias("lats"),
    )
