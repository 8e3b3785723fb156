"""Queries on the scene catalog and the field sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tilewright.jobs.ingest import update_catalog
from tilewright.operators.catalog import (
    CROPLAND_AND_URBAN,
    EARLY_JUNE_LANDSAT,
    LANDSAT_8,
    SceneSearch,
    band_address,
    select_best_scenes,
    find_coverage_gaps,
    join_sites,
    filter_intersecting_scenes,
    with_bands,
)
from tilewright.operators.spatial import parse_valid_shapes
from tilewright.plans.common import Output
from tilewright.runtime import new_scratch_folder
from tilewright.sources.archive import Archive
from tilewright.sources.imagery import StoredImagery


def catalog_build(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each scene's URI template into one file URI per band."""
    scenes = Archive(spark, folder).scenes().filter(col("uri_template").isNotNull())
    bands = with_bands(scenes).withColumn("band", explode("bands"))
    return bands.select(
        "scene_id", "band", "collection", band_address(col("band")).alias("uri")
    )


CATALOG_BUILD_SQL = """
SELECT DISTINCT scene_id, band, collection, replace(uri_template, '{}', band) AS uri
FROM scenes, unnest(CASE collection
    WHEN 'sentinel2_l2a'
    THEN ['SCL', 'B01', 'B02', 'B03', 'B04', 'B05', 'B06', 'B07', 'B08', 'B09', 'B11', 'B12']
    WHEN 'landsat8_l1tp' THEN ['B1', 'B2', 'B3', 'B4', 'B5', 'B6', 'B7'] END) AS bands(band)
WHERE uri_template IS NOT NULL
"""


def catalog_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find nearly cloud-free early June Landsat scenes that intersect a cropland or urban site."""
    archive = Archive(spark, folder)
    sites = parse_valid_shapes(archive.sites(CROPLAND_AND_URBAN))
    matches = filter_intersecting_scenes(sites, archive.scenes(EARLY_JUNE_LANDSAT))
    return matches.select(
        "scene_id", "datetime", "eo_cloud_cover", "footprint", "uri_template"
    )


def catalog_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each scene's band files are all present, readable and on the same grid."""
    archive = Archive(spark, folder)
    audit = StoredImagery(archive.raster_files(), verify=False).audit(
        with_bands(archive.scenes())
    )
    return audit.select("scene_id", "n_expected", "n_present", "n_readable", "status")


def catalog_upsert(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Return the catalog after merging the change feed of scene inserts, updates and deletes."""
    output = output or new_scratch_folder(spark, "catalog-upsert")
    return update_catalog(spark, folder, output)


CATALOG_UPSERT_SQL = """
SELECT scene_id, collection, datetime, eo_cloud_cover, footprint, uri_template, published_at
FROM (SELECT *, 'put' AS op FROM scenes
      UNION ALL BY NAME SELECT * FROM scene_changes WHERE op IN ('put', 'delete'))
QUALIFY op = 'put' AND row_number()
    OVER (PARTITION BY scene_id ORDER BY published_at DESC, change_id DESC NULLS LAST) = 1
"""


def site_scene_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each site to every scene whose footprint it intersects."""
    archive = Archive(spark, folder)
    metadata_cols = ("collection", "datetime", "eo_cloud_cover")
    scenes = archive.scenes().select("scene_id", "footprint", *metadata_cols)
    pairs = join_sites(parse_valid_shapes(archive.sites()), scenes)
    return pairs.select("siteid", "scene_id", "igbp", *metadata_cols)


def best_scene_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Select the least cloudy scene for each site from the full catalog."""
    archive = Archive(spark, folder)
    scenes = archive.scenes().drop("collection", "published_at")
    return select_best_scenes(parse_valid_shapes(archive.sites()), scenes)


def site_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report cropland and urban sites with no matching scene, and which search filter to relax."""
    archive = Archive(spark, folder)
    scenes = archive.scenes(SceneSearch(LANDSAT_8))
    return find_coverage_gaps(
        archive.sites(CROPLAND_AND_URBAN), scenes, EARLY_JUNE_LANDSAT
    )
