"""Search a scene catalog, spatially join it to field sites and resolve band file URIs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    map_from_arrays,
    regexp_replace,
    replace,
    sha2,
    transform,
    try_element_at,
    when,
)

from tilewright.functions.columns import all_of
from tilewright.functions.shapes import parse_geometry
from tilewright.functions.topology import intersects
from tilewright.operators.joins import first_by, join_lookup
from tilewright.operators.spatial import overlap_join, parse_valid_shapes
from tilewright.runtime import materialize

SENTINEL_2 = "sentinel2_l2a"
LANDSAT_8 = "landsat8_l1tp"
COLLECTION_BANDS = {
    SENTINEL_2: (
        "SCL",
        *[f"B{number:02d}" for number in (1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12)],
    ),
    LANDSAT_8: tuple(f"B{number}" for number in range(1, 8)),
}
# The IGBP land-cover classes for cropland and for urban areas.
CROPLAND_AND_URBAN = (12, 13)
# SQL sort keys for ranking scenes: null cloud cover sorts last, and ties go to the lowest id.
LEAST_CLOUDY_FIRST = ("eo_cloud_cover IS NULL", "eo_cloud_cover", "scene_id")


@dataclass(frozen=True)
class SceneSearch:
    """Scene search filters. Bounds are inclusive, and ``None`` disables a filter."""

    collection: str | None = None
    first_day: date | None = None
    last_day: date | None = None
    max_cloud_cover: float | None = None

    def in_collection(self) -> Column:
        """Return whether a row's ``collection`` is the requested one."""
        return (
            lit(True)
            if self.collection is None
            else col("collection") == self.collection
        )

    def in_dates(self) -> Column:
        """Return whether ``datetime`` is in the date range, including all of the last day."""
        conditions = []
        if self.first_day:
            conditions.append(
                col("datetime") >= lit(self.first_day).cast("timestamp_ntz")
            )
        if self.last_day:
            end_exclusive = self.last_day + timedelta(days=1)
            conditions.append(
                col("datetime") < lit(end_exclusive).cast("timestamp_ntz")
            )
        return all_of(conditions)

    def clear_enough(self, cover_col: str = "eo_cloud_cover") -> Column:
        """Return whether the cloud cover is at most ``max_cloud_cover``."""
        return (
            lit(True)
            if self.max_cloud_cover is None
            else col(cover_col) <= self.max_cloud_cover
        )

    def matches(self) -> Column:
        """Return whether a scene passes all filters."""
        return self.in_collection() & self.in_dates() & self.clear_enough()


EARLY_JUNE_LANDSAT = SceneSearch(LANDSAT_8, date(2014, 6, 1), date(2014, 6, 15), 10)


def band_address(band: Column) -> Column:
    """Build a band file's URI by replacing every ``{}`` in ``uri_template`` with the band name."""
    return replace("uri_template", lit("{}"), band)


def band_uris(scenes: DataFrame, bands: Column) -> Column:
    """Return the URIs for an array of bands, using the catalog's ``uri_template`` if present.

    Otherwise each band has its own column, named after its layer: ``b04`` for B4 or B04.
    """
    if "uri_template" in scenes.columns:
        return transform(bands, band_address)
    string_cols = [name for name, dtype in scenes.dtypes if dtype == "string"]
    uri_by_layer = map_from_arrays(
        transform(lit(string_cols), _layer_name), array(*string_cols)
    )
    return transform(
        bands, lambda band: try_element_at(uri_by_layer, _layer_name(band))
    )


def _layer_name(band: Column) -> Column:
    return regexp_replace(lower(band), r"^b(\d)$", "b0$1")


def with_bands(
    scenes: DataFrame, collection_bands: Mapping[str, Sequence[str]] = COLLECTION_BANDS
) -> DataFrame:
    """Filter scenes to known collections and add their band names as the array ``bands``."""
    collection = col("collection")
    cases = [
        when(collection == name, lit(list(bands)))
        for name, bands in collection_bands.items()
    ]
    return scenes.filter(collection.isin(*collection_bands)).withColumn(
        "bands", coalesce(*cases)
    )


def join_sites(sites: DataFrame, scenes: DataFrame) -> DataFrame:
    """Join sites, which need a valid ``shape``, to scenes whose ``footprint`` they intersect."""
    footprints = parse_valid_shapes(scenes, "footprint", "footprint")
    bbox_cols = ("shape.bbox", "footprint.bbox")
    pairs = overlap_join(sites, footprints, bbox_cols, intersects("shape", "footprint"))
    return pairs.drop("shape", "footprint")


def filter_intersecting_scenes(sites: DataFrame, scenes: DataFrame) -> DataFrame:
    """Keep the scenes that intersect at least one site, testing each distinct footprint once."""
    hashed = scenes.withColumn("_digest", sha2("footprint", 256))
    matches = join_sites(sites, hashed.select("_digest", "footprint").distinct())
    return join_lookup(hashed, matches.select("_digest").distinct(), ["_digest"]).drop(
        "_digest"
    )


def least_cloudy_first() -> list[Column]:
    """Return :data:`LEAST_CLOUDY_FIRST` as columns."""
    return [expr(sort_key) for sort_key in LEAST_CLOUDY_FIRST]


def select_best_scenes(sites: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the least cloudy intersecting scene and ``n_candidates`` for each ``siteid``.

    Only the best scene per footprint enters the spatial join, so a location with many acquisitions
    produces no more pairs than a location with one.
    """
    sort_keys = least_cloudy_first()
    per_footprint = first_by(
        scenes, ["footprint"], sort_keys, count("*").alias("n_scenes")
    )
    pairs = join_sites(sites.select("siteid", "shape"), per_footprint)
    best_scenes = first_by(
        pairs, ["siteid"], sort_keys, F.sum("n_scenes").alias("n_candidates")
    )
    return best_scenes.drop("n_scenes")


def find_coverage_gaps(
    sites: DataFrame, scenes: DataFrame, search: SceneSearch
) -> DataFrame:
    """Return the sites (with GeoJSON ``geometry``) that have no matching scene, and the reason."""
    parsed = materialize(
        sites.select("siteid", parse_geometry("geometry").shape.alias("shape"))
    )
    per_footprint = (
        scenes.filter(search.in_collection())
        .groupBy("footprint")
        .agg(
            count("*").alias("n_scenes"),
            count_if(search.in_dates()).alias("n_in_dates"),
            F.min(when(search.in_dates(), col("eo_cloud_cover"))).alias("least_cloud"),
        )
    )
    is_valid = col("shape").isNotNull()
    pairs = join_sites(parsed.filter(is_valid), per_footprint)
    all_sites = parsed.select("siteid", is_valid.alias("valid"))
    totals = (
        all_sites.unionByName(pairs, allowMissingColumns=True)
        .groupBy("siteid")
        .agg(
            F.max("valid").alias("valid"),
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("n_scenes", "n_in_dates")
            ],
            F.min("least_cloud").alias("least_cloud"),
        )
    )
    reason = (
        when(~col("valid"), "invalid_geometry")
        .when(col("n_scenes") == 0, "no_scene")
        .when(col("n_in_dates") == 0, "out_of_dates")
        .when(~search.clear_enough("least_cloud").eqNullSafe(True), "too_cloudy")
    )
    gaps = totals.select(
        "siteid", reason.alias("reason"), "n_scenes", "n_in_dates", "least_cloud"
    )
    return gaps.filter(col("reason").isNotNull())
