"""Build a labelled training dataset with one image chip per field site."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tilewright.functions.grid import width_and_height
from tilewright.functions.layers import layer_max
from tilewright.functions.shapes import centroid, point_shape
from tilewright.jobs.scenes import filter_usable_scenes
from tilewright.operators.catalog import (
    CROPLAND_AND_URBAN,
    EARLY_JUNE_LANDSAT,
    SceneSearch,
    select_best_scenes,
)
from tilewright.operators.chips import chip_windows
from tilewright.operators.joins import join_lookup
from tilewright.operators.spatial import join_windows, parse_valid_shapes
from tilewright.runtime import run_concurrently, materialize
from tilewright.schemas import COLORS, RGB, WINDOW
from tilewright.sinks.chips import chip_path, write_chips
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive
from tilewright.sources.imagery import Imagery

# The Landsat 8 bands of a true-colour image.
CHIP_BANDS = {"B4": "red", "B3": "green", "B2": "blue"}
_TAGS = ("siteid", "igbp", "geometry", "datetime", "scene_id")


def build_chip_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    classes: Sequence[int] = CROPLAND_AND_URBAN,
    search: SceneSearch = EARLY_JUNE_LANDSAT,
    size: tuple[int, int] = (50, 50),
) -> DataFrame:
    """Extract an RGB chip around each site from its least cloudy scene and return the index.

    Writes ``chips/<igbp>/<siteid>.tif`` with a CSV index in ``chips/_index``. Tables in ``reports``
    list the selected scenes that are unusable and the sites skipped because of an unusable scene or
    a corrupt block. Chips with an empty red band are dropped.
    """
    archive = Archive(spark, source)
    imagery = archive.imagery(verify=False)
    bands = list(CHIP_BANDS)
    reports_dir = f"{output}/reports"
    sites = archive.sites(classes).withColumn("shape", col("geometry"))
    sites = materialize(parse_valid_shapes(sites, "shape"))
    best_scenes = select_best_scenes(sites, archive.scenes(search))
    site_centroids = sites.withColumn("centre", centroid("shape")).drop("shape")
    site_scenes = best_scenes.select(
        "siteid", "scene_id", "datetime", "uri_template"
    ).join(site_centroids, "siteid")
    site_scenes = materialize(site_scenes)
    required_scenes = site_scenes.select("scene_id", "uri_template").distinct()
    usable_scenes = filter_usable_scenes(
        imagery, required_scenes, bands, f"{reports_dir}/skipped_scenes", utm_only=True
    )
    sites_with_grids = join_lookup(site_scenes, usable_scenes, ["scene_id"], "left")
    has_imagery = col("crs").isNotNull()

    band_to_color = {band.lower(): color for band, color in CHIP_BANDS.items()}
    raw_chips = _read_chips(imagery, sites_with_grids.filter(has_imagery), bands, size)
    raw_chips = materialize(raw_chips.withColumnsRenamed(band_to_color))
    is_corrupt = col("problem").isNotNull()
    valid_chips = raw_chips.filter(~is_corrupt & (layer_max("red") > 0)).drop("problem")
    chip_metadata = site_scenes.select(
        *_TAGS, chip_path("igbp", "siteid").alias("path")
    )
    chips = valid_chips.join(chip_metadata.hint("merge"), ["scene_id", "siteid"])
    skipped_sites = sites_with_grids.filter(~has_imagery).select("siteid", "scene_id")
    skipped_sites = skipped_sites.union(
        raw_chips.filter(is_corrupt).select("siteid", "scene_id")
    )
    index, _ = run_concurrently(
        spark,
        # Do not resume from an earlier run: a newer catalog may assign a site a different scene.
        lambda: write_chips(chips, f"{output}/chips", _TAGS, rgb=True, resume=False),
        lambda: write_table(skipped_sites, f"{reports_dir}/sites_without_imagery"),
    )
    return index


def _read_chips(
    imagery: Imagery,
    sites_with_grids: DataFrame,
    bands: Sequence[str],
    size: tuple[int, int],
) -> DataFrame:
    size_columns = {"cols": lit(size[0]), "rows": lit(size[1])}
    windows = chip_windows(sites_with_grids, size).withColumns(size_columns)
    return imagery.read_windows(windows, bands, ["siteid"], "int")


def fetch_tiles_and_chips(
    imagery: Imagery,
    catalog: DataFrame,
    sites: DataFrame,
    report_path: str,
    bands: Sequence[str] = RGB,
    size: tuple[int, int] = (50, 50),
) -> DataFrame:
    """Read the RGB tiles of a catalog's scenes, plus a chip for each site centroid within a scene.

    ``bands`` lists the red, green and blue bands. The ``kind`` column distinguishes tiles from
    chips. Scenes that cannot be fetched are recorded in the table at ``report_path``.
    """
    usable_scenes = filter_usable_scenes(imagery, catalog, bands, report_path)
    site_centroids = sites.select("siteid", centroid("shape").alias("centre"))
    site_points = site_centroids.withColumn("shape", point_shape(col("centre")))
    matched_sites = join_windows(usable_scenes, site_points, lit(True))
    sites_with_grids = join_lookup(
        usable_scenes, matched_sites.drop("shape"), WINDOW, many_per_key=True
    )
    chips = _read_chips(imagery, sites_with_grids, bands, size)
    tiles = imagery.read_tiles(usable_scenes, bands, element="int")
    return tiles.unionByName(chips, allowMissingColumns=True).select(
        "scene_id",
        when(col("siteid").isNull(), "tile").otherwise("chip").alias("kind"),
        "tile_col",
        "tile_row",
        "siteid",
        "crs",
        "extent.*",
        *width_and_height(),
        *[col(band.lower()).cells.alias(color) for band, color in zip(bands, COLORS)],
    )
