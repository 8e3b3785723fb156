"""Queries on label geometries and the imagery they cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    forall,
    posexplode,
    rint,
    stddev_pop,
    transform,
    when,
)

from tilewright.functions.crs import (
    LONLAT_CODE,
    WEB_MERCATOR_CODE,
    WEB_MERCATOR_MAX_LATITUDE,
    utm_code_for_point,
    utm_projection,
    within_zone,
)
from tilewright.functions.grid import width_and_height
from tilewright.functions.quality import is_clear
from tilewright.functions.shapes import reproject_vertices, vertices
from tilewright.jobs.ingest import validate_labels
from tilewright.jobs.projected_labels import recover_labels
from tilewright.ml.classifier import assemble_features
from tilewright.operators import labels
from tilewright.plans.common import Output, count_non_null
from tilewright.runtime import new_scratch_folder
from tilewright.schemas import (
    BANDS,
    CELL_KEY,
    LAYERS,
    NEAR_INFRARED,
    QUALITY,
    RED,
    TILE_KEY,
)
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive


def label_validation(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Return each label's validation status and quarantine the invalid labels."""
    output = output or new_scratch_folder(spark, "label-validation")
    validated = validate_labels(spark, folder, output)
    return validated.select("feature_id", "status")


def geometry_reproject(spark: SparkSession, folder: str) -> DataFrame:
    """Reproject each label vertex to its feature's UTM zone and to Web Mercator."""
    points = col("lonlat")
    first_point = col("lonlat")[0]
    all_within_zone = forall(points, lambda point: within_zone(point.x, "crs"))
    utm = when(
        all_within_zone, reproject_vertices(points, LONLAT_CODE, utm_projection("crs"))
    )
    web = reproject_vertices(points, LONLAT_CODE, WEB_MERCATOR_CODE)
    zipped = arrays_zip(points, coalesce(utm, array()).alias("utm"), web.alias("web"))
    in_mercator_bounds = F.abs("it.lonlat.y") <= WEB_MERCATOR_MAX_LATITUDE
    return (
        Archive(spark, folder)
        .features()
        .withColumn("lonlat", vertices("shape"))
        .withColumn("crs", utm_code_for_point(first_point.x, first_point.y))
        .select("feature_id", "crs", posexplode(zipped).alias("vertex_index", "it"))
        .select(
            "feature_id",
            "vertex_index",
            "crs",
            "it.utm.*",
            when(in_mercator_bounds, col("it.web.x")).alias("web_x"),
            when(in_mercator_bounds, col("it.web.y")).alias("web_y"),
        )
    )


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of label geometries that intersect but have different classes."""
    return labels.find_conflicting_features(
        Archive(spark, folder).features(classed_only=True)
    )


def tile_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Spatially join tiles to the label geometries they intersect, across all UTM zones."""
    archive = Archive(spark, folder)
    pairs = labels.join_features(archive.tiles([]), archive.features())
    return pairs.select(*TILE_KEY, "feature_id", "id")


def label_rasterize(spark: SparkSession, folder: str) -> DataFrame:
    """Rasterize the label geometries into tiles aligned with the imagery grid."""
    archive = Archive(spark, folder)
    tiles = archive.tiles([])
    rasterized = labels.burn_features(tiles, archive.features(classed_only=True))
    return (
        labels.with_label_layer(tiles, rasterized)
        .select(*TILE_KEY, *width_and_height(), col("label.cells").alias("label"))
        .withColumn("n_labelled", count_non_null("label"))
    )


def label_band_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each land-cover class's spectral signature from its clear labelled cells."""
    archive = Archive(spark, folder)
    features = archive.features(classed_only=True)
    cells = labels.extract_covered_cells(archive.tiles(), features, LAYERS, per=["id"])
    band_values = cells.filter(is_clear(QUALITY)).unpivot(
        "id", list(BANDS), "band", "value"
    )
    return (
        band_values.filter(col("value").isNotNull())
        .groupBy(col("id").alias("label"), "band")
        .agg(
            count("*").alias("n_data"),
            avg("value").alias("mean_value"),
            stddev_pop("value").alias("stddev"),
            F.min("value").alias("cell_min"),
            F.max("value").alias("cell_max"),
        )
    )


def polygon_band_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute red and NIR zonal statistics per feature and scene to spot wrong or cloudy labels."""
    archive = Archive(spark, folder)
    layers = [QUALITY, RED, NEAR_INFRARED]
    group_cols = ["feature_id", "id"]
    cells = labels.extract_covered_cells(
        archive.tiles(layers), archive.features(), layers, group_cols
    )
    red, nir = col(RED), col(NEAR_INFRARED)
    is_usable = is_clear(QUALITY) & red.isNotNull() & nir.isNotNull()
    return cells.groupBy("feature_id", "scene_id", "id").agg(
        count("*").alias("n_cells"),
        count_if(is_usable).alias("n_usable"),
        avg(when(is_usable, red)).alias("red_mean"),
        avg(when(is_usable, nir)).alias("nir_mean"),
    )


def training_pixels(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Write and return the training set: clear labelled cells with their class and band values."""
    output = output or new_scratch_folder(spark, "training-pixels")
    archive = Archive(spark, folder)
    tiles = archive.tiles()
    rasterized = labels.burn_features(
        tiles, archive.features(classed_only=True), keep=["feature_id"]
    )
    assembled = assemble_features(
        labels.extract_labelled_cells(tiles, rasterized, LAYERS), BANDS
    )
    training_set = assembled.select(*CELL_KEY, "feature_id", "label", "features")
    return write_table(training_set, f"{output}/training_pixels")


def training_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count training data left per scene after joining, rasterizing, masking and NoData removal."""
    archive = Archive(spark, folder)
    return labels.compute_training_funnel(
        archive.tiles(), archive.features(classed_only=True), BANDS
    )


def projected_label_recovery(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Infer candidate UTM zones for projected labels from the imagery and reproject to lon/lat."""
    output = output or new_scratch_folder(spark, "projected-label-recovery")
    points = vertices("shape")
    return recover_labels(spark, folder, output).select(
        "feature_id",
        "crs",
        "id",
        "n_candidates",
        "n_scenes",
        "n_cells",
        transform(points.x, lambda lon: lon - 360 * rint(lon / 360)).alias("lons"),
        points.y.alias("lats"),
    )
