"""Recover labels whose projected coordinates (metres) were mistakenly saved as lon/lat degrees."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    when,
)

from tilewright.functions.crs import LONLAT_CODE, crs_code, utm_projection
from tilewright.functions.shapes import (
    is_outside_lonlat_bounds,
    polygons_as_geojson,
    reproject,
)
from tilewright.operators.joins import join_lookup
from tilewright.operators.labels import (
    burn_features,
    count_hits,
    count_hits_by_zone,
    with_label_layer,
)
from tilewright.operators.spatial import reproject_to_lonlat, parse_valid_shapes
from tilewright.runtime import run_concurrently, materialize
from tilewright.schemas import PLACEMENT
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive


def recover_labels(
    spark: SparkSession, source: str, output: str, label_crs: str | None = None
) -> DataFrame:
    """Infer the CRS of labels outside the lon/lat range by matching them against the tiles.

    Tries every UTM CRS used by the tiles, or only ``label_crs`` if given, which may be any
    supported EPSG code or PROJ4 string. A CRS matches if the shape covers at least one cell. Labels
    with exactly one match are written to ``labels`` in lon/lat and, if they have a class,
    rasterized into ``label_tiles``. The rest are listed in ``reports/unplaced_labels``.

    Returns one row per feature and matching ``crs``, with ``shape`` in lon/lat.
    """
    archive = Archive(spark, source)
    tiles = archive.tiles([])
    shapes = parse_valid_shapes(archive.label_polygons(), degrees=False)
    projected_labels = materialize(shapes.filter(is_outside_lonlat_bounds("shape")))
    matches = (
        _match_declared_crs(tiles, projected_labels, label_crs)
        if label_crs
        else _match_utm_zones(tiles, projected_labels)
    )
    # Window partitions stay small: a feature has at most one row for each of the 120 UTM codes.
    n_candidates = count("*").over(Window.partitionBy("feature_id"))
    matches = materialize(matches.withColumn("n_candidates", n_candidates))

    resolved_labels = matches.filter(col("n_candidates") == 1).select(
        "feature_id", "id", "shape"
    )
    geojson_labels = resolved_labels.select(
        "feature_id", "id", polygons_as_geojson("shape").alias("geometry")
    )
    crs_candidates = matches.groupBy("feature_id").agg(
        sort_array(collect_list("crs")).alias("fits")
    )
    unresolved_labels = (
        projected_labels.select("feature_id")
        .join(crs_candidates, "feature_id", "left")
        .filter(~array_size("fits").eqNullSafe(1))
        .withColumn(
            "reason", when(col("fits").isNull(), "fits_none").otherwise("fits_several")
        )
    )

    def write_label_tiles():
        label_tiles = with_label_layer(
            tiles, burn_features(tiles, resolved_labels.dropna(subset="id"))
        )
        write_table(
            label_tiles.select("scene_id", *PLACEMENT, "label"), f"{output}/label_tiles"
        )

    run_concurrently(
        spark,
        write_label_tiles,
        lambda: write_table(geojson_labels, f"{output}/labels"),
        lambda: write_table(unresolved_labels, f"{output}/reports/unplaced_labels"),
    )
    return matches


def _match_utm_zones(tiles: DataFrame, projected_labels: DataFrame) -> DataFrame:
    matches = join_lookup(
        projected_labels,
        count_hits_by_zone(tiles, projected_labels),
        ["feature_id"],
        once_per_key=True,
    )
    return matches.withColumn(
        "shape", reproject("shape", utm_projection("crs"), LONLAT_CODE)
    )


def _match_declared_crs(
    tiles: DataFrame, projected_labels: DataFrame, crs: str
) -> DataFrame:
    lonlat_labels = reproject_to_lonlat(projected_labels, crs)
    matches = join_lookup(
        lonlat_labels,
        count_hits(tiles, lonlat_labels),
        ["feature_id"],
        once_per_key=True,
    )
    return matches.withColumn("crs", crs_code(lit(crs)))
