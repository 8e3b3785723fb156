"""Spatial joins, rasterization and conflict detection for vector labels on imagery.

``features`` is a DataFrame with a valid lon/lat ``shape`` and a class ``id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    arrays_zip,
    bit_and,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tilewright.functions.columns import all_of
from tilewright.functions.crs import is_utm
from tilewright.functions.grid import make_extent
from tilewright.functions.layers import make_layer
from tilewright.functions.quality import MASKED_CLASSES, is_clear
from tilewright.functions.topology import covered_cells, intersects, meets_extent
from tilewright.operators.cells import fill_gaps, select_cells
from tilewright.operators.joins import first_by, join_lookup
from tilewright.operators.spatial import join_windows, overlap_join
from tilewright.runtime import materialize, materialize_with_metrics
from tilewright.schemas import QUALITY, TILE_KEY, WINDOW

# Maps each step from imagery to training cells to the column that holds its output count.
FUNNEL_STEPS = {
    "join": "n_joined",
    "burn": "n_labelled",
    "mask": "n_clear",
    "nodata": "n_complete",
}
# No imagery lies this far from its UTM zone's origin, so bounding boxes can be clamped to it.
_FAR_METRES = 1e9


def _join_intersecting(tiles: DataFrame, features: DataFrame) -> DataFrame:
    return join_windows(tiles, features, meets_extent("shape"))


def _join_bbox_candidates(
    tiles: DataFrame, features: DataFrame, coarse: bool = False
) -> DataFrame:
    """Join on bounding box overlap only. Rasterization finds the exact cells afterwards."""
    return join_windows(tiles, features, lit(True), coarse)


def _burn_pairs(pairs: DataFrame, priority: str, keep: Sequence[str]) -> DataFrame:
    """Rasterize window-feature pairs with a single shuffle of one position array per pair."""
    # The generator blocks filter pushdown, which would compute the array twice.
    positions = explode(array(covered_cells("shape"))).alias("position")
    position_arrays = pairs.select(
        *WINDOW, *dict.fromkeys([priority, *keep, "id"]), positions
    )
    partitioned = position_arrays.filter(array_size("position") > 0).repartition(
        *WINDOW
    )
    covered = partitioned.withColumn("position", explode("position"))
    deduplicated = first_by(covered, ["position", *WINDOW], [priority])
    entry = struct("position", *keep, col("id").alias("label"))
    return deduplicated.groupBy(*WINDOW).agg(
        sort_array(collect_list(entry)).alias("burned")
    )


def join_features(tiles: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per tile and feature that intersects its extent in the tile's UTM zone."""
    return join_lookup(
        tiles,
        _join_intersecting(tiles, features).drop("shape"),
        WINDOW,
        many_per_key=True,
    )


def burn_features(
    tiles: DataFrame,
    features: DataFrame,
    priority: str = "feature_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rasterize features onto the tile grids, once for all dates that share a window.

    For each window, ``burned`` lists the cells whose centre a feature covers: their ``position``,
    the feature's ``keep`` columns, and its ``id`` as ``label``. Where features overlap, the one
    with the lowest ``priority`` value takes precedence.
    """
    return _burn_pairs(_join_bbox_candidates(tiles, features), priority, keep)


def _join_burned(tiles: DataFrame, burned: DataFrame, how: str) -> DataFrame:
    """Join tiles to ``burned`` on its key columns, which identify a window or a tile."""
    join_keys = [name for name in burned.columns if name != "burned"]
    return join_lookup(
        tiles, burned, join_keys, how, once_per_key=set(join_keys) >= set(TILE_KEY)
    )


def with_label_layer(
    tiles: DataFrame, burned: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Add burned features as a ``label`` layer. Unlabelled tiles are dropped or get a null layer."""
    joined = _join_burned(tiles, burned, "left" if keep_unlabelled else "inner")
    label = make_layer("dims", fill_gaps("burned").label, "int32")
    return joined.withColumn("label", when(col("burned").isNotNull(), label)).drop(
        "burned"
    )


def extract_labelled_cells(
    tiles: DataFrame, burned: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Return one row per burned cell with its ``label`` and values, unpacking only those cells."""
    return select_cells(_join_burned(tiles, burned, "inner"), "burned", layers)


def extract_covered_cells(
    tiles: DataFrame, features: DataFrame, layers: Sequence[str], per: Sequence[str]
) -> DataFrame:
    """Return one row per cell and feature group covering it; ``per`` lists the grouping columns."""
    if "feature_id" in per:
        # The coarse grid puts more shapes in each task, so avoid exploding to one row per cell.
        pairs = _join_bbox_candidates(tiles, features, coarse=True)
        covered = pairs.select(*WINDOW, *per, covered_cells("shape").alias("positions"))
        positions = array_distinct(flatten(collect_set("positions")))
    else:
        # Deduplicating by cell bounds memory by the window size, regardless of the feature count.
        position = explode(covered_cells("shape")).alias("position")
        covered = _join_bbox_candidates(tiles, features).select(*WINDOW, *per, position)
        positions = collect_set("position")
    position_structs = arrays_zip(positions.alias("position")).alias("covered")
    zones = (
        covered.groupBy(*per, *WINDOW).agg(position_structs).filter(size("covered") > 0)
    )
    return select_cells(
        join_lookup(tiles, zones, WINDOW, many_per_key=True), "covered", layers
    )


def count_hits(tiles: DataFrame, features: DataFrame) -> DataFrame:
    """Count covered cells and distinct scenes for each ``feature_id`` that covers any cell."""
    pairs = _join_bbox_candidates(tiles, features.select("feature_id", "shape"))
    return _count_hits(tiles, pairs, ["feature_id"])


def count_hits_by_zone(tiles: DataFrame, utm_features: DataFrame) -> DataFrame:
    """Like :func:`count_hits`, for shapes in an unknown UTM zone, read in each tile's ``crs``.

    Coordinates in metres are compared without reprojection, so one spatial join tests all zones.
    """
    clamped_bounds = [
        least(greatest(col("shape.bbox")[bound], lit(-_FAR_METRES)), lit(_FAR_METRES))
        for bound in ("xmin", "ymin", "xmax", "ymax")
    ]
    shapes = utm_features.select(
        "feature_id", "shape", make_extent(*clamped_bounds).alias("box")
    )
    windows = tiles.select(*WINDOW).distinct().filter(is_utm("crs"))
    pairs = overlap_join(windows, shapes, ("extent", "box"), lit(True))
    return _count_hits(tiles, pairs, ["feature_id", "crs"])


def _count_hits(tiles: DataFrame, pairs: DataFrame, per: Sequence[str]) -> DataFrame:
    hits = pairs.select(
        *WINDOW, "feature_id", array_size(covered_cells("shape")).alias("n")
    )
    tile_hits = join_lookup(
        tiles.select(*TILE_KEY, *WINDOW), hits, WINDOW, many_per_key=True
    )
    counts = count_distinct("scene_id").alias("n_scenes"), F.sum("n").alias("n_cells")
    return tile_hits.filter(col("n") > 0).groupBy(*per).agg(*counts)


def compute_training_funnel(
    tiles: DataFrame,
    features: DataFrame,
    bands: Sequence[str],
    masked_classes: Sequence[int] = MASKED_CLASSES,
) -> DataFrame:
    """Return per-scene counts after each funnel step, and the first step with no output."""
    pairs = materialize(_join_intersecting(tiles, features.select("id", "shape")))
    matched_windows = pairs.select(*WINDOW).distinct().withColumn("met", lit(True))
    tile_counts = (
        join_lookup(tiles.select(*TILE_KEY, *WINDOW), matched_windows, WINDOW, "left")
        .groupBy("scene_id")
        .agg(count("*").alias("n_tiles"), count("met").alias("n_joined"))
    )
    clear = is_clear(QUALITY, masked_classes)
    complete = clear & all_of(col(band).isNotNull() for band in bands)
    cell_counts = (
        extract_labelled_cells(tiles, _burn_pairs(pairs, "id", []), [QUALITY, *bands])
        .groupBy("scene_id")
        .agg(
            count("*").alias("n_labelled"),
            count_if(clear).alias("n_clear"),
            count_if(complete).alias("n_complete"),
        )
    )
    emptied_by = coalesce(
        *[when(col(count_col) == 0, step) for step, count_col in FUNNEL_STEPS.items()]
    )
    counts = tile_counts.join(cell_counts, "scene_id", "left").fillna(0)
    return counts.withColumn("emptied_by", emptied_by)


def find_conflicting_features(features: DataFrame) -> DataFrame:
    """Find intersecting feature pairs with different class ``id``, lower ``feature_id`` first.

    Any two distinct ids have a lowest differing bit. Joining on that bit and the bits below it
    finds each pair exactly once and never pairs shapes of the same class, however many overlap.
    """
    features, varying_bits = materialize_with_metrics(
        features.filter(col("id").isNotNull()), bit_or("id").bitwiseXOR(bit_and("id"))
    )
    bit_positions = lit(
        [bit for bit in range(64) if (varying_bits or 0) >> bit & 1]
    ).cast("array<int>")
    by_bit = features.withColumn("bit", explode(bit_positions))
    lower_bits = expr("id & ~shiftleft(-1L, bit)").alias("lower_bits")

    def build_join_side(prefix, bit_value):
        prefixed_cols = [
            col(name).alias(f"{prefix}_{name}")
            for name in ("feature_id", "id", "shape")
        ]
        return by_bit.filter(bit_get("id", "bit") == bit_value).select(
            "bit", lower_bits, *prefixed_cols
        )

    pairs = overlap_join(
        build_join_side("left", 0),
        build_join_side("right", 1),
        ("left_shape.bbox", "right_shape.bbox"),
        intersects("left_shape", "right_shape"),
        on=["bit", "lower_bits"],
    )
    in_order = col("left_feature_id") < col("right_feature_id")
    return pairs.select(
        least("left_feature_id", "right_feature_id").alias("feature_a"),
        greatest("left_feature_id", "right_feature_id").alias("feature_b"),
        when(in_order, col("left_id")).otherwise(col("right_id")).alias("id_a"),
        when(in_order, col("right_id")).otherwise(col("left_id")).alias("id_b"),
    )
