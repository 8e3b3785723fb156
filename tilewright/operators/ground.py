"""Compare observations of each ground cell, identified by its ``crs`` and centre, across dates.

Scanlines are repartitioned so that all their dates are in one task before cells are compared, and
the partition count scales with the imagery. A task holds one entry per ground cell regardless of
the number of dates, and an area with many dates is still distributed across tasks by scanline.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    expr,
    lit,
    raise_error,
    size,
    struct,
    when,
)

from tilewright.functions.columns import all_of, indices, quoted
from tilewright.functions.grid import cell_centre, cell_count, make_dims
from tilewright.functions.quality import MASKED_CLASSES
from tilewright.operators.catalog import least_cloudy_first
from tilewright.operators.cells import explode_tiles, filter_usable_cells
from tilewright.operators.joins import first_by, join_lookup, with_rank
from tilewright.runtime import get_parallelism, get_setting
from tilewright.schemas import QUALITY

# A numeric key comes first: Spark sorts by a prefix of the first key, and CRS codes share a prefix.
GROUND_KEY = ("x", "y", "crs")
# SQL sort keys for ranking observations: latest first, then the lowest scene id.
NEWEST_FIRST = ("TIMESTAMP_NTZ '1970-01-01' - datetime", "scene_id")
# Each ground cell uses a few hundred bytes of task memory while its dates are compared.
_CELLS_PER_TASK = 500_000


def get_clear_observations(tiles: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Return the cloud-free cells with data in ``bands``, each with its centre ``x`` and ``y``."""
    return filter_usable_cells(
        explode_tiles(tiles, [QUALITY, *bands]), bands
    ).withColumns(cell_centre())


def _explode_tile_lines(tiles: DataFrame, layers: Sequence[str]) -> DataFrame:
    """Explode tiles into scanlines (tiles one cell high), with their centre ``y`` as ``line_y``."""
    cols = col("dims.cols")
    rows = col("dims.rows")
    layer_cols = {name: col(quoted(name)) for name in layers}
    sizes_match = all_of(
        layer.cells.isNull() | (size(layer.cells) == cell_count())
        for layer in layer_cols.values()
    )
    size_error = raise_error("a layer does not have the size of its tile")
    row_indices = when(sizes_match, indices(lit(0), rows - 1)).otherwise(size_error)

    def slice_scanline(layer):
        cells = F.slice(layer.cells, col("row_index") * cols + 1, cols)
        return struct(layer.no_data.alias("no_data"), cells.alias("cells"))

    return (
        tiles.withColumn("row_index", explode(row_indices))
        .withColumn("line_y", cell_centre()["y"])
        .withColumns(
            {name: slice_scanline(layer) for name, layer in layer_cols.items()}
        )
        .withColumn("dims", make_dims(cols, 1))
        .drop("row_index")
    )


def _repartition_observations(
    tiles: DataFrame, bands: Sequence[str], cell_counts: DataFrame
) -> DataFrame:
    """Return :func:`get_clear_observations`, partitioned to group by ground cell without a shuffle.

    Cells are shuffled as whole scanlines and exploded afterwards. ``n_cells`` in ``cell_counts``
    sums to the tiles' total cell count and sets the number of partitions, which Spark would
    otherwise base on compressed size.
    """
    spark = tiles.sparkSession
    n_cells = cell_counts.agg(F.sum("n_cells")).first()[0] or 0
    n_partitions = max(
        get_parallelism(spark),
        n_cells // get_setting(spark, "cellsPerTask", _CELLS_PER_TASK) + 1,
    )
    unmasked = array_except(col(QUALITY).cells, lit(list(MASKED_CLASSES)))
    scanlines = _explode_tile_lines(tiles, [QUALITY, *bands]).filter(size(unmasked) > 0)
    observations = get_clear_observations(
        scanlines.repartition(n_partitions, "line_y", "crs"), bands
    )
    return observations.withColumn("y", col("line_y"))


def build_clear_mosaic(
    tiles: DataFrame, scenes: DataFrame, bands: Sequence[str]
) -> DataFrame:
    """Take each ground cell from the least cloudy scene where it is clear; count such scenes."""
    cloud_cover = scenes.select("scene_id", "eo_cloud_cover")
    cell_counts = tiles.groupBy("scene_id").agg(F.sum(cell_count()).alias("n_cells"))
    scene_ranks = with_rank(
        cell_counts.join(cloud_cover, "scene_id", "left"), least_cloudy_first()
    )
    ranked_tiles = join_lookup(
        tiles, scene_ranks.select("scene_id", "rank"), ["scene_id"]
    )
    observations = _repartition_observations(ranked_tiles, bands, scene_ranks)
    observations = observations.select(*GROUND_KEY, "scene_id", "rank", *bands)
    return first_by(
        observations, GROUND_KEY, ["rank"], count("*").alias("n_scenes")
    ).drop("rank")


def get_latest_classes(
    tiles: DataFrame, bands: Sequence[str], prediction: Column
) -> DataFrame:
    """Return each ground cell's ``prediction`` from its latest cloud-free observation."""
    acquisition_key = ["scene_id", "datetime"]
    cell_counts = tiles.groupBy(*acquisition_key).agg(
        F.sum(cell_count()).alias("n_cells")
    )
    scene_ranks = with_rank(
        cell_counts.dropna(subset=acquisition_key),
        [expr(sort_key) for sort_key in NEWEST_FIRST],
    )
    ranked_tiles = join_lookup(
        tiles, scene_ranks.select(*acquisition_key, "rank"), acquisition_key
    )
    observations = _repartition_observations(ranked_tiles, bands, scene_ranks)
    observations = observations.select(
        *GROUND_KEY, prediction.alias("prediction"), *acquisition_key, "rank"
    )
    return first_by(observations, GROUND_KEY, ["rank"]).drop("rank")
