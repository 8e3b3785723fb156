"""Sample imagery at site centroids and extract fixed-size chips around them.

``sites`` is a table with a ``siteid`` and a valid lon/lat ``shape``.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, greatest, lit, struct

from tilewright.functions.columns import blocks_spanned, floor_div
from tilewright.functions.crs import LONLAT_CODE, utm_projection, within_zone
from tilewright.functions.grid import point_to_cell, flat_cell_index, scene_position
from tilewright.functions.shapes import centroid, point_shape, reproject_point
from tilewright.kernels import map_groups
from tilewright.operators.cells import select_cells
from tilewright.operators.joins import join_lookup, salt_hot_keys
from tilewright.operators.regions import paste, tile_columns
from tilewright.operators.spatial import join_windows
from tilewright.runtime import get_parallelism, materialize_with_metrics
from tilewright.schemas import PLACEMENT, TILE_KEY, WINDOW

_REGION_SIDE = 512
_CHIP_CELLS_PER_TASK = 50_000_000


def _locate(sites: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the cell indices of each site's centroid in every window that contains it."""
    centroids = sites.select("siteid", point_shape(centroid("shape")).alias("shape"))
    x = F.col("shape.bbox.xmin")
    y = F.col("shape.bbox.ymin")
    matches = join_windows(
        tiles, centroids, (x < F.col("extent.xmax")) & (y > F.col("extent.ymin"))
    )
    return matches.withColumns(point_to_cell(x, y)).drop("shape")


def sample_sites(
    sites: DataFrame, tiles: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Return one row per site and scene, with the cell values at the site's centroid."""
    selection = array(struct(flat_cell_index().alias("position"))).alias("cell")
    site_cells = _locate(sites, tiles).select("siteid", *WINDOW, selection)
    joined = join_lookup(tiles, site_cells, WINDOW, many_per_key=True)
    return select_cells(joined, "cell", layers).withColumns(scene_position())


def _locate_chips(
    sites: DataFrame, tiles: DataFrame, size: tuple[int, int]
) -> DataFrame:
    """Return the top-left ``col`` and ``row`` and the region of each site's chip in each scene."""
    positions = tiles.select("scene_id", *PLACEMENT)
    centres = join_lookup(positions, _locate(sites, tiles), WINDOW, many_per_key=True)
    centre = scene_position()
    col = centre["scene_col"] - size[0] // 2
    row = centre["scene_row"] - size[1] // 2
    return centres.select(
        "siteid",
        "scene_id",
        "tile_size",
        col.alias("col"),
        row.alias("row"),
        floor_div(greatest(col, lit(0)), _REGION_SIDE).alias("region_col"),
        floor_div(greatest(row, lit(0)), _REGION_SIDE).alias("region_row"),
    )


def extract_chips(
    sites: DataFrame,
    tiles: DataFrame,
    layers: Sequence[str],
    size: tuple[int, int] = (50, 50),
) -> DataFrame:
    """Extract a chip of ``size`` (columns, rows) for each site and scene containing its centroid.

    Chips that start in the same region of a scene are extracted together, so a tile shared by many
    sites is shuffled once rather than once per chip; skewed regions are salted. Tiles that overlap
    no chip are not shuffled at all. Cells where the scene has no tile are NoData.
    """
    cols, rows = size
    region_key = ["scene_id", "region_col", "region_row"]
    chips, n_chips = materialize_with_metrics(
        _locate_chips(sites, tiles, size), count("*")
    )
    n_cells = n_chips * cols * rows * len(layers)
    chips = salt_hot_keys(chips, region_key, "slice")
    required_tiles = (
        chips.withColumn(
            "tile_col", explode(blocks_spanned(chips.col, cols, chips.tile_size))
        )
        .withColumn(
            "tile_row", explode(blocks_spanned(chips.row, rows, chips.tile_size))
        )
        .select(*region_key, "slice", "tile_col", "tile_row")
        .distinct()
    )
    imagery = join_lookup(
        tiles.select("scene_id", *PLACEMENT, *layers), required_tiles, TILE_KEY
    )

    def crop_chips(_, group):
        # Tiles have a null siteid, so they sort before the chips.
        for is_imagery, records in groupby(
            group, lambda record: record["siteid"] is None
        ):
            if is_imagery:
                canvas = paste(records, layers)
                continue
            for chip in records:
                window = canvas.tile(layers, chip["col"], chip["row"], cols, rows)
                yield {"siteid": chip["siteid"], **window}

    return map_groups(
        imagery.unionByName(chips, allowMissingColumns=True),
        crop_chips,
        [*region_key, "slice"],
        f"siteid bigint, {tile_columns(tiles, layers)}",
        order_by=["siteid"],
        partitions=max(
            get_parallelism(tiles.sparkSession), n_cells // _CHIP_CELLS_PER_TASK
        ),
    ).select("siteid", "scene_id", *WINDOW, *layers)


def chip_windows(sites: DataFrame, size: tuple[int, int]) -> DataFrame:
    """Add each chip's top-left ``col`` and ``row``, for reading it directly from a scene's files.

    Each row has a site's lon/lat ``centre`` and the ``crs``, ``extent`` and ``dims`` of its scene.
    """
    projected = reproject_point(F.col("centre"), LONLAT_CODE, utm_projection("crs"))
    cell = point_to_cell("centre.x", "centre.y")
    origin = {
        "col": cell["column_index"] - size[0] // 2,
        "row": cell["row_index"] - size[1] // 2,
    }
    sites_in_zone = sites.filter(within_zone(F.col("centre.x"), "crs"))
    return sites_in_zone.withColumn("centre", projected).withColumns(origin)
