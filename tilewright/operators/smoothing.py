"""Remove speckle from classified rasters with a majority filter that spans tile boundaries."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

from tilewright.functions.columns import blocks_spanned, floor_div
from tilewright.kernels import Layer, map_groups
from tilewright.operators.regions import paste, tile_columns
from tilewright.schemas import PLACEMENT

# A task holds about six copies of a region's cells in memory, at eight bytes per cell.
_REGION_SIDE = 512


def majority_filter(
    tiles: DataFrame, layer: str, region_side: int = _REGION_SIDE
) -> DataFrame:
    """Replace each data cell with the most frequent class in the 3x3 window centred on it.

    Ties resolve to the cell's own class if it is among the tied classes, otherwise to the lowest.
    NoData cells are preserved and not counted. ``n_changed`` counts reclassified cells per tile.

    Tiles are partitioned into square regions of whole tiles, with edge tiles replicated to
    neighbouring regions, so that a large mosaic is distributed over many tasks.
    """
    tiles_per_side = greatest(floor_div(lit(region_side), col("tile_size")), lit(1))

    def explode_regions(index_col):
        region_indices = blocks_spanned(col(index_col) - 1, 3, tiles_per_side)
        return explode(F.filter(region_indices, lambda region: region >= 0))

    def smooth_region(_, group):
        region_tiles = list(group)
        if not any(tile["is_own"] for tile in region_tiles):
            return
        canvas = paste(region_tiles, [layer])
        smoothed = _compute_focal_mode(canvas.cells[0])
        for tile in (tile for tile in region_tiles if tile["is_own"]):
            before = tile[layer].cells
            top = tile["tile_row"] * tile["tile_size"] - canvas.row
            left = tile["tile_col"] * tile["tile_size"] - canvas.col
            after = smoothed[top : top + before.shape[0], left : left + before.shape[1]]
            n_changed = np.count_nonzero(abs(after - before) > 0)
            yield tile | {
                layer: Layer(after, tile[layer].cell_type),
                "n_changed": n_changed,
            }

    in_region = [
        col(f"region_{axis}") == floor_div(f"tile_{axis}", tiles_per_side)
        for axis in ("col", "row")
    ]
    replicated_tiles = (
        tiles.select("scene_id", *PLACEMENT, layer)
        .withColumn("region_col", explode_regions("tile_col"))
        .withColumn("region_row", explode_regions("tile_row"))
        .withColumn("is_own", in_region[0] & in_region[1])
    )
    placement_schema = "tile_col int, tile_row int, tile_size int"
    output_schema = (
        f"{placement_schema}, {tile_columns(tiles, [layer])}, n_changed bigint"
    )
    region_keys = ["region_col", "region_row"]
    return map_groups(
        replicated_tiles, smooth_region, ["scene_id", *region_keys], output_schema
    ).drop(*region_keys)


def _compute_focal_mode(classes: np.ndarray) -> np.ndarray:
    is_data = ~np.isnan(classes)
    modes = classes.copy()
    max_votes = np.zeros(classes.shape, np.int8)
    for value in np.unique(classes[is_data]):
        is_class = classes == value
        padded = np.pad(is_class, 1).view(np.int8)
        col_sums = padded[:-2] + padded[1:-1] + padded[2:]
        # An extra half vote for the cell's own class breaks ties without affecting other results.
        votes = 2 * (col_sums[:, :-2] + col_sums[:, 1:-1] + col_sums[:, 2:]) + is_class
        modes[(votes > max_votes) & is_data] = value
        np.maximum(max_votes, votes, out=max_votes)
    return modes
