"""Overview pyramids: each level halves the resolution of the one below."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilewright.kernels import Layer
from tilewright.operators.joins import join_lookup
from tilewright.operators.regions import map_regions
from tilewright.runtime import materialize
from tilewright.schemas import PLACEMENT, WINDOW_COLUMNS, layer_columns


def build_pyramid(
    tiles: DataFrame, layer: str, levels_per_shuffle: int = 10
) -> DataFrame:
    """Build overview tiles from ``level`` 1 through the first at which a scene has one data cell.

    Each cell is the unweighted mean of its one to four children with data. A region 2**n cells wide
    yields n levels locally, so each shuffle builds n levels and passes one cell per region onward.
    """
    stages, level, pending = [], 0, tiles
    while not stages or not pending.isEmpty():
        stages.append(
            materialize(_build_next_levels(pending, layer, level, levels_per_shuffle))
        )
        level += levels_per_shuffle
        top_tiles = stages[-1].filter(F.col("level") == level)
        unfinished_scenes = (
            top_tiles.groupBy("scene_id").count().filter(F.col("count") > 1)
        )
        pending = top_tiles.join(unfinished_scenes, "scene_id", "left_semi")
    levels = reduce(DataFrame.unionByName, stages)
    max_levels = (
        levels.groupBy("scene_id", "level")
        .agg(F.sum("n_data").alias("n_data"))
        .filter(F.col("n_data") == 1)
        .groupBy("scene_id")
        .agg(F.min("level").alias("summit"))
    )
    pyramid = join_lookup(levels, max_levels, ["scene_id"]).filter(
        F.col("level") <= F.col("summit")
    )
    return pyramid.select("scene_id", "level", *PLACEMENT, layer)


def _build_next_levels(
    tiles: DataFrame, layer: str, base_level: int, n_levels: int
) -> DataFrame:
    region_side = 2**n_levels

    def downsample_region(key, canvas):
        col = key["region_col"] * region_side
        row = key["region_row"] * region_side
        _, rows, cols = canvas.cells.shape
        (cells,) = canvas.window(
            col, row, canvas.col + cols - col, canvas.row + rows - row
        )
        if np.isnan(cells).all():
            return
        for step in range(1, n_levels + 1):
            cells = _downsample_2x(cells)
            rows, cols = cells.shape
            yield {
                "level": base_level + step,
                "tile_size": region_side >> step,
                "crs": canvas.crs,
                "extent": canvas.extent(col, row, cols << step, rows << step),
                "dims": (cols, rows),
                "n_data": np.count_nonzero(~np.isnan(cells)),
                layer: Layer(cells),
            }

    metadata_schema = f"level int, tile_size int, {WINDOW_COLUMNS}, n_data bigint"
    levels = map_regions(
        tiles,
        [layer],
        region_side,
        downsample_region,
        f"{metadata_schema}, {layer_columns([layer], 'double')}",
    )
    return levels.withColumnsRenamed(
        {"region_col": "tile_col", "region_row": "tile_row"}
    )


def _downsample_2x(cells: np.ndarray) -> np.ndarray:
    rows, cols = cells.shape
    is_data = ~np.isnan(cells)
    padded = np.zeros((2, rows + rows % 2, cols + cols % 2))
    padded[0, :rows, :cols] = np.where(is_data, cells, 0)
    padded[1, :rows, :cols] = is_data
    row_pair_sums = padded[:, ::2] + padded[:, 1::2]
    totals, counts = row_pair_sums[:, :, ::2] + row_pair_sums[:, :, 1::2]
    return np.divide(totals, counts, out=np.full_like(totals, np.nan), where=counts > 0)
