"""Process rasters across tile boundaries, in square regions small enough for one task.

Scenes are partitioned by region, so a large scene is never collected into a single task.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from tilewright.functions.columns import blocks_spanned
from tilewright.kernels import Layer, map_groups
from tilewright.schemas import PLACEMENT, WINDOW_COLUMNS, layer_columns

_RETILE_REGION = 1024


class Canvas(NamedTuple):
    """A mosaic of tiles. ``cells`` is indexed (layer, row, column), offset by ``col`` and ``row``.

    Positions are relative to the scene's north-west cell. ``layers`` holds, for each layer, the
    (cell type, NoData value) pairs that its tiles declare.
    """

    cells: np.ndarray
    col: int
    row: int
    crs: str
    west: float
    north: float
    cell_width: float
    cell_height: float
    layers: list[set[tuple[str, float | None]]]

    def window(self, col: int, row: int, cols: int, rows: int) -> np.ndarray:
        """Return a copy of a window's cells, padded with NaN outside the canvas."""
        window_cells = np.full((len(self.cells), rows, cols), np.nan)
        _copy_overlap(self.cells, window_cells, self.col - col, self.row - row)
        return window_cells

    def extent(self, col: int, row: int, cols: int, rows: int) -> tuple:
        """Return the (xmin, ymin, xmax, ymax) of a window."""
        return (
            self.west + col * self.cell_width,
            self.north - (row + rows) * self.cell_height,
            self.west + (col + cols) * self.cell_width,
            self.north - row * self.cell_height,
        )

    def tile(
        self, names: Sequence[str], col: int, row: int, cols: int, rows: int
    ) -> dict:
        """Return a window as a record with ``crs``, ``extent``, ``dims`` and the layers."""
        record = {
            "crs": self.crs,
            "extent": self.extent(col, row, cols, rows),
            "dims": (cols, rows),
        }
        for name, cells, storage_types in zip(
            names, self.window(col, row, cols, rows), self.layers
        ):
            record[name] = Layer(cells, *_common_storage(storage_types))
        return record


def _common_storage(
    storage_types: set[tuple[str, float | None]],
) -> tuple[str, float | None]:
    if len(storage_types) == 1:
        return next(iter(storage_types))
    return (
        np.result_type("uint8", *[cell_type for cell_type, _ in storage_types]).name,
        None,
    )


def _copy_overlap(source: np.ndarray, target: np.ndarray, col: int, row: int) -> None:
    """Copy ``source`` into ``target`` at offset (``col``, ``row``), clipping to fit."""
    c0 = max(col, 0)
    c1 = min(col + source.shape[-1], target.shape[-1])
    r0 = max(row, 0)
    r1 = min(row + source.shape[-2], target.shape[-2])
    if c0 < c1 and r0 < r1:
        target[..., r0:r1, c0:c1] = source[
            ..., r0 - row : r1 - row, c0 - col : c1 - col
        ]


def paste(
    tiles: Iterable[dict], layers: Sequence[str], clip: tuple | None = None
) -> Canvas:
    """Mosaic a scene's tiles into the smallest canvas within ``clip`` (west, north, east, south)."""
    tiles_by_offset = {
        (t["tile_col"] * t["tile_size"], t["tile_row"] * t["tile_size"]): t
        for t in tiles
    }
    west = min(col for col, _ in tiles_by_offset)
    north = min(row for _, row in tiles_by_offset)
    east = max(col + tile["dims"][0] for (col, _), tile in tiles_by_offset.items())
    south = max(row + tile["dims"][1] for (_, row), tile in tiles_by_offset.items())
    if clip:
        west = max(west, clip[0])
        north = max(north, clip[1])
        east = min(east, clip[2])
        south = min(south, clip[3])
    cells = np.full((len(layers), south - north, east - west), np.nan)
    storage_by_layer = [set() for _ in layers]
    for (col, row), tile in tiles_by_offset.items():
        for plane, storage_types, name in zip(cells, storage_by_layer, layers):
            if (layer := tile[name]) is not None:
                _copy_overlap(layer.cells, plane, col - west, row - north)
                storage_types.add(layer[1:])
    col, row = min(tiles_by_offset)
    first_tile = tiles_by_offset[col, row]
    xmin, ymin, xmax, ymax = first_tile["extent"]
    cell_width = (xmax - xmin) / first_tile["dims"][0]
    cell_height = (ymax - ymin) / first_tile["dims"][1]
    origin = xmin - col * cell_width, ymax + row * cell_height
    return Canvas(
        cells,
        west,
        north,
        first_tile["crs"],
        *origin,
        cell_width,
        cell_height,
        storage_by_layer,
    )


def map_regions(
    tiles: DataFrame,
    layers: Sequence[str],
    region_side: int,
    kernel: Callable[[dict, Canvas], Iterable[dict]],
    output_schema: str,
    raster_key: str = "scene_id",
) -> DataFrame:
    """Call ``kernel(key, canvas)`` on each square region, ``region_side`` cells wide, with tiles.

    The key columns, ``raster_key``, ``region_col`` and ``region_row``, are prepended to the output.
    """

    def explode_regions(index_col, length_col):
        return explode(
            blocks_spanned(
                F.col(index_col) * F.col("tile_size"), F.col(length_col), region_side
            )
        )

    def process_region(key, group):
        west = key["region_col"] * region_side
        north = key["region_row"] * region_side
        return kernel(
            key,
            paste(
                group, layers, (west, north, west + region_side, north + region_side)
            ),
        )

    region_tiles = (
        tiles.select(raster_key, *PLACEMENT, *layers)
        .withColumn("region_col", explode_regions("tile_col", "dims.cols"))
        .withColumn("region_row", explode_regions("tile_row", "dims.rows"))
    )
    return map_groups(
        region_tiles,
        process_region,
        [raster_key, "region_col", "region_row"],
        output_schema,
    )


def tile_columns(tiles: DataFrame, layers: Sequence[str]) -> str:
    """Return the DDL schema of the records :meth:`Canvas.tile` produces for these layers."""
    element_types = [
        tiles.schema[name].dataType["cells"].dataType.elementType for name in layers
    ]
    layer_schemas = [
        layer_columns([name], dtype.simpleString())
        for name, dtype in zip(layers, element_types)
    ]
    return ", ".join([WINDOW_COLUMNS, *layer_schemas])


def retile(tiles: DataFrame, layers: Sequence[str], size: int) -> DataFrame:
    """Retile scenes into full tiles of ``size`` by ``size`` cells, dropping tiles without data."""

    def split_into_tiles(_, canvas):
        _, rows, cols = canvas.cells.shape
        for tile_row in range(canvas.row // size, (canvas.row + rows - 1) // size + 1):
            for tile_col in range(
                canvas.col // size, (canvas.col + cols - 1) // size + 1
            ):
                tile = canvas.tile(layers, tile_col * size, tile_row * size, size, size)
                if not all(np.isnan(tile[name].cells).all() for name in layers):
                    yield {
                        "tile_col": tile_col,
                        "tile_row": tile_row,
                        "tile_size": size,
                        **tile,
                    }

    output_schema = (
        f"tile_col int, tile_row int, tile_size int, {tile_columns(tiles, layers)}"
    )
    region_side = size * max(1, _RETILE_REGION // size)
    return map_regions(
        tiles, layers, region_side, split_into_tiles, output_schema
    ).drop("region_col", "region_row")
