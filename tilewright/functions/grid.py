"""Arithmetic on north-up grids. A cell is an area that includes its west and north edges.

Functions without arguments read the row's ``extent``, ``dims`` and index columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from tilewright.functions.columns import ColumnOrName, as_column, floor_div, reusable

_CELL_WIDTH = "((extent.xmax - extent.xmin) / dims.cols)"
_CELL_HEIGHT = "((extent.ymax - extent.ymin) / dims.rows)"


def make_extent(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Build an extent struct from its four bounds."""
    return struct(
        xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax")
    )


def make_dims(cols: Column | int, rows: Column | int) -> Column:
    """Build a ``struct<cols, rows>`` of grid dimensions in cells."""
    return struct(
        lit(cols).cast("int").alias("cols"), lit(rows).cast("int").alias("rows")
    )


def width_and_height() -> list[Column]:
    """Flatten ``dims`` into ``width`` and ``height`` columns."""
    return [expr("dims.cols AS width"), expr("dims.rows AS height")]


def cell_count() -> Column:
    """Return the number of cells in the row's grid."""
    return expr("dims.cols * dims.rows")


def cell_size() -> tuple[Column, Column]:
    """Return the cell width and height of the row's grid."""
    return expr(_CELL_WIDTH), expr(_CELL_HEIGHT)


def cell_centre() -> dict[str, Column]:
    """Return ``x`` and ``y`` for the centre of the cell at ``column_index`` and ``row_index``."""
    return {
        "x": expr(f"extent.xmin + (column_index + 0.5D) * {_CELL_WIDTH}"),
        "y": expr(f"extent.ymax - (row_index + 0.5D) * {_CELL_HEIGHT}"),
    }


def point_to_cell(x: ColumnOrName, y: ColumnOrName) -> dict[str, Column]:
    """Return ``column_index`` and ``row_index`` for the cell that contains a point."""
    width, height = cell_size()
    return {
        "column_index": floor_div(as_column(x) - F.col("extent.xmin"), width),
        "row_index": floor_div(F.col("extent.ymax") - as_column(y), height),
    }


def flat_cell_index() -> Column:
    """Return a cell's row-major index into its tile's arrays."""
    return expr("row_index * dims.cols + column_index")


def scene_position() -> dict[str, Column]:
    """Return a cell's position within its scene as ``scene_col`` and ``scene_row``."""
    return {
        "scene_col": expr("tile_col * tile_size + column_index"),
        "scene_row": expr("tile_row * tile_size + row_index"),
    }


def window_extent(
    col: Column, row: Column, cols: Column | int, rows: Column | int
) -> Column:
    """Return the extent of a window of the row's grid. It may extend beyond the grid's bounds."""
    width, height = cell_size()
    west = F.col("extent.xmin")
    north = F.col("extent.ymax")
    return make_extent(
        west + col * width,
        north - (row + rows) * height,
        west + (col + cols) * width,
        north - row * height,
    )


@reusable
def extents_meet(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return whether two extents intersect, including at an edge or corner."""
    a, b = as_column(first), as_column(second)
    return (
        (a.ymin <= b.ymax)
        & (b.ymin <= a.ymax)
        & (a.xmin <= b.xmax)
        & (b.xmin <= a.xmax)
    )


@reusable
def union_extent(extent: ColumnOrName) -> Column:
    """Aggregate a group's extents into their bounding box."""
    extent = as_column(extent)
    return make_extent(
        F.min(extent.xmin), F.min(extent.ymin), F.max(extent.xmax), F.max(extent.ymax)
    )
