"""Column functions for a single layer. NoData cells and null layers propagate to the result."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    lit,
    struct,
    transform,
    when,
)

from tilewright.functions.columns import ColumnOrName, as_column, evaluate_once

CELL_TYPES = ("uint8", "int8", "uint16", "int16", "int32", "float32", "float64")


def make_layer(
    dims: ColumnOrName,
    values: Column,
    cell_type: Column | str,
    no_data: Column | None = None,
) -> Column:
    """Build a layer struct with the given dimensions from an array of cell values."""
    dims = as_column(dims)
    return struct(
        dims["cols"].alias("cols"),
        dims["rows"].alias("rows"),
        lit(cell_type).alias("cell_type"),
        (lit(None).cast("int") if no_data is None else no_data).alias("no_data"),
        values.alias("cells"),
    )


def dimensions(layer: ColumnOrName) -> Column:
    """Return a layer's width and height as ``struct<cols, rows>``."""
    return evaluate_once(
        layer, lambda x: when(x.isNotNull(), struct(x["cols"], x["rows"]))
    )


def cells(layer: ColumnOrName) -> Column:
    """Return a layer's cells with NoData replaced by null."""

    def mask_no_data(layer_col):
        values = layer_col["cells"]
        no_data = layer_col["no_data"]
        masked = transform(values, lambda value: when(value != no_data, value))
        return when(array_contains(values, no_data), masked).otherwise(values)

    return evaluate_once(layer, mask_no_data)


def _remove_no_data(layer: ColumnOrName) -> Column:
    return evaluate_once(
        layer, lambda x: coalesce(array_remove(x["cells"], x["no_data"]), x["cells"])
    )


def data_values(layer: ColumnOrName) -> Column:
    """Return a layer's cell values, excluding NoData."""
    return array_compact(_remove_no_data(layer))


def array_sum(values: ColumnOrName, result_type: str) -> Column:
    """Sum an array, which must not contain nulls."""
    return aggregate(values, lit(0).cast(result_type), lambda acc, x: acc + x)


def data_count(layer: ColumnOrName) -> Column:
    """Count a layer's data cells."""
    return array_size(data_values(layer)).cast("bigint")


def layer_sum(layer: ColumnOrName, result_type: str = "double") -> Column:
    """Return the sum of a layer's data cells, or 0 if it has none."""
    return array_sum(data_values(layer), result_type)


def layer_min(layer: ColumnOrName) -> Column:
    """Return a layer's minimum data value, or null if it has none."""
    return array_min(_remove_no_data(layer))


def layer_max(layer: ColumnOrName) -> Column:
    """Return a layer's maximum data value, or null if it has none."""
    return array_max(_remove_no_data(layer))


def has_data(layer: ColumnOrName) -> Column:
    """Return whether a layer has any data cells; false for a null layer."""
    return layer_max(layer).isNotNull()


def map_cells(
    layer: ColumnOrName,
    func: Callable[[Column], Column],
    cell_type: str | None = None,
    no_data: float | None = None,
) -> Column:
    """Apply ``func`` to every data cell of a layer. Null results become NoData."""

    def map_layer(layer_col):
        sentinel = layer_col["no_data"]
        values = transform(
            layer_col["cells"], lambda v: when(~v.eqNullSafe(sentinel), func(v))
        )
        new_no_data = None if no_data is None else lit(no_data)
        mapped = make_layer(
            layer_col, values, cell_type or layer_col["cell_type"], new_no_data
        )
        return when(layer_col.isNotNull(), mapped)

    return evaluate_once(layer, map_layer)


def is_in(layer: ColumnOrName, values: Sequence[float]) -> Column:
    """Return a uint8 mask layer that is 1 where the cell is in ``values`` and 0 otherwise."""
    return map_cells(layer, lambda value: value.isin(*values).cast("int"), "uint8")


def with_no_data(layer: ColumnOrName, no_data: float) -> Column:
    """Set a layer's NoData value; existing NoData cells remain NoData."""
    return map_cells(
        layer, lambda value: when(value != no_data, value), no_data=no_data
    )


def clamp(layer: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a layer's data cells to the range [``low``, ``high``]."""
    return map_cells(
        layer, lambda v: when(v < low, low).when(v > high, high).otherwise(v)
    )


def convert_cell_type(
    layer: ColumnOrName, cell_type: str, divisor: float = 1
) -> Column:
    """Cast a layer to ``cell_type`` after dividing its values by ``divisor``.

    Integer casts truncate toward zero, and values outside the target type's range become NoData
    rather than wrapping around.
    """
    if cell_type not in CELL_TYPES:
        raise ValueError(f"unknown cell type {cell_type!r}; choose from {CELL_TYPES}")

    def convert_value(value):
        value = value / divisor
        if cell_type.startswith("float"):
            return (
                value.cast("float").cast("double") if cell_type == "float32" else value
            )
        limits = np.iinfo(cell_type)
        return when(
            (value > limits.min - 1.0) & (value < limits.max + 1.0), value.cast("int")
        )

    return map_cells(layer, convert_value, cell_type)
