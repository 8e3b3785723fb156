"""Convert between tiles (for storage and masking) and one row per cell (for machine learning)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    lit,
    nanvl,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import FractionalType, StructType

from tilewright.functions.columns import (
    ColumnOrName,
    evaluate_once,
    with_codegen_barrier,
    quoted,
    reusable,
)
from tilewright.functions.grid import cell_count, flat_cell_index
from tilewright.functions.layers import make_layer
from tilewright.functions.quality import MASKED_CLASSES, is_clear
from tilewright.schemas import QUALITY, TILE_KEY, WINDOW


def layer_names(tiles: DataFrame) -> list[str]:
    """Return the names of the layer columns in schema order."""
    return [
        field.name
        for field in tiles.schema
        if isinstance(field.dataType, StructType) and "cells" in field.dataType.names
    ]


def explode_tiles(tiles: DataFrame, layers: Sequence[str] | None = None) -> DataFrame:
    """Explode tiles to one row per cell with ``column_index``, ``row_index`` and layer values.

    NoData and null layers become null. Unselected layers are dropped, and all other columns pass
    through. A layer whose size does not match ``dims`` raises an error.
    """
    layers = layer_names(tiles) if layers is None else list(layers)
    other_cols = _non_layer_columns(tiles)
    names = list(map(quoted, layers))
    array_exprs = [
        f"""CASE WHEN {name}.cells IS NULL THEN array_repeat({name}.cells[0], dims.cols * dims.rows)
                 WHEN size({name}.cells) = dims.cols * dims.rows THEN {name}.cells
                 ELSE raise_error('a layer does not have the size of its tile') END AS {name}"""
        for name in names
    ]
    explode_expr = (
        f"posexplode_outer(arrays_zip({', '.join(names)})) AS (_position, _cell)"
    )
    exploded = tiles.selectExpr(
        *other_cols, *array_exprs, _no_data_struct_expr(names)
    ).selectExpr("*", explode_expr)
    return exploded.selectExpr(*other_cols, *_cell_column_exprs("_position", names))


def select_cells(
    tiles: DataFrame, selection_col: str, layers: Sequence[str]
) -> DataFrame:
    """Like :func:`explode_tiles`, but only for the cells listed in ``selection_col``.

    ``selection_col`` is an array of structs with a ``position``; their other fields become columns.
    """
    other_cols = _non_layer_columns(tiles.drop(selection_col))
    names = list(map(quoted, layers))
    array_exprs = [f"{name}.cells AS {name}" for name in names]
    value_fields = ", ".join(f"get({name}, it.position) AS {name}" for name in names)
    inline_expr = f"inline(transform(_picks, it -> struct(it AS _pick, struct({value_fields}) AS _cell)))"
    return (
        tiles.selectExpr(
            *other_cols,
            f"{quoted(selection_col)} AS _picks",
            *array_exprs,
            _no_data_struct_expr(names),
        )
        .selectExpr("*", inline_expr)
        .selectExpr(
            *other_cols, "_pick.*", *_cell_column_exprs("_pick.position", names)
        )
        .drop("position")
    )


def _non_layer_columns(tiles: DataFrame) -> list[str]:
    layers = layer_names(tiles)
    return [quoted(name) for name in tiles.columns if name not in layers]


def _no_data_struct_expr(names: Sequence[str]) -> str:
    fields = ", ".join(f"{name}.no_data AS {name}" for name in names)
    return with_codegen_barrier(f"struct({fields})") + " AS _no_data"


def _cell_column_exprs(position: str, names: Sequence[str]) -> list[str]:
    return [
        f"{position} % dims.cols AS column_index",
        f"int({position} / dims.cols) AS row_index",
        *[f"nullif(_cell.{name}, _no_data.{name}) AS {name}" for name in names],
    ]


def _is_fractional(cells: DataFrame, name: str) -> bool:
    return isinstance(cells.schema[name].dataType, FractionalType)


def drop_no_data(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop cells that are null or NaN in any of ``columns``, ignoring columns that don't exist."""
    existing_cols = [name for name in columns if name in cells.columns]
    conditions = [f"{quoted(name)} IS NOT NULL" for name in existing_cols]
    conditions += [
        f"NOT isnan({quoted(name)})"
        for name in existing_cols
        if _is_fractional(cells, name)
    ]
    return cells.filter(" AND ".join(conditions)) if conditions else cells


def filter_usable_cells(
    cells: DataFrame,
    bands: Sequence[str],
    masked_classes: Sequence[int] = MASKED_CLASSES,
) -> DataFrame:
    """Keep the cloud-free cells with data in all of ``bands``."""
    return drop_no_data(cells.filter(is_clear(QUALITY, masked_classes)), bands)


@reusable
def fill_gaps(sparse: ColumnOrName) -> Column:
    """Expand structs sorted by ``position`` to a dense per-cell array, with null in the gaps."""
    n_cells = cell_count()

    def densify(entries):
        null_entry = get(entries, -1)

        def make_padding(stop, prev_index):
            start = coalesce(get(entries, prev_index).position + 1, lit(0))
            return array_repeat(null_entry, stop - start)

        runs = transform(
            entries, lambda x, i: concat(make_padding(x.position, i - 1), array(x))
        )
        padded = concat(flatten(runs), make_padding(n_cells, size(entries) - 1))
        return when(size(entries) == n_cells, entries).otherwise(padded)

    return evaluate_once(sparse, densify)


def assemble_tiles(
    cells: DataFrame,
    layers: Sequence[str],
    keys: Sequence[str] = (*TILE_KEY, *WINDOW),
    cell_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rebuild tiles from cells: the inverse of :func:`explode_tiles`, in a single shuffle.

    ``keys`` identify a tile and include its ``dims``. Missing cells and NaN become NoData, and
    identical rows are deduplicated. Conflicting rows for one cell, or a cell outside its tile,
    raise an error.
    """
    dims = col("dims")
    in_bounds = col("column_index").between(0, dims.cols - 1)
    in_bounds &= col("row_index").between(0, dims.rows - 1)
    bounds_error = raise_error("a cell is outside its tile")
    position = when(in_bounds, flat_cell_index()).otherwise(bounds_error)
    values = [
        nanvl(name, lit(None)).alias(name) if _is_fractional(cells, name) else name
        for name in layers
    ]
    sorted_cells = sort_array(collect_set(struct(position.alias("position"), *values)))

    positions = col("_cells.position")
    dense = when(
        size(array_distinct(positions)) == size(positions), fill_gaps("_cells")
    ).otherwise(raise_error("a cell has several rows with different values"))

    def build_layer(name):
        default_type = "float64" if _is_fractional(cells, name) else "int32"
        cell_type = (cell_types or {}).get(name, default_type)
        return make_layer(dims, col("_cells")[name], cell_type).alias(name)

    grouped = cells.groupBy(*keys).agg(sorted_cells.alias("_cells"))
    return grouped.withColumn("_cells", dense).select(*keys, *map(build_layer, layers))
