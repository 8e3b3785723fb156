"""Run small NumPy kernels over tiles using Arrow batches.

A kernel receives each row as a dict, with layers as :class:`Layer` and other structs as tuples. It
returns values of the same types, and NumPy arrays for array columns. Spark handles partitioning,
sorting and shuffling.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tilewright.runtime import limit_arrow_batch_size
from tilewright.schemas import layer_columns

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 4096
_LAYER_FIELDS = ["cols", "rows", "cell_type", "no_data", "cells"]
# Spark array element types for the cell types that do not fit in an int.
_SPARK_ELEMENT_TYPES = {"int64": "bigint", "float64": "double"}


class Layer(NamedTuple):
    """One band of a tile. ``cells`` is a 2-D float64 array with NaN for NoData."""

    cells: np.ndarray
    cell_type: str = "float64"
    no_data: float | None = None


def map_batches(
    rows: DataFrame,
    kernel: Callable[[Iterator[list[dict]]], Iterable[dict]],
    keep: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition, passed as an iterator of small batches.

    The kernel yields rows with the ``keep`` columns and those in the DDL string ``added_schema``.
    """
    schema = StructType(
        [rows.schema[name] for name in keep] + DataType.fromDDL(added_schema).fields
    )
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        chunks = (chunk for batch in batches for chunk in _split_batch(batch))
        yield from _to_batches(kernel(map(_to_records, chunks)), arrow_schema)
        # Release pooled memory so that an idle worker does not retain its peak allocation.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_rows(
    rows: DataFrame,
    kernel: Callable[[dict], Iterable[dict]],
    keep: Sequence[str],
    added_schema: str,
) -> DataFrame:
    """Flat-map ``kernel`` over the rows, copying the ``keep`` columns to each output row."""

    def process_partition(batches):
        for batch in batches:
            for record in batch:
                passthrough = {name: record[name] for name in keep}
                for result in kernel(record):
                    yield passthrough | result

    return map_batches(rows, process_partition, keep, added_schema)


def map_groups(
    rows: DataFrame,
    kernel: Callable[[dict, Iterator[dict]], Iterable[dict]],
    keys: Sequence[str],
    added_schema: str,
    order_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Call ``kernel(key, rows)`` for each group and prepend the key columns to its output rows.

    Unlike ``applyInArrow``, groups are streamed rather than loaded into memory, and many small
    groups share a batch. Set ``partitions`` when the input is small but expensive to process,
    which Spark cannot estimate.
    """

    def process_partition(batches):
        records = (record for batch in batches for record in batch)
        for key_values, group in groupby(
            records, lambda record: [record[name] for name in keys]
        ):
            key = dict(zip(keys, key_values))
            for result in kernel(key, group):
                yield key | result

    shuffled = (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )
    return map_batches(
        shuffled.sortWithinPartitions(*keys, *order_by),
        process_partition,
        keys,
        added_schema,
    )


def make_tile_udf(kernel: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``kernel`` once per row with that row's arguments."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return _to_arrow(list(map(kernel, *map(_to_python, columns))), arrow_type)

    return _make_chunked_udf(apply_kernel, spark_type)


def make_cell_udf(
    kernel: Callable, cell_types: Mapping[str, str]
) -> Callable[..., Column]:
    """Create a cell-wise UDF over layer columns, vectorized across tiles.

    ``kernel`` receives a flat cell array per layer, with NaN for NoData, and returns one array per
    entry in ``cell_types``. The UDF returns these as a struct of layers. An output layer is null
    if it has no data, for example when any input layer is null.
    """
    columns = [
        layer_columns([name], _SPARK_ELEMENT_TYPES.get(dtype, "int"))
        for name, dtype in cell_types.items()
    ]
    spark_type = DataType.fromDDL(", ".join(columns))
    fields = list(to_arrow_type(spark_type))

    def apply_kernel(*layers: pa.Array) -> pa.Array:
        all_valid = np.all(
            [layer.is_valid().to_numpy(zero_copy_only=False) for layer in layers],
            axis=0,
        )
        results = kernel(*[_flat_cells(layer.filter(all_valid))[0] for layer in layers])
        output_layers = [
            _make_layers_like(
                layers[0], all_valid, cells, cell_types[field.name], field.type
            )
            for cells, field in zip(results, fields)
        ]
        return pa.StructArray.from_arrays(output_layers, fields=fields)

    return _make_chunked_udf(apply_kernel, spark_type)


def downcast_values(values: np.ndarray) -> np.ndarray:
    """Downcast data values to the narrowest supported dtype that represents them exactly."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (
            values.astype(dtype) for dtype in ("int16", "uint16", "float32", "float64")
        )
        return next(
            candidate for candidate in candidates if (candidate == values).all()
        )


def _make_chunked_udf(
    func: Callable[..., pa.Array], return_type: DataType
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on size-limited chunks of its input columns."""

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays([func(*chunk.columns) for chunk in _split_batch(batch)])

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so that filtering on the result does not evaluate the UDF twice.
    return arrow_udf(run, return_type).asNondeterministic()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into size-limited chunks, as unpacked cells use several times more memory."""
    if len(batch) > 1 and batch.nbytes > _BATCH_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    else:
        yield batch


def _make_layers_like(
    model: pa.StructArray,
    is_valid: np.ndarray,
    cells: np.ndarray,
    cell_type: str,
    kind: pa.DataType,
) -> pa.StructArray:
    """Build layers shaped like ``model`` from the flat cells of rows where ``is_valid`` is true."""
    cols, rows, *_, lists = model.flatten()
    offsets = np.append(
        0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy() * is_valid)
    )
    has_data = np.diff(np.append(0, np.cumsum(~np.isnan(cells)))[offsets]) > 0
    numbers = _pack_numbers(cells, kind["cells"].type.value_type)
    fields = [
        cols,
        rows,
        pa.repeat(cell_type, len(model)),
        pa.nulls(len(model), numbers.type),
    ]
    fields.append(pa.ListArray.from_arrays(offsets, numbers, kind["cells"].type))
    return pa.StructArray.from_arrays(
        fields, fields=list(kind), mask=pa.array(~has_data)
    )


def _is_layer_type(kind: pa.DataType) -> bool:
    return pa.types.is_struct(kind) and [field.name for field in kind] == _LAYER_FIELDS


def _to_records(batch: pa.RecordBatch) -> list[dict]:
    names = batch.schema.names
    return [dict(zip(names, values)) for values in zip(*map(_to_python, batch.columns))]


def _to_python(column: pa.Array) -> list:
    dtype = column.type
    if pa.types.is_struct(dtype):
        if _is_layer_type(dtype):
            return _unpack_layers(column)
        valid_mask = column.is_valid().to_numpy(zero_copy_only=False)
        structs = zip(*map(_to_python, column.flatten()))
        return [
            values if is_valid else None
            for values, is_valid in zip(structs, valid_mask)
        ]
    if (
        pa.types.is_integer(dtype) or pa.types.is_floating(dtype)
    ) and not column.null_count:
        return column.to_numpy().tolist()
    if pa.types.is_string(dtype):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _flat_cells(layers: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated cells of all layers, with NaN for NoData, and the layer offsets."""
    *_, no_data, cells = layers.flatten()
    offsets = cells.offsets.to_numpy()
    flat = cells.values[offsets[0] : offsets[-1]]
    values = flat.to_numpy(zero_copy_only=False).astype(np.float64)
    values[
        values == np.repeat(no_data.to_numpy(zero_copy_only=False), np.diff(offsets))
    ] = np.nan
    return values, offsets - offsets[0]


def _unpack_layers(column: pa.StructArray) -> list[Layer | None]:
    values, offsets = _flat_cells(column)
    metadata = map(_to_python, column.flatten()[:-1])
    return [
        cols
        and Layer(
            values[start : start + cols * rows].reshape(rows, cols), cell_type, no_data
        )
        for start, cols, rows, cell_type, no_data in zip(offsets.tolist(), *metadata)
    ]


def _to_arrow(values: list, kind: pa.DataType) -> pa.Array:
    if _is_layer_type(kind):
        return _pack_layers(values, kind)
    if pa.types.is_struct(kind) and any(_is_layer_type(field.type) for field in kind):
        fields = [
            _to_arrow([row[i] for row in values], field.type)
            for i, field in enumerate(kind)
        ]
        return pa.StructArray.from_arrays(fields, fields=list(kind))
    if (
        pa.types.is_list(kind)
        and values
        and all(isinstance(v, np.ndarray) for v in values)
    ):
        return _pack_arrays(values, kind)
    return pa.array(values, kind)


def _pack_arrays(arrays: list[np.ndarray], kind: pa.ListType) -> pa.ListArray:
    offsets = np.cumsum([0] + [array.size for array in arrays])
    flat = (
        np.concatenate([array.ravel() for array in arrays]) if arrays else np.empty(0)
    )
    return pa.ListArray.from_arrays(offsets, _pack_numbers(flat, kind.value_type), kind)


def _pack_numbers(numbers: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Convert to an Arrow array. NaN and values outside an integer type's range become null."""
    dtype = np.dtype(kind.to_pandas_dtype())
    if dtype.kind == "f":
        is_null = np.isnan(numbers)
    else:
        is_null = ~((numbers >= np.iinfo(dtype).min) & (numbers <= np.iinfo(dtype).max))
    with np.errstate(invalid="ignore"):
        return pa.array(
            numbers.astype(dtype, copy=False), mask=is_null if is_null.any() else None
        )


def _pack_layers(layers: list[Layer | None], kind: pa.StructType) -> pa.StructArray:
    filled = [layer or Layer(np.empty((0, 0))) for layer in layers]
    fields = [
        pa.array([layer.cells.shape[1] for layer in filled], pa.int32()),
        pa.array([layer.cells.shape[0] for layer in filled], pa.int32()),
        pa.array([layer.cell_type for layer in filled], pa.string()),
        _pack_numbers(
            np.array([layer.no_data for layer in filled], float), kind["no_data"].type
        ),
        _pack_arrays([layer.cells for layer in filled], kind["cells"].type),
    ]
    is_null = pa.array([layer is None for layer in layers], pa.bool_())
    return pa.StructArray.from_arrays(fields, fields=list(kind), mask=is_null)


def _to_batches(records: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def build_batch(rows):
        columns = [
            _to_arrow([row.get(field.name) for row in rows], field.type)
            for field in schema
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += sum(map(_payload_bytes, record.values()))
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)


def _payload_bytes(value) -> int:
    if isinstance(value, Layer):
        return value.cells.nbytes
    if isinstance(value, np.ndarray):
        return value.nbytes
    return len(value) if isinstance(value, bytes) else 0
