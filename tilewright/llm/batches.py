"""Run NumPy kernels over texts in size-limited chunks, regardless of Spark's batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tilewright.functions.columns import ColumnOrName, as_column
from tilewright.llm.arrays import (
    lengths_to_bounds,
    key_change_mask,
    group_bounds,
    chunk_slices,
)
from tilewright.runtime import limit_arrow_batch_size

_CHUNK_BYTES = 1 << 20
# Group kernels sort their input, using on the order of a hundred bytes of memory per input byte.
_GROUP_BATCH_BYTES = 1 << 18


def text_or_empty(text: ColumnOrName) -> Column:
    """Convert a text column to valid UTF-8, replacing null with the empty string."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def map_texts(
    text: ColumnOrName,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to chunks of whole texts. Nulls are passed as empty strings."""
    return map_chunks(text_or_empty(text), kernel, return_type, chunk_bytes)


def map_chunks(
    values: ColumnOrName,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = _CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to strings or lists in chunks of about ``chunk_size`` bytes or elements."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(_size_bounds(batch), chunk_size):
                yield kernel(batch[chunk])
        # Release pooled memory so that an idle worker does not retain its peak allocation.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so that the UDF is not re-evaluated for each use of the result.
    return arrow_udf(run, return_type).asNondeterministic()(values)


def map_group_batches(
    df: DataFrame,
    key: str,
    payload_col: str,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Repartition by a numeric ``key`` and apply ``kernel`` to tables of complete groups.

    Each table is sorted by ``key``. Small groups share a table, up to a byte limit on
    ``payload_col``. The caller is responsible for limiting the size of each group.
    """

    def process_partition(batches):
        for table in _iter_complete_groups(batches, key):
            bounds = group_bounds(key_change_mask(table[key].to_numpy()))
            for chunk in chunk_slices(
                _size_bounds(table[payload_col])[bounds], _GROUP_BATCH_BYTES
            ):
                yield from kernel(
                    table[bounds[chunk.start] : bounds[chunk.stop]]
                ).to_batches()

    limit_arrow_batch_size(df.sparkSession)
    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Yield tables of complete groups, buffering each batch's last group as it may span batches."""
    buffer = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[0][key][0].as_py() != keys[-1]):
            yield pa.Table.from_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)


def _size_bounds(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return lengths_to_bounds(length_func(values).fill_null(0).to_numpy())
