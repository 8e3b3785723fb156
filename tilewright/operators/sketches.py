"""Quantiles over layers of any cell type and high-cardinality keys, using mergeable sketches.

A sketch stores sorted values with their counts and is compacted only above 65,536 entries. It is
therefore exact for 8-bit and 16-bit cells, and otherwise has a rank error below 0.01%. Sketches are
built from whole tiles, which is many times faster than ``percentile_approx`` on individual cells.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tilewright.functions.quality import clear_cells
from tilewright.kernels import map_batches, map_groups
from tilewright.operators.statistics import quantiles, value_counts
from tilewright.runtime import get_parallelism, materialize_with_metrics
from tilewright.schemas import QUALITY

_MAX_SKETCH_ENTRIES = 65_536
_SUMMARIES_AT_ONCE = 64


def approximate_quantiles(
    tiles: DataFrame,
    layers: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    masked: Sequence[int] | None = None,
) -> DataFrame:
    """Return ``n_data`` and one quantile per probability for each key and ``band`` with data.

    Quantiles are observed values, never interpolated. If ``masked`` is given, only cells whose
    quality class is known and not in ``masked`` are included.
    """

    def build_sketches(batches):
        for batch in batches:
            cells_by_key = defaultdict(list)
            for tile in batch:
                included = _inclusion_mask(tile, masked)
                for band in filter(tile.get, layers):
                    cells_by_key[*map(tile.get, keys), band].append(
                        tile[band].cells[included].ravel()
                    )
            for key, chunks in cells_by_key.items():
                cells = np.concatenate(chunks)
                if len(data := cells[~np.isnan(cells)]):
                    sketch = _compact_sketch(*np.unique(data, return_counts=True))
                    yield dict(zip(group_keys, key), summary=sketch)

    def merge_shard(_, rows):
        yield {"summary": _merge_sketches(row["summary"] for row in rows)}

    def compute_quantiles(_, rows):
        values, counts = _deserialize_sketch(
            _merge_sketches(row["summary"] for row in rows)
        )
        n_data = int(counts.sum())
        cum_counts = counts.cumsum()
        ranks = [math.ceil(Fraction(str(p)) * n_data) for p in probabilities.values()]
        yield {
            "n_data": n_data,
            **dict(zip(probabilities, values[cum_counts.searchsorted(ranks)])),
        }

    group_keys = [*keys, "band"]
    input_cols = dict.fromkeys([*keys, *layers, *([] if masked is None else [QUALITY])])
    sketches = map_batches(
        tiles.select(*input_cols), build_sketches, keys, "band string, summary binary"
    )
    # A hot key gets a sketch from every task, so pre-merge them in shards to limit skew.
    shard = pmod(
        xxhash64("summary"), lit(math.isqrt(get_parallelism(tiles.sparkSession)))
    )
    shard_sketches = map_groups(
        sketches.withColumn("shard", shard),
        merge_shard,
        [*group_keys, "shard"],
        "summary binary",
    )
    output_schema = ", ".join(
        ["n_data bigint", *[f"`{name}` double" for name in probabilities]]
    )
    return map_groups(shard_sketches, compute_quantiles, group_keys, output_schema)


def exact_quantiles(
    tiles: DataFrame,
    layers: Sequence[str],
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles of integer layers. Only a very wide range needs a second pass."""
    with_min_max = {**probabilities, "_least": 0, "_greatest": 1}
    estimates, max_range = materialize_with_metrics(
        approximate_quantiles(tiles, layers, with_min_max, keys),
        expr("max(_greatest - _least)"),
    )
    if max_range is not None and max_range >= _MAX_SKETCH_ENTRIES:
        return quantiles(
            value_counts(tiles, layers, keys), [*keys, "band"], probabilities
        )
    return estimates.select(
        *keys, "band", "n_data", *[col(name).cast("int") for name in probabilities]
    )


def _inclusion_mask(tile: dict, masked: Sequence[int] | None) -> np.ndarray | bool:
    if masked is None or tile[QUALITY] is None:
        return masked is None
    return clear_cells(tile[QUALITY].cells, masked)


def _compact_sketch(values: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a sketch from sorted values, adding each dropped value's count to the next retained."""
    if len(values) > _MAX_SKETCH_ENTRIES:
        cum_counts = counts.cumsum()
        retained_indices = np.unique(
            cum_counts.searchsorted(np.linspace(0, cum_counts[-1], _MAX_SKETCH_ENTRIES))
        )
        values = values[retained_indices]
        counts = np.diff(cum_counts[retained_indices], prepend=0)
    return np.array([values, counts], np.float64).tobytes()


def _deserialize_sketch(summary: bytes) -> np.ndarray:
    return np.frombuffer(summary).reshape(2, -1)


def _merge_sketches(sketches: Iterable[bytes]) -> bytes:
    def merge_batch(batch):
        if len(batch) == 1:
            return batch[0]
        values, counts = np.hstack([_deserialize_sketch(sketch) for sketch in batch])
        unique_values, inverse = np.unique(values, return_inverse=True)
        return _compact_sketch(unique_values, np.bincount(inverse, counts))

    # A tree merge keeps few sketches in memory and compacts each one only a few times.
    levels = defaultdict(list)
    for batch in batched(sketches, _SUMMARIES_AT_ONCE):
        level = 0
        levels[level].append(merge_batch(batch))
        while len(levels[level]) == _SUMMARIES_AT_ONCE:
            levels[level + 1].append(merge_batch(levels.pop(level)))
            level += 1
    return merge_batch([sketch for pending in levels.values() for sketch in pending])
