"""Count class transitions between consecutive observations of each ground cell.

Every observation must be shuffled to the task that holds its ground cell's time series, and no
map-side aggregation is possible. Observations are therefore shuffled as whole tile scanlines packed
in arrays, rather than one row each. Scanlines are partitioned by location, so an area with many
acquisition dates is still distributed across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from tilewright.functions.grid import cell_centre, cell_size
from tilewright.functions.layers import cells

# A segment (the ``stretch`` column) spans this many metres of cells with the same CRS and northing.
_SEGMENT_METRES = 1 << 16
_SEGMENT_KEY = ["y", "stretch", "crs"]
_COUNTS = pa.schema(
    {
        "crs": pa.string(),
        "from_class": pa.int32(),
        "to_class": pa.int32(),
        "n_pairs": pa.int64(),
    }
)


def class_transitions(tiles: DataFrame, layer: str) -> DataFrame:
    """Count the class pairs in consecutive observations of each ground cell, per ``crs``.

    Cells with equal centres belong to the same ground cell. They are ordered by ``datetime``, then
    by ``scene_id``; NoData and tiles without a date are skipped.
    """
    first_segment, last_segment = (
        floor(col("extent")[side] / _SEGMENT_METRES) for side in ("xmin", "xmax")
    )
    scanlines = (
        tiles.where(col("datetime").isNotNull())
        .withColumn("classes", cells(layer))
        .withColumn("stretch", explode(sequence(first_segment, last_segment)))
        .selectExpr("*", "explode(sequence(0, dims.rows - 1)) AS row_index")
        .select(
            cell_centre()["y"].alias("y"),
            "stretch",
            "crs",
            "datetime",
            "scene_id",
            "extent.xmin",
            cell_size()[0].alias("cell_width"),
            expr("slice(classes, row_index * dims.cols + 1, dims.cols) AS classes"),
        )
    )
    sorted_scanlines = scanlines.repartition(*_SEGMENT_KEY).sortWithinPartitions(
        *_SEGMENT_KEY, "datetime", "scene_id"
    )
    partial_counts = sorted_scanlines.mapInArrow(_count, from_arrow_schema(_COUNTS))
    return partial_counts.groupBy("crs", "from_class", "to_class").agg(
        F.sum("n_pairs").alias("n_pairs")
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count transitions per batch, carrying over only the latest classes of its last segment."""
    carryover, carryover_key = None, None
    for batch in batches:
        keys = batch.select(_SEGMENT_KEY).to_pandas(strings_to_categorical=True)
        segment_starts = np.flatnonzero(keys.ne(keys.shift()).any(axis=1))
        observations = _extract_observations(batch)
        observations["line"] = segment_starts[
            segment_starts.searchsorted(observations["line"], side="right") - 1
        ]
        if tuple(keys.iloc[0]) == carryover_key:
            observations = pd.concat(
                [carryover.assign(line=0), observations], ignore_index=True
            )
        last_segment = observations[observations["line"] == segment_starts[-1]]
        carryover = last_segment.drop_duplicates("x", keep="last")
        carryover_key = tuple(keys.iloc[-1])

        prev_class = observations.groupby(["line", "x"], sort=False)["to_class"].shift()
        pairs = observations.assign(
            crs=keys["crs"].array[observations["line"]], from_class=prev_class
        )
        counts = pairs.groupby(_COUNTS.names[:3], observed=True).size()
        yield pa.RecordBatch.from_pandas(counts.reset_index(name="n_pairs"), _COUNTS)


def _extract_observations(scanlines: pa.RecordBatch) -> pd.DataFrame:
    """Return ``line``, ``x`` and class of the valid cells in each scanline's segment, in order."""
    classes = scanlines["classes"]
    line_index = classes.value_parent_indices().to_numpy()
    offsets = classes.offsets.to_numpy()
    column_index = np.arange(offsets[0], offsets[-1]) - offsets[line_index]
    x = (
        scanlines["xmin"].to_numpy()[line_index]
        + (column_index + 0.5) * scanlines["cell_width"].to_numpy()[line_index]
    )
    values = classes.flatten().to_numpy(zero_copy_only=False)
    is_valid = ~np.isnan(values) & (
        np.floor(x / _SEGMENT_METRES) == scanlines["stretch"].to_numpy()[line_index]
    )
    return pd.DataFrame(
        {
            "line": line_index[is_valid],
            "x": x[is_valid],
            "to_class": values[is_valid].astype(int),
        }
    )
