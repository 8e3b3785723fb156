"""Streaming jobs that process individual cells."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming.state import GroupStateTimeout

from tilewright.functions.grid import flat_cell_index, width_and_height
from tilewright.kernels import map_rows
from tilewright.schemas import TILE_KEY
from tilewright.streaming.job import StreamJob

_KEY = [*TILE_KEY, "width", "height"]
_KEY_COLUMNS = "scene_id bigint, tile_col int, tile_row int, width int, height int"
_CONTENT_COLUMNS = "n_received bigint, cells array<double>"
# A mask of the received cells, and their values. Both are null once the tile has been emitted.
_STATE_COLUMNS = "received binary, cells binary"


class TileAssembler(StreamJob):
    """Assembles one band's tiles from incoming cells and appends each to ``tiles`` when complete.

    Cells can arrive arbitrarily late, so state never times out. A completed tile leaves a tombstone
    in the state so that redelivered cells do not recreate it. When the input ends, pending tiles
    are written to ``incomplete``; a later run can still complete them.
    """

    def __init__(self, spark: SparkSession, output: str, band: str):
        super().__init__(spark, output)
        self._band = band
        self.tiles = self._table("tiles", f"{_KEY_COLUMNS}, {_CONTENT_COLUMNS}")
        self.incomplete = self._table(
            "incomplete", f"{_KEY_COLUMNS}, {_CONTENT_COLUMNS}"
        )

    def _prepare(self, stream):
        value = coalesce(col(self._band).cast("double"), lit(np.nan)).alias("value")
        position = flat_cell_index().alias("position")
        partial_tiles = stream.select(
            *TILE_KEY, *width_and_height(), position, value
        ).mapInArrow(
            _group_cells_by_tile,
            f"{_KEY_COLUMNS}, position array<int>, value array<double>",
        )
        return partial_tiles.groupBy(*_KEY).applyInPandasWithState(
            _assemble_tile,
            f"{_KEY_COLUMNS}, {_CONTENT_COLUMNS}",
            _STATE_COLUMNS,
            self.output_mode,
            GroupStateTimeout.NoTimeout,
        )

    def _store(self, batch, batch_id):
        self.tiles.append(batch, batch_id)

    def _finish(self):
        if not self.tiles.exists():
            return

        def deserialize_state(tile):
            n_received = np.count_nonzero(np.frombuffer(tile["received"], bool))
            yield {"n_received": n_received, "cells": np.frombuffer(tile["cells"])}

        state = self.spark.read.format("statestore").load(self.checkpoint)
        pending = state.select("key.*", "value.groupState.*").where(
            col("received").isNotNull()
        )
        self.incomplete.replace(
            map_rows(pending, deserialize_state, _KEY, _CONTENT_COLUMNS)
        )

    def result(self):
        """Return all tiles seen so far, with a ``complete`` flag."""
        is_complete = col("n_received") == col("width") * col("height")
        all_tiles = self.tiles.read().unionByName(self.incomplete.read())
        return all_tiles.withColumn("complete", is_complete)


def _group_cells_by_tile(batches):
    """Deduplicate each batch's cells and collect them into arrays by tile to reduce the shuffle."""
    for batch in batches:
        by_cell = pa.table(batch).group_by([*_KEY, "position"], use_threads=False)
        by_tile = by_cell.aggregate([("value", "one")]).group_by(
            _KEY, use_threads=False
        )
        partial_tiles = by_tile.aggregate([("position", "list"), ("value_one", "list")])
        yield from partial_tiles.rename_columns(
            [*_KEY, "position", "value"]
        ).to_batches()


def _assemble_tile(key, frames, state):
    *_, width, height = key
    received = np.zeros(width * height, bool)
    cells = np.full(width * height, np.nan)
    if state.exists:
        saved_received, saved_cells = state.get
        if saved_received is None:
            return
        received[:] = np.frombuffer(saved_received, bool)
        cells[:] = np.frombuffer(saved_cells)
    for frame in frames:
        for positions, values in zip(frame["position"], frame["value"]):
            received[positions], cells[positions] = True, values
    if not received.all():
        state.update((received.tobytes(), cells.tobytes()))
        return
    state.update((None, None))
    yield pd.DataFrame(
        [(*key, cells.size, cells)], columns=[*_KEY, "n_received", "cells"]
    )
