"""Pack cells into blocks and run k-means passes over them as a map and a per-cluster sum."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    explode,
    posexplode_outer,
)

from tilewright.kernels import map_batches, downcast_values
from tilewright.ml.centres import Fit, Tally, sample_candidates, tally_points
from tilewright.operators.cells import drop_no_data

_BLOCK_CELLS = 16_384
_MODELS_AT_ONCE = 1024
_BLOCK_SCHEMA = "n_cells int, dtype string, points binary"


def _pack_blocks(points: np.ndarray) -> Iterator[dict]:
    """Pack points into blocks with the narrowest lossless dtype, as every pass reads all blocks."""
    for start in range(0, points.shape[1], _BLOCK_CELLS):
        block = downcast_values(points[:, start : start + _BLOCK_CELLS])
        yield {
            "n_cells": block.shape[1],
            "dtype": block.dtype.name,
            "points": block.tobytes(),
        }


def unpack_block(block: dict) -> np.ndarray:
    """Decode a block's points into an array of shape (band, cell)."""
    points = np.frombuffer(block["points"], block["dtype"])
    return points.reshape(-1, block["n_cells"]).astype(np.float64)


def tiles_to_blocks(
    tiles: DataFrame, bands: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Pack the tile cells that have data in all ``bands`` into blocks, grouped by ``keys``."""

    def get_key(tile):
        return [tile[name] for name in keys]

    def pack_partition(batches):
        for batch in batches:
            complete_tiles = [
                tile for tile in batch if all(tile[band] for band in bands)
            ]
            for key, group in groupby(sorted(complete_tiles, key=get_key), get_key):
                points = np.hstack(
                    [[tile[band].cells.ravel() for band in bands] for tile in group]
                )
                for block in _pack_blocks(
                    points.compress(~np.isnan(points.sum(axis=0)), axis=1)
                ):
                    yield dict(zip(keys, key)) | block

    return map_batches(tiles.select(*keys, *bands), pack_partition, keys, _BLOCK_SCHEMA)


def cells_to_blocks(cells: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Pack the rows of a cell table that have data in all ``bands`` into blocks."""
    schema = pa.schema(
        {"n_cells": pa.int32(), "dtype": pa.string(), "points": pa.binary()}
    )

    def pack_partition(batches):
        for batch in batches:
            points = np.array(
                [column.to_numpy() for column in batch.columns], np.float64
            )
            yield pa.RecordBatch.from_pylist(list(_pack_blocks(points)), schema)

    return (
        drop_no_data(cells, bands)
        .select(*bands)
        .mapInArrow(pack_partition, _BLOCK_SCHEMA)
    )


def tally_blocks(blocks: DataFrame, get_models: Callable[[dict], dict]) -> DataFrame:
    """Aggregate cluster statistics in one pass, returning a row per model and statistic.

    ``get_models(block)`` returns a mapping from model id to centres.
    """

    def aggregate(batches):
        for model_id, tally in _iter_partial_tallies(
            (block for batch in batches for block in batch), get_models
        ):
            stats = np.column_stack([tally.counts, tally.costs, tally.sums])
            farthest = np.append(tally.worst_distance, tally.worst_point)
            yield {"model": model_id, "numbers": stats, "worst": farthest}

    return (
        map_batches(
            blocks,
            aggregate,
            [],
            "model bigint, numbers array<double>, worst array<double>",
        )
        .select("model", "worst", posexplode_outer("numbers").alias("slot", "number"))
        .groupBy("model", "slot")
        .agg(F.sum("number").alias("number"), F.max("worst").alias("worst"))
    )


def _iter_partial_tallies(
    blocks: Iterable[dict], get_models: Callable
) -> Iterator[tuple[int, Tally]]:
    """Yield partial aggregates by model, flushing once a task holds ``_MODELS_AT_ONCE`` models."""
    totals = {}
    for block in blocks:
        points = unpack_block(block)
        for model_id, centres in get_models(block).items():
            tally = tally_points(points, centres)
            totals[model_id] = (
                totals[model_id].plus(tally) if model_id in totals else tally
            )
        if len(totals) >= _MODELS_AT_ONCE:
            yield from totals.items()
            totals = {}
    yield from totals.items()


def read_tally(rows: Iterable) -> Tally:
    """Build a :class:`Tally` from the rows that :func:`tally_blocks` returns for one model."""
    rows = sorted(rows, key=lambda row: row["slot"])
    farthest = np.array(rows[0]["worst"])
    stats = np.array([row["number"] for row in rows]).reshape(-1, 1 + len(farthest))
    return Tally(
        stats[:, 0].astype(int), stats[:, 2:], stats[:, 1], farthest[0], farthest[1:]
    )


def evaluate_centres(
    blocks: DataFrame, models: dict[int, np.ndarray]
) -> dict[int, Fit]:
    """Compute cluster statistics over all cells for a small number of models, in one pass."""
    rows = tally_blocks(blocks, lambda _: models).collect()

    def get_tally(model, centres):
        if rows:
            return read_tally(row for row in rows if row.model == model)
        k = len(centres)
        return Tally(
            np.zeros(k, int), np.zeros(centres.shape), np.zeros(k), 0.0, centres[0]
        )

    return {
        model: Fit(centres, get_tally(model, centres))
        for model, centres in models.items()
    }


def sample_from_blocks(blocks: DataFrame, n_buckets: int, salt: int) -> DataFrame:
    """Sample up to ``n_buckets`` cells per ``scene_id`` in one pass.

    If the blocks have a ``centres`` column, cells far from those centres are favoured.
    """

    def sample_partition(batches):
        for batch in batches:
            for block in batch:
                centres = block.get("centres") and np.array(block["centres"])
                candidates = sample_candidates(
                    unpack_block(block), centres, n_buckets, salt
                )
                yield {"scene_id": block["scene_id"], "entries": candidates.tolist()}

    entry = col("entry")
    return (
        map_batches(
            blocks, sample_partition, ["scene_id"], "entries array<array<double>>"
        )
        .select("scene_id", explode("entries").alias("entry"))
        .groupBy("scene_id", entry[0])
        .agg(F.max(entry).alias("entry"))
        .groupBy("scene_id")
        .agg(collect_list(F.slice(entry, 3, array_size(entry))).alias("drawn"))
    )
