"""Warp tiles onto a target grid with a different size, coordinate system, or both.

Each tile computes its contribution to nearby target cells map-side: a weighted sum and a weight.
Only these partial sums are shuffled, keyed by target block. Cells on a tile boundary thus receive
every tile's contribution without a halo exchange, and downsampling shuffles very little data.
If a tile's packed cells are smaller than its partial sums, they are shuffled and summed reduce-side.

:mod:`tilewright.operators.targets` builds the ``grids`` DataFrames that define each scene's target.
"""

import math
from collections.abc import Callable, Collection, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tilewright.kernels import Layer, map_batches, map_groups
from tilewright.operators.bilinear import (
    CONTRIBUTION_SCHEMA,
    aggregate_contributions,
    iter_tile_contributions,
)
from tilewright.operators.joins import join_lookup
from tilewright.operators.targets import tile_frames
from tilewright.runtime import get_parallelism, materialize
from tilewright.schemas import (
    TILE_KEY,
    TILE_SIZE,
    WINDOW,
    WINDOW_COLUMNS,
    layer_columns,
)


def warp(
    tiles: DataFrame,
    grids: DataFrame,
    layers: Sequence[str],
    nearest: Collection[str] = (),
) -> DataFrame:
    """Resample each scene onto its target grid, returning a full set of tiles with float64 layers.

    Each cell is bilinearly interpolated from the four surrounding cell centres, with weights
    renormalised over data cells, and is NoData outside the scene. Categorical layers, listed in
    ``nearest``, use nearest-neighbour resampling instead to avoid producing spurious classes.
    """
    grids = materialize(grids.select("scene_id", "bounds", "target"))
    return warp_with_targets(
        join_lookup(tiles, grids, ["scene_id"]), grids, layers, nearest
    )


def warp_with_targets(
    tiles: DataFrame,
    grids: DataFrame,
    layers: Sequence[str],
    nearest: Collection[str] = (),
) -> DataFrame:
    """Like :func:`warp`, for tiles that already have ``bounds`` and ``target``. Scans them once."""
    contributions = _compute_block_contributions(tiles, ["scene_id"], layers, nearest)

    def fill_cells(n_cells, partials):
        cells = np.full((len(layers), n_cells), np.nan)
        positions, means = aggregate_contributions(partials, layers, nearest)
        cells[:, positions] = means
        return cells

    frames = tile_frames(grids.select("scene_id", "target.*"))
    return _fill_frames(frames, contributions, TILE_KEY, layers, fill_cells)


def warp_mosaic(
    tiles: DataFrame,
    grids: DataFrame,
    layers: Sequence[str],
    nearest: Collection[str] = (),
) -> DataFrame:
    """Like :func:`warp`, for scenes that share a target, identified by ``mosaic`` in ``grids``.

    Where several scenes have data, the lowest ``scene_id`` takes precedence. Any number of scenes
    may overlap a block, so they are merged in two stages: within shards, then across shards.
    """
    grids = materialize(grids.select("scene_id", "mosaic", "bounds", "target"))
    block_keys = ["mosaic", "tile_col", "tile_row"]
    shape = (len(layers), TILE_SIZE**2)

    def merge_scenes(_, group):
        values = np.full(shape, np.nan)
        scene_ids = np.zeros(shape, np.int64)
        for scene_id, contributions in groupby(group, lambda row: row["scene_id"]):
            positions, scene_values = aggregate_contributions(
                contributions, layers, nearest
            )
            layer, cell = np.nonzero(
                np.isnan(values[:, positions]) & ~np.isnan(scene_values)
            )
            values[layer, positions[cell]] = scene_values[layer, cell]
            scene_ids[layer, positions[cell]] = scene_id
        yield {"values": values.tobytes(), "owners": scene_ids.tobytes()}

    def merge_shards(n_cells, shards):
        values = np.full(shape, np.nan)
        scene_ids = np.zeros(shape, np.int64)
        for shard in shards:
            shard_values = np.frombuffer(shard["values"]).reshape(shape)
            shard_scene_ids = np.frombuffer(shard["owners"], np.int64).reshape(shape)
            overwrite = ~np.isnan(shard_values) & (
                np.isnan(values) | (shard_scene_ids < scene_ids)
            )
            values[overwrite], scene_ids[overwrite] = (
                shard_values[overwrite],
                shard_scene_ids[overwrite],
            )
        return values[:, :n_cells]

    with_targets = join_lookup(tiles, grids, ["scene_id"])
    contributions = _compute_block_contributions(
        with_targets, ["scene_id", "mosaic"], layers, nearest
    )
    n_shards = math.isqrt(get_parallelism(tiles.sparkSession))
    sharded = contributions.withColumn(
        "shard", pmod(xxhash64("scene_id"), lit(n_shards))
    )
    merged = map_groups(
        sharded,
        merge_scenes,
        [*block_keys, "shard"],
        "values binary, owners binary",
        ["scene_id"],
    )
    frames = tile_frames(grids.select("mosaic", "target.*").distinct())
    return _fill_frames(frames, merged, block_keys, layers, merge_shards)


def _fill_frames(
    frames: DataFrame,
    partials: DataFrame,
    keys: Sequence[str],
    layers: Sequence[str],
    fill_cells: Callable,
) -> DataFrame:
    """Build tiles from frames. ``fill_cells(n_cells, partials)`` returns a (layer, cell) array."""

    def assemble_tile(_, group):
        frame = next(group)
        cols, rows = frame["dims"]
        cells = fill_cells(cols * rows, group).reshape(-1, rows, cols)
        yield frame | dict(zip(layers, map(Layer, cells)))

    combined = frames.unionByName(partials, allowMissingColumns=True)
    combined = combined.withColumn("is_part", col("dims").isNull())
    output_schema = (
        f"tile_size int, {WINDOW_COLUMNS}, {layer_columns(layers, 'double')}"
    )
    return map_groups(
        combined, assemble_tile, keys, output_schema, order_by=["is_part"]
    )


def _compute_block_contributions(
    tiles: DataFrame,
    passthrough_cols: Sequence[str],
    layers: Sequence[str],
    nearest: Collection[str],
) -> DataFrame:
    """Compute each tile's contribution to each block of its target grid."""

    def process_batches(batches):
        for batch in batches:
            for tile, contribution in iter_tile_contributions(batch, layers, nearest):
                yield {name: tile[name] for name in passthrough_cols} | contribution

    inputs = tiles.select(*passthrough_cols, *WINDOW, "bounds", "target", *layers)
    return map_batches(inputs, process_batches, passthrough_cols, CONTRIBUTION_SCHEMA)
