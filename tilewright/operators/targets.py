"""Compute the target grids that scenes are warped onto.

A *rasters* table has one row per scene with the ``crs``, ``extent`` and ``dims`` of all its cells.
A *grids* table has one row per scene with that extent as ``bounds``, and the ``target`` grid as
``struct<crs, extent, dims>``. Scenes that share a target also share a ``mosaic`` name.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, greatest, least, lit, struct

from tilewright.functions.columns import blocks_spanned, floor_div
from tilewright.functions.crs import is_utm
from tilewright.functions.grid import (
    cell_size,
    make_dims,
    make_extent,
    union_extent,
    window_extent,
)
from tilewright.functions.projections import UnsupportedCrsError, parse_crs
from tilewright.functions.shapes import projected_outline
from tilewright.kernels import map_rows
from tilewright.operators.bilinear import converter, lattice
from tilewright.runtime import get_parallelism
from tilewright.schemas import DIMS, EXTENT, TILE_SIZE

_TARGET_TYPE = f"struct<crs: string, extent: {EXTENT}, dims: {DIMS}>"


def tile_frames(rasters: DataFrame) -> DataFrame:
    """Split each raster's ``extent`` and ``dims`` into one row per tile, without cell data."""

    def explode_tile_indices(size_col):
        return explode(blocks_spanned(lit(0), col(size_col), TILE_SIZE))

    col_offset = col("tile_col") * TILE_SIZE
    row_offset = col("tile_row") * TILE_SIZE
    n_cols = least(lit(TILE_SIZE), col("dims.cols") - col_offset)
    n_rows = least(lit(TILE_SIZE), col("dims.rows") - row_offset)
    return (
        rasters.withColumn("tile_row", explode_tile_indices("dims.rows"))
        .withColumn("tile_col", explode_tile_indices("dims.cols"))
        .withColumns(
            {
                "tile_size": lit(TILE_SIZE),
                "extent": window_extent(col_offset, row_offset, n_cols, n_rows),
                "dims": make_dims(n_cols, n_rows),
            }
        )
    )


def scene_rasters(tiles: DataFrame) -> DataFrame:
    """Return the ``crs``, ``extent`` and ``dims`` of the bounding box of each scene's tiles."""

    def span(index_col, size_col):
        start = col(index_col) * col("tile_size")
        return F.max(start + col(size_col)) - F.min(start)

    dims = make_dims(span("tile_col", "dims.cols"), span("tile_row", "dims.rows"))
    by_scene = tiles.groupBy("scene_id", "crs")
    return by_scene.agg(union_extent("extent").alias("extent"), dims.alias("dims"))


def downsampled_grids(rasters: DataFrame, factor: int) -> DataFrame:
    """Build grids with each raster's CRS and extent, and its dimensions divided by ``factor``."""
    dims = [
        greatest(floor_div(dim, factor), lit(1)) for dim in ("dims.cols", "dims.rows")
    ]
    target = struct("crs", "extent", make_dims(*dims).alias("dims"))
    return rasters.select(
        "scene_id", col("extent").alias("bounds"), target.alias("target")
    )


def projected_grids(
    rasters: DataFrame,
    crs: str | None = None,
    dims: tuple[int, int] | None = None,
    points_per_edge: int = 21,
) -> DataFrame:
    """Build grids in ``crs`` that cover the bounding box of each raster's projected outline.

    Each edge is sampled at ``points_per_edge`` points. ``crs`` defaults to the raster's own CRS.
    Without ``dims``, cells are square and match the source resolution. A raster that cannot be
    projected gets a null ``target`` and an error message in ``problem``.
    """
    if crs:
        parse_crs(crs)

    def compute_target(raster):
        target_crs = crs or raster["crs"]
        try:
            transform = converter(raster["crs"], target_crs)
        except UnsupportedCrsError as error:
            return [{"problem": str(error)}]
        (x,), (y,) = transform(*lattice(np.array([raster["extent"]]), points_per_edge))
        if not np.isfinite(x + y).all():
            return [{"problem": "the scene lies outside the target system"}]
        diagonals = [
            [axis[-1, -1] - axis[0, 0], axis[0, -1] - axis[-1, 0]] for axis in (x, y)
        ]
        resolution = np.sqrt(
            abs(np.linalg.det(diagonals)) / 2 / np.prod(raster["dims"])
        )
        default_dims = tuple(
            max(1, round(np.ptp(axis) / resolution)) for axis in (x, y)
        )
        return [
            {
                "target": (
                    target_crs,
                    (x.min(), y.min(), x.max(), y.max()),
                    dims or default_dims,
                )
            }
        ]

    repartitioned = rasters.repartition(
        get_parallelism(rasters.sparkSession), "scene_id"
    )
    grids = map_rows(
        repartitioned,
        compute_target,
        ["scene_id", "extent"],
        f"target {_TARGET_TYPE}, problem string",
    )
    return grids.withColumnRenamed("extent", "bounds")


def shared_grids(grids: DataFrame, dims: tuple[int, int] | None = None) -> DataFrame:
    """Put all scenes on one grid over all their targets, which must be in one coordinate system.

    Without ``dims``, its cells are as small as the smallest of any target.
    """
    by_crs = grids.select("target.*").groupBy("crs")
    crs_stats = (
        by_crs.agg(union_extent("extent"), *map(F.min, cell_size())).limit(2).collect()
    )
    if len(crs_stats) != 1:
        raise ValueError(
            f"a mosaic needs one coordinate system, not {[row.crs for row in crs_stats]}"
        )
    crs, bbox, x_res, y_res = crs_stats[0]
    default_dims = round((bbox.xmax - bbox.xmin) / x_res), round(
        (bbox.ymax - bbox.ymin) / y_res
    )
    target = _make_target(crs, make_extent(*map(lit, bbox)), dims or default_dims)
    return grids.withColumns({"mosaic": lit("mosaic"), "target": target})


def _make_target(crs: str, extent: Column, dims: tuple[int, int]) -> Column:
    return struct(
        lit(crs).alias("crs"), extent.alias("extent"), make_dims(*dims).alias("dims")
    )


def zone_grids(tiles: DataFrame, crs: str, dims: tuple[int, int]) -> DataFrame:
    """Build one grid in ``crs`` per UTM zone, covering the bounding box of its tiles' corners."""
    bboxes = tiles.select("crs", projected_outline(crs).bbox.alias("box"))
    target = _make_target(crs, union_extent("box"), dims)
    # Safe to broadcast: there are only 120 UTM codes.
    zones = broadcast(
        bboxes.filter(is_utm("crs")).groupBy("crs").agg(target.alias("target"))
    )
    grids = scene_rasters(tiles).join(zones, "crs")
    return grids.withColumnsRenamed({"crs": "mosaic", "extent": "bounds"})
