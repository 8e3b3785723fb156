"""Spatial joins between two large tables, implemented as equi-joins on grid cells."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    radians,
    transform,
    when,
)

from tilewright.functions.columns import reusable
from tilewright.functions.crs import (
    LONLAT_CODE,
    is_utm,
    nearby_zones,
    utm_projection,
    within_zone,
    zone_offset,
)
from tilewright.functions.grid import extents_meet, make_extent, union_extent
from tilewright.functions.shapes import (
    is_outside_lonlat_bounds,
    parse_geometry,
    reproject,
    to_utm,
    vertices,
)
from tilewright.operators.joins import (
    get_broadcast_threshold,
    join_skewed,
    estimate_total_bytes,
)
from tilewright.runtime import (
    run_concurrently,
    get_parallelism,
    materialize_with_metrics,
)
from tilewright.schemas import WINDOW

# Cells at level n are 4**n wide. Points have zero size and use the finest level.
_LEVEL_BASE = 4.0
_FINEST_LEVEL = -12
_GRID_CELL_KEY = ("_grid", "_cell_x", "_cell_y")
# Testing a shape's bbox against this many windows is cheaper than replicating it to more grids.
_WINDOWS_PER_CELL = 256

_METRES_PER_DEGREE = 111_200
# Error bound, in metres, for positions estimated with that scale within a zone's valid range.
_ESTIMATE_ERROR = 100_000


class _JoinSide(NamedTuple):
    rows: DataFrame
    box: str
    levels: list[int]
    n_bytes: int


def parse_valid_shapes(
    df: DataFrame,
    geometry_col: str = "geometry",
    output_col: str = "shape",
    degrees: bool = True,
) -> DataFrame:
    """Replace a GeoJSON column with the parsed shape, dropping rows without a valid geometry."""
    # The generator blocks predicate pushdown, which would make later filters re-parse the text.
    parsed = df.withColumn(
        output_col, explode(array(parse_geometry(geometry_col, degrees).shape))
    )
    return parsed.drop(*{geometry_col} - {output_col}).filter(
        col(output_col).isNotNull()
    )


def reproject_to_lonlat(features: DataFrame, crs: str) -> DataFrame:
    """Reproject ``shape`` from an EPSG or PROJ4 CRS to lon/lat, dropping out-of-bounds rows."""
    reprojected = features.withColumn(
        "shape", explode(array(reproject("shape", crs, LONLAT_CODE)))
    )
    return reprojected.filter(~is_outside_lonlat_bounds("shape"))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    bbox_cols: tuple[str, str],
    predicate: Column,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows with intersecting bounding boxes that match on ``on`` and satisfy ``predicate``.

    Each pair is returned once. A box is assigned to the finest grid whose cells are at least its
    size, and each pair is matched in the grid of its larger box. A box of any size therefore spans
    at most four cells per grid, and there is no cell size to tune. A side is broadcast if it is
    small enough; otherwise skewed cells are split across several tasks.
    """
    sides = run_concurrently(
        left.sparkSession,
        lambda: _profile_join_side(left, bbox_cols[0]),
        lambda: _profile_join_side(right, bbox_cols[1]),
    )
    return _join_sides(*sides, predicate, on)


def _join_sides(
    left: _JoinSide, right: _JoinSide, predicate: Column, on: Sequence[str]
) -> DataFrame:
    # Each grid is (level, left operator, right operator), where the operators select each side's
    # boxes by level. Pairs at the same level are matched in the left side's grid.
    grids = [(n, "=", "<=") for n in left.levels if any(m <= n for m in right.levels)]
    grids += [(n, "<", "=") for n in right.levels if any(m < n for m in left.levels)]
    cell_size = (
        f"get(array({', '.join(f'{_LEVEL_BASE**n}D' for n, _, _ in grids)}), _grid)"
    )
    left_cells = _explode_to_grid_cells(
        left, [f"_level {op} {n}" for n, op, _ in grids], cell_size
    )
    right_cells = _explode_to_grid_cells(
        right, [f"_level {op} {n}" for n, _, op in grids], cell_size
    )

    join_keys = [*on, *_GRID_CELL_KEY]
    if min(left.n_bytes, right.n_bytes) * 4 * len(grids) > get_broadcast_threshold(
        left_cells
    ):
        candidates = join_skewed(left_cells, right_cells, join_keys)
    elif left.n_bytes < right.n_bytes:
        candidates = broadcast(left_cells).join(right_cells, join_keys)
    else:
        candidates = left_cells.join(broadcast(right_cells), join_keys)

    # Two boxes may share several cells. Deduplicate by keeping only the cell that contains the
    # south-west corner of their intersection.
    a, b = left.box, right.box
    is_reference_cell = expr(
        f"floor(greatest({a}.xmin, {b}.xmin) / {cell_size}) = _cell_x AND "
        f"floor(greatest({a}.ymin, {b}.ymin) / {cell_size}) = _cell_y"
    )
    return candidates.filter(
        when(extents_meet(a, b) & is_reference_cell, predicate)
    ).drop(*_GRID_CELL_KEY)


def _profile_join_side(df: DataFrame, bbox_col: str) -> _JoinSide:
    bbox_size = f"greatest({bbox_col}.xmax - {bbox_col}.xmin, {bbox_col}.ymax - {bbox_col}.ymin)"
    level_expr = f"int(greatest(ceil(log({_LEVEL_BASE}, {bbox_size})), {_FINEST_LEVEL})) AS _level"
    # Aggregate the distinct levels into a bitmask, one bit per level.
    bitmask_expr = expr(f"bit_or(shiftleft(1L, _level - ({_FINEST_LEVEL})))")
    with_level = df.selectExpr("*", level_expr)
    df, bitmask, n_bytes = materialize_with_metrics(
        with_level, bitmask_expr, estimate_total_bytes(df)
    )
    levels = [_FINEST_LEVEL + bit for bit in range(64) if (bitmask or 0) >> bit & 1]
    return _JoinSide(df, bbox_col, levels, n_bytes)


def _explode_to_grid_cells(
    side: _JoinSide, grid_filters: list[str], cell_size: str
) -> DataFrame:
    """Replicate each row to every cell its bbox spans, in each grid whose filter it passes."""

    def explode_axis(axis):
        first, last = (
            f"floor({side.box}.{axis}{bound} / {cell_size})" for bound in ("min", "max")
        )
        return f"explode(sequence({first}, {last})) AS _cell_{axis}"

    grids = ", ".join(
        f"if({condition}, {grid}, NULL)" for grid, condition in enumerate(grid_filters)
    )
    return (
        side.rows.selectExpr(
            "* EXCEPT (_level)", f"explode(array({grids})::array<int>) AS _grid"
        )
        .filter("_grid IS NOT NULL")
        .selectExpr("*", explode_axis("x"))
        .selectExpr("*", explode_axis("y"))
    )


def join_windows(
    tiles: DataFrame, shapes: DataFrame, predicate: Column, coarse: bool = False
) -> DataFrame:
    """Join lon/lat shapes to the distinct UTM windows of a tile table.

    The result has the window's ``crs``, ``extent`` and ``dims`` and the shapes' columns, with
    ``shape`` projected to that ``crs``. Only the tiles' positions are read, and a window imaged on
    several dates is matched once.

    Each shape is replicated, with all its vertices, to the grid of every larger window size.
    ``coarse`` merges the finer grids into one, reducing replication at the cost of more bbox tests.
    """
    windows = tiles.select(*WINDOW).distinct().filter(is_utm("crs"))
    # Windows are small but expensive to process, so Spark would otherwise use too few partitions.
    windows = _profile_join_side(
        windows.repartition(get_parallelism(tiles.sparkSession), *WINDOW), "extent"
    )
    # Safe to broadcast: there are only 120 UTM codes.
    zones = broadcast(
        windows.rows.groupBy("crs").agg(union_extent("extent").alias("imaged"))
    )
    projected = (
        shapes.withColumn("crs", explode(nearby_zones("shape.bbox.xmin")))
        .join(zones, "crs")
        .filter(_may_intersect("shape", "imaged"))
        .withColumn("shape", to_utm("shape"))
        .drop("imaged")
    )
    sides = [windows, _profile_join_side(projected, "shape.bbox")]
    if coarse:
        level = _coarsest_uncrowded_level(windows)
        sides = [_coarsen_to_level(level, side) for side in sides]
    return _join_sides(*sides, predicate, on=["crs"])


def _coarsest_uncrowded_level(windows: _JoinSide) -> int:
    """Return the coarsest window level whose window-weighted mean cell occupancy is acceptable."""
    for level in reversed(windows.levels):
        cell_keys = [
            floor(col("extent")[bound] / _LEVEL_BASE**level)
            for bound in ("xmin", "ymin")
        ]
        occupancy = windows.rows.groupBy("crs", *cell_keys).agg(count("*").alias("n"))
        if occupancy.selectExpr("sum(n * n) / sum(n)").first()[0] <= _WINDOWS_PER_CELL:
            return level
    return _FINEST_LEVEL


def _coarsen_to_level(min_level: int, side: _JoinSide) -> _JoinSide:
    """Promote finer boxes to ``min_level``. This is safe because a box fits any coarser grid."""
    coarsened = side.rows.withColumn("_level", greatest("_level", lit(min_level)))
    return side._replace(
        rows=coarsened, levels=sorted({max(level, min_level) for level in side.levels})
    )


@reusable
def _may_intersect(shape: str, extent: str) -> Column:
    """Check whether a shape is in the row's UTM zone and, by a cheap estimate, near ``extent``."""
    zone = utm_projection("crs")
    points = vertices(shape)
    bbox = col(shape).bbox
    offsets = transform(
        points, lambda point: zone_offset(point.x, "crs") * cos(radians(point.y))
    )
    estimated_extent = make_extent(
        array_min(offsets) * _METRES_PER_DEGREE + (zone.x_0 - _ESTIMATE_ERROR),
        bbox.ymin * _METRES_PER_DEGREE + (zone.y_0 - _ESTIMATE_ERROR),
        array_max(offsets) * _METRES_PER_DEGREE + (zone.x_0 + _ESTIMATE_ERROR),
        bbox.ymax * _METRES_PER_DEGREE + (zone.y_0 + _ESTIMATE_ERROR),
    )
    in_zone = forall(points, lambda point: within_zone(point.x, "crs"))
    return when(extents_meet(estimated_extent, col(extent)), in_zone)
