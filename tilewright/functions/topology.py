"""Point-in-polygon tests, intersection tests and rasterization, using the even-odd rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tilewright.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    indices,
    reusable,
)
from tilewright.functions.grid import cell_size, extents_meet
from tilewright.functions.shapes import extent_shape


def _scanline_crossings(polygon: Column, y: Column) -> Column:
    """Return the x coordinate where each edge crosses scanline ``y``, or null if it does not.

    Edges include only their lower endpoint, so a vertex on the scanline is not counted twice.
    """

    def find_ring_crossings(ring):
        def find_edge_crossing(a, i):
            b = get(ring, i + 1)
            ax, ay, bx, by = a.x, a.y, b.x, b.y
            return when((ay > y) != (by > y), ax + (y - ay) / (by - ay) * (bx - ax))

        return transform(ring, find_edge_crossing)

    return flatten(transform(polygon, find_ring_crossings))


def contains_point(shape: ColumnOrName, point: Column) -> Column:
    """Return whether a shape contains a point. Points on the boundary may give either result."""

    def polygon_contains_point(polygon):
        return (
            size(F.filter(_scanline_crossings(polygon, point.y), lambda x: x > point.x))
            % 2
            == 1
        )

    return exists(as_column(shape).parts, polygon_contains_point)


def _candidate_edges(shape: Column, bbox: Column) -> Column:
    """Return the edges whose bounding boxes overlap ``bbox``. A point has one zero-length edge."""

    def ring_to_edges(ring):
        def make_edge(a, i):
            b = coalesce(get(ring, i + 1), a)
            return struct(
                a.x.alias("x0"), a.y.alias("y0"), b.x.alias("x1"), b.y.alias("y1")
            )

        return transform(ring, make_edge)

    def overlaps_bbox(edge):
        return _intervals_overlap(
            edge.x0, edge.x1, bbox.xmin, bbox.xmax
        ) & _intervals_overlap(edge.y0, edge.y1, bbox.ymin, bbox.ymax)

    return F.filter(
        flatten(transform(flatten(shape.parts), ring_to_edges)), overlaps_bbox
    )


def _intervals_overlap(a0: Column, a1: Column, b0: Column, b1: Column) -> Column:
    return (least(a0, a1) <= greatest(b0, b1)) & (least(b0, b1) <= greatest(a0, a1))


def _edges_intersect(first: Column, second: Column) -> Column:
    a, b = (
        [edge[name] for name in ("x0", "y0", "x1", "y1")] for edge in (first, second)
    )

    def straddles(edge, line):
        x0, y0, x1, y1 = line
        dx, dy = x1 - x0, y1 - y0
        start_side, end_side = (
            signum(dx * (y - y0) - dy * (x - x0)) for x, y in (edge[:2], edge[2:])
        )
        return start_side * end_side <= 0

    bboxes_overlap = _intervals_overlap(*a[::2], *b[::2]) & _intervals_overlap(
        *a[1::2], *b[1::2]
    )
    return bboxes_overlap & straddles(a, b) & straddles(b, a)


@reusable
def intersects(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return whether two shapes intersect, including at their boundaries.

    If the boundaries do not intersect, every ring is entirely inside or outside the other shape, so
    testing one vertex per ring is enough. Pass the smaller shape first for best performance.
    """

    def has_ring_inside(inner, outer):
        return exists(flatten(inner.parts), lambda ring: contains_point(outer, ring[0]))

    def boundaries_intersect(a, b):
        def intersects_any_edge(b_edges):
            return (size(b_edges) > 0) & exists(
                _candidate_edges(a, b.bbox),
                lambda a_edge: exists(
                    b_edges, lambda b_edge: _edges_intersect(a_edge, b_edge)
                ),
            )

        return evaluate_once(_candidate_edges(b, a.bbox), intersects_any_edge)

    def shapes_intersect(a, b):
        exact_predicate = (
            has_ring_inside(a, b) | boundaries_intersect(a, b) | has_ring_inside(b, a)
        )
        return extents_meet(a.bbox, b.bbox) & exact_predicate

    return evaluate_once(
        first, lambda a: evaluate_once(second, lambda b: shapes_intersect(a, b))
    )


@reusable
def meets_extent(shape: ColumnOrName, extent: ColumnOrName = "extent") -> Column:
    """Return whether a shape intersects an extent."""
    return intersects(shape, extent_shape(extent))


@reusable
def covered_cells(shape: ColumnOrName) -> Column:
    """Return the indices of the cells whose centres are inside a shape.

    The row's ``extent`` and ``dims`` define the grid. Each scanline is filled between pairs of edge
    crossings, so the cost scales with rows * edges rather than cells * edges. Adjacent shapes that
    share an edge never cover the same cell.
    """
    west = col("extent.xmin")
    north = col("extent.ymax")
    cols = col("dims.cols")
    rows = col("dims.rows")
    cell_width, cell_height = cell_size()

    def count_centres_before(offset, max_count):
        return least(greatest(ceil(offset - 0.5), lit(0)), max_count).cast("int")

    def fill_spans(row, span_bounds):
        def fill_span(start, i):
            stop = when(i % 2 == 0, get(span_bounds, i + 1)).otherwise(start)
            return indices(row * cols + start, row * cols + stop - 1)

        return flatten(transform(span_bounds, fill_span))

    def rasterize_scanline(polygon, row):
        crossings = evaluate_once(
            north - (row + 0.5) * cell_height,
            lambda y: array_compact(_scanline_crossings(polygon, y)),
        )
        span_bounds = sort_array(
            transform(
                crossings, lambda x: count_centres_before((x - west) / cell_width, cols)
            )
        )
        return evaluate_once(span_bounds, lambda bounds: fill_spans(row, bounds))

    def rasterize_shape(geom):
        top = (north - geom.bbox.ymax) / cell_height
        bottom = (north - geom.bbox.ymin) / cell_height
        scanlines = indices(
            count_centres_before(top, rows), count_centres_before(bottom, rows - 1)
        )
        cells_per_polygon = transform(
            geom.parts,
            lambda polygon: flatten(
                transform(scanlines, lambda row: rasterize_scanline(polygon, row))
            ),
        )
        return array_distinct(flatten(cells_per_polygon))

    return evaluate_once(shape, rasterize_shape)
