"""Geometry parsing, reprojection and centroids as native Spark column expressions.

A shape is ``struct<bbox: extent, parts>``, where ``parts`` is an array of polygons, a polygon is an
array of rings, and a ring is an array of ``struct<x, y>``. A point is stored as one polygon with
one single-vertex ring.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    concat,
    flatten,
    forall,
    from_json,
    get,
    json_array_length,
    lit,
    signum,
    size,
    struct,
    to_json,
    transform,
    when,
)

from tilewright.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    reusable,
)
from tilewright.functions.crs import LONLAT_CODE, is_utm, utm_projection
from tilewright.functions.grid import make_extent
from tilewright.functions.projections import Projection, conversion_steps, parse_crs

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Nesting depth of the coordinates array for each supported GeoJSON type.
_NESTING_DEPTHS = {"Point": 1, "Polygon": 3, "MultiPolygon": 4}


def make_vertex(x: Column, y: Column) -> Column:
    """Build a vertex struct from its coordinates."""
    return struct(x.alias("x"), y.alias("y"))


def vertices(shape: ColumnOrName) -> Column:
    """Return all vertices of a shape in stored order, including each ring's closing vertex."""
    return flatten(flatten(as_column(shape).parts))


def _make_shape(parts: Column) -> Column:
    points = flatten(flatten(parts))
    xs, ys = points.x, points.y
    bbox = make_extent(array_min(xs), array_min(ys), array_max(xs), array_max(ys))
    return struct(bbox.alias("bbox"), parts.alias("parts"))


def point_shape(point: Column) -> Column:
    """Convert a vertex to a point shape."""
    return evaluate_once(array(array(array(point))), _make_shape)


@reusable
def extent_shape(extent: ColumnOrName) -> Column:
    """Convert an extent to a polygon shape."""
    bbox = as_column(extent)
    west = bbox.xmin
    south = bbox.ymin
    east = bbox.xmax
    north = bbox.ymax
    corners = [
        (west, south),
        (east, south),
        (east, north),
        (west, north),
        (west, south),
    ]
    ring = array(*[make_vertex(x, y) for x, y in corners])
    return struct(bbox.alias("bbox"), array(array(ring)).alias("parts"))


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse ``fields`` from a JSON string. Return null unless it is exactly one JSON object."""
    # Spark's parser ignores anything after the first value. Wrapping the text forces a full parse,
    # and only a single value is valid both as an object member and as the contents of an array.
    wrapped_json = concat(lit('{"value":'), text, lit(',"complete":true}'))
    parsed = from_json(
        wrapped_json, f"value struct<{fields}>, complete boolean", _STRICT_JSON
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return evaluate_once(
        parsed, lambda wrapper: when(wrapper.complete & is_single_value, wrapper.value)
    )


def is_outside_lonlat_bounds(shape: ColumnOrName) -> Column:
    """Return whether any vertex is outside the valid longitude or latitude range."""
    bbox = as_column(shape).bbox
    return (bbox.xmin < -180) | (bbox.xmax > 180) | (bbox.ymin < -90) | (bbox.ymax > 90)


def polygons_as_geojson(shape: ColumnOrName) -> Column:
    """Serialize a non-point shape as a GeoJSON MultiPolygon string."""

    def ring_to_positions(ring):
        return transform(ring, lambda vertex: array(vertex.x, vertex.y))

    coordinates = _map_rings(as_column(shape).parts, ring_to_positions)
    return to_json(
        struct(lit("MultiPolygon").alias("type"), coordinates.alias("coordinates"))
    )


@reusable
def parse_geometry(text: ColumnOrName, degrees: bool = True) -> Column:
    """Parse a GeoJSON geometry into ``struct<type, problem, shape>`` without repairing it.

    ``problem`` is null for a valid geometry. Otherwise ``shape`` is null and ``problem`` names the
    first failed check: missing, unparsable, unsupported_type, bad_shape or out_of_range. The range
    check catches metres declared as degrees; pass ``degrees=False`` for projected coordinates.
    """
    text = as_column(text)

    def validate(header, shape):
        is_out_of_range = is_outside_lonlat_bounds(shape) & lit(degrees)
        problem = (
            when(text.isNull(), "missing")
            .when(header.isNull(), "unparsable")
            .when(
                header.type.isNull() | ~header.type.isin(*_NESTING_DEPTHS),
                "unsupported_type",
            )
            .when(shape.isNull(), "bad_shape")
            .when(is_out_of_range, "out_of_range")
        )
        valid_shape = when(~is_out_of_range, shape)
        return struct(
            header.type.alias("type"),
            problem.alias("problem"),
            valid_shape.alias("shape"),
        )

    def parse_and_validate(header):
        parts = _map_rings(_parse_coordinates(text, header.type), _ring_from_positions)
        shape = evaluate_once(
            parts,
            lambda polygons: when(
                _is_well_formed(polygons, header.type == "Point"), _make_shape(polygons)
            ),
        )
        return evaluate_once(shape, lambda geom: validate(header, geom))

    return evaluate_once(parse_json_object(text, "type: string"), parse_and_validate)


def _parse_coordinates(text: Column, geometry_type: Column) -> Column:
    """Parse coordinates to MultiPolygon depth, or null if they do not match ``geometry_type``."""
    branches = []
    for type_name, depth in _NESTING_DEPTHS.items():
        schema = f"coordinates {'array<' * depth}double{'>' * depth}"
        coordinates = from_json(text, schema, _STRICT_JSON).coordinates
        for _ in range(4 - depth):
            coordinates = array(coordinates)
        branches.append(when(geometry_type == type_name, coordinates))
    return coalesce(*branches)


def _map_rings(parts: Column, func) -> Column:
    return transform(parts, lambda polygon: transform(polygon, lambda ring: func(ring)))


def _ring_from_positions(ring: Column) -> Column:
    return transform(
        ring, lambda position: make_vertex(get(position, 0), get(position, 1))
    )


def _is_well_formed(parts: Column, is_point: Column) -> Column:
    def is_valid_ring(ring):
        is_closed = (size(ring) >= 4) & (get(ring, 0) == get(ring, size(ring) - 1))
        return (is_point | is_closed) & forall(
            ring, lambda vertex: (vertex.x + vertex.y).isNotNull()
        )

    is_non_empty = (size(parts) > 0) & forall(parts, lambda polygon: size(polygon) > 0)
    return is_non_empty & forall(flatten(parts), is_valid_ring)


def reproject_vertices(
    points: Column, source: Projection | str, target: Projection | str
) -> Column:
    """Reproject an array of vertices. Each CRS may be a projection, EPSG code or PROJ4 string."""

    def make_vertex_transform(step):
        return lambda vertex: make_vertex(*step(vertex.x, vertex.y))

    source, target = (
        parse_crs(crs) if isinstance(crs, str) else crs for crs in (source, target)
    )
    for step in conversion_steps(source, target, F):
        points = transform(points, make_vertex_transform(step))
    return points


def reproject(
    shape: ColumnOrName, source: Projection | str, target: Projection | str
) -> Column:
    """Reproject each vertex of a shape to the target CRS. Edges are not densified."""
    parts = _map_rings(
        as_column(shape).parts, lambda ring: reproject_vertices(ring, source, target)
    )
    return evaluate_once(
        parts, lambda polygons: when(polygons.isNotNull(), _make_shape(polygons))
    )


def reproject_point(
    point: Column, source: Projection | str, target: Projection | str
) -> Column:
    """Reproject a single vertex to the target CRS."""
    return reproject_vertices(array(point), source, target)[0]


@reusable
def to_utm(shape: ColumnOrName, code: ColumnOrName = "crs") -> Column:
    """Reproject a lon/lat shape to each row's UTM zone."""
    return reproject(shape, LONLAT_CODE, utm_projection(code))


@reusable
def projected_outline(crs: str) -> Column:
    """Reproject the row's ``extent`` corners to a shape in ``crs``, or null for non-UTM rows."""
    return when(
        is_utm("crs"), reproject(extent_shape("extent"), utm_projection("crs"), crs)
    )


@reusable
def centroid(shape: ColumnOrName) -> Column:
    """Return the area-weighted centroid, excluding holes, or the first vertex if the area is zero.

    In a self-intersecting ring, loops with opposite winding offset each other.
    """

    def sum_moments(moments):
        zero = array(lit(0.0), lit(0.0), lit(0.0))
        return aggregate(
            moments, zero, lambda acc, x: array(*[acc[i] + x[i] for i in range(3)])
        )

    def compute_centroid(geom):
        # Use the first vertex as the origin to preserve precision for small shapes far from (0, 0).
        origin, bbox = geom.parts[0][0][0], geom.bbox

        def sum_edge_moments(ring):
            def compute_edge_moments(a, i):
                b = coalesce(get(ring, i + 1), a)
                cross = a.x * b.y - b.x * a.y
                return array(cross, (a.x + b.x) * cross, (a.y + b.y) * cross)

            return sum_moments(transform(ring, compute_edge_moments))

        def compute_ring_moments(ring, index):
            translated_ring = transform(
                ring, lambda v: make_vertex(v.x - origin.x, v.y - origin.y)
            )
            weight = when(index == 0, 1).otherwise(-1)
            return evaluate_once(
                evaluate_once(translated_ring, sum_edge_moments),
                lambda moments: array(
                    *[moments[i] * signum(moments[0]) * weight for i in range(3)]
                ),
            )

        def centroid_from_moments(moments):
            bbox_size = bbox.xmax - bbox.xmin + bbox.ymax - bbox.ymin
            tolerance = (
                bbox_size * (F.abs(origin.x) + F.abs(origin.y) + bbox_size) * 1e-15
            )
            twice_area = when(F.abs(moments[0]) > tolerance, moments[0])
            x = origin.x + moments[1] / twice_area / 3
            y = origin.y + moments[2] / twice_area / 3
            return when(twice_area.isNotNull(), make_vertex(x, y)).otherwise(origin)

        ring_moments = flatten(
            transform(
                geom.parts, lambda polygon: transform(polygon, compute_ring_moments)
            )
        )
        return evaluate_once(sum_moments(ring_moments), centroid_from_moments)

    return evaluate_once(shape, compute_centroid)
