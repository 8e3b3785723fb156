"""Reference geometry operations. A shape is a list of polygons, each a list of (n, 2) rings."""

import json
import re
from fractions import Fraction

import numpy as np

SEMI_MAJOR_AXIS = 6378137.0
ECCENTRICITY = np.sqrt(1 - (1 - 1 / 298.257223563) ** 2)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(10)


def crs_code(text):
    text = text.strip(" ")
    if re.fullmatch(r"epsg:\d+", text.lower()):
        return text.upper()
    tokens = text.split()
    zones = [token[6:] for token in tokens if token.startswith("+zone=")]
    if zones and "+proj=utm" in tokens and "+datum=WGS84" in tokens:
        return f"EPSG:{(32700 if '+south' in tokens else 32600) + int(zones[0])}"
    return text


def is_utm(crs):
    return (
        crs[:8] in ("EPSG:326", "EPSG:327")
        and len(crs) == 10
        and 1 <= int(crs[8:]) <= 60
    )


def _utm_origin(crs):
    return int(crs[8:]) * 6 - 183, 1e7 if crs[7] == "7" else 0


def _isometric_latitude(phi):
    return np.arctanh(np.sin(phi)) - ECCENTRICITY * np.arctanh(
        ECCENTRICITY * np.sin(phi)
    )


def _geodetic_latitude(psi):
    sin_phi = np.tanh(psi)
    for _ in range(8):
        sin_phi = np.tanh(psi + ECCENTRICITY * np.arctanh(ECCENTRICITY * sin_phi))
    return np.arcsin(sin_phi)


def _meridional_radius(phi):
    return (
        SEMI_MAJOR_AXIS
        * (1 - ECCENTRICITY**2)
        * (1 - (ECCENTRICITY * np.sin(phi)) ** 2) ** -1.5
    )


def _meridian_arc(phi):
    return (
        sum(w * _meridional_radius(phi * (t + 1) / 2) for t, w in zip(_NODES, _WEIGHTS))
        * phi
        / 2
    )


def to_utm(lon, lat, crs):
    """Project to UTM, computing Transverse Mercator as the meridian arc of a complex latitude."""
    central_meridian, false_northing = _utm_origin(crs)
    delta_lon = np.radians((np.asarray(lon) - central_meridian + 180) % 360 - 180)
    projected = 0.9996 * _meridian_arc(
        _geodetic_latitude(_isometric_latitude(np.radians(lat)) + 1j * delta_lon)
    )
    return projected.imag + 500000, projected.real + false_northing


def from_utm(x, y, crs):
    central_meridian, false_northing = _utm_origin(crs)
    arc = (np.asarray(y) - false_northing + 1j * (np.asarray(x) - 500000)) / 0.9996
    phi = arc / SEMI_MAJOR_AXIS
    for _ in range(3):
        phi = phi - (_meridian_arc(phi) - arc) / _meridional_radius(phi)
    psi = _isometric_latitude(phi)
    return np.degrees(psi.imag) + central_meridian, np.degrees(
        _geodetic_latitude(psi.real)
    )


def to_web(lon, lat):
    with np.errstate(divide="ignore"):
        return SEMI_MAJOR_AXIS * np.radians(lon), SEMI_MAJOR_AXIS * np.log(
            np.tan(np.pi / 4 + np.radians(lat) / 2)
        )


def from_web_mercator(x, y):
    return np.degrees(x / SEMI_MAJOR_AXIS), np.degrees(
        2 * np.arctan(np.exp(y / SEMI_MAJOR_AXIS)) - np.pi / 2
    )


def validate_geometry(geometry, limits=(180, 90)):
    """Validate a decoded GeoJSON geometry and return (error, shape), one of which is None."""
    if not isinstance(geometry, dict):
        return "unparsable", None
    geom_type = geometry.get("type")
    coords = geometry.get("coordinates")
    if geom_type not in ("Point", "Polygon", "MultiPolygon"):
        return "unsupported_type", None
    polygons = {"Point": [[[coords]]], "Polygon": [coords], "MultiPolygon": coords}[
        geom_type
    ]

    def has_valid_nesting(value, depth):
        if not depth:
            return type(value) in (int, float)
        has_min_length = isinstance(value, list) and len(value) >= (
            2 if depth == 1 else 1
        )
        return has_min_length and all(
            has_valid_nesting(child, depth - 1) for child in value
        )

    if not has_valid_nesting(polygons, 4):
        return "bad_shape", None
    shape = [
        [np.array([vertex[:2] for vertex in ring], float) for ring in polygon]
        for polygon in polygons
    ]
    if geom_type != "Point" and any(
        len(r) < 4 or (r[0] != r[-1]).any() for r in get_rings(shape)
    ):
        return "bad_shape", None
    return (
        ("out_of_range", None) if (abs(points(shape)) > limits).any() else (None, shape)
    )


def parse(text):
    if text is None:
        return "missing", None
    try:
        return validate_geometry(json.loads(text))
    except ValueError:
        return "unparsable", None


def get_rings(shape):
    return [ring for polygon in shape for ring in polygon]


def points(shape):
    return np.vstack(get_rings(shape))


def bounds(shape):
    return (*points(shape).min(axis=0), *points(shape).max(axis=0))


def box(xmin, ymin, xmax, ymax):
    return [
        [
            np.array(
                [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
            )
        ]
    ]


def transform_shape(shape, transform):
    return [
        [np.column_stack(transform(*ring.T)) for ring in polygon] for polygon in shape
    ]


def project_to_zone(shape, crs):
    """Project a shape to a UTM zone.

    Return None if the CRS is not UTM or any vertex is over 10 degrees from the central meridian.
    """
    if not is_utm(crs):
        return None
    if (abs((points(shape)[:, 0] - _utm_origin(crs)[0] + 180) % 360 - 180) > 10).any():
        return None
    return transform_shape(shape, lambda lon, lat: to_utm(lon, lat, crs))


def contains_points(shape, x, y):
    in_shape = np.zeros(np.shape(x), bool)
    for polygon in shape:
        in_polygon = np.zeros(np.shape(x), bool)
        for ring in polygon:
            for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
                if y0 != y1:
                    in_polygon ^= ((y0 > y) != (y1 > y)) & (
                        x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
                    )
        in_shape |= in_polygon
    return in_shape


def _orientation(a, b, c):
    ax, ay, bx, by, cx, cy = map(Fraction, (*a, *b, *c))
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def intersects(left, right):
    """Return whether two shapes intersect, using exact arithmetic for the edge tests."""
    if (
        contains_points(left, *points(right).T).any()
        or contains_points(right, *points(left).T).any()
    ):
        return True
    left_edges, right_edges = (
        np.vstack(
            [
                np.stack([ring, np.roll(ring, -1, axis=0)], axis=1)
                for ring in get_rings(shape)
            ]
        )
        for shape in (left, right)
    )
    right_min = right_edges.min(axis=1)
    right_max = right_edges.max(axis=1)
    for edge in left_edges:
        a, b = edge.tolist()
        bbox_overlaps = (
            (right_min <= edge.max(axis=0)) & (right_max >= edge.min(axis=0))
        ).all(axis=1)
        for c, d in right_edges[bbox_overlaps].tolist():
            if (
                _orientation(a, b, c) * _orientation(a, b, d) <= 0
                and _orientation(c, d, a) * _orientation(c, d, b) <= 0
            ):
                return True
    return False


def find_intersecting_pairs(left, right):
    """Spatially join two lists of (item, shape), yielding item pairs whose shapes intersect."""
    right_bboxes = np.array([bounds(shape) for _, shape in right]).reshape(-1, 4)
    for item, shape in left:
        bbox = bounds(shape)
        bbox_overlaps = (
            (right_bboxes[:, :2] <= bbox[2:]) & (right_bboxes[:, 2:] >= bbox[:2])
        ).all(axis=1)
        for index in np.flatnonzero(bbox_overlaps):
            if intersects(shape, right[index][1]):
                yield item, right[index][0]


def centroid(shape):
    area = x_moment = y_moment = 0
    for polygon in shape:
        for index, ring in enumerate(polygon):
            vertices = [(Fraction(str(x)), Fraction(str(y))) for x, y in ring.tolist()]
            edges = [
                (a, b, a[0] * b[1] - b[0] * a[1])
                for a, b in zip(vertices, vertices[1:])
            ]
            cross_sum = sum(cross for _, _, cross in edges)
            weight = ((cross_sum > 0) - (cross_sum < 0)) * (-1 if index else 1)
            area += weight * cross_sum
            x_moment += weight * sum((a[0] + b[0]) * cross for a, b, cross in edges)
            y_moment += weight * sum((a[1] + b[1]) * cross for a, b, cross in edges)
    if area:
        return float(x_moment / 3 / area), float(y_moment / 3 / area)
    return tuple(shape[0][0][0])
