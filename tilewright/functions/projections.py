"""Map projection formulas shared by Spark columns and NumPy arrays.

A conversion is a list of steps, each mapping one coordinate pair to another. ``m`` is the module
that supplies the math functions: ``pyspark.sql.functions``, ``numpy`` or ``math``. Steps are kept
separate so that Spark can evaluate each one once instead of inlining them into one expression.

Transverse Mercator follows Karney (2011), "Transverse Mercator with an accuracy of a few
nanometers"; the others follow Snyder (1987), "Map Projections: A Working Manual".
"""

import math
import re
from collections.abc import Callable
from typing import Any, NamedTuple

TransformStep = Callable[[Any, Any], tuple[Any, Any]]

# Semi-major axis in metres and flattening. These datums agree to about a metre.
_WGS84 = (6378137.0, 1 / 298.257223563)
_GRS80 = (6378137.0, 1 / 298.257222101)
_ELLIPSOIDS = {"WGS84": _WGS84, "GRS80": _GRS80, "NAD83": _GRS80}

# Supported PROJ4 parameters. Others are rejected because ignoring them could shift every point.
_NUMERIC_PARAMS = ("lon_0", "lat_0", "lat_1", "lat_2", "k_0", "x_0", "y_0")
_FLATTENING_CONVERTERS = {
    "b": lambda semi_minor, semi_major: 1 - semi_minor / semi_major,
    "f": lambda flattening, _: flattening,
    "rf": lambda inverse_flattening, _: 1 / inverse_flattening,
    "e": lambda eccentricity, _: 1 - math.sqrt(1 - eccentricity**2),
    "es": lambda eccentricity_squared, _: 1 - math.sqrt(1 - eccentricity_squared),
}
_ALLOWED_PARAM_VALUES = {
    "units": ["m"],
    "nadgrids": ["@null"],
    "type": ["crs"],
    "datum": list(_ELLIPSOIDS),
}
_PROJ4_KEYS = {
    "proj",
    "zone",
    "south",
    "k",
    "lat_ts",
    "ellps",
    "a",
    "R",
    "towgs84",
    "no_defs",
    "wktext",
}
_PROJ4_KEYS.update(_NUMERIC_PARAMS, _FLATTENING_CONVERTERS, _ALLOWED_PARAM_VALUES)

# Series in the third flattening n. Row j holds the coefficients of n, n^2, n^3 and n^4 in term j.
_CONFORMAL_TO_RECTIFYING = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180),
    (0, 13 / 48, -3 / 5, 557 / 1440),
    (0, 0, 61 / 240, -103 / 140),
    (0, 0, 0, 49561 / 161280),
)
_RECTIFYING_TO_CONFORMAL = (
    (-1 / 2, 2 / 3, -37 / 96, 1 / 360),
    (0, -1 / 48, -1 / 15, 437 / 1440),
    (0, 0, -17 / 480, 37 / 840),
    (0, 0, 0, -4397 / 161280),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45),
    (0, 7 / 3, -8 / 5, -227 / 45),
    (0, 0, 56 / 15, -136 / 35),
    (0, 0, 0, 4279 / 630),
)
_AUTHALIC_TO_GEODETIC = (
    (4 / 3, 4 / 45, -16 / 35, -2582 / 14175),
    (0, 46 / 45, 152 / 945, -11966 / 14175),
    (0, 0, 3044 / 2835, 3802 / 14175),
    (0, 0, 0, 6059 / 4725),
)


class UnsupportedCrsError(ValueError):
    """Raised when coordinates cannot be converted to or from a CRS."""


class Projection(NamedTuple):
    """A CRS definition using PROJ4 parameter names. ``lon_0`` and ``y_0`` may be columns."""

    method: str
    lon_0: Any = 0.0
    lat_0: float = 0.0
    lat_1: float = 0.0
    lat_2: float = 0.0
    k_0: float = 1.0
    x_0: float = 0.0
    y_0: Any = 0.0
    radius: float = _WGS84[0]
    flattening: float = _WGS84[1]


LONLAT = Projection("longlat")
WEB_MERCATOR = Projection("merc", flattening=0.0)


def utm_zone(zone, south) -> Projection:
    """Return a WGS84 UTM projection. ``south`` is 1 for the southern hemisphere, otherwise 0."""
    return Projection(
        "tmerc", lon_0=zone * 6.0 - 183, k_0=0.9996, x_0=500000.0, y_0=south * 1e7
    )


def parse_crs(text: str) -> Projection:
    """Parse an EPSG code or PROJ4 string into a projection."""
    code = text.strip().upper()
    if code in ("EPSG:4326", "EPSG:3857"):
        return LONLAT if code == "EPSG:4326" else WEB_MERCATOR
    if utm_match := re.fullmatch(r"EPSG:32([67])(0[1-9]|[1-5]\d|60)", code):
        return utm_zone(int(utm_match[2]), utm_match[1] == "7")
    try:
        return _parse_proj4(dict(re.findall(r"\+(\w+)=?(\S*)", text)))
    except (KeyError, ValueError, ZeroDivisionError) as error:
        raise UnsupportedCrsError(f"unsupported coordinate system {text!r}") from error


def _parse_ellipsoid(params: dict[str, str]) -> tuple[float, float]:
    """Return the semi-major axis and flattening. An axis given on its own defines a sphere."""
    if "R" in params:
        return float(params["R"]), 0.0
    ellipsoid_name = params.get("ellps") or params.get("datum")
    radius, flattening = _ELLIPSOIDS[ellipsoid_name or "WGS84"]
    if "a" in params:
        radius, flattening = float(params["a"]), flattening if ellipsoid_name else 0.0
    flattenings = [
        convert(float(params[key]), radius)
        for key, convert in _FLATTENING_CONVERTERS.items()
        if key in params
    ]
    if len(flattenings) > 1 or not all(0 <= value < 1 for value in flattenings):
        raise ValueError("the shape of the ellipsoid is stated twice or is impossible")
    return radius, flattenings[0] if flattenings else flattening


def _parse_proj4(params: dict[str, str]) -> Projection:
    if params.keys() - _PROJ4_KEYS or any(
        params.get(key, allowed[0]) not in allowed
        for key, allowed in _ALLOWED_PARAM_VALUES.items()
    ):
        raise ValueError("a parameter is not supported")
    if any(float(part) for part in params.get("towgs84", "0").split(",")):
        raise ValueError("datum shifts are not supported")
    radius, flattening = _parse_ellipsoid(params)
    if params["proj"] == "utm" and 1 <= int(params["zone"]) <= 60:
        projection = utm_zone(int(params["zone"]), "south" in params)
        return projection._replace(radius=radius, flattening=flattening)
    if params["proj"] not in (*_PROJECTION_METHODS, "longlat"):
        raise ValueError("unknown method")
    params = {"k_0": params.get("k", 1), "lat_2": params.get("lat_1", 0)} | params
    numeric_params = {
        name: float(params[name]) for name in _NUMERIC_PARAMS if name in params
    }
    if float(params.get("lat_ts", 0)):
        if params["proj"] != "merc":
            raise ValueError("only Mercator has a latitude of true scale")
        numeric_params["k_0"] = _Ellipsoid(flattening, math).parallel(
            math.radians(float(params["lat_ts"]))
        )
    return Projection(
        params["proj"], radius=radius, flattening=flattening, **numeric_params
    )


class _Ellipsoid:
    """Auxiliary latitude conversions, in radians, on an ellipsoid whose semi-major axis is 1."""

    def __init__(self, flattening: float, m):
        self.m, self.n = m, flattening / (2 - flattening)
        self.e = math.sqrt(flattening * (2 - flattening))
        self.meridian_scale = (1 + self.n**2 / 4 + self.n**4 / 64) / (1 + self.n)

    def terms(self, series) -> list[tuple[float, float]]:
        """Return (frequency, amplitude) for each nonzero series term. Empty for a sphere."""
        amplitudes = [
            sum(coeff * self.n**power for power, coeff in enumerate(row, 1))
            for row in series
        ]
        return [
            (2.0 * j, amplitude)
            for j, amplitude in enumerate(amplitudes, 1)
            if amplitude
        ]

    def convert(self, series, angle):
        return sum((self.m.sin(angle * f) * a for f, a in self.terms(series)), angle)

    def isometric(self, phi):
        spherical_psi = self.m.asinh(self.m.tan(phi))
        return (
            spherical_psi - self.m.atanh(self.m.sin(phi) * self.e) * self.e
            if self.e
            else spherical_psi
        )

    def conformal(self, phi):
        return self.m.atan(self.m.sinh(self.isometric(phi)))

    def parallel(self, phi):
        """Return the radius of the parallel at latitude ``phi``."""
        return self.m.cos(phi) / self.m.sqrt(1 - (self.m.sin(phi) * self.e) ** 2)

    def zone_area(self, phi):
        """Return the area between the equator and latitude ``phi``, in units of pi."""
        sin_phi, e = self.m.sin(phi), self.e
        if not e:
            return sin_phi * 2
        return (sin_phi / (1 - (sin_phi * e) ** 2) + self.m.atanh(sin_phi * e) / e) * (
            1 - e * e
        )

    def from_conformal(self, lam, chi):
        return lam, self.convert(_CONFORMAL_TO_GEODETIC, chi)


def _mercator(p: Projection, m) -> tuple[list[TransformStep], list[TransformStep]]:
    ellipsoid = _Ellipsoid(p.flattening, m)
    forward = [lambda lam, phi: (lam, ellipsoid.isometric(phi))]
    return forward, [lambda x, y: (x, m.atan(m.sinh(y))), ellipsoid.from_conformal]


def _transverse_mercator(
    p: Projection, m
) -> tuple[list[TransformStep], list[TransformStep]]:
    ellipsoid = _Ellipsoid(p.flattening, m)
    scalar_ellipsoid = _Ellipsoid(p.flattening, math)
    xi_0 = scalar_ellipsoid.convert(
        _CONFORMAL_TO_RECTIFYING, scalar_ellipsoid.conformal(math.radians(p.lat_0))
    )
    scale = ellipsoid.meridian_scale

    def make_krueger_step(series):
        return lambda eta, xi: (
            sum(
                (
                    m.cos(xi * f) * m.sinh(eta * f) * a
                    for f, a in ellipsoid.terms(series)
                ),
                eta,
            ),
            sum(
                (
                    m.sin(xi * f) * m.cosh(eta * f) * a
                    for f, a in ellipsoid.terms(series)
                ),
                xi,
            ),
        )

    forward = [
        lambda lam, phi: (lam, ellipsoid.isometric(phi)),
        lambda lam, psi: (
            m.atanh(m.sin(lam) / m.cosh(psi)),
            m.atan2(m.sinh(psi), m.cos(lam)),
        ),
        make_krueger_step(_CONFORMAL_TO_RECTIFYING),
        lambda eta, xi: (eta * scale, (xi - xi_0) * scale),
    ]
    inverse = [
        lambda x, y: (x / scale, y / scale + xi_0),
        make_krueger_step(_RECTIFYING_TO_CONFORMAL),
        lambda eta, xi: (
            m.atan2(m.sinh(eta), m.cos(xi)),
            m.asin(m.sin(xi) / m.cosh(eta)),
        ),
        ellipsoid.from_conformal,
    ]
    return forward, inverse


def _sinusoidal(p: Projection, m) -> tuple[list[TransformStep], list[TransformStep]]:
    ellipsoid = _Ellipsoid(p.flattening, m)
    forward = [
        lambda lam, phi: (lam * ellipsoid.parallel(phi), ellipsoid.conformal(phi)),
        lambda x, chi: (
            x,
            ellipsoid.convert(_CONFORMAL_TO_RECTIFYING, chi) * ellipsoid.meridian_scale,
        ),
    ]
    inverse = [
        lambda x, y: (
            x,
            ellipsoid.convert(_RECTIFYING_TO_CONFORMAL, y / ellipsoid.meridian_scale),
        ),
        ellipsoid.from_conformal,
        lambda x, phi: (x / ellipsoid.parallel(phi), phi),
    ]
    return forward, inverse


def _conic_steps(n: float, rho_0: float, m) -> tuple[TransformStep, TransformStep]:
    """Return the forward and inverse steps between (longitude, distance from apex) and (x, y)."""
    sign = math.copysign(1, n)
    return (
        lambda lam, rho: (rho * m.sin(lam * n), rho_0 - rho * m.cos(lam * n)),
        lambda x, y: (
            m.atan2(x * sign, (rho_0 - y) * sign) / n,
            m.hypot(x, rho_0 - y) * sign,
        ),
    )


def _lambert_conic(p: Projection, m) -> tuple[list[TransformStep], list[TransformStep]]:
    ellipsoid = _Ellipsoid(p.flattening, m)
    scalar_ellipsoid = _Ellipsoid(p.flattening, math)
    phi_0, phi_1, phi_2 = map(math.radians, (p.lat_0, p.lat_1, p.lat_2))
    n = math.sin(phi_1)
    if phi_1 != phi_2:
        log_radius_ratio = math.log(
            scalar_ellipsoid.parallel(phi_1) / scalar_ellipsoid.parallel(phi_2)
        )
        n = log_radius_ratio / (
            scalar_ellipsoid.isometric(phi_2) - scalar_ellipsoid.isometric(phi_1)
        )
    rho_equator = (
        scalar_ellipsoid.parallel(phi_1)
        * math.exp(n * scalar_ellipsoid.isometric(phi_1))
        / n
    )
    to_cartesian, from_cartesian = _conic_steps(
        n, rho_equator * math.exp(-n * scalar_ellipsoid.isometric(phi_0)), m
    )
    forward = [
        lambda lam, phi: (lam, m.exp(ellipsoid.isometric(phi) * -n) * rho_equator),
        to_cartesian,
    ]
    inverse = [
        from_cartesian,
        lambda lam, rho: (lam, m.atan(m.sinh(m.log(rho / rho_equator) / -n))),
    ]
    return forward, [*inverse, ellipsoid.from_conformal]


def _albers(p: Projection, m) -> tuple[list[TransformStep], list[TransformStep]]:
    ellipsoid = _Ellipsoid(p.flattening, m)
    scalar_ellipsoid = _Ellipsoid(p.flattening, math)
    phi_0, phi_1, phi_2 = map(math.radians, (p.lat_0, p.lat_1, p.lat_2))
    n = math.sin(phi_1)
    if phi_1 != phi_2:
        squared_radius_diff = (
            scalar_ellipsoid.parallel(phi_1) ** 2
            - scalar_ellipsoid.parallel(phi_2) ** 2
        )
        n = squared_radius_diff / (
            scalar_ellipsoid.zone_area(phi_2) - scalar_ellipsoid.zone_area(phi_1)
        )
    c = scalar_ellipsoid.parallel(phi_1) ** 2 + n * scalar_ellipsoid.zone_area(phi_1)
    hemisphere_area = scalar_ellipsoid.zone_area(math.pi / 2)
    to_cartesian, from_cartesian = _conic_steps(
        n, math.sqrt(c - n * scalar_ellipsoid.zone_area(phi_0)) / n, m
    )
    forward = [
        lambda lam, phi: (lam, m.sqrt(c - ellipsoid.zone_area(phi) * n) / n),
        to_cartesian,
    ]
    inverse = [
        from_cartesian,
        lambda lam, rho: (lam, m.asin((c - (rho * n) ** 2) / (n * hemisphere_area))),
        lambda lam, beta: (lam, ellipsoid.convert(_AUTHALIC_TO_GEODETIC, beta)),
    ]
    return forward, inverse


_PROJECTION_METHODS = {
    "merc": _mercator,
    "tmerc": _transverse_mercator,
    "sinu": _sinusoidal,
    "lcc": _lambert_conic,
    "aea": _albers,
}


def conversion_steps(source: Projection, target: Projection, m) -> list[TransformStep]:
    """Return the steps that transform coordinates from ``source`` to ``target`` via lon/lat.

    Longitudes are not wrapped at the antimeridian, so a raster that crosses it stays contiguous.
    """
    steps = []
    if source.method != "longlat":
        source_scale = source.radius * source.k_0
        steps.append(
            lambda x, y: (
                (x - source.x_0) / source_scale,
                (y - source.y_0) / source_scale,
            )
        )
        steps += _PROJECTION_METHODS[source.method](source, m)[1]
        steps.append(lambda lam, phi: (m.degrees(lam) + source.lon_0, m.degrees(phi)))
    if target.method != "longlat":
        target_scale = target.radius * target.k_0
        steps.append(lambda lon, lat: (m.radians(lon - target.lon_0), m.radians(lat)))
        if target.method != "tmerc" and target.lon_0:
            steps.append(lambda lam, phi: (m.atan2(m.sin(lam), m.cos(lam)), phi))
        steps += _PROJECTION_METHODS[target.method](target, m)[0]
        steps.append(
            lambda x, y: (x * target_scale + target.x_0, y * target_scale + target.y_0)
        )
    return steps
