"""Test projections against published values and check that Spark and NumPy results agree."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.brute_force.geometry import to_utm
from tilewright.functions.projections import (
    UnsupportedCrsError,
    conversion_steps,
    parse_crs,
)
from tilewright.functions.shapes import make_vertex, reproject_point
from tilewright.operators.bilinear import convert_grid, converter

CLARKE_ELLIPSOID = "+a=6378206.4 +b=6356583.8"
# The first three follow from the CRS definitions; the rest are worked examples from Snyder (1987).
REFERENCE_POINTS = [
    ("EPSG:32617", (-81, 0), (500000, 0)),
    ("EPSG:32717", (-81, 0), (500000, 10000000)),
    ("EPSG:3857", (180, 0), (20037508.342789244, 0)),
    (
        f"+proj=tmerc +lon_0=-75 +k=0.9996 {CLARKE_ELLIPSOID}",
        (-73.5, 40.5),
        (127106.5, 4484124.4),
    ),
    (f"+proj=merc +lon_0=-180 {CLARKE_ELLIPSOID}", (-75, 35), (11688673.7, 4139145.6)),
    (f"+proj=sinu +lon_0=-90 {CLARKE_ELLIPSOID}", (-75, -50), (1075471.5, -5540628.0)),
    (
        f"+proj=aea +lat_1=29.5 +lat_2=45.5 +lat_0=23 +lon_0=-96 {CLARKE_ELLIPSOID}",
        (-75, 35),
        (1885472.7, 1535925.0),
    ),
    (
        f"+proj=lcc +lat_1=33 +lat_2=45 +lat_0=23 +lon_0=-96 {CLARKE_ELLIPSOID}",
        (-75, 35),
        (1894410.9, 1564649.5),
    ),
]


def convert(point, source_crs, target_crs):
    for step in conversion_steps(parse_crs(source_crs), parse_crs(target_crs), np):
        point = step(*point)
    return point


@pytest.mark.parametrize(("crs", "lonlat", "projected"), REFERENCE_POINTS)
def test_projection_matches_published_values_and_round_trips(crs, lonlat, projected):
    actual = convert(lonlat, "EPSG:4326", crs)
    assert actual == pytest.approx(projected, abs=0.1)
    assert convert(actual, crs, "EPSG:4326") == pytest.approx(lonlat, abs=1e-9)


def test_spark_reprojection_matches_numpy(spark):
    points = [
        reproject_point(make_vertex(*map(lit, lonlat)), "EPSG:4326", crs).alias(
            f"case_{index}"
        )
        for index, (crs, lonlat, _) in enumerate(REFERENCE_POINTS)
    ]
    for actual, (crs, lonlat, _) in zip(
        spark.range(1).select(*points).first(), REFERENCE_POINTS
    ):
        assert tuple(actual) == pytest.approx(
            convert(lonlat, "EPSG:4326", crs), abs=1e-6
        )


@given(st.floats(5, 25), st.floats(-84, 84))
def test_utm_is_accurate_within_ten_degrees_of_central_meridian(lon, lat):
    expected = to_utm(lon, lat, "EPSG:32633")
    assert convert((lon, lat), "EPSG:4326", "EPSG:32633") == pytest.approx(
        expected, abs=1e-4
    )
    assert convert(expected, "EPSG:32633", "EPSG:4326") == pytest.approx(
        (lon, lat), abs=1e-9
    )


@pytest.mark.parametrize("degrees", [0.05, 1, 18])
def test_grid_interpolation_stays_within_tolerance(degrees):
    exact = converter("EPSG:4326", "EPSG:32633")
    lon = 6 + np.linspace(0, degrees, 200)
    lat = 75 - np.linspace(0, degrees, 90)[:, None]
    assert (
        abs(np.array(convert_grid(exact, lon, lat, slack=1e-6)) - exact(lon, lat)).max()
        < 2e-6
    )


@pytest.mark.parametrize(
    "shape",
    [
        "+f=0.00335281066474748",
        "+es=0.00669437999014132",
        "+e=0.0818191908426215",
        "+ellps=WGS84",
    ],
)
def test_equivalent_ellipsoid_parameters_give_same_northing(shape):
    # World Mercator puts latitude 45 at this northing; a sphere would put it 30 km further north.
    _, northing = convert((0, 45), "EPSG:4326", f"+proj=merc +a=6378137 {shape}")
    assert northing == pytest.approx(5591295.9186, abs=1e-3)


@pytest.mark.parametrize(
    "crs",
    [
        "",
        "EPSG:27700",
        "+proj=robin",
        "+proj=merc +units=ft",
        "+proj=merc +datum=NAD27",
        "+proj=merc +nadgrids=conus",
        "+proj=merc +geoc",
        "+proj=merc +a=6378137 +f=0.003 +es=0.1",
        "+proj=sinu +lat_ts=30",
    ],
)
def test_parse_crs_rejects_unsupported_crs(crs):
    with pytest.raises(UnsupportedCrsError):
        parse_crs(crs)
