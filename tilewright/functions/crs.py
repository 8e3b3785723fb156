"""Column functions for coordinate reference system (CRS) identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    split,
    substring,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from tilewright.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    reusable,
)
from tilewright.functions.projections import Projection, utm_zone

LONLAT_CODE = "EPSG:4326"
WEB_MERCATOR_CODE = "EPSG:3857"
WEB_MERCATOR_MAX_LATITUDE = 85.06
# A geometry with any vertex further than this from the central meridian is outside the zone.
MAX_ZONE_OFFSET_DEGREES = 10


@reusable
def crs_code(crs: ColumnOrName) -> Column:
    """Normalize EPSG codes and WGS84 UTM strings to ``EPSG:n``; only trim any other CRS."""

    def parse_utm_tokens(tokens):
        zone_token = get(F.filter(tokens, lambda token: token.startswith("+zone=")), 0)
        zone = substring_index(zone_token, "=", -1).try_cast("int")
        has_utm = array_contains(tokens, "+proj=utm")
        has_wgs84 = array_contains(tokens, "+datum=WGS84")
        code = utm_code(zone, array_contains(tokens, "+south"))
        return when(has_utm & has_wgs84 & zone.between(1, 60), code)

    def normalize(text):
        epsg = when(text.rlike(r"(?i)^EPSG:\d+\z"), translate(text, "epsg", "EPSG"))
        return coalesce(epsg, evaluate_once(split(text, " "), parse_utm_tokens), text)

    return evaluate_once(trim(crs), normalize)


def utm_code(zone: Column, south: Column) -> Column:
    """Return the EPSG code of a UTM zone."""
    return concat(
        lit("EPSG:"), (when(south, 32700).otherwise(32600) + zone).cast("string")
    )


def is_utm(code: ColumnOrName) -> Column:
    """Return whether a CRS code identifies a WGS84 UTM zone."""
    return as_column(code).rlike(r"^EPSG:32[67](0[1-9]|[1-5]\d|60)\z")


def utm_projection(code: ColumnOrName) -> Projection:
    """Return the projection for each row's UTM code. The result is undefined for other codes."""
    zone = substring(code, 9, 2).try_cast("int")
    return utm_zone(zone, (substring(code, 8, 1) == "7").cast("int"))


def utm_code_for_point(lon: Column, lat: Column) -> Column:
    """Return the EPSG code of the UTM zone that contains a point."""
    return utm_code(least(floor((lon + 180) / 6) + 1, lit(60)), lat < 0)


@reusable
def nearby_zones(lon: ColumnOrName) -> Column:
    """Return the EPSG codes of UTM zones within two zones of a longitude, in both hemispheres."""
    centre = floor(as_column(lon) / 6) + 30
    zones = transform(
        sequence(centre - 2, centre + 2), lambda index: pmod(index, 60) + 1
    )
    hemispheres = lit(False), lit(True)
    return flatten(
        transform(
            zones, lambda zone: array(*[utm_code(zone, south) for south in hemispheres])
        )
    )


def zone_offset(lon: Column, code: ColumnOrName) -> Column:
    """Return a longitude's offset from a UTM zone's central meridian, in degrees east."""
    return pmod(lon - utm_projection(code).lon_0 + 180, 360) - 180


def within_zone(lon: Column, code: ColumnOrName) -> Column:
    """Return whether a longitude is close enough to a UTM zone to be projected into it."""
    return F.abs(zone_offset(lon, code)) <= MAX_ZONE_OFFSET_DEGREES
