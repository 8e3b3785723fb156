"""Tag and key IDs from the TIFF 6.0 and OGC GeoTIFF 1.1 specifications."""

WIDTH = 256
HEIGHT = 257
BITS_PER_SAMPLE = 258
COMPRESSION = 259
PHOTOMETRIC = 262
STRIP_OFFSETS = 273
SAMPLES_PER_PIXEL = 277
ROWS_PER_STRIP = 278
STRIP_BYTE_COUNTS = 279
PLANAR_CONFIGURATION = 284
PREDICTOR = 317
TILE_WIDTH = 322
TILE_HEIGHT = 323
TILE_OFFSETS = 324
TILE_BYTE_COUNTS = 325
EXTRA_SAMPLES = 338
SAMPLE_FORMAT = 339
PIXEL_SCALE = 33550
TIE_POINT = 33922
GEO_KEYS = 34735
GEO_DOUBLES = 34736
GEO_TEXT = 34737
METADATA = 42112
NO_DATA = 42113

UNCOMPRESSED, DEFLATE = 1, 8
GRAY, RGB = 1, 2
# Sample formats and field types, mapped to NumPy dtype codes.
SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
ASCII, SHORT, LONG, DOUBLE = 2, 3, 4, 12
FIELD_TYPES = {
    1: "u1",
    ASCII: "u1",
    SHORT: "u2",
    LONG: "u4",
    5: "u8",
    6: "i1",
    7: "u1",
    8: "i2",
    9: "i4",
    10: "i8",
    11: "f4",
    DOUBLE: "f8",
}

MODEL_TYPE_KEY = 1024
RASTER_TYPE_KEY = 1025
CITATION_KEY = 1026
GEOGRAPHIC_CRS_KEY = 2048
DATUM_KEY = 2050
ANGULAR_UNITS_KEY = 2054
ELLIPSOID_KEY = 2056
SEMI_MAJOR_AXIS_KEY = 2057
SEMI_MINOR_AXIS_KEY = 2058
PROJECTED_CRS_KEY = 3072
PROJECTION_KEY = 3074
METHOD_KEY = 3075
LINEAR_UNITS_KEY = 3076

PROJECTED, GEOGRAPHIC = 1, 2
PIXEL_IS_AREA = 1
METRE, DEGREE = 9001, 9102
USER_DEFINED = 32767

# Maps each projection method to its GeoTIFF code and parameter GeoKeys.
METHODS = {
    "tmerc": (1, {"lon_0": 3080, "lat_0": 3081, "x_0": 3082, "y_0": 3083, "k_0": 3092}),
    "merc": (7, {"lon_0": 3080, "lat_0": 3081, "x_0": 3082, "y_0": 3083, "k_0": 3092}),
    "lcc": (
        8,
        {
            "lat_1": 3078,
            "lat_2": 3079,
            "lon_0": 3084,
            "lat_0": 3085,
            "x_0": 3086,
            "y_0": 3087,
        },
    ),
    "aea": (
        11,
        {
            "lat_1": 3078,
            "lat_2": 3079,
            "lon_0": 3080,
            "lat_0": 3081,
            "x_0": 3082,
            "y_0": 3083,
        },
    ),
    "sinu": (24, {"x_0": 3082, "y_0": 3083, "lon_0": 3088}),
}
