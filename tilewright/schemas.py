"""The data model: plain structs and arrays native to Parquet, Arrow and built-in functions.

A *tile* is a row that holds a window of a scene: its position, ``crs``, ``extent``, ``dims`` and
one *layer* per band. A layer's cells are in row-major order from the north-west corner. A cell is
*NoData* if it is null, equals its layer's ``no_data``, or its layer is null.
"""

QUALITY = "scl"
BANDS = ("b01", "b02", "b03", "b04", "b05", "b06", "b07", "b08", "b09", "b11", "b12")
LAYERS = (QUALITY, *BANDS)
RED = "b04"
GREEN = "b03"
BLUE = "b02"
NEAR_INFRARED = "b08"
RGB = (RED, GREEN, BLUE)
COLORS = ("red", "green", "blue")

TILE_SIZE = 256
TILE_KEY = ("scene_id", "tile_col", "tile_row")
CELL_KEY = (*TILE_KEY, "column_index", "row_index")
# A tile's georeferencing columns. Tiles from different dates often share the same values.
WINDOW = ("crs", "extent", "dims")
# A tile's grid position within its raster, plus its georeferencing.
PLACEMENT = ("tile_col", "tile_row", "tile_size", *WINDOW)

EXTENT = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"
DIMS = "struct<cols: int, rows: int>"
WINDOW_COLUMNS = f"crs string, extent {EXTENT}, dims {DIMS}"


def layer_type(element_type: str) -> str:
    """Return the DDL type of a layer whose cells are stored as ``element_type`` (int or double)."""
    return (
        "struct<cols: int, rows: int, cell_type: string, "
        f"no_data: {element_type}, cells: array<{element_type}>>"
    )


def layer_columns(names, element_type: str) -> str:
    """Return a DDL column list with one layer column per name."""
    return ", ".join(f"`{name}` {layer_type(element_type)}" for name in names)


_SCENE = (
    "scene_id bigint, collection string, datetime timestamp_ntz, eo_cloud_cover double, "
    "footprint string, uri_template string, published_at timestamp_ntz"
)

TABLES = {
    "scenes": _SCENE,
    "scene_changes": f"change_id bigint, op string, {_SCENE}",
    "raster_files": "path string, modified_at timestamp_ntz, content binary",
    "tiles": (
        "scene_id bigint, tile_col int, tile_row int, tile_size int, datetime timestamp_ntz, "
        f"produced_at timestamp_ntz, {WINDOW_COLUMNS}, {layer_columns(LAYERS, 'int')}"
    ),
    "pixels": (
        "scene_id bigint, tile_col int, tile_row int, column_index int, row_index int, "
        f"{WINDOW_COLUMNS}, scl int, {', '.join(f'{band} double' for band in BANDS)}, label int"
    ),
    "label_files": "path string, modified_at timestamp_ntz, content string",
    "label_polygons": "feature_id bigint, id bigint, geometry string",
    "sites": "siteid bigint, igbp int, geometry string",
    "class_colors": "code bigint, class_name string, red int, green int, blue int",
    "band_catalog": (
        "scene_id bigint, collection string, datetime timestamp_ntz, "
        + ", ".join(f"{layer} string" for layer in LAYERS)
    ),
}
