"""Column expressions and SQL fragments shared by several queries."""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, array_size

from tilewright.schemas import BANDS, LAYERS

# Output folder for any files and reports a query writes; None uses a scratch folder.
Output = str | None


def count_non_null(array_col: str) -> Column:
    """Count the non-null elements of an array column."""
    return array_size(array_compact(array_col)).cast("bigint")


CRS_CODE_SQL = r"""
    CASE WHEN upper(trim(crs)) SIMILAR TO 'EPSG:\d+' THEN upper(trim(crs))
         WHEN crs LIKE '%+proj=utm%' AND crs LIKE '%+datum=WGS84%' AND crs LIKE '%+zone=%'
         THEN 'EPSG:' || (regexp_extract(crs, 'zone=(\d+)', 1)::INT
                          + if(crs LIKE '%+south%', 32700, 32600))
         ELSE trim(crs) END"""
IS_UTM_SQL = r"crs SIMILAR TO 'EPSG:32[67](0[1-9]|[1-5]\d|60)'"
THRESHOLD_CLASS_SQL = """
    CASE WHEN b08 < 1200 THEN 0 WHEN b04 < 550 THEN 1 WHEN b04 < 1000 THEN 2 ELSE 3 END"""

_DATA_LISTS = ", ".join(
    f"[nullif(v, {layer}.no_data) FOR v IN {layer}.cells] AS {layer}"
    for layer in LAYERS
)
_UNNEST_LAYERS = ", ".join(f"unnest({layer}) AS {layer}" for layer in LAYERS)
_NAN_AS_NULL = ", ".join(f"if(isnan({band}), NULL, {band}) AS {band}" for band in BANDS)

# CTEs for deduplicated tiles with NoData as null (tile), their cells (cell), their data values
# (band_value) and the cells scored by the rule-based threshold classifier (scored).
TILE_VIEWS_SQL = f"""
WITH tile AS (
    SELECT DISTINCT ON (scene_id, tile_col, tile_row)
           scene_id, tile_col, tile_row, tile_size, datetime, {CRS_CODE_SQL} AS crs,
           extent.xmin, extent.ymin, extent.xmax, extent.ymax,
           dims.cols AS width, dims.rows AS height, {_DATA_LISTS}
    FROM tiles),
cell AS (
    SELECT *, (place % width)::INT AS column_index, (place // width)::INT AS row_index,
           tile_col * tile_size + column_index AS scene_col,
           tile_row * tile_size + row_index AS scene_row,
           xmin + (column_index + 0.5) * ((xmax - xmin) / width) AS x,
           ymax - (row_index + 0.5) * ((ymax - ymin) / height) AS y,
           coalesce(scl NOT IN (0, 1, 8, 9, 10), false) AS clear
    FROM (SELECT * REPLACE ({_UNNEST_LAYERS}), unnest(range(width * height)) AS place FROM tile)),
band_value AS (UNPIVOT cell ON {", ".join(BANDS)} INTO NAME band VALUE value),
scored AS (
    SELECT *, {THRESHOLD_CLASS_SQL} AS prediction
    FROM cell WHERE clear AND b04 IS NOT NULL AND b08 IS NOT NULL)
"""

# CTEs for deduplicated pixels with NoData as null (pixel) and scored labelled pixels (scored).
PIXEL_VIEWS_SQL = f"""
WITH pixel AS (
    SELECT DISTINCT * REPLACE ({_NAN_AS_NULL}),
           coalesce(scl NOT IN (0, 1, 8, 9, 10), false) AS clear
    FROM pixels),
scored AS (
    SELECT *, {THRESHOLD_CLASS_SQL} AS prediction
    FROM pixel WHERE clear AND label IS NOT NULL AND b04 IS NOT NULL AND b08 IS NOT NULL)
"""
