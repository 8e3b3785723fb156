"""Queries that summarise cell values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide

from tilewright.functions.quality import (
    CLOUD_CLASSES,
    MASKED_CLASSES,
    MISSING_CLASS,
    is_clear,
)
from tilewright.operators.cells import explode_tiles
from tilewright.operators.sketches import approximate_quantiles
from tilewright.operators.statistics import (
    histogram_of_counts,
    quantiles,
    summarize_tiles,
    value_counts,
)
from tilewright.plans.common import TILE_VIEWS_SQL
from tilewright.runtime import create_small_table
from tilewright.schemas import BANDS, LAYERS, QUALITY, RGB, TILE_KEY
from tilewright.sources.archive import Archive


def tile_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sum, minimum, maximum and NoData count per tile and layer."""
    summary = summarize_tiles(Archive(spark, folder).tiles(), LAYERS, TILE_KEY)
    return summary.withColumnRenamed("band", "layer")


TILE_STATISTICS_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, tile_col, tile_row, layer, list_count(cells) AS n_data,
       len(cells) - list_count(cells) AS n_nodata, coalesce(list_sum(cells), 0)::BIGINT AS cell_sum,
       list_min(cells) AS cell_min, list_max(cells) AS cell_max
FROM (UNPIVOT tile ON {", ".join(LAYERS)} INTO NAME layer VALUE cells)
"""


def band_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each band's 3% and 97% quantiles over all imagery, for a contrast stretch.

    An approximation would suffice, but integer value counts are exact and cheaper than a sketch.
    """
    counts = value_counts(Archive(spark, folder).tiles(BANDS), BANDS)
    band_quantiles = quantiles(counts, ["band"], {"q03": 0.03, "q97": 0.97})
    all_bands = create_small_table(spark, [(band,) for band in BANDS], "band string")
    return all_bands.join(band_quantiles, "band", "left").fillna(0, "n_data")


BAND_QUANTILES_SQL = f"""{TILE_VIEWS_SQL}
SELECT band, count(value) AS n_data,
       list(value ORDER BY value)[(3 * count(value) + 99) // 100] AS q03,
       list(value ORDER BY value)[(97 * count(value) + 99) // 100] AS q97
FROM unnest({list(BANDS)}) AS bands(band) LEFT JOIN band_value USING (band) GROUP BY band
"""


def scene_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the stretch range and median of cloud-free cells per scene and RGB band."""
    tiles = Archive(spark, folder).tiles([QUALITY, *RGB])
    probabilities = {"q03": 0.03, "q50": 0.5, "q97": 0.97}
    scene_quantiles = approximate_quantiles(
        tiles, RGB, probabilities, ["scene_id"], MASKED_CLASSES
    )
    return scene_quantiles.withColumns(
        {name: col(name).cast("int") for name in probabilities}
    )


SCENE_QUANTILES_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, band, count(*) AS n_data,
       list(value ORDER BY value)[(3 * count(*) + 99) // 100] AS q03,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS q50,
       list(value ORDER BY value)[(97 * count(*) + 99) // 100] AS q97
FROM band_value WHERE clear AND band IN ('b02', 'b03', 'b04') GROUP BY scene_id, band
"""


def band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each band's histogram over all imagery, using 50 equal-width bins."""
    counts = value_counts(Archive(spark, folder).tiles(BANDS), BANDS)
    return histogram_of_counts(counts, ["band"], 50)


BAND_HISTOGRAM_SQL = f"""{TILE_VIEWS_SQL},
bounds AS (SELECT band, min(value)::BIGINT AS lo, max(value) AS hi FROM band_value GROUP BY band),
filled AS (
    SELECT band, if(hi = lo, 0, least(50 * (value - lo) // (hi - lo), 49)) AS bin, count(*) AS n
    FROM band_value JOIN bounds USING (band) GROUP BY ALL)
SELECT band, bin::INT AS bin, lo + bin * (hi - lo) / 50 AS bin_lo,
       lo + (bin + 1) * (hi - lo) / 50 AS bin_hi, coalesce(n, 0) AS n_cells
FROM (SELECT *, unnest(range(if(hi = lo, 1, 50))) AS bin FROM bounds)
LEFT JOIN filled USING (band, bin)
"""


def scene_cloud_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each scene's cloud cover from its quality layer and join the catalog's estimate."""
    archive = Archive(spark, folder)
    quality = col(QUALITY)
    cloud_stats = (
        explode_tiles(archive.tiles([QUALITY]))
        .groupBy("scene_id")
        .agg(
            count("*").alias("n_cells"),
            count_if(quality != MISSING_CLASS).alias("n_observed"),
            count_if(quality.isin(*CLOUD_CLASSES)).alias("n_cloudy"),
            count_if(is_clear(quality)).alias("n_clear"),
        )
        .withColumn("cloud_percent", try_divide(100 * col("n_cloudy"), "n_observed"))
    )
    return cloud_stats.join(
        archive.scenes().select("scene_id", "eo_cloud_cover"), "scene_id", "left"
    )


SCENE_CLOUD_FRACTION_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, count(*) AS n_cells, count(*) FILTER (scl <> 0) AS n_observed,
       count(*) FILTER (scl IN (8, 9, 10)) AS n_cloudy, count(*) FILTER (clear) AS n_clear,
       100 * n_cloudy / nullif(n_observed, 0) AS cloud_percent, eo_cloud_cover
FROM cell LEFT JOIN (SELECT DISTINCT scene_id, eo_cloud_cover FROM scenes) USING (scene_id)
GROUP BY scene_id, eo_cloud_cover
"""
