"""Queries for land-cover classification and analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tilewright.functions.grid import cell_size, width_and_height
from tilewright.jobs.supervised import classify_land_cover, score_imagery, train_model
from tilewright.jobs.tile_model import classify_tiles
from tilewright.jobs.unsupervised import cluster_land_cover
from tilewright.ml.presets import THRESHOLD_TREE
from tilewright.ml.trees import tree_bands, predict_cell_class, predict_class_layer
from tilewright.operators.change import class_transitions
from tilewright.operators.ground import get_clear_observations
from tilewright.operators.patches import find_patches
from tilewright.operators.smoothing import majority_filter
from tilewright.plans.common import TILE_VIEWS_SQL, Output, count_non_null
from tilewright.runtime import new_scratch_folder
from tilewright.schemas import QUALITY, TILE_KEY
from tilewright.sources.archive import Archive

_SQUARE_METRES_PER_HECTARE = 10_000


def _read_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).tiles([QUALITY, *tree_bands(THRESHOLD_TREE)])


def _classify_tiles(tiles: DataFrame) -> DataFrame:
    scored = tiles.withColumn("prediction", predict_class_layer(THRESHOLD_TREE))
    return scored.filter(col("prediction").isNotNull())


def _classify_cells(tiles: DataFrame) -> DataFrame:
    cells = get_clear_observations(tiles, tree_bands(THRESHOLD_TREE))
    return cells.withColumn("prediction", predict_cell_class(THRESHOLD_TREE))


def landcover_supervised(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Classify each cell with a decision tree trained on band files and hand-drawn labels."""
    output = output or new_scratch_folder(spark, "landcover-supervised")
    return classify_land_cover(spark, folder, output)


def landcover_unsupervised(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Assign Landsat cells to five clusters, with each cell's squared distance to its centroid."""
    output = output or new_scratch_folder(spark, "landcover-unsupervised")
    return cluster_land_cover(spark, folder, output)


def saved_model_scoring(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Train and save a model, then reload it to classify all tiles."""
    output = output or new_scratch_folder(spark, "saved-model-scoring")
    train_model(spark, folder, output)
    return score_imagery(spark, folder, output).select(
        *TILE_KEY,
        *width_and_height(),
        count_non_null("prediction.cells").alias("n_scored"),
        col("prediction.cells").alias("prediction"),
    )


def tile_score(spark: SparkSession, folder: str) -> DataFrame:
    """Classify all tiles with the preset threshold tree."""
    prediction = col("prediction.cells").alias("prediction")
    classified = _classify_tiles(_read_tiles(spark, folder))
    return classified.select(
        *TILE_KEY, "crs", "extent.*", *width_and_height(), prediction
    )


TILE_SCORE_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, tile_col, tile_row, crs, xmin, ymin, xmax, ymax, width, height,
       list(class ORDER BY place) AS prediction
FROM cell LEFT JOIN (SELECT scene_id, tile_col, tile_row, place, prediction AS class FROM scored)
    USING (scene_id, tile_col, tile_row, place)
GROUP BY ALL HAVING count(class) > 0
"""


def landcover_area(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each class's area in hectares and its share of classified cells per scene."""
    width, height = cell_size()
    cells = _classify_cells(
        _read_tiles(spark, folder).withColumn("cell_area", width * height)
    )
    class_areas = cells.groupBy("scene_id", "prediction").agg(
        count("*").alias("n_cells"),
        (F.sum("cell_area") / _SQUARE_METRES_PER_HECTARE).alias("hectares"),
    )
    scene_cell_count = F.sum("n_cells").over(Window.partitionBy("scene_id"))
    return class_areas.withColumn("share", col("n_cells") / scene_cell_count)


LANDCOVER_AREA_SQL = f"""{TILE_VIEWS_SQL}
SELECT scene_id, prediction, count(*) AS n_cells,
       sum((xmax - xmin) / width * (ymax - ymin) / height) / 10000 AS hectares,
       count(*) / sum(count(*)) OVER (PARTITION BY scene_id) AS share
FROM scored GROUP BY scene_id, prediction
"""


def landcover_change(spark: SparkSession, folder: str) -> DataFrame:
    """Count class transitions between consecutive cloud-free observations of each location."""
    return class_transitions(_classify_tiles(_read_tiles(spark, folder)), "prediction")


LANDCOVER_CHANGE_SQL = f"""{TILE_VIEWS_SQL}
SELECT crs, from_class, prediction AS to_class, count(*) AS n_pairs
FROM (SELECT crs, prediction,
             lag(prediction) OVER (PARTITION BY crs, x, y ORDER BY datetime, scene_id) AS from_class
      FROM scored WHERE datetime IS NOT NULL)
WHERE from_class IS NOT NULL GROUP BY ALL
"""


def landcover_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of each class, such as fields or woods, across tile boundaries."""
    return find_patches(_classify_tiles(_read_tiles(spark, folder)), "prediction")


def landcover_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a majority filter to the classified tiles to remove speckle."""
    smoothed = majority_filter(
        _classify_tiles(_read_tiles(spark, folder)), "prediction"
    )
    prediction = col("prediction.cells").alias("prediction")
    return smoothed.select(*TILE_KEY, *width_and_height(), prediction, "n_changed")


LANDCOVER_SMOOTH_SQL = f"""{TILE_VIEWS_SQL},
vote AS (
    SELECT scene_id, scene_col + step % 3 - 1 AS scene_col, scene_row + step // 3 - 1 AS scene_row,
           prediction AS class, count(*) AS n
    FROM (SELECT scene_id, scene_col, scene_row, prediction, unnest(range(9)) AS step FROM scored)
    GROUP BY ALL),
smoothed AS (
    SELECT scene_id, tile_col, tile_row, place, prediction AS old,
           first(class ORDER BY n DESC, class <> prediction, class) AS new
    FROM scored JOIN vote USING (scene_id, scene_col, scene_row) GROUP BY ALL)
SELECT scene_id, tile_col, tile_row, width, height, list(new ORDER BY place) AS prediction,
       count(*) FILTER (new <> old) AS n_changed
FROM cell LEFT JOIN smoothed USING (scene_id, tile_col, tile_row, place)
GROUP BY ALL HAVING count(new) > 0
"""


def tile_model_fit_apply(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Fit a single pipeline on the labelled tiles and use it to classify all tiles."""
    output = output or new_scratch_folder(spark, "tile-model-fit-apply")
    return classify_tiles(spark, folder, output).select(
        *TILE_KEY,
        *width_and_height(),
        count_non_null("prediction.cells").alias("n_usable"),
        "n_labelled",
        "n_correct",
        col("prediction.cells").alias("prediction"),
    )
