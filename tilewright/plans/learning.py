"""Queries that train, evaluate and explain classifiers on the pixel table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilewright.ml import evaluation
from tilewright.ml.classifier import (
    CellClassifier,
    decision_tree,
    assemble_features,
    logistic_regression,
    random_forest,
)
from tilewright.ml.presets import LAND_COVER_CLASSES, THRESHOLD_TREE
from tilewright.ml.trees import describe_tree, tree_bands, predict_cell_class
from tilewright.plans.common import PIXEL_VIEWS_SQL, Output
from tilewright.runtime import materialize, new_scratch_folder
from tilewright.schemas import BANDS, CELL_KEY, LAYERS, WINDOW
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive


def _load_labelled_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the usable labelled cells, materialized because training makes multiple passes."""
    pixels = Archive(spark, folder).pixels([*BANDS, "label"], clear_only=True)
    return materialize(pixels.select(*CELL_KEY, "label", *LAYERS))


def _score_with_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    required_cols = [*tree_bands(THRESHOLD_TREE), "label"]
    pixels = Archive(spark, folder).pixels(required_cols, clear_only=True)
    return pixels.withColumn("prediction", predict_cell_class(THRESHOLD_TREE))


def pixel_features(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble each usable cell's bands into a feature vector for training or scoring."""
    pixels = Archive(spark, folder).pixels(BANDS, clear_only=True)
    return assemble_features(pixels, BANDS).select(*CELL_KEY, "label", "features")


PIXEL_FEATURES_SQL = f"""{PIXEL_VIEWS_SQL}
SELECT scene_id, tile_col, tile_row, column_index, row_index, label,
       [{", ".join(BANDS)}] AS features
FROM pixel WHERE clear AND list_count(features) = 11
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the preset tree's confusion matrix, with predictions as rows and labels as columns."""
    return evaluation.confusion_matrix(
        _score_with_thresholds(spark, folder), LAND_COVER_CLASSES
    )


CONFUSION_MATRIX_SQL = f"""{PIXEL_VIEWS_SQL}
SELECT prediction, count(*) FILTER (label = 0) AS label_0, count(*) FILTER (label = 1) AS label_1,
       count(*) FILTER (label = 2) AS label_2, count(*) FILTER (label = 3) AS label_3,
       count(*) FILTER (label NOT IN (0, 1, 2, 3)) AS label_other
FROM scored GROUP BY prediction ORDER BY prediction
"""


def classification_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the preset threshold tree's per-scene and overall accuracy."""
    per_scene = materialize(
        evaluation.accuracy(_score_with_thresholds(spark, folder), ["scene_id"])
    )
    overall = per_scene.agg(F.sum("n_correct") / F.sum("n_pixels")).scalar()
    return per_scene.withColumn("overall_accuracy", overall)


CLASSIFICATION_ACCURACY_SQL = f"""{PIXEL_VIEWS_SQL}
SELECT *, n_correct / n_pixels AS accuracy,
       sum(n_correct) OVER () / sum(n_pixels) OVER () AS overall_accuracy
FROM (SELECT scene_id, count(*) AS n_pixels, count(*) FILTER (prediction = label) AS n_correct
      FROM scored GROUP BY scene_id)
"""


def pixel_classify(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Train a decision tree with 25% of tiles held out, then classify all labelled cells."""
    output = output or new_scratch_folder(spark, "pixel-classify")
    cells = _load_labelled_pixels(spark, folder).withColumn(
        "held_out", evaluation.is_held_out()
    )
    scored = CellClassifier.train(cells.filter(~col("held_out")), BANDS).predict(cells)
    write_table(evaluation.accuracy(scored, ["held_out"]), f"{output}/reports/accuracy")
    return scored.select(*CELL_KEY, "label", "held_out", "prediction")


def pixel_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train a decision tree on labelled cells, then classify all usable cells, labelled or not."""
    usable_cells = materialize(
        Archive(spark, folder).pixels(BANDS, clear_only=True).drop(*WINDOW)
    )
    scored = CellClassifier.train(usable_cells, BANDS).predict(usable_cells)
    return scored.select(*CELL_KEY, "label", "prediction")


def classifier_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return a trained decision tree's nodes, showing the bands and thresholds it splits on."""
    cells = _load_labelled_pixels(spark, folder)
    return describe_tree(CellClassifier.train(cells, BANDS).tree, cells)


def classifier_comparison(
    spark: SparkSession, folder: str, output: Output = None
) -> DataFrame:
    """Score held-out tiles' cells with a decision tree, random forest and logistic regression."""
    output = output or new_scratch_folder(spark, "classifier-comparison")
    classifiers = {
        "by_tree": decision_tree(),
        "by_forest": random_forest(),
        "by_logistic": logistic_regression(),
    }
    scored, accuracies = evaluation.compare(
        _load_labelled_pixels(spark, folder), BANDS, classifiers
    )
    write_table(accuracies, f"{output}/reports/accuracy")
    return scored
