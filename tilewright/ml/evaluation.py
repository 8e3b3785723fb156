"""Classifier evaluation. ``scored`` DataFrames have ``label`` and ``prediction`` columns."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.classification import Classifier
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide

from tilewright.ml.classifier import CellClassifier
from tilewright.runtime import run_concurrently, materialize
from tilewright.schemas import CELL_KEY


def is_held_out(stride: int = 4) -> Column:
    """Return whether a cell is in the test set, which is one in every ``stride`` tile diagonals.

    Whole tiles are held out because neighbouring cells are highly correlated, so splitting them
    would leak training data into the test set.
    """
    return (col("tile_col") + col("tile_row")) % stride == 0


def accuracy(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_pixels``, ``n_correct`` and ``accuracy`` for each group."""
    n_pixels = count("*")
    n_correct = count_if(col("prediction") == col("label"))
    return scored.groupBy(*group_cols).agg(
        n_pixels.alias("n_pixels"),
        n_correct.alias("n_correct"),
        try_divide(n_correct, n_pixels).alias("accuracy"),
    )


def confusion_matrix(scored: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Count each label in ``classes``, and all others combined, in a sorted row per prediction."""
    label = col("label")
    counts = [
        count_if(label == class_id).alias(f"label_{class_id}") for class_id in classes
    ]
    other_count = count_if(~label.isin(*classes)).alias("label_other")
    return scored.groupBy("prediction").agg(*counts, other_count).orderBy("prediction")


def compare(
    cells: DataFrame, bands: Sequence[str], classifiers: Mapping[str, Classifier]
) -> tuple[DataFrame, DataFrame]:
    """Train classifiers on the same labelled cells and evaluate them on the held-out tiles.

    Returns the held-out cells with a prediction column per classifier, and each model's accuracy.
    """
    training = cells.filter(~is_held_out())
    scored = cells.filter(is_held_out())
    jobs = [
        partial(CellClassifier.train, training, bands, clf)
        for clf in classifiers.values()
    ]
    for name, model in zip(classifiers, run_concurrently(cells.sparkSession, *jobs)):
        scored = model.predict(scored, name)
    scored = materialize(scored.select(*CELL_KEY, "label", *classifiers))
    by_model = scored.unpivot("label", list(classifiers), "model", "prediction")
    return scored, accuracy(by_model, ["model"])
