"""Fit a single Spark ML pipeline on labelled tiles and apply it to unlabelled tiles."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import Classifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilewright.jobs.supervised import (
    diagnose_empty_training_set,
    write_training_reports,
)
from tilewright.ml.classifier import NoTrainingCells, build_tile_pipeline
from tilewright.ml.evaluation import accuracy
from tilewright.operators.cells import assemble_tiles
from tilewright.operators.joins import join_lookup
from tilewright.operators.labels import burn_features, with_label_layer
from tilewright.runtime import run_concurrently, materialize
from tilewright.schemas import BANDS, CELL_KEY, LAYERS, TILE_KEY
from tilewright.sinks.tables import write_table
from tilewright.sources.archive import Archive


def fit_tile_model(
    tiles: DataFrame, features: DataFrame, classifier: Classifier | None = None
) -> tuple[PipelineModel, DataFrame]:
    """Rasterize the features and fit :func:`build_tile_pipeline` on the labelled tiles.

    Returns the model, whose ``stages`` can be listed and saved, and its scored training cells.
    """
    labelled = with_label_layer(tiles, burn_features(tiles, features))
    labelled = materialize(labelled.select(*TILE_KEY, "dims", *LAYERS, "label"))
    try:
        model = build_tile_pipeline(BANDS, classifier).fit(labelled)
    except NoTrainingCells as error:
        raise NoTrainingCells(diagnose_empty_training_set(tiles, features)) from error
    return model, materialize(
        model.transform(labelled).select(*TILE_KEY, "label", "prediction")
    )


def classify_tiles(
    spark: SparkSession,
    source: str,
    output: str,
    classifier: Classifier | None = None,
    label_crs: str | None = None,
) -> DataFrame:
    """Train a land-cover classifier on the labelled tiles, then classify all tiles.

    Writes training ``reports`` and the ``class_tiles`` table, which is returned. It has one row
    per tile with usable cells: the ``prediction`` layer, the number of training cells, and how many
    of those were predicted correctly. ``label_crs`` is the CRS of the labels, if not lon/lat.
    """
    archive = Archive(spark, source)
    tiles = archive.tiles()
    features = archive.features(classed_only=True, crs=label_crs)
    model, train_predictions = fit_tile_model(tiles, features, classifier)
    _, label_decoder = model.stages[-1].stages

    def score_tiles():
        cells = model.transform(tiles).select(
            *CELL_KEY, "dims", col("prediction").cast("bigint")
        )
        scored = assemble_tiles(cells, ["prediction"], keys=[*TILE_KEY, "dims"])
        metrics = accuracy(train_predictions, TILE_KEY).withColumnRenamed(
            "n_pixels", "n_labelled"
        )
        joined = join_lookup(
            scored, metrics.drop("accuracy"), TILE_KEY, "left", once_per_key=True
        )
        return write_table(
            joined.fillna(0, ["n_labelled", "n_correct"]), f"{output}/class_tiles"
        )

    reports_dir = f"{output}/reports"
    return run_concurrently(
        spark,
        score_tiles,
        lambda: write_training_reports(
            train_predictions, label_decoder.getLabels(), reports_dir
        ),
    )[0]
