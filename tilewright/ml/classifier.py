"""Classify cells from their band values with any Spark ML classifier."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    Classifier,
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, xxhash64

from tilewright.functions.quality import MASKED_CLASSES
from tilewright.ml.stages import DropMasked, DropNoData, ExplodeTiles, RestoreLabels
from tilewright.ml.trees import (
    Tree,
    extract_tree,
    predict_cell_class,
    predict_class_layer,
)
from tilewright.operators.cells import (
    assemble_tiles,
    explode_tiles,
    filter_usable_cells,
)
from tilewright.runtime import get_parallelism
from tilewright.schemas import CELL_KEY, QUALITY, TILE_KEY

_MAX_CLASSES = 1000
_SEED = 42


class NoTrainingCells(ValueError):
    """Raised when no training cells remain. The message names the step that removed them."""


def decision_tree() -> Classifier:
    """Create the default classifier, a decision tree with many bins to approximate exact splits."""
    return DecisionTreeClassifier(maxDepth=5, maxBins=128, seed=_SEED)


def random_forest() -> Classifier:
    """Create a small random forest classifier."""
    return RandomForestClassifier(numTrees=10, maxDepth=6, seed=_SEED)


def logistic_regression() -> Classifier:
    """Create a multinomial logistic regression classifier."""
    return LogisticRegression(family="multinomial", maxIter=20, tol=1e-4)


def assemble_features(
    cells: DataFrame, bands: Sequence[str], masked: Sequence[int] = MASKED_CLASSES
) -> DataFrame:
    """Return the usable cells with their bands in a ``features`` array. No label is required."""
    features = array(*[col(band).cast("double") for band in bands])
    return (
        filter_usable_cells(cells, bands, masked)
        .withColumn("features", features)
        .drop(QUALITY, *bands)
    )


class LabelClassifier(Estimator):
    """Fits a classifier to ``_features`` and a ``label`` that may be any integer.

    The model has two stages: the fitted classifier, and a transformer that maps class indices back
    to the original labels in ``output``.
    """

    def __init__(self, classifier: Classifier, output: str):
        super().__init__()
        self._classifier = classifier
        self._output = output

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        label_rows = (
            dataset.select("label").distinct().limit(_MAX_CLASSES + 1).collect()
        )
        if not label_rows:
            raise NoTrainingCells(
                "no cell is labelled, cloud-free and has data in every band"
            )
        if len(label_rows) > _MAX_CLASSES:
            raise ValueError(
                f"over {_MAX_CLASSES} different labels; is the label a key?"
            )
        labels = sorted(label for (label,) in label_rows)

        index = (array_position(lit(labels), col("label")) - 1).cast("double")
        # Declaring the number of classes saves the classifier a pass to count them.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}}
        # Classifiers sample rows by position, so a deterministic order makes training reproducible.
        row_hash = xxhash64(*dataset.drop("_features").columns).alias("_place")
        indexed = dataset.select(
            row_hash, "_features", index.alias("_label", metadata=metadata)
        )
        repartitioned = indexed.repartition(
            get_parallelism(dataset.sparkSession), "_place"
        )
        estimator = self._classifier.copy()
        estimator.setFeaturesCol("_features").setLabelCol("_label").setPredictionCol(
            "_class"
        )
        model = estimator.fit(repartitioned.sortWithinPartitions("_place"))
        if getattr(model, "hasSummary", False):
            # A binary model's summary references the session, which cannot be serialized to tasks.
            model._java_obj.setSummary(dataset.sparkSession._jvm.scala.Option.empty())
        return PipelineModel([model, RestoreLabels("_class", self._output, labels)])


def build_cell_stages(
    bands: Sequence[str],
    classifier: Classifier | None = None,
    masked: Sequence[int] = MASKED_CLASSES,
    output: str = "_prediction",
) -> list:
    """Build the cell training stages: mask clouds, drop NoData, assemble features, classify."""
    return [
        DropMasked(QUALITY, masked),
        DropNoData([*bands, "label"]),
        VectorAssembler(inputCols=list(bands), outputCol="_features"),
        LabelClassifier(classifier or decision_tree(), output),
    ]


def build_tile_pipeline(
    bands: Sequence[str], classifier: Classifier | None = None
) -> Pipeline:
    """Build a pipeline to fit on tiles with a ``label`` layer.

    The fitted model returns one row with a ``prediction`` per usable cell. If the input tiles have
    a ``label`` layer, only labelled cells are returned.
    """
    return Pipeline(
        stages=[
            ExplodeTiles(),
            *build_cell_stages(bands, classifier, output="prediction"),
        ]
    )


class CellClassifier:
    """A fitted pipeline: mask clouds, drop NoData, assemble features, classify, restore labels."""

    def __init__(self, pipeline: PipelineModel):
        self.pipeline = pipeline
        mask_stage, _, assembler, model, label_stage = pipeline.stages
        self.bands = assembler.getInputCols()
        self.masked = mask_stage.getMasked()
        self.labels = label_stage.getLabels()
        self.tree: Tree | None = None
        if isinstance(model, DecisionTreeClassificationModel):
            self.tree = extract_tree(model, self.bands, self.labels)

    @classmethod
    def train(
        cls,
        cells: DataFrame,
        bands: Sequence[str],
        classifier: Classifier | None = None,
        masked: Sequence[int] = MASKED_CLASSES,
    ) -> "CellClassifier":
        """Train on all usable cells that have a ``label``, which may be any integer."""
        *stages, model = (
            Pipeline(stages=build_cell_stages(bands, classifier, masked))
            .fit(cells)
            .stages
        )
        mask_stage, _, assembler = stages
        return cls(
            PipelineModel([mask_stage, DropNoData(bands), assembler, *model.stages])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CellClassifier":
        """Load a classifier written by :meth:`save`."""
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        """Write the model, with its band order and mask values, to a new directory."""
        self.pipeline.save(path)

    def predict(
        self, cells: DataFrame, output: str = "prediction", clear_only: bool = True
    ) -> DataFrame:
        """Return the usable rows of a cell table with their predicted class in ``output``."""
        stages = self.pipeline.stages[0 if clear_only else 1 :]
        if self.tree is not None:
            usable = PipelineModel(stages[:-3]).transform(cells)
            return usable.withColumn(output, predict_cell_class(self.tree))
        scored = PipelineModel(stages).transform(cells)
        return scored.select(*cells.columns, col("_prediction").alias(output))

    def score_tiles(self, tiles: DataFrame, clear_only: bool = True) -> DataFrame:
        """Add a ``prediction`` layer, which is null for tiles with no usable cells.

        A decision tree scores each tile in place. Other models need one row per cell, which
        requires a shuffle.
        """
        if self.tree is not None:
            masked = self.masked if clear_only else None
            return tiles.withColumn(
                "prediction", predict_class_layer(self.tree, self.bands, masked)
            )
        cells = explode_tiles(
            tiles, [QUALITY, *self.bands] if clear_only else self.bands
        )
        scored = self.predict(cells, clear_only=clear_only).select(
            *CELL_KEY, "dims", "prediction"
        )
        predictions = assemble_tiles(
            scored, ["prediction"], keys=[*TILE_KEY, "dims"]
        ).drop("dims")
        return tiles.join(predictions.hint("merge"), list(TILE_KEY), "left")
