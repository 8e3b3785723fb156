"""Spark ML pipeline stages for imagery. All can be saved and loaded with the pipeline."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from tilewright.functions.quality import MASKED_CLASSES, is_clear
from tilewright.operators.cells import drop_no_data, explode_tiles
from tilewright.schemas import QUALITY


class _ParamsTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for persistable transformers whose only state is their params."""


class ExplodeTiles(_ParamsTransformer):
    """Explodes each tile into one row per cell, with a column per layer."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return explode_tiles(dataset)


class DropNoData(_ParamsTransformer, HasInputCols):
    """Drops cells with NoData in the input columns.

    Missing columns are ignored, so the same pipeline works for training, which has a label column,
    and for scoring, which does not.
    """

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return drop_no_data(dataset, self.getInputCols())


class DropMasked(_ParamsTransformer, HasInputCol):
    """Drops cells whose quality class is unknown or listed in ``masked``."""

    masked = Param(
        Params._dummy(), "masked", "quality classes to drop", TypeConverters.toListInt
    )

    def __init__(self, inputCol: str = QUALITY, masked: Sequence[int] = MASKED_CLASSES):
        super().__init__()
        self._set(inputCol=inputCol, masked=list(masked))

    def getMasked(self) -> list[int]:
        """Return the quality classes to drop."""
        return self.getOrDefault(self.masked)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.filter(is_clear(self.getInputCol(), self.getMasked()))


class RestoreLabels(_ParamsTransformer, HasInputCol, HasOutputCol):
    """Maps a classifier's zero-based class indices back to the original labels."""

    labels = Param(
        Params._dummy(), "labels", "the label of each class", TypeConverters.toListInt
    )

    def __init__(
        self,
        inputCol: str = "class",
        outputCol: str = "prediction",
        labels: Sequence[int] = (),
    ):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol, labels=list(labels))

    def getLabels(self) -> list[int]:
        """Return the label for each class index."""
        return self.getOrDefault(self.labels)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        label = get(lit(self.getLabels()), col(self.getInputCol()).cast("int"))
        return dataset.withColumn(self.getOutputCol(), label)
