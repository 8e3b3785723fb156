"""Decision trees as rules, for scoring cell rows in generated code and tiles without exploding."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from tilewright.functions.columns import quoted
from tilewright.functions.quality import MASKED_CLASSES, clear_cells
from tilewright.kernels import make_cell_udf
from tilewright.operators.joins import first_by
from tilewright.runtime import create_small_table
from tilewright.schemas import QUALITY


class Split(NamedTuple):
    """A split node: a cell goes to ``low`` if ``band <= threshold``, otherwise to ``high``."""

    band: str
    threshold: float
    low: tuple | int
    high: tuple | int


# A split node, or a leaf represented by its class label.
Tree = Split | int


def split_below(band: str, threshold: float, then: Tree, otherwise: Tree) -> Split:
    """Create a split on the strict inequality ``band < threshold``."""
    return Split(band, math.nextafter(threshold, -math.inf), then, otherwise)


def extract_tree(
    model: DecisionTreeClassificationModel, bands: Sequence[str], labels: Sequence[int]
) -> Tree:
    """Extract a fitted tree's rules from the JVM model, as PySpark does not expose its nodes."""

    def convert_node(node):
        if not node.numDescendants():
            return labels[int(node.prediction())]
        split = node.split()
        children = map(convert_node, (node.leftChild(), node.rightChild()))
        return Split(bands[split.featureIndex()], split.threshold(), *children)

    return convert_node(model._java_obj.rootNode())


def _iter_splits(tree: Tree, node_id: int = 1) -> Iterator[tuple[int, Split]]:
    """Yield ``(node_id, split)`` pairs. The root is 1, and node n has children 2n and 2n + 1."""
    if isinstance(tree, Split):
        yield node_id, tree
        yield from _iter_splits(tree.low, 2 * node_id)
        yield from _iter_splits(tree.high, 2 * node_id + 1)


def tree_bands(tree: Tree) -> list[str]:
    """Return the sorted names of the bands that a tree splits on."""
    return sorted({split.band for _, split in _iter_splits(tree)})


def predict_cell_class(tree: Tree) -> Column:
    """Predict the class of each row of a cell table, which must have data in the tree's bands."""

    def to_sql(node):
        if not isinstance(node, Split):
            return str(node)
        return f"if({quoted(node.band)} <= {node.threshold}D, {to_sql(node.low)}, {to_sql(node.high)})"

    return expr(to_sql(tree))


def predict_class_layer(
    tree: Tree,
    bands: Sequence[str] | None = None,
    masked_classes: Sequence[int] | None = MASKED_CLASSES,
) -> Column:
    """Predict a class layer for each tile, or null if no cell is scored.

    A cell is scored if it has data in ``bands`` and, unless ``masked_classes`` is ``None``, is
    cloud-free.
    """
    bands = tree_bands(tree) if bands is None else list(bands)
    input_names = bands if masked_classes is None else [*bands, QUALITY]

    def predict(node, cells):
        if not isinstance(node, Split):
            return node
        is_low = cells[node.band] <= node.threshold
        return np.where(is_low, predict(node.low, cells), predict(node.high, cells))

    def score(*layers):
        cells = dict(zip(input_names, layers))
        is_masked = np.isnan(sum(layers))
        if masked_classes is not None:
            is_masked |= ~clear_cells(cells[QUALITY], masked_classes)
        return [np.where(is_masked, np.nan, predict(tree, cells))]

    nodes = [
        tree,
        *[
            child
            for _, split in _iter_splits(tree)
            for child in (split.low, split.high)
        ],
    ]
    needs_int64 = any(
        not isinstance(node, Split) and abs(node) >= 2**31 for node in nodes
    )
    return make_cell_udf(score, {"classes": "int64" if needs_int64 else "int32"})(
        *input_names
    ).classes


def describe_tree(tree: Tree, cells: DataFrame) -> DataFrame:
    """Return one row per node with its split, labelled cell count and majority label."""

    def number_leaves(node, node_id):
        if not isinstance(node, Split):
            return node_id
        low = number_leaves(node.low, 2 * node_id)
        high = number_leaves(node.high, 2 * node_id + 1)
        return node._replace(low=low, high=high)

    leaf_counts = cells.groupBy(
        predict_cell_class(number_leaves(tree, 1)).alias("leaf"), "label"
    ).count()
    ancestors = expr(
        "array_remove(transform(sequence(0, 30), up -> shiftright(leaf, up)), 0)"
    )
    label_counts = (
        leaf_counts.withColumn("node_id", explode(ancestors))
        .groupBy("node_id", "label")
        .agg(F.sum("count").alias("n"))
    )
    nodes = first_by(
        label_counts, ["node_id"], [-col("n"), "label"], F.sum("n").alias("n_pixels")
    )
    splits = create_small_table(
        cells.sparkSession,
        [
            (node_id, split.band, split.threshold)
            for node_id, split in _iter_splits(tree)
        ],
        "node_id int, band string, threshold double",
    )
    return nodes.join(splits, "node_id", "left").select(
        "node_id", "band", "threshold", "n_pixels", col("label").alias("prediction")
    )
