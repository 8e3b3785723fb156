"""Generalized additive model for text quality (GA2M; Lou, Caruana, Gehrke, Hooker, 2013).

The log-odds that a text is high quality are the sum of an intercept, one lookup table per binned
feature, and one per selected pairwise interaction. Cyclic boosting adds a shallow tree to each
table in turn, so every table can be interpreted on its own as the contribution of its features.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tilewright.functions.columns import ColumnOrName
from tilewright.llm.batches import map_texts
from tilewright.llm.text_statistics import Examples, feature_matrix, measure_texts

# L2 regularization added to each leaf's Hessian. It keeps leaves with few examples near zero.
_RIDGE = 1.0


@dataclass
class AdditiveModel:
    """A GA2M with per-feature bin ``edges`` and log-odds ``tables`` keyed by feature indices."""

    intercept: float
    edges: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: Examples,
        n_bins: int = 64,
        n_pairs: int = 4,
        n_cycles: int = 40,
        learning_rate: float = 0.1,
    ) -> "AdditiveModel":
        """Fit the main effects, then the ``n_pairs`` interactions that best explain the residuals.

        With no examples, every text scores 0.5. With one class, all scores lean towards that class.
        """
        features, is_good = examples
        intercept = float(np.log((is_good.sum() + 1) / ((~is_good).sum() + 1)))
        model = cls(
            intercept, [_bin_edges(column, n_bins) for column in features.T], {}
        )
        booster = _NewtonBooster(model, examples, learning_rate)
        nonconstant_features = [i for i, edges in enumerate(model.edges) if len(edges)]
        booster.cycle([(i,) for i in nonconstant_features], n_cycles)
        pairs = sorted(
            combinations(nonconstant_features, 2), key=booster.promise, reverse=True
        )
        booster.cycle(pairs[:n_pairs], n_cycles)
        return model

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a whole text is high quality. Null is scored as empty."""

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(self.predict(feature_matrix(measure_texts(texts))))

        return map_texts(text, score_texts, "double")

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each row of the feature matrix."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[i] for i in term)]
        return _sigmoid(log_odds)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the bin index of every row, as one array per feature."""
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]


class _NewtonBooster:
    """Fits a model's tables with histogram-based Newton boosting on the log loss."""

    def __init__(self, model: AdditiveModel, examples: Examples, learning_rate: float):
        self._model = model
        self._is_good = examples.is_good
        self._rate = learning_rate
        self._bins = model.bins(examples.features)
        self._log_odds = np.full(len(examples.is_good), model.intercept)

    def cycle(self, terms: list[tuple[int, ...]], n_cycles: int) -> None:
        for term in terms * n_cycles:
            flat_bins, histogram = self._histogram(term)
            step = self._rate * _grow_tree(histogram)
            self._model.tables[term] = self._model.tables.get(term, 0) + step
            self._log_odds += step.ravel()[flat_bins]

    def promise(self, term: tuple[int, ...]) -> float:
        """Estimate the gain (loss reduction) from fitting one tree on the features in ``term``."""
        _, histogram = self._histogram(term)
        return float((_grow_tree(histogram) * histogram[0]).sum())

    def _histogram(self, term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's flat bin index and the per-bin sums of residuals and Hessians."""
        shape = tuple(len(self._model.edges[i]) + 1 for i in term)
        flat_bins = np.ravel_multi_index([self._bins[i] for i in term], shape)
        probability = _sigmoid(self._log_odds)
        weights = self._is_good - probability, probability * (1 - probability)
        totals = [
            np.bincount(flat_bins, w, np.prod(shape)).reshape(shape) for w in weights
        ]
        return flat_bins, np.stack(totals)


def _grow_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best two-split tree (three intervals or four quadrants) and return per-bin values."""
    cumsum = histogram.cumsum(axis=1)
    if histogram.ndim == 2:
        low = cumsum[:, :, None]
        high = cumsum[:, None, :]
        total = cumsum[:, -1:, None]
        gains = np.triu(
            _leaf_gain(low) + _leaf_gain(np.triu(high - low)) + _leaf_gain(total - high)
        )
    else:
        top_left = cumsum.cumsum(axis=2)
        rows = top_left[:, :, -1:]
        cols = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        quadrants = (
            top_left,
            rows - top_left,
            cols - top_left,
            total - rows - cols + top_left,
        )
        gains = sum(map(_leaf_gain, quadrants))
    first_split, second_split = np.unravel_index(gains.argmax(), gains.shape)
    bin_indices = np.indices(histogram.shape[1:])
    leaf_ids = (bin_indices[0] > first_split) + 2 * (bin_indices[-1] > second_split)
    residual, hessian = (
        np.bincount(leaf_ids.ravel(), bin_sums.ravel()) for bin_sums in histogram
    )
    return (residual / (hessian + _RIDGE))[leaf_ids]


def _leaf_gain(leaf: np.ndarray) -> np.ndarray:
    return leaf[0] ** 2 / (leaf[1] + _RIDGE)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    n_gaps = n_bins // 8
    quantile = np.cumsum(counts)[:-1] * (n_bins - n_gaps) // max(len(values), 1)
    quantile_splits = np.flatnonzero(np.diff(quantile, prepend=0))
    splits = np.union1d(
        quantile_splits, np.argsort(-np.diff(distinct), kind="stable")[:n_gaps]
    )
    return (distinct[splits] + distinct[splits + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
