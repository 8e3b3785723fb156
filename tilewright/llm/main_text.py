"""Extract the main text of a web page using a minimum cut between content and boilerplate.

Each text block is a graph node. Its capacity to the source or sink is the log-odds from a logistic
classifier plus a bias from semantic markup. Edges connect consecutive blocks and siblings of the
same kind, with higher weights for blocks that are closer in the DOM tree. The cut therefore keeps
an ambiguous line inside an article and drops a text-heavy one inside a menu.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tilewright.functions.columns import ColumnOrName, quoted
from tilewright.llm.batches import map_texts
from tilewright.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page
from tilewright.llm.min_cut import minimum_cut
from tilewright.llm.page_layout import find_article, inherited_marks

# Block features and their default weights before training, as log-odds that a block is content.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "in_article": 3.0,
    "log_words": 0.6,
    "link_share": -7.0,
    "ends_sentence": 0.7,
    "is_paragraph": 0.7,
    "is_heading": 0.7,
}
_PARAGRAPHS = frozenset(("p", "pre", "blockquote"))
_SENTENCE_ENDS = tuple('.!?:…。！？"”»')
# Log-odds bias for blocks marked up as boilerplate, or as inside (+) or outside (-) the article.
_DECLARED_BOILERPLATE = -20.0
_DECLARED_ARTICLE = 3.0
# Cut costs for consecutive blocks (indexed by tree distance) and for siblings of the same kind.
_NEIGHBOUR_COSTS = (1.2, 1.2, 1.2, 0.8, 0.5, 0.3, 0.1)
_SIBLING_COST = 0.6
_CAPACITY_SCALE = 100
# Characters per word, used to estimate the word count of text without spaces.
_MAX_WORD_LENGTH = 12
_PRIOR_REGULARIZATION = 0.1


class _BlockFeatures(NamedTuple):
    """The feature vector and markup log-odds bias of each block in a page."""

    features: list[tuple[float, ...]]
    declared: list[float]


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text from HTML using a block classifier with the given ``weights``."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(cls, pages: DataFrame, html: str = "html", max_pages: int = 1000) -> Self:
        """Train the classifier on at most ``max_pages`` pages, sampled by content hash.

        Labels come from the markup of pages with an ``article`` element, so the model can then be
        applied to pages without semantic markup. Falls back to the prior weights if the sample
        contains no labelled pages.
        """
        html_df = pages.select(col(quoted(html)).alias("html"))
        sample_key = pmod(xxhash64("html"), lit(1 << 40)) / (1 << 40)
        sampled_df = html_df.filter(sample_key < max_pages / max(html_df.count(), 1))
        examples = map_texts(
            "html", _extract_training_examples, "array<array<double>>"
        ).alias("examples")
        training_df = (
            sampled_df.select(sample_key.alias("draw"), examples)
            .orderBy("draw")
            .limit(max_pages)
        )
        values = (
            training_df.toArrow()["examples"]
            .combine_chunks()
            .flatten()
            .flatten()
            .to_numpy()
        )
        rows = values.reshape(-1, len(PRIOR_WEIGHTS) + 1)
        return cls(_fit_logistic(rows[:, :-1], rows[:, -1])) if len(rows) else cls()

    def extract(self, html: ColumnOrName) -> Column:
        """Return the content blocks of a full HTML page in order, joined by single spaces.

        Character references are decoded and whitespace is collapsed. Scripts, styles, form controls
        and hidden elements are ignored. The result is an empty string, never null, for pages that
        are null, empty or entirely boilerplate.
        """

        def extract_batch(sources: pa.Array) -> pa.Array:
            return pa.array(map(self.extract_page, sources.to_pylist()), pa.string())

        return map_texts(html, extract_batch, "string")

    def extract_page(self, source: str) -> str:
        """Extract the main text from a single HTML string. See :meth:`extract`."""
        page = parse_page(source)
        if not page.blocks:
            return ""
        features, biases = _extract_block_features(page)
        capacities = (np.array(features) @ self.weights + biases) * _CAPACITY_SCALE
        # Drop edges that cross a markup boundary, such as around an advert, so cuts there are free.
        edges = [
            edge
            for edge in _smoothness_edges(page.blocks)
            if biases[edge[0]] == biases[edge[1]]
        ]
        content_indices = minimum_cut(capacities.astype(int).tolist(), edges)
        return " ".join([page.blocks[i].text for i in content_indices])


def _extract_block_features(page: Page) -> _BlockFeatures:
    n_words = [
        max(block.text.count(" ") + 1, len(block.text) / _MAX_WORD_LENGTH)
        for block in page.blocks
    ]
    non_link_counts = [
        n * (1 - block.link_share) for n, block in zip(n_words, page.blocks)
    ]
    marks = inherited_marks(page, non_link_counts)
    article, headline_idx = find_article(page, non_link_counts, marks)
    article_bias = _DECLARED_ARTICLE if article.tag in ("article", "main") else 0.0
    result = _BlockFeatures([], [])
    for i, (text, element, link_share) in enumerate(page.blocks):
        in_article = article.first <= i < article.end or i == headline_idx
        flags = (
            text.endswith(_SENTENCE_ENDS),
            element.tag in _PARAGRAPHS,
            element.tag in HEADINGS,
        )
        result.features.append(
            (1.0, in_article, math.log1p(n_words[i]), link_share, *flags)
        )
        if marks[element] and i != headline_idx:
            result.declared.append(_DECLARED_BOILERPLATE)
        else:
            result.declared.append(article_bias if in_article else -article_bias)
    return result


def _smoothness_edges(blocks: list[Block]) -> list[tuple[int, int, int]]:
    edges, last_idx_by_kind = [], {}
    for i, (_, element, _) in enumerate(blocks):
        if i:
            cost = _NEIGHBOUR_COSTS[_tree_distance(blocks[i - 1].element, element, i)]
            edges.append((i - 1, i, int(cost * _CAPACITY_SCALE)))
        sibling_idx = last_idx_by_kind.get((element.parent, element.kind))
        if sibling_idx is not None:
            edges.append((sibling_idx, i, int(_SIBLING_COST * _CAPACITY_SCALE)))
        last_idx_by_kind[element.parent, element.kind] = i
    return edges


def _tree_distance(previous: Element, current: Element, block_idx: int) -> int:
    """Return the capped DOM distance between block ``block_idx`` and the previous block."""
    for distance in range(len(_NEIGHBOUR_COSTS)):
        if previous.end <= block_idx:
            previous = previous.parent
        elif current.first >= block_idx:
            current = current.parent
        else:
            break
    return distance


def _extract_training_examples(sources: pa.Array) -> pa.Array:
    """Return per-block features and labels for each page; empty if it has no article markup."""
    examples = []
    for page in map(parse_page, sources.to_pylist()):
        features, biases = _extract_block_features(page) if page.blocks else ([], [])
        rows = [
            [*map(float, row), float(bias > 0)] for row, bias in zip(features, biases)
        ]
        examples.append(rows if _DECLARED_ARTICLE in biases else [])
    return pa.array(examples, pa.list_(pa.list_(pa.float64())))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Minimise the mean log loss with L2 regularization towards the prior weights.

    Uses Newton-style steps with a fixed upper bound on the Hessian, so they cannot overshoot.
    """
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    hessian_bound = features.T @ features / (
        4 * len(labels)
    ) + _PRIOR_REGULARIZATION * np.eye(len(prior))
    for _ in range(100):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        gradient = features.T @ errors / len(labels) + _PRIOR_REGULARIZATION * (
            weights - prior
        )
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.tolist())
