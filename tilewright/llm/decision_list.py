"""Learn quality rules as a decision list using sequential covering (IREP; Cohen, 1995).

A rule is a conjunction of thresholds on text statistics, and the first matching rule rejects the
text. Each rule is grown on two thirds of the examples that no earlier rule covers, pruned on the
remaining third, and tuned on both.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tilewright.functions.columns import all_of, quoted
from tilewright.llm.text_statistics import FEATURE_NAMES, Examples, text_statistics

# A single example could be mislabelled, so it does not justify a rule.
_MIN_RULE_SCORE = 2


class Condition(NamedTuple):
    """A threshold test on the feature at index ``feature``: ``>`` if ``above``, otherwise ``<=``."""

    feature: int
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{FEATURE_NAMES[self.feature]} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self, statistics: Column) -> Column:
        """Return this condition as a predicate on a :func:`text_statistics` struct."""
        value = statistics[FEATURE_NAMES[self.feature]]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Texts that match no rule are kept."""

    rules: tuple[Rule, ...]

    @classmethod
    def fit(
        cls, examples: Examples, max_rules: int = 16, max_conditions: int = 4
    ) -> Self:
        """Fit the list by adding rules while they reject more bad examples than good ones.

        The list is empty unless the examples contain both classes.
        """
        rules = []
        while len(rules) < max_rules:
            holdout_mask = _stratified_holdout_mask(examples.is_good)
            candidate = _grow_rule(
                _filter_examples(examples, ~holdout_mask), max_conditions
            )
            rule = _tune_thresholds(
                _prune_rule(candidate, _filter_examples(examples, holdout_mask)),
                examples,
            )
            if not rule or _score_rule(rule, examples) < _MIN_RULE_SCORE:
                break
            rules.append(rule)
            examples = _filter_examples(examples, ~_coverage_mask(rule, examples))
        return cls(tuple(rules))

    def first_rule(self, statistics: Column) -> Column:
        """Build a ``CASE WHEN`` that returns the first matching rule's description, or null."""
        cases = when(lit(False), "")
        for rule in self.rules:
            is_match = all_of(condition.column(statistics) for condition in rule)
            cases = cases.when(is_match, " AND ".join(map(str, rule)))
        return cases


def apply_quality_rules(
    documents: DataFrame,
    rules: DecisionList,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    text: str = "text",
) -> DataFrame:
    """Add the following quality columns, replacing any existing columns with the same names:

    - ``statistics``: see :func:`text_statistics`.
    - ``base_failed``: whether the text has too few words, or too many words in repeated windows.
      Null and empty texts fail.
    - ``rule``: the first matching learned rule, if any.
    - ``kept``: whether the text passes both the base checks and the learned rules.
    """
    with_stats = documents.withColumn("statistics", text_statistics(quoted(text)))
    n_words = col("statistics.n_words")
    n_repeated = col("statistics.n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    evaluated = with_stats.withColumns(
        {"base_failed": base_failed, "rule": rules.first_rule(col("statistics"))}
    )
    return evaluated.withColumn("kept", ~col("base_failed") & col("rule").isNull())


def _grow_rule(examples: Examples, max_conditions: int) -> Rule:
    """Greedily add the highest-gain condition until the rule covers no good examples."""
    rule = ()
    while (
        len(rule) < max_conditions
        and examples.is_good.any()
        and not examples.is_good.all()
    ):
        features = range(examples.features.shape[1])
        gain, _, condition = max(
            _find_best_condition(examples, feature) for feature in features
        )
        if gain <= 0:
            break
        rule += (condition,)
        examples = _filter_examples(examples, _coverage_mask([condition], examples))
    return rule


def _find_best_condition(
    examples: Examples, feature: int
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, relative margin and condition of a feature's best split."""
    order = np.argsort(examples.features[:, feature])
    values = examples.features[order, feature]
    n_bad = np.cumsum(~examples.is_good[order])
    splits = np.flatnonzero(np.diff(values))
    if not splits.size:
        return 0.0, 0.0, Condition(feature, True, np.inf)
    n_bad_covered = np.stack([n_bad[splits], n_bad[-1] - n_bad[splits]])
    n_covered = np.stack([splits + 1, len(values) - splits - 1])
    gains = n_bad_covered * np.log(
        np.maximum(n_bad_covered, 1) / n_covered * len(values) / n_bad[-1]
    )
    above, best = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[splits[best] : splits[best] + 2]
    condition = Condition(feature, bool(above), float((low + high) / 2))
    return float(gains.max()), float((high - low) / (values[-1] - values[0])), condition


def _prune_rule(rule: Rule, holdout: Examples) -> Rule:
    """Return the rule prefix with the best holdout score, or an empty rule if that is negative."""
    prefixes = [rule[:length] for length in range(len(rule), 0, -1)]
    best = max(prefixes, key=lambda prefix: _score_rule(prefix, holdout), default=())
    return best if _score_rule(best, holdout) >= 0 else ()


def _tune_thresholds(rule: Rule, examples: Examples) -> Rule:
    """Refit each threshold on all examples, unless doing so lowers the rule's score."""
    for i, condition in enumerate(rule):
        before, after = rule[:i], rule[i + 1 :]
        covered = _filter_examples(examples, _coverage_mask(before + after, examples))
        refitted = (
            *before,
            _find_best_condition(covered, condition.feature)[-1],
            *after,
        )
        rule = max(
            refitted, rule, key=lambda candidate: _score_rule(candidate, examples)
        )
    return rule


def _score_rule(rule: Rule, examples: Examples) -> int:
    """Return the number of bad examples a rule rejects minus the number of good ones it rejects."""
    is_good = examples.is_good[_coverage_mask(rule, examples)]
    return len(is_good) - 2 * int(is_good.sum())


def _coverage_mask(rule: Sequence[Condition], examples: Examples) -> np.ndarray:
    covered = np.ones(len(examples.is_good), bool)
    for feature, above, threshold in rule:
        covered &= (examples.features[:, feature] > threshold) == above
    return covered


def _stratified_holdout_mask(is_good: np.ndarray) -> np.ndarray:
    return np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good)) % 3 == 0


def _filter_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return Examples(examples.features[mask], examples.is_good[mask])
