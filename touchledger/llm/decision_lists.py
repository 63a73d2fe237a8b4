"""Interpretable decision lists of threshold rules, learned by sequential covering.

As in IREP and RIPPER (Cohen, 1995), a rule is grown on two thirds of the examples using FOIL gain
and pruned on the other third. The examples it covers are removed before the next rule is learned.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A comparison (``>`` or ``<=``) of a statistic against a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on an array of values or a Spark column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, get_values):
        """Evaluate the rule; ``get_values`` maps a statistic's name to its array or column."""
        return reduce(
            and_, [cond.holds(get_values(cond.statistic)) for cond in self.conditions]
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A list of rules evaluated in order."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null."""
        if not self.rules:
            return lit(None).cast("string")
        first, *rest = [(rule.covers(col), str(rule)) for rule in self.rules]
        return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first))


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules for the positive examples until the next one has too low precision or support."""
    rules = []
    while labels.sum() >= min_support:
        # Stratified split: hold out every third example of each class for pruning.
        is_holdout = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        conditions = _grow_rule(
            _select_examples(examples, ~is_holdout), labels[~is_holdout]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_examples(examples, is_holdout), labels[is_holdout]
        )
        covered = rule.covers(examples.get)
        if (
            labels[covered].sum() < min_support
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _grow_rule(examples: Examples, labels: np.ndarray) -> list[Condition]:
    conditions = []
    while not labels.all():
        splits = [
            split
            for name in examples
            for split in _find_best_splits(name, examples[name], labels)
        ]
        if not splits:
            break
        _, condition = max(splits, key=lambda split: split[0])
        conditions.append(condition)
        covered = condition.holds(examples[condition.statistic])
        examples, labels = _select_examples(examples, covered), labels[covered]
    return conditions


def _find_best_splits(name: str, values: np.ndarray, labels: np.ndarray):
    """Yield the statistic's best split in each direction, scored by gain and then by margin."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    total_below = np.cumsum(np.bincount(inverse))[:-1]
    counts_by_side = {
        False: (positives_below, total_below),
        True: (labels.sum() - positives_below, len(labels) - total_below),
    }
    for above, (positives, covered) in counts_by_side.items():
        gains = positives * np.log2(np.maximum(positives, 1) / covered / labels.mean())
        best = int(gains.argmax())
        low, high = unique_values[best : best + 2].tolist()
        if gains[best] > 1e-9:
            score = round(gains[best], 9), (high - low) / values.std()
            yield score, Condition(name, above, _round_between(low, high))


def _round_between(low: float, high: float) -> float:
    """Return the midpoint rounded to a few digits, keeping it within ``[low, high)``."""
    midpoint = round((low + high) / 2, 1 - math.floor(math.log10(high - low)))
    return midpoint if low <= midpoint < high else low


def _prune_rule(
    conditions: list[Condition], examples: Examples, labels: np.ndarray
) -> Rule:
    """Return the shortest prefix of the conditions that maximises precision on the holdout set."""

    def precision(rule: Rule) -> float:
        covered = rule.covers(examples.get)
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(prefixes, key=precision) if labels.any() else prefixes[-1]


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
