"""Decision lists of threshold rules, learned by sequential covering.

Based on Cohen (1995), "Fast Effective Rule Induction". Each rule is grown on two thirds of the
examples not covered by earlier rules, and pruned on the held-out third.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Return a boolean mask for NumPy features, or a boolean expression for Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression returning the first matching rule's text, or null if none match."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: float = 0.001,
    max_conditions: int = 4,
) -> list[Rule]:
    """Learn rules covering the positive examples (true ``labels``) until no further rule qualifies.

    A rule must reach ``min_precision`` both overall and on its held-out fold. The positives it
    covers must number at least two, and at least a ``min_support`` fraction of all examples.
    """
    rules = []
    min_positives = max(2, min_support * len(labels))
    while labels.sum() >= min_positives:
        rule = _learn_next_rule(
            examples, labels, min_precision, min_positives, max_conditions
        )
        if rule is None:
            break
        rules.append(rule)
        examples, labels = _filter_examples(examples, labels, ~rule.holds(examples))
    return rules


def _learn_next_rule(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float,
    min_positives: float,
    max_conditions: int,
) -> Rule | None:
    folds = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3
    for held_out in (folds == fold for fold in range(3)):
        if conditions := _grow_rule(
            *_filter_examples(examples, labels, ~held_out), max_conditions
        ):
            rule = _prune_rule(
                conditions, *_filter_examples(examples, labels, held_out)
            )
            covered = rule.holds(examples)
            precision = min(
                _precision(covered, labels), _precision(covered & held_out, labels)
            )
            if precision >= min_precision and (covered & labels).sum() >= min_positives:
                return rule
    return None


def _grow_rule(
    examples: Examples, labels: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positive examples are covered."""
    conditions = []
    while len(conditions) < max_conditions and labels.any() and not labels.all():
        gains = {}
        for feature, values in examples.items():
            gains |= _find_best_conditions(feature, values, labels)
        if not gains or gains[best := max(gains, key=gains.get)] <= 0:
            break
        conditions.append(best)
        examples, labels = _filter_examples(examples, labels, best.holds(examples))
    return conditions


def _find_best_conditions(feature: str, values: np.ndarray, labels: np.ndarray) -> dict:
    """Return a feature's best lower and upper bounds, each mapped to its FOIL information gain."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not len(splits):
        return {}
    below = cum_positives[splits], splits + 1
    counts_by_side = {
        False: below,
        True: (cum_positives[-1] - below[0], len(values) - below[1]),
    }
    best = {}
    for above, (true_positives, num_covered) in counts_by_side.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / labels.mean()
        )
        split_idx = splits[gains.argmax()]
        best[
            Condition(feature, above, float(values[split_idx : split_idx + 2].mean()))
        ] = gains.max()
    return best


def _prune_rule(
    conditions: list[Condition], examples: Examples, labels: np.ndarray
) -> Rule:
    """Return the shortest rule prefix that maximizes true positives minus false positives."""

    def score_rule(rule: Rule) -> int:
        covered = rule.holds(examples)
        return (covered & labels).sum() - (covered & ~labels).sum()

    return max(
        (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))),
        key=score_rule,
    )


def _precision(covered: np.ndarray, labels: np.ndarray) -> float:
    return (covered & labels).sum() / max(covered.sum(), 1)


def _filter_examples(
    examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> tuple[dict, np.ndarray]:
    return {feature: values[mask] for feature, values in examples.items()}, labels[mask]
