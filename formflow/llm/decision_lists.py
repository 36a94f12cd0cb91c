"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning.

Follows Fuernkranz and Widmer, "Incremental Reduced Error Pruning" (1994): grow a conjunction on
two thirds of the examples, prune it on the remaining third, remove the examples it covers, and repeat.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on numeric values or a Spark column."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a CASE expression over the feature columns that returns the first matching rule as text, or null."""
    case = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            and_, (condition.holds(F.col(condition.feature)) for condition in rule)
        )
        case = case.when(predicate, " AND ".join(map(str, rule)))
    return case


def learn_decision_list(
    features: pd.DataFrame,
    is_positive: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_failures: int = 8,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that identify the positive examples and return them in evaluation order.

    A rule is rejected if it covers fewer than ``min_support`` of the remaining positives, or if its holdout precision
    is below ``min_precision``. The region that produced it is then excluded when growing later rules, but is still used
    to evaluate them. Training stops after ``max_failures`` rejections. Requires both positive and negative examples.
    """
    rng = np.random.default_rng(seed)
    rules = []
    failures = 0
    excluded = np.zeros(len(is_positive), bool)
    while failures < max_failures:
        holdout = _stratified_split_mask(is_positive, rng)
        grow_mask = ~holdout & ~excluded
        prune_mask = holdout & ~excluded
        unpruned_rule = _grow_rule(features[grow_mask], is_positive[grow_mask])
        if not unpruned_rule:
            break
        rule, score = _prune_rule(
            unpruned_rule, features[holdout], is_positive[holdout], min_precision
        )
        covered = _covers(rule, features)
        # Each retry is another chance to overfit, so after a failure only holdout examples count towards support.
        if (
            score >= 0
            and is_positive[covered & holdout if failures else covered].sum()
            >= min_support
        ):
            rules.append(rule)
            features = features[~covered]
            is_positive = is_positive[~covered]
            excluded = excluded[~covered]
        else:
            region, _ = _prune_rule(
                unpruned_rule,
                features[prune_mask],
                is_positive[prune_mask],
                is_positive[~excluded].mean(),
            )
            failures = failures + 1
            excluded = excluded | _covers(region, features)
    return rules


def _stratified_split_mask(
    is_positive: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    holdout = np.zeros(len(is_positive), bool)
    for class_indices in (np.flatnonzero(is_positive), np.flatnonzero(~is_positive)):
        holdout[rng.permutation(class_indices)[: len(class_indices) // 3]] = True
    return holdout


def _covers(rule: Rule, features: pd.DataFrame) -> np.ndarray:
    return reduce(
        and_,
        (condition.holds(features[condition.feature].to_numpy()) for condition in rule),
    )


def _grow_rule(features: pd.DataFrame, is_positive: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives are covered or no split has positive gain."""
    rule = ()
    while is_positive.any() and not is_positive.all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name].to_numpy(), is_positive)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule += (condition,)
        covered = _covers((condition,), features)
        features, is_positive = features[covered], is_positive[covered]
    return rule


def _find_best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the FOIL information gain, margin and condition for a feature's best upper and lower bounds.

    Thresholds are midpoints between adjacent values. The margin compares that gap with the standard deviation of the
    negatives, so ties in gain go to the condition least likely to match an unseen negative.
    """
    unique_values, codes = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    cum_positives = np.cumsum(np.bincount(codes, is_positive))[:-1]
    cum_counts = np.cumsum(np.bincount(codes))[:-1]
    splits = []
    for above, (true_positives, n_covered) in enumerate(
        [
            (cum_positives, cum_counts),
            (is_positive.sum() - cum_positives, len(values) - cum_counts),
        ]
    ):
        gains = np.round(
            true_positives
            * np.log2(np.maximum(true_positives, 1) / n_covered / is_positive.mean()),
            9,
        )
        low, high = unique_values[gains.argmax() : gains.argmax() + 2]
        margin = (high - low) / (high - low + values[~is_positive].std())
        splits.append(
            (gains.max(), margin, Condition(name, bool(above), _midpoint(low, high)))
        )
    return splits


def _midpoint(low: float, high: float) -> float:
    middle = float(low + high) / 2
    return middle if middle < high else float(low)


def _prune_rule(
    rule: Rule, features: pd.DataFrame, is_positive: np.ndarray, min_precision: float
) -> tuple[Rule, float]:
    """Return the rule's shortest top-scoring prefix and its score. A precision of exactly ``min_precision`` scores 0."""
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    scores = [
        (is_positive[_covers(prefix, features)] - min_precision).sum()
        for prefix in prefixes
    ]
    return prefixes[np.argmax(scores)], max(scores)
