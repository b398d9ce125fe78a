"""Decision lists of threshold rules, learned by sequential covering.

Follows Cohen, "Fast effective rule induction" (ICML 1995). Each rule is grown on two thirds of the examples by
greedily adding the condition with the highest information gain, then pruned to the prefix that performs best
on the remaining third. A rule is accepted if it reduces the description length of the labels by more than its
own encoding cost, which rejects rules that only fit label noise. The examples it covers are then removed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from stormledger.functions.control import first_matching_label

_NUM_FOLDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the given feature values."""
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the text of the first rule that matches a row's feature columns, or null if none does."""
        if not self.rules:
            return F.lit(None).cast("string")
        predicates = {}
        for rule in self.rules:
            predicate = F.lit(True)
            for condition in rule:
                predicate &= condition.test(F.col(condition.feature))
            predicates[" and ".join(map(str, rule))] = predicate
        return first_matching_label(predicates)


def fit_decision_list(
    features: Sequence[str], values: np.ndarray, is_target: np.ndarray
) -> DecisionList:
    """Learn rules that cover the target examples. ``values`` has one row per example and one column per feature."""
    examples = np.rec.fromarrays(values.T, names=list(features))
    condition_bits = math.log2(2 * len(features)) + math.log2(len(examples) + 1) / 2
    rules, failures = [], 0
    while is_target.any() and failures < _NUM_FOLDS:
        rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
        prune_mask = rank_in_class % _NUM_FOLDS == failures
        rule = _prune_rule(
            _grow_rule(examples[~prune_mask], is_target[~prune_mask]),
            examples[prune_mask],
            is_target[prune_mask],
        )

        covered = _coverage_mask(rule, examples)
        saved_bits = (
            _label_description_length(is_target)
            - _label_description_length(is_target[covered])
            - _label_description_length(is_target[~covered])
        )
        if (
            rule
            and is_target[covered].mean() > 0.5
            and saved_bits > condition_bits * len(rule)
        ):
            rules.append(rule)
            examples = examples[~covered]
            is_target = is_target[~covered]
            failures = 0
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _grow_rule(examples: np.ndarray, is_target: np.ndarray) -> Rule:
    rule = ()
    while is_target.any() and not is_target.all():
        splits = [
            split
            for name in examples.dtype.names
            for split in _find_best_splits(name, examples[name], is_target)
        ]
        if not splits:
            break
        *_, condition = max(splits, key=lambda split: split[:2])
        rule += (condition,)
        covered = _coverage_mask(rule, examples)
        examples, is_target = examples[covered], is_target[covered]
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return (gain, normalised gap width, condition) for the best positive-gain split in each direction."""
    unique_values, value_indices = np.unique(values, return_inverse=True)
    cum_targets = np.cumsum(np.bincount(value_indices, is_target))
    cum_totals = np.cumsum(np.bincount(value_indices))
    counts_by_direction = {
        False: (cum_targets[:-1], cum_totals[:-1]),
        True: (cum_targets[-1] - cum_targets[:-1], cum_totals[-1] - cum_totals[:-1]),
    }
    splits = []
    for above, (true_positives, num_covered) in counts_by_direction.items():
        gains = true_positives * np.log2(
            np.maximum(true_positives, 1) / num_covered / is_target.mean()
        )
        if len(gains) and gains.max() > 1e-9:
            low, high = unique_values[gains.argmax() :][:2].tolist()
            splits.append(
                (
                    gains.max(),
                    (high - low) / values.std(),
                    Condition(feature, above, _rounded_midpoint(low, high)),
                )
            )
    return splits


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the midpoint rounded to a few digits, or ``low`` if that falls outside ``[low, high)``."""
    digits = 1 - math.floor(math.log10(high - low))
    midpoint = round((low + high) / 2, digits)
    return midpoint if low <= midpoint < high else low


def _prune_rule(rule: Rule, examples: np.ndarray, is_target: np.ndarray) -> Rule:
    """Return the rule prefix with the fewest misclassifications, preferring the shortest on ties."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = is_target[_coverage_mask(prefix, examples)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )


def _coverage_mask(rule: Rule, examples: np.ndarray) -> np.ndarray:
    covered = np.ones(len(examples), bool)
    for condition in rule:
        covered &= condition.test(examples[condition.feature])
    return covered


def _label_description_length(is_target: np.ndarray) -> float:
    """Return the number of bits needed to encode the labels."""
    counts = (int(is_target.sum()), int((~is_target).sum()))
    return sum(count * math.log2(len(is_target) / count) for count in counts if count)
