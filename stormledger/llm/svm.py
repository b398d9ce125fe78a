"""One-versus-one linear support vector machines for a bounded sample of sparse examples."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

COST = 4.0

_MAX_PASSES = 40
_TOLERANCE = 0.05
_MARGIN_SLOPE = 4.0


class SparseVector(NamedTuple):
    """A sparse feature vector."""

    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class OneVersusOne:
    """One binary SVM per pair of sorted classes. Each row of ``machines`` holds the weights followed by the bias."""

    classes: np.ndarray
    machines: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[SparseVector], labels: np.ndarray, n_features: int
    ) -> "OneVersusOne":
        """Train each binary SVM on the examples of its two classes."""
        classes = np.unique(labels)
        classifiers = []
        for positive, negative in combinations(classes, 2):
            pair_rows = ((labels == positive) | (labels == negative)).nonzero()[0]
            classifiers.append(
                _fit_binary_svm(
                    [examples[row] for row in pair_rows],
                    np.where(labels[pair_rows] == positive, 1, -1),
                    n_features,
                )
            )
        return cls(classes, np.array(classifiers).reshape(-1, n_features + 1))

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes per dense row, and a confidence that increases with its minimum margin."""
        margins = (
            np.einsum("rf,mf->mr", features, self.machines[:, :-1])
            + self.machines[:, -1:]
        )
        votes = np.zeros((len(self.classes), len(features)))
        min_margins = np.full(votes.shape, np.inf)
        for (positive, negative), margin in zip(
            combinations(range(len(self.classes)), 2), margins
        ):
            for class_index, class_margin in ((positive, margin), (negative, -margin)):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        confidences = (1 + np.tanh(_MARGIN_SLOPE * min_margins / 2)) / 2
        predicted = (votes + confidences / 2).argmax(axis=0)
        return self.classes[predicted], confidences[predicted, np.arange(len(features))]


def _fit_binary_svm(
    examples: Sequence[SparseVector], signs: np.ndarray, n_features: int
) -> np.ndarray:
    """Minimize the regularized hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights, bias = np.zeros(n_features), 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)

    def compute_gradient(row: int) -> float:
        return (
            signs[row]
            * (weights.take(examples[row].indices) @ examples[row].values + bias)
            - 1
        )

    all_rows = active_rows = np.arange(len(examples))
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for row in rng.permutation(active_rows).tolist():
            indices, values = examples[row]
            gradient = compute_gradient(row)
            dual = min(max(duals[row] - gradient / (values @ values + 1), 0), COST)
            if step := (dual - duals[row]) * signs[row]:
                weights[indices] += step * values
                bias += step
                duals[row], max_violation = dual, max(max_violation, abs(gradient))
        # Iterate over only the support vectors until they converge, then recheck all examples.
        if max_violation < _TOLERANCE and active_rows is all_rows:
            break
        active_rows = all_rows if max_violation < _TOLERANCE else duals.nonzero()[0]
    return np.append(weights, bias)
