"""One-versus-one linear support vector machines over L2-normalised sparse vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

# The log-odds assigned to an example that lies exactly on a classifier's margin.
_ODDS_AT_MARGIN = 5.0


class SparseVector(NamedTuple):
    """The indices and values of a vector's non-zero components."""

    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class OneVersusOne:
    """One weight row per class pair, in ``combinations`` order. A positive margin favours the pair's first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Mapping[str, Sequence[SparseVector]], dimensions: int
    ) -> OneVersusOne:
        """Train a binary SVM for each pair of classes, using only the examples of those two classes."""
        classes = tuple(sorted(examples))
        pair_weights = [
            fit_linear_svm(examples[pos], examples[neg], dimensions)
            for pos, neg in combinations(classes, 2)
        ]
        return cls(classes, np.array(pair_weights, np.float32).reshape(-1, dimensions))

    def choose(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return for each row the index of the class with the most pairwise votes, and that class's probability.

        Probabilities use the pairwise coupling of Price et al., "Pairwise Neural Network Classifiers with
        Probabilistic Outputs" (1995). Ties are broken by higher probability, then by lower class index.
        """
        margins = (vectors @ self.weights.T).astype(np.float64)
        votes, odds_against = np.zeros((2, len(self.classes), len(vectors)))
        for margin, (pos, neg) in zip(
            margins.T, combinations(range(len(self.classes)), 2)
        ):
            votes[pos] += margin >= 0
            votes[neg] += margin < 0
            odds_against[pos] += np.exp(-_ODDS_AT_MARGIN * margin)
            odds_against[neg] += np.exp(_ODDS_AT_MARGIN * margin)
        probabilities = 1 / (1 + odds_against)
        predictions = (votes + probabilities / 2).argmax(axis=0)
        return predictions, probabilities[predictions, np.arange(len(vectors))]


def fit_linear_svm(
    positives: Sequence[SparseVector],
    negatives: Sequence[SparseVector],
    dimensions: int,
    cost: float = 4.0,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> np.ndarray:
    """Return the weights that minimise squared hinge loss, using dual coordinate descent (Hsieh et al., 2008).

    There is no intercept, so a vector that resembles neither class gets a margin near zero.
    """
    examples = [(1.0, vector) for vector in positives] + [
        (-1.0, vector) for vector in negatives
    ]
    weights = np.zeros(dimensions)
    duals = [0.0] * len(examples)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            label, (indices, values) = examples[i]
            gradient = (
                label * float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + ridge))
            if step:
                duals[i] += step
                weights[indices] += label * step * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights
