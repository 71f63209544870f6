"""A conditional random field over trees, with exact marginals by sum-product message passing.

Each node's feature weights sum to a table of log-potentials indexed by (parent state, node state). Roots have a
virtual parent fixed in state 0. Trees are processed in batches, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A batch of trees: each node's parent (-1 for a root) and feature row, and the node indices grouped by depth."""

    parents: np.ndarray
    features: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls,
        trees: Iterable[tuple[Sequence[int], Sequence[int], Sequence[Sequence[int]]]],
    ) -> Forest:
        """Build a forest from one or more trees, each given as its nodes' parents, depths and features."""
        parents, depths, features = zip(*trees)
        sizes = np.array([len(tree) for tree in parents])
        parents, depths = np.concatenate(parents), np.concatenate(depths)
        parents = np.where(
            parents < 0, -1, parents + np.repeat(np.cumsum(sizes) - sizes, sizes)
        )
        levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(parents, np.concatenate(features), levels)


def compute_marginals(weights: np.ndarray, forest: Forest) -> np.ndarray:
    """Return the marginal probability of each state for each node."""
    return compute_edge_marginals(
        _compute_potentials(weights, forest.features), forest
    ).sum(axis=1)


def compute_edge_marginals(log_potentials: np.ndarray, forest: Forest) -> np.ndarray:
    """Return each node's joint (parent state, node state) probabilities, given log-potentials of the same shape."""
    num_nodes, num_states, _ = log_potentials.shape
    # The extra last row of both arrays represents the roots' virtual parent.
    upward_messages, beliefs = np.zeros((2, num_nodes + 1, num_states))
    beliefs[-1, 0] = 1
    edge_marginals = np.empty_like(log_potentials)
    for level in reversed(forest.levels):
        joint = log_potentials[level] + upward_messages[level, None, :]
        max_scores = np.maximum.reduce(
            [joint[:, :, state] for state in range(num_states)]
        )
        joint = np.exp(joint - max_scores[:, :, None])
        totals = np.einsum("npc->np", joint)
        edge_marginals[level] = joint / totals[:, :, None]
        np.add.at(upward_messages, forest.parents[level], max_scores + np.log(totals))
    for level in forest.levels:
        edge_marginals[level] *= beliefs[forest.parents[level], :, None]
        beliefs[level] = np.einsum("npc->nc", edge_marginals[level])
    return edge_marginals


def fit(
    forest: Forest,
    labels: np.ndarray,
    num_features: int,
    num_states: int,
    *,
    steps: int = 60,
    penalty: float = 0.05,
) -> np.ndarray:
    """Fit maximum-likelihood weights with an L2 ``penalty``, using gradient ascent with Adam."""
    observed = np.zeros((len(labels), num_states, num_states))
    observed[np.arange(len(labels)), np.append(labels, 0)[forest.parents], labels] = 1
    # Most nodes share their feature row with many others, so deduplicate the rows and sum each only once.
    rows, node_to_row = np.unique(forest.features, axis=0, return_inverse=True)
    active_features, rows = np.unique(rows, return_inverse=True)

    weights, velocity, variance = np.zeros(
        (3, len(active_features), num_states, num_states)
    )
    for step in range(1, steps + 1):
        errors = observed - compute_edge_marginals(
            _compute_potentials(weights, rows)[node_to_row], forest
        )
        row_errors = _sum_by_group(node_to_row, errors)
        gradient = (
            _sum_by_group(rows.ravel(), np.repeat(row_errors, rows.shape[1], axis=0))
            - penalty * weights
        )
        velocity += 0.3 * (gradient - velocity)
        variance += 0.3 * (gradient**2 - variance)
        weights += (
            0.25 * (1 - step / (steps + 1)) * velocity / (np.sqrt(variance) + 1e-3)
        )
    full_weights = np.zeros((num_features, num_states, num_states), np.float32)
    full_weights[active_features] = weights
    return full_weights


def _compute_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return sum(
        (weights.take(column, axis=0) for column in features.T),
        np.zeros((1, *weights.shape[1:])),
    )


def _sum_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    sums = [np.bincount(groups, column) for column in values.reshape(len(values), -1).T]
    return np.stack(sums, axis=1).reshape(-1, *values.shape[1:])
