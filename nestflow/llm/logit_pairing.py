"""Sparse logistic regression with a counterfactual logit pairing penalty.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019).
"""

from typing import NamedTuple

import numpy as np

GRADIENT_STEPS = 600


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "Sparse":
        """Return the transpose."""
        return Sparse(self.columns, self.rows, self.values, self.shape[::-1])

    def curvature(self, row_weights: np.ndarray) -> np.ndarray:
        """Return a diagonal upper bound on the weighted Gram matrix, used for safe step sizes."""
        abs_matrix = self._replace(values=abs(self.values))
        return abs_matrix.transposed().times(
            row_weights * abs_matrix.times(np.ones(self.shape[1]))
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_with_logit_pairing(
    features: Sparse,
    labels: np.ndarray,
    row_weights: np.ndarray,
    deltas: Sparse,
    pairing_weight: float,
    l1: np.ndarray,
    l2: np.ndarray,
) -> np.ndarray:
    """Fit the model weights by accelerated proximal gradient descent.

    The objective sums the weighted log loss, ``pairing_weight`` times the squared logit of each row
    of ``deltas`` (counterfactual minus original features), and per-weight L1 and L2 penalties.
    """
    features_t = features.transposed()
    deltas_t = deltas.transposed()
    delta_weights = np.full(deltas.shape[0], 2.0 * pairing_weight)
    step = 1 / (
        features.curvature(row_weights / 4) + deltas.curvature(delta_weights) + l2
    )
    weights = lookahead = np.zeros(features.shape[1])
    for iteration in range(GRADIENT_STEPS):
        errors = row_weights * (sigmoid(features.times(lookahead)) - labels)
        grad = features_t.times(errors) + deltas_t.times(
            delta_weights * deltas.times(lookahead)
        )
        updated = lookahead - step * (grad + l2 * lookahead)
        previous = weights
        weights = np.sign(updated) * np.maximum(abs(updated) - step * l1, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return weights
