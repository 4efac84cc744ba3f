"""Logistic regression on sets of hashed features, with score calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rxweave.llm.batches import lengths_to_offsets

# Each feature is a 16-bit index, and a row's features are packed into one binary value.
FEATURE_TYPE = np.dtype("<u2")
FEATURES = 1 << 16

_L2_PENALTY = 1e-5
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class FeatureMatrix:
    """A sparse matrix whose rows are non-empty, L2-normalized feature sets."""

    features: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Array | pa.ChunkedArray) -> FeatureMatrix:
        """Build a matrix from one packed binary value per row."""
        values = rows.to_pylist()
        features = np.frombuffer(b"".join(values), FEATURE_TYPE).astype(np.intp)
        return cls(
            features, np.array(list(map(len, values)), int) // FEATURE_TYPE.itemsize
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's logit. ``weights`` holds one weight per feature, then the intercept."""
        sums = np.add.reduceat(
            weights[self.features], lengths_to_offsets(self.sizes)[:-1]
        )
        return sums / np.sqrt(self.sizes) + weights[-1]

    def gradient(self, d_logits: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of the logits to the weights."""
        contributions = np.repeat(d_logits / np.sqrt(self.sizes), self.sizes)
        return np.append(
            np.bincount(self.features, contributions, FEATURES), d_logits.sum()
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    matrix: FeatureMatrix, labels: np.ndarray, weights: np.ndarray, max_iter: int
) -> np.ndarray:
    """Minimize L2-regularized log-loss from ``weights`` in at most ``max_iter`` L-BFGS steps."""

    def evaluate_objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = matrix.logits(params)
        num_rows = max(len(labels), 1)
        loss = np.sum(np.logaddexp(0, logits) - labels * logits) / num_rows
        gradient = matrix.gradient((sigmoid(logits) - labels) / num_rows)
        return (
            loss + _L2_PENALTY / 2 * _dot(params, params),
            gradient + _L2_PENALTY * params,
        )

    loss, gradient = evaluate_objective(weights)
    history = []
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history[-_LBFGS_HISTORY_SIZE:])
        while (trial := evaluate_objective(weights + step))[0] > loss:
            step /= 4
        gradient_delta = trial[1] - gradient
        if _dot(step, gradient_delta) < 1e-12:
            break
        history.append((step, gradient_delta))
        weights, (loss, gradient) = weights + step, trial
    return weights


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling: one slope per column of ``scores`` and an intercept, giving log-odds.

    A weak prior keeps the coefficients finite. With no rows, the fit averages the columns.
    """
    design = np.column_stack([scores, np.ones(len(scores))])
    prior = np.append(np.full(scores.shape[1], 1 / scores.shape[1]), 0)
    # Use an upper bound on the Hessian so that updates never overshoot.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(len(prior)))
    coef = prior
    for _ in range(2000):
        coef = coef - inv_hessian @ (
            design.T @ (sigmoid(design @ coef) - labels) + coef - prior
        )
    return coef


def _apply_inverse_hessian(gradient: np.ndarray, history: list[tuple]) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(_dot(step, direction) / _dot(step, gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= _dot(step, gradient_delta) / _dot(gradient_delta, gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - _dot(gradient_delta, direction) / _dot(step, gradient_delta)
        ) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product whose rounding, unlike BLAS, does not depend on the thread count."""
    return np.einsum("i,i", left, right)
