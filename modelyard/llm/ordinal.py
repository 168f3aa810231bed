"""Ordinal regression with a cumulative logit link, which MLlib does not offer.

The probability that a row's grade is above the k-th threshold is ``sigmoid(score - thresholds[k])``. All thresholds
share the same weights and are increasing, so the cumulative probabilities never cross.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from modelyard.llm.text_features import CsrMatrix

MAX_STEPS = 200
REMEMBERED_STEPS = 10
TOLERANCE = 1e-5


@dataclass(frozen=True)
class OrdinalModel:
    """An ordinal model with ascending ``grades``, a threshold between each adjacent pair, and shared ``weights``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: CsrMatrix, ratings: np.ndarray, scales: np.ndarray
    ) -> OrdinalModel:
        """Fit the MAP estimate under a normal prior on each weight, with standard deviations ``scales``."""
        grades, levels, counts = np.unique(
            ratings, return_inverse=True, return_counts=True
        )
        n_thresholds = len(grades) - 1
        n_features = len(scales)
        if n_thresholds < 1:
            return cls(grades, np.empty(0), np.zeros(n_features))
        active_cols = np.flatnonzero(scales)
        features, scales = (
            features.with_columns(active_cols, n_features),
            scales[active_cols],
        )

        def unpack(params: np.ndarray) -> OrdinalModel:
            """Build a model from a parameter vector: first threshold, log threshold gaps, then unscaled weights."""
            return cls(
                grades,
                np.cumsum([params[0], *np.exp(params[1:n_thresholds])]),
                scales * params[n_thresholds:],
            )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            raw_weights = params[n_thresholds:]
            loss, score_grad, threshold_grad = _nll_and_gradients(
                features.times(model.weights), levels, model.thresholds
            )
            gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
                1,
                *np.exp(params[1:n_thresholds]),
            ]
            weight_grad = (
                scales * features.column_sums(score_grad, len(active_cols))
                + raw_weights
            )
            return loss + _dot(raw_weights, raw_weights) / 2, np.concatenate(
                [gap_grad, weight_grad]
            )

        cum_counts = np.cumsum(counts)[:-1]
        base_logits = np.log(cum_counts / (len(levels) - cum_counts))
        initial_params = np.concatenate(
            [base_logits[:1], np.log(np.diff(base_logits)), np.zeros(len(active_cols))]
        )
        fitted = unpack(_minimise(loss_and_gradient, initial_params))
        return cls(
            grades,
            fitted.thresholds,
            np.bincount(active_cols, fitted.weights, n_features),
        )

    def chances(self, features: CsrMatrix) -> np.ndarray:
        """Return the probability of each grade or higher for every row."""
        return _sigmoid(
            features.times(self.weights)[:, None] - [-np.inf, *self.thresholds]
        )


def _nll_and_gradients(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and thresholds.

    A grade's probability factors into P(above its lower edge), P(below its upper edge) and a term for their gap.
    """
    edges = np.array([-np.inf, *thresholds, np.inf])
    lower_logits = edges[levels] - scores
    upper_logits = scores - edges[levels + 1]
    gaps = np.diff(edges)[levels]
    loss = (
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(-np.expm1(-gaps))
    ).sum()
    lower_grad = _sigmoid(lower_logits)
    upper_grad = _sigmoid(upper_logits)
    gap_grad = np.exp(-gaps) / -np.expm1(-gaps)
    edge_grad = np.bincount(levels, lower_grad + gap_grad, len(edges))
    edge_grad -= np.bincount(levels + 1, upper_grad + gap_grad, len(edges))
    return loss, upper_grad - lower_grad, edge_grad[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose thread synchronisation dominates the cost on a host running tasks."""
    return np.einsum("i,i", left, right)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=REMEMBERED_STEPS)
    for _ in range(MAX_STEPS):
        step = -_newton_direction(gradient, history)
        with np.errstate(all="ignore"):
            while not (trial := objective(params + step))[0] <= loss + 1e-4 * _dot(
                gradient, step
            ):
                step /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := _dot(grad_diff, step)) > 0:
            history.append((step, grad_diff, curvature))
        if improvement <= TOLERANCE * loss:
            break
    return params


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, _dot(gradient, gradient) ** 0.5)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / _dot(grad_diff, grad_diff)
    for (step, grad_diff, curvature), alpha in zip(history, reversed(alphas)):
        direction += (alpha - _dot(grad_diff, direction) / curvature) * step
    return direction
