"""Fit a Bradley-Terry model, where the log odds of preferring one text over another equal their score difference."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from tailmark.llm.batches import sizes_to_offsets
from tailmark.llm.quality_features import N_TERMS, Features

MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 12

# Convergence threshold on the relative decrease in loss per step.
TOLERANCE = 1e-8


def fit_weights(
    ramp_features: np.ndarray,
    batches: Sequence[Features],
    winners: np.ndarray,
    losers: np.ndarray,
    l2_penalty: float,
) -> list[np.ndarray]:
    """Return the ramp feature weights and term weights that minimise the L2-regularised pairwise logistic loss.

    Texts are indexed consecutively across ``batches``. The ramp weights are fitted on their own first, and the
    curvature at that solution preconditions the joint fit.
    """
    n_ramps = ramp_features.shape[1]
    split_points = sizes_to_offsets([len(batch.measures) for batch in batches])[1:-1]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scores = ramp_features @ weights[:n_ramps] + np.concatenate(
            [batch.term_sums(weights[n_ramps:]) for batch in batches]
        )
        margins = scores[winners] - scores[losers]
        error_probs = _sigmoid(-margins)
        score_gradient = np.bincount(
            losers, error_probs, len(ramp_features)
        ) - np.bincount(winners, error_probs, len(ramp_features))
        term_gradient = sum(
            batch.text_sums(batch_gradient)
            for batch, batch_gradient in zip(
                batches, np.split(score_gradient, split_points)
            )
        )
        loss = np.logaddexp(0, -margins).sum() + l2_penalty * weights @ weights / 2
        return (
            loss,
            np.concatenate([score_gradient @ ramp_features, term_gradient])
            + l2_penalty * weights,
        )

    initial_weights, hessian, pair_curvatures = _fit_newton(
        ramp_features[winners] - ramp_features[losers], l2_penalty
    )
    text_curvatures = np.split(
        np.bincount(
            np.r_[winners, losers], np.tile(pair_curvatures, 2), len(ramp_features)
        ),
        split_points,
    )
    diagonal = l2_penalty + sum(
        batch.text_sums(curvatures / batch.lengths())
        for batch, curvatures in zip(batches, text_curvatures)
    )

    def precondition(gradient: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.linalg.solve(hessian, gradient[:n_ramps]),
                gradient[n_ramps:] / diagonal,
            ]
        )

    return np.split(
        _minimize_lbfgs(
            loss_and_gradient, np.pad(initial_weights, (0, N_TERMS)), precondition
        ),
        [n_ramps],
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_newton(feature_diffs: np.ndarray, l2_penalty: float) -> tuple[np.ndarray, ...]:
    """Fit a small feature set with Newton's method. Return the weights, final Hessian and per-pair curvatures."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(feature_diffs @ weights)).sum()
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(50):
        error_probs = _sigmoid(-(feature_diffs @ weights))
        hessian = (
            feature_diffs.T * (error_probs * (1 - error_probs))
        ) @ feature_diffs + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, feature_diffs.T @ error_probs - l2_penalty * weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() <= 1e-6:
            break
    return weights, hessian, error_probs * (1 - error_probs)


def _minimize_lbfgs(
    objective: Callable,
    weights: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Minimise a strictly convex loss with L-BFGS (Nocedal, 1980). ``precondition`` applies the initial inverse Hessian."""
    (loss, gradient), history = objective(weights), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for weight_delta, grad_delta in reversed(history):
            alphas.append(weight_delta @ step / (weight_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        weight_delta, grad_delta = history[-1] if history else (None, None)
        step = precondition(step) * (
            weight_delta @ grad_delta / (grad_delta @ precondition(grad_delta))
            if history
            else 1
        )
        for weight_delta, grad_delta in history:
            step += weight_delta * (
                alphas.pop() - grad_delta @ step / (weight_delta @ grad_delta)
            )
        while (trial := objective(weights + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        weights, (prev_loss, prev_gradient), (loss, gradient) = (
            weights + step,
            (loss, gradient),
            trial,
        )
        if prev_loss - loss <= TOLERANCE * loss:
            break
        history.append((step, gradient - prev_gradient))
    return weights
