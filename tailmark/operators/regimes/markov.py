"""Hidden Markov regimes with Gaussian emissions: Baum-Welch and Viterbi (Rabiner, 1989).

The recursions over dates are cumulative matrix products. They use a parallel prefix scan, as in Hassan, Sarkka and
Garcia-Fernandez (2021), so a series takes a few vectorized operations rather than one iteration per date.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tailmark.operators.regimes.kmeans import DECIMALS, compute_initial_labels
from tailmark.operators.regimes.mixture import (
    TOLERANCE,
    TRIAL_TOLERANCE,
    label_by_quantile,
    estimate_gaussian_parameters,
    has_converged,
    log_densities,
    smooth_labels,
    weighted_moments,
)

RIDGE = 1e-3
MAX_STEPS = 100

# Floor on start and transition probabilities, so that every series has a nonzero likelihood.
_MIN_PROBABILITY = 1e-100

# Initial labels use a moving average over this many dates, so that they capture persistent regimes.
_SMOOTHING_WINDOW = 11


@dataclass(frozen=True)
class HiddenMarkov:
    """Hidden Markov model with start and transition probabilities, a Gaussian per regime, and fit diagnostics."""

    SCHEMA: ClassVar[str] = (
        "start array<double>, transitions array<array<double>>, means array<array<double>>, "
        "covariances array<array<array<double>>>, log_likelihood double, n_iter int"
    )

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf
    n_iter: int = 0

    @classmethod
    def fit(
        cls, z: np.ndarray, n_regimes: int, seed: int, max_steps: int = MAX_STEPS
    ) -> "HiddenMarkov":
        """Fit one series from the better of two initializations: volatility quantiles or k-means on rolling means."""
        padded = np.pad(
            np.hstack([z, np.abs(z)]),
            ((_SMOOTHING_WINDOW // 2, _SMOOTHING_WINDOW // 2), (0, 0)),
            "edge",
        )
        rolling_means = sliding_window_view(padded, _SMOOTHING_WINDOW, axis=0).mean(
            axis=-1
        )
        volatility = rolling_means[:, z.shape[1] :].sum(axis=1)
        candidates = []
        for labels in (
            label_by_quantile(volatility, n_regimes),
            compute_initial_labels(rolling_means, n_regimes, seed),
        ):
            memberships = smooth_labels(labels, n_regimes)
            transition_counts = memberships[:, :-1] @ memberships[:, 1:].T
            initial_model = cls._estimate(
                memberships[:, 0], transition_counts, weighted_moments(z, memberships)
            )
            candidates.append(initial_model._improve(z, max_steps, TRIAL_TOLERANCE))
        best = max(
            candidates, key=lambda model: round(model.log_likelihood / len(z), DECIMALS)
        )
        return best._improve(z, max_steps, TOLERANCE)

    @classmethod
    def _estimate(
        cls, start_probs: np.ndarray, transition_counts: np.ndarray, moments: np.ndarray
    ) -> "HiddenMarkov":
        _, means, covariances = estimate_gaussian_parameters(moments, RIDGE)
        transition_counts = transition_counts + _MIN_PROBABILITY
        return cls(
            start_probs,
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            means,
            covariances,
        )

    def _improve(
        self, z: np.ndarray, max_steps: int, tolerance: float
    ) -> "HiddenMarkov":
        """Run Baum-Welch to convergence, discarding the final update whose gain is below the tolerance."""
        model = candidate = replace(self, log_likelihood=-math.inf)
        for step in range(max(self.n_iter, 1), max_steps + 1):
            memberships, transition_counts, log_likelihood = candidate.smooth(z)
            moments = weighted_moments(z, memberships)
            if has_converged(
                model.log_likelihood, log_likelihood, moments, RIDGE, tolerance
            ):
                break
            model = replace(candidate, log_likelihood=log_likelihood, n_iter=step)
            candidate = self._estimate(memberships[:, 0], transition_counts, moments)
        return model

    def smooth(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward and return (regime, date) posteriors, expected transition counts and log-likelihood."""
        log_emissions = log_densities(z, self.means, self.covariances)
        max_log_emission = log_emissions.max(axis=0)
        step_matrices = self._chances(len(z)) * np.exp(log_emissions - max_log_emission)

        forward = _normalize(_prefix_scan(step_matrices, _normalized_matmul)[0], axis=0)
        reversed_matrices = np.concatenate(
            [
                np.ones_like(step_matrices[..., :1]),
                step_matrices[..., :0:-1].swapaxes(0, 1),
            ],
            axis=-1,
        )
        backward = _prefix_scan(reversed_matrices, _normalized_matmul)[0, :, ::-1]

        forward_joint = forward[:, None, :-1] * step_matrices[..., 1:]
        transition_counts = _normalize(
            forward_joint * backward[None, :, 1:], axis=(0, 1)
        ).sum(axis=-1)
        log_likelihood = (
            max_log_emission.sum()
            + np.log(step_matrices[0, :, 0].sum())
            + np.log(forward_joint.sum(axis=(0, 1))).sum()
        )
        return (
            _normalize(forward * backward, axis=0),
            transition_counts,
            float(log_likelihood),
        )

    def most_likely_path(self, z: np.ndarray) -> np.ndarray:
        """Return the most likely regime sequence using Viterbi decoding."""
        log_step_matrices = np.log(self._chances(len(z))) + log_densities(
            z, self.means, self.covariances
        )
        path_scores = _prefix_scan(log_step_matrices, _max_plus_matmul)[0]
        backpointers = (path_scores[:, None, :-1] + log_step_matrices[..., 1:]).argmax(
            axis=0
        )
        path = [int(path_scores[:, -1].argmax())]
        for predecessors in backpointers.T[::-1].tolist():
            path.append(predecessors[path[-1]])
        return np.array(path[::-1])

    def predict(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.most_likely_path(z), self.smooth(z)[0].T

    def _chances(self, n_dates: int) -> np.ndarray:
        """Return transition probabilities indexed by (from, to, date). The first date uses ``start``."""
        transition_probs = np.repeat(self.transitions[:, :, None], n_dates, axis=2)
        transition_probs[:, :, 0] = self.start
        return transition_probs.clip(_MIN_PROBABILITY)


def _normalize(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def _normalized_matmul(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return _normalize(np.einsum("ijt,jkt->ikt", earlier, later), axis=(0, 1))


def _max_plus_matmul(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return (earlier[:, :, None] + later[None]).max(axis=1)


def _prefix_scan(
    matrices: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the cumulative products of matrices stacked along the last axis."""
    if matrices.shape[-1] == 1:
        return matrices
    products = matrices.copy()
    products[..., 1::2] = _prefix_scan(
        combine(matrices[..., :-1:2], matrices[..., 1::2]), combine
    )
    products[..., 2::2] = combine(products[..., 1:-1:2], matrices[..., 2::2])
    return products
