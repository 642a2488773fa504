"""Gaussian mixture regimes with full covariances, fitted by expectation-maximization (EM)."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import ClassVar

import numpy as np

from tailmark.operators.regimes.kmeans import (
    DECIMALS,
    compute_initial_labels,
    squared_distances,
)
from tailmark.operators.regimes.pooled import PooledRows

RIDGE = 1e-6
MAX_STEPS = 1000

# A fit has converged when another iteration would improve the per-row log-likelihood by less than this.
TOLERANCE = 1e-4
POOLED_TOLERANCE = 5e-4

# Initializations are compared after a short EM run to this tolerance (Biernacki, Celeux and Govaert, 2003).
TRIAL_TOLERANCE = 1e-2

# Histogram bin edges used to rank pooled rows by squared norm.
_MAGNITUDE_GRID = np.geomspace(1e-3, 1e4, 500)


def log_densities(
    z: np.ndarray, means: np.ndarray, covariances: np.ndarray
) -> np.ndarray:
    """Return the log density of each row under each Gaussian, as a (regime, row) array."""
    cholesky_factors = np.linalg.cholesky(covariances)
    whitened = np.linalg.inv(cholesky_factors) @ (z.T - means[:, :, None])
    log_normalizers = np.log(np.diagonal(cholesky_factors, axis1=1, axis2=2)).sum(
        axis=1
    ) + 0.5 * z.shape[1] * math.log(2 * math.pi)
    return (
        -0.5 * np.einsum("kdn,kdn->kn", whitened, whitened) - log_normalizers[:, None]
    )


def weighted_moments(z: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    """Return each regime's weighted sum of outer products of (1, z). The result is additive over rows."""
    augmented = np.column_stack([np.ones(len(z)), z])
    return (memberships[:, None, :] * augmented.T) @ augmented


def estimate_gaussian_parameters(
    moments: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate weights, means and covariances from weighted moments. Weights are strictly positive."""
    counts = moments[:, 0, 0] + 1e-15
    means = moments[:, 0, 1:] / counts[:, None]
    covariances = (
        moments[:, 1:, 1:] / counts[:, None, None]
        - means[:, :, None] * means[:, None, :]
    )
    return (
        counts / counts.sum(),
        means,
        (covariances + covariances.mT) / 2 + ridge * np.eye(means.shape[1]),
    )


def has_converged(
    previous_ll: float,
    current_ll: float,
    moments: np.ndarray,
    ridge: float,
    tolerance: float,
) -> bool:
    """Return whether the log-likelihood improved by less than ``tolerance`` per row.

    A model no better than a single Gaussian is on a plateau, so fitting continues as long as it improves at all.
    """
    total_moments = moments.sum(axis=0, keepdims=True)
    n_rows = total_moments[0, 0, 0]
    if current_ll - previous_ll >= tolerance * n_rows:
        return False
    variances = np.linalg.eigvalsh(
        estimate_gaussian_parameters(total_moments, ridge)[2][0]
    )
    single_gaussian_ll = (
        -0.5 * n_rows * (np.log(2 * math.pi * variances) + 1 - ridge / variances).sum()
    )
    return previous_ll > single_gaussian_ll or current_ll - previous_ll < 1e-12 * n_rows


def smooth_labels(labels: np.ndarray, n_regimes: int) -> np.ndarray:
    """Convert labels to smoothed initial memberships, so that no regime is empty or collapses onto a single row."""
    return 0.9 * np.eye(n_regimes)[:, labels] + 0.1 / n_regimes


def label_by_quantile(scores: np.ndarray, n_regimes: int) -> np.ndarray:
    """Assign rows to equal-count bins by ascending score."""
    return (
        np.argsort(np.argsort(scores.round(DECIMALS), kind="stable"))
        * n_regimes
        // len(scores)
    )


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture model with a weight, mean and covariance per regime, and its training log-likelihood."""

    SCHEMA: ClassVar[str] = (
        "weights array<double>, means array<array<double>>, covariances array<array<array<double>>>, "
        "log_likelihood double, n_rows bigint, n_params int, aic double, bic double"
    )

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -math.inf
    n_rows: int = 0

    @classmethod
    def fit(
        cls, z: np.ndarray, n_regimes: int, seed: int, tolerance: float = TOLERANCE
    ) -> "Mixture":
        """Fit one series from the better of two initializations: k-means clusters or magnitude quantiles."""
        label_sets = (
            compute_initial_labels(z, n_regimes, seed),
            label_by_quantile((z * z).sum(axis=1), n_regimes),
        )
        initial_models = [
            cls(
                *estimate_gaussian_parameters(
                    weighted_moments(z, smooth_labels(labels, n_regimes)), RIDGE
                )
            )
            for labels in label_sets
        ]
        candidates = _run_em(
            partial(_expectation_step, z), initial_models, len(z), TRIAL_TOLERANCE
        )
        best = max(
            candidates, key=lambda model: round(model.log_likelihood / len(z), DECIMALS)
        )
        return _run_em(partial(_expectation_step, z), [best], len(z), tolerance)[0]

    @classmethod
    def fit_pooled(
        cls, rows: PooledRows, regime_counts: Sequence[int], seed: int
    ) -> list["Mixture"]:
        """Fit one mixture per regime count to all series, using the same two kinds of initialization as ``fit``.

        Initializations are built and compared on the full dataset, and all runs share each pass.
        """

        def e_step(models: list[Mixture]) -> np.ndarray:
            return rows.total(lambda z: _expectation_step(z, models))

        initial_models = [
            cls(*estimate_gaussian_parameters(moments, RIDGE))
            for moments in _init_pooled_moments(rows, regime_counts, seed)
        ]
        candidate_pairs = batched(
            _run_em(e_step, initial_models, rows.n_rows, TRIAL_TOLERANCE), 2
        )
        best = [
            max(
                pair,
                key=lambda model: round(model.log_likelihood / rows.n_rows, DECIMALS),
            )
            for pair in candidate_pairs
        ]
        return _run_em(e_step, best, rows.n_rows, POOLED_TOLERANCE)

    @property
    def n_params(self) -> int:
        n_regimes, n_features = self.means.shape
        return n_regimes * (1 + n_features + n_features * (n_features + 1) // 2) - 1

    @property
    def aic(self) -> float:
        return 2 * self.n_params - 2 * self.log_likelihood

    @property
    def bic(self) -> float:
        return self.n_params * math.log(self.n_rows) - 2 * self.log_likelihood

    def posterior(self, z: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the (regime, row) posterior probabilities and the total log-likelihood."""
        log_joint = (
            log_densities(z, self.means, self.covariances)
            + np.log(self.weights)[:, None]
        )
        max_log_joint = log_joint.max(axis=0)
        unnormalized = np.exp(log_joint - max_log_joint)
        normalizer = unnormalized.sum(axis=0)
        return unnormalized / normalizer, float(
            (max_log_joint + np.log(normalizer)).sum()
        )

    def predict(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probabilities, _ = self.posterior(z)
        return probabilities.argmax(axis=0), probabilities.T


def _init_pooled_moments(
    rows: PooledRows, regime_counts: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return two sets of initial moments per regime count: by nearest sampled centre and by magnitude quantile."""

    def bin_by_magnitude(z: np.ndarray) -> np.ndarray:
        return np.searchsorted(_MAGNITUDE_GRID, (z * z).sum(axis=1))

    [centres] = rows.far_apart(1, max(regime_counts), seed)
    histogram = rows.total(
        lambda z: np.bincount(
            bin_by_magnitude(z), minlength=len(_MAGNITUDE_GRID) + 1
        ).astype(float)
    )
    fraction_below = (np.cumsum(histogram) - histogram) / rows.n_rows

    def compute_moments(z: np.ndarray) -> np.ndarray:
        distances = squared_distances(z, centres)
        ranks = fraction_below[bin_by_magnitude(z)]
        assignments = [
            (n, distances[:, :n].argmin(axis=1), (ranks * n).astype(int))
            for n in regime_counts
        ]
        return weighted_moments(
            z,
            np.vstack(
                [
                    smooth_labels(labels, n)
                    for n, *label_sets in assignments
                    for labels in label_sets
                ]
            ),
        ).ravel()

    moment_dim = centres.shape[1] + 1
    return np.split(
        rows.total(compute_moments).reshape(-1, moment_dim, moment_dim),
        np.cumsum(np.repeat(regime_counts, 2))[:-1],
    )


def _expectation_step(z: np.ndarray, models: Sequence[Mixture]) -> np.ndarray:
    """Return each model's log-likelihood and weighted moments in one flat array that is additive over rows."""
    stats = []
    for model in models:
        memberships, log_likelihood = model.posterior(z)
        stats += [[log_likelihood], weighted_moments(z, memberships).ravel()]
    return np.concatenate(stats)


def _run_em(
    e_step: Callable[[list[Mixture]], np.ndarray],
    initial_models: Sequence[Mixture],
    n_rows: int,
    tolerance: float,
) -> list[Mixture]:
    """Run EM to convergence for each initial model, discarding the final update whose gain is below the tolerance."""
    fitted_models = [
        replace(initial_model, log_likelihood=-math.inf)
        for initial_model in initial_models
    ]
    active = dict(enumerate(initial_models))
    moment_dim = initial_models[0].means.shape[1] + 1
    for _ in range(MAX_STEPS):
        end_offsets = np.cumsum(
            [
                1 + len(model.weights) * moment_dim * moment_dim
                for model in active.values()
            ]
        )
        for (run_id, model), run_stats in zip(
            list(active.items()), np.split(e_step(list(active.values())), end_offsets)
        ):
            log_likelihood = float(run_stats[0])
            moments = run_stats[1:].reshape(-1, moment_dim, moment_dim)
            if has_converged(
                fitted_models[run_id].log_likelihood,
                log_likelihood,
                moments,
                RIDGE,
                tolerance,
            ):
                del active[run_id]
            else:
                fitted_models[run_id] = replace(
                    model, log_likelihood=log_likelihood, n_rows=n_rows
                )
                active[run_id] = Mixture(*estimate_gaussian_parameters(moments, RIDGE))
        if not active:
            break
    return fitted_models
