"""Cluster dates into regimes using the standardized returns of all stocks, which may far outnumber the dates.

Given the regime memberships, a stock's means and variances depend only on its own returns, and a date's score under a
regime is a sum over stocks. Stocks therefore stay partitioned, and each pass transfers only (regime, date) arrays.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tailmark.functions.arrays import as_lists, as_matrix
from tailmark.operators.prices import History
from tailmark.operators.regimes.detection import SEED, FittedRegimes
from tailmark.operators.regimes.kmeans import (
    DECIMALS,
    DISTANCE_FLOOR,
    MAX_STEPS,
    N_STARTS,
)
from tailmark.operators.regimes.mixture import RIDGE, label_by_quantile
from tailmark.operators.regimes.pooled import PooledRows, pooled

# A fit has converged when no membership probability changes by more than this.
TOLERANCE = 1e-3

# Probabilities are rounded to multiples of this so that their sums do not depend on date order.
_QUANTIZATION_STEP = 2.0**-24


class _Detector(NamedTuple):
    """``scores`` is additive over stocks. ``assign`` maps its totals to new memberships and the previous ones' loss."""

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    assign: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, float]]


def fit_cross_sectional_regimes(
    history: History, detector: str, n_regimes: int, seed: int = SEED
) -> FittedRegimes:
    """Fit ``kmeans``, or ``gmm`` with diagonal covariances, from ten initializations and keep the best.

    The models table has one row per stock, with its scaling and per-regime ``means`` and ``variances``. The labels use
    series_id 0 and include each date's ``distance`` to its regime's mean.
    """
    if detector not in _DETECTORS:
        raise ValueError(
            f"Unknown detector {detector!r}; choose from {', '.join(_DETECTORS)}."
        )
    with pooled(history.rows.selectExpr("ticker", "ret AS z"), ["ticker"]) as rows:
        initial_memberships = _initialize_memberships(rows, n_regimes, seed)
        memberships = _fit_best_memberships(
            rows, _DETECTORS[detector], initial_memberships
        )
        distances = np.sqrt(_aggregate_scores(rows, _squared_distances, memberships))
    regimes = memberships.argmax(axis=0)
    inv_distances = 1 / (distances + DISTANCE_FLOOR)
    labels = {
        "series_id": np.zeros(len(regimes), np.int64),
        "trade_date": pa.array(history.calendar.dates),
        "regime": regimes.astype(np.int32),
        "distance": distances[regimes, np.arange(len(regimes))],
        "probabilities": as_lists(
            (
                inv_distances / inv_distances.sum(axis=0)
                if detector == "kmeans"
                else memberships
            ).T
        ),
    }
    return FittedRegimes(
        _compute_stock_parameters(history, memberships),
        history.rows.sparkSession.createDataFrame(pa.table(labels)),
    )


def _standardize_returns(returns: np.ndarray) -> np.ndarray:
    scale = np.where(np.ptp(returns, axis=1) > 0, returns.std(axis=1), np.inf)
    return (returns - returns.mean(axis=1, keepdims=True)) / scale[:, None]


def _compute_moments(
    z: np.ndarray, memberships: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (regime, stock) means and variances. One unit-variance pseudo-observation regularizes small regimes."""
    counts = memberships.sum(axis=1, keepdims=True)
    means = memberships @ z.T / np.maximum(counts, _QUANTIZATION_STEP)
    return (
        means,
        (memberships @ (z * z).T - counts * means**2 + 1) / (counts + 1) + RIDGE,
    )


def _squared_distances(z: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    means, _ = _compute_moments(z, memberships)
    return np.array([((z - mean[:, None]) ** 2).sum(axis=0) for mean in means])


def _assign_nearest(
    distances: np.ndarray, memberships: np.ndarray
) -> tuple[np.ndarray, float]:
    return (
        np.eye(len(distances))[:, distances.round(DECIMALS).argmin(axis=0)],
        (distances * memberships).sum(),
    )


def _log_densities(z: np.ndarray, memberships: np.ndarray) -> np.ndarray:
    z = z[z.any(axis=1)]
    means, variances = _compute_moments(z, memberships)
    constants = (np.log(2 * np.pi * variances) + means**2 / variances).sum(
        axis=1, keepdims=True
    )
    return (means / variances) @ z - 0.5 * ((1 / variances) @ (z * z) + constants)


def _compute_posterior(
    log_densities: np.ndarray, memberships: np.ndarray
) -> tuple[np.ndarray, float]:
    log_joint = log_densities + np.log(
        np.maximum(memberships.mean(axis=1, keepdims=True), _QUANTIZATION_STEP)
    )
    log_likelihoods = np.logaddexp.reduce(log_joint, axis=0)
    return (
        np.rint(np.exp(log_joint - log_likelihoods) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP,
        -log_likelihoods.sum(),
    )


_DETECTORS = {
    "kmeans": _Detector(_squared_distances, _assign_nearest),
    "gmm": _Detector(_log_densities, _compute_posterior),
}


def _aggregate_scores(
    rows: PooledRows, score_fn: Callable, memberships: np.ndarray
) -> np.ndarray:
    """Sum the scores of one or more stacked membership matrices over all stocks in a single pass."""
    stacked = memberships.reshape(-1, memberships.shape[-1])
    return rows.total(
        lambda returns: score_fn(_standardize_returns(returns), stacked).ravel()
    ).reshape(memberships.shape)


def _initialize_memberships(
    rows: PooledRows, n_regimes: int, seed: int
) -> list[np.ndarray]:
    """Build initial memberships by market return sign, by return quantile, by magnitude quantile, and at random."""
    sums = rows.total(
        lambda returns: np.concatenate(
            [(_standardize_returns(returns) ** power).sum(0) for power in (1, 2)]
        )
    )
    mean_returns, mean_squares = sums.reshape(2, -1) / rows.n_rows
    by_return = label_by_quantile(mean_returns, n_regimes)
    rng = np.random.default_rng(seed)
    by_sign = np.where(
        mean_returns > 0,
        by_return.clip(min=n_regimes // 2),
        by_return.clip(max=max(n_regimes // 2 - 1, 0)),
    )
    label_sets = [by_sign, by_return, label_by_quantile(mean_squares, n_regimes)]
    label_sets += [
        rng.permutation(by_return) for _ in range(N_STARTS - len(label_sets))
    ]
    return [np.eye(n_regimes)[:, labels] for labels in label_sets]


def _fit_best_memberships(
    rows: PooledRows, detector: _Detector, initial_memberships: list[np.ndarray]
) -> np.ndarray:
    """Iterate all initializations to convergence in shared passes, and return the memberships with the lowest loss."""
    fits = {}
    active = dict(enumerate(initial_memberships))
    for _ in range(MAX_STEPS):
        scores = _aggregate_scores(
            rows, detector.scores, np.array(list(active.values()))
        )
        for (run_id, previous), run_scores in zip(list(active.items()), scores):
            active[run_id], loss = detector.assign(run_scores, previous)
            fits[run_id] = (
                round(loss / (rows.n_rows * previous.shape[1]), DECIMALS),
                active[run_id],
            )
            if np.abs(active[run_id] - previous).max() <= TOLERANCE:
                del active[run_id]
        if not active:
            break
    return min(fits.values(), key=lambda fit: fit[0])[1]


def _compute_stock_parameters(history: History, memberships: np.ndarray) -> DataFrame:
    def compute_parameters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            returns = as_matrix(batch["ret"])
            means, variances = (
                as_lists(moment.T)
                for moment in _compute_moments(
                    _standardize_returns(returns), memberships
                )
            )
            scaling = {"center": returns.mean(axis=1), "scale": returns.std(axis=1)}
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    **scaling,
                    "means": means,
                    "variances": variances,
                }
            )

    schema = "ticker string, center double, scale double, means array<double>, variances array<double>"
    return history.rows.select("ticker", "ret").mapInArrow(compute_parameters, schema)
