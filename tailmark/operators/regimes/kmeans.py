"""K-means regimes: Lloyd's algorithm with multiple initializations (k-means++: Arthur and Vassilvitskii, 2007)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.numbers import array_literal
from tailmark.operators.regimes.pooled import PooledRows

N_STARTS = 10
MAX_STEPS = 300

# Values are rounded to this many decimals before comparison, so summation order cannot change a rerun's result.
DECIMALS = 9

# A pooled fit has converged when no centre moves further than this, in standard deviations.
POOLED_TOLERANCE = 0.01

# Added to distances before inversion to avoid division by zero when a row coincides with a centre.
DISTANCE_FLOOR = 1e-10


@dataclass(frozen=True)
class Centres:
    """K-means model with a centre, row count and inertia (sum of squared distances) per regime."""

    SCHEMA: ClassVar[str] = (
        "centres array<array<double>>, n_rows array<bigint>, inertia array<double>"
    )

    centres: np.ndarray
    n_rows: np.ndarray
    inertia: np.ndarray

    @classmethod
    def fit(
        cls, z: np.ndarray, n_regimes: int, seed: int, n_starts: int = N_STARTS
    ) -> "Centres":
        """Fit a model to a single series."""
        return _select_lowest_inertia(_fit_locally(z, n_regimes, seed, n_starts))

    @classmethod
    def fit_pooled(
        cls, rows: PooledRows, n_regimes: int, seed: int, n_starts: int = N_STARTS
    ) -> "Centres":
        """Fit one model to all series. Initial centres are sampled from all rows, and all runs share each pass."""

        def aggregate_stats(centre_sets: np.ndarray) -> np.ndarray:
            return rows.total(
                lambda z: _compute_cluster_stats(z, centre_sets).ravel()
            ).reshape(*centre_sets.shape[:2], -1)

        return _select_lowest_inertia(
            _run_lloyd(
                aggregate_stats,
                rows.far_apart(n_starts, n_regimes, seed),
                POOLED_TOLERANCE,
            )
        )

    def predict(self, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = np.sqrt(squared_distances(z, self.centres))
        inv_distances = 1 / (distances + DISTANCE_FLOOR)
        return distances.argmin(axis=1), inv_distances / inv_distances.sum(
            axis=1, keepdims=True
        )


def distance(point: str, centre: str) -> str:
    """Return a SQL expression for the Euclidean distance between two arrays."""
    squared_diffs = f"zip_with({point}, {centre}, (x, c) -> (x - c) * (x - c))"
    return f"sqrt(aggregate({squared_diffs}, 0D, (total, term) -> total + term))"


def assign_nearest_centre(
    df: DataFrame, point: Column, centres: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the nearest centre's ``regime`` and ``distance``, and ``probabilities`` weighted by inverse distance."""
    if centres is None or not len(centres):
        raise ValueError("No centres were given; fit a model before predicting.")
    probabilities_sql = "aggregate(_closeness, 0D, (total, c) -> total + c, total -> transform(_closeness, c -> c / total))"
    return (
        df.withColumns(
            {
                "_point": point,
                "_centres": array_literal(
                    np.asarray(centres).tolist(), "array<double>"
                ),
            }
        )
        .withColumn(
            "_distances",
            F.expr(f"transform(_centres, centre -> {distance('_point', 'centre')})"),
        )
        .withColumn(
            "_closeness",
            F.expr(f"transform(_distances, d -> 1 / (d + {DISTANCE_FLOOR}))"),
        )
        .selectExpr(
            *df.columns,
            "int(array_position(_distances, array_min(_distances)) - 1) AS regime",
            "array_min(_distances) AS distance",
            f"{probabilities_sql} AS probabilities",
        )
    )


def compute_initial_labels(z: np.ndarray, n_regimes: int, seed: int) -> np.ndarray:
    """Return approximate labels from one short k-means run, used to initialize other detectors."""
    z = z.round(DECIMALS)
    initial_centres = _init_kmeans_plus_plus(z, n_regimes, np.random.default_rng(seed))
    [model] = _run_lloyd(
        lambda centre_sets: _compute_cluster_stats(z, centre_sets),
        initial_centres[None],
        tolerance=0.1,
    )
    return squared_distances(z, model.centres).argmin(axis=1)


def squared_distances(z: np.ndarray, centres: np.ndarray) -> np.ndarray:
    offsets = z - centres[:, None, :]
    return np.einsum("knd,knd->nk", offsets, offsets)


def _select_lowest_inertia(models: Sequence[Centres]) -> Centres:
    return min(
        models,
        key=lambda model: round(model.inertia.sum() / model.n_rows.sum(), DECIMALS),
    )


def _fit_locally(
    z: np.ndarray, n_regimes: int, seed: int, n_starts: int
) -> list[Centres]:
    rng = np.random.default_rng(seed)
    initial_centres = [
        _init_along_principal_axis(z, n_regimes),
        *(_init_kmeans_plus_plus(z, n_regimes, rng) for _ in range(n_starts - 1)),
    ]
    return _run_lloyd(
        lambda centre_sets: _compute_cluster_stats(z, centre_sets),
        np.array(initial_centres),
        tolerance=1e-9,
    )


def _init_along_principal_axis(z: np.ndarray, n_regimes: int) -> np.ndarray:
    """Initialize centres as means of equal-count bins along the first principal axis, to avoid seeding on outliers."""
    centred = z - z.mean(axis=0)
    axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    order = np.argsort(
        centred @ (axis * np.sign(axis[np.abs(axis).argmax()])), kind="stable"
    )
    return np.array(
        [
            z[indices].mean(axis=0) if len(indices) else z[0]
            for indices in np.array_split(order, n_regimes)
        ]
    )


def _init_kmeans_plus_plus(
    z: np.ndarray, n_regimes: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres with probability proportional to squared distance from the nearest centre already selected."""
    indices = [rng.integers(len(z))]
    while len(indices) < n_regimes:
        min_sq_distances = squared_distances(z, z[indices]).min(axis=1)
        indices.append(
            rng.choice(
                len(z),
                p=(
                    min_sq_distances / min_sq_distances.sum()
                    if min_sq_distances.any()
                    else None
                ),
            )
        )
    return z[indices]


def _compute_cluster_stats(z: np.ndarray, centre_sets: np.ndarray) -> np.ndarray:
    """Return each cluster's row count, inertia and feature sums for every set of centres."""
    stats = []
    for centres in centre_sets:
        distances = squared_distances(z, centres)
        memberships = np.eye(len(centres))[distances.argmin(axis=1)]
        stats.append(
            np.column_stack(
                [
                    memberships.sum(axis=0),
                    (memberships * distances).sum(axis=0),
                    memberships.T @ z,
                ]
            )
        )
    return np.array(stats)


def _run_lloyd(
    compute_stats: Callable[[np.ndarray], np.ndarray],
    initial_centres: np.ndarray,
    tolerance: float,
) -> list[Centres]:
    """Run Lloyd's algorithm to convergence for each initialization. An empty cluster keeps its previous centre."""
    models: dict[int, Centres] = {}
    active = dict(enumerate(initial_centres))
    for _ in range(MAX_STEPS):
        stats = compute_stats(np.array(list(active.values())))
        for (run_id, centres), run_stats in zip(list(active.items()), stats):
            counts = run_stats[:, :1]
            models[run_id] = Centres(
                centres, counts.ravel().astype(np.int64), run_stats[:, 1]
            )
            active[run_id] = np.divide(
                run_stats[:, 2:], counts, out=centres.copy(), where=counts > 0
            )
            if np.linalg.norm(active[run_id] - centres, axis=1).max() <= tolerance:
                del active[run_id]
        if not active:
            break
    return list(models.values())
