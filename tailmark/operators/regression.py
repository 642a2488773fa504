"""Grouped ordinary least squares regression.

Spark aggregates each group to its means and covariances, so group size is unbounded. Only the
resulting small system of normal equations is solved within a task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.functions.arrays import as_lists, as_matrix

# Relative variation below this is rounding error: the regressor is constant or collinear with the others.
_TOLERANCE = 1e-12


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    regressors: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Regress ``target`` on an intercept and the regressors in each group with at least ``min_rows`` complete rows.

    Returns one row per group: n_obs, intercept, the ``slopes`` array and the sum of ``squared_errors``. If
    the slopes are not unique, the minimum-norm solution on standardized regressors is used.
    """
    columns = [*regressors, target]
    means = ", ".join(f"avg({name})" for name in columns)
    covariances = ", ".join(
        f"covar_pop({columns[i]}, {columns[j]})"
        for i, j in zip(*np.triu_indices(len(columns)))
    )
    moments = df.dropna(subset=columns).groupBy(*keys)
    moments = moments.agg(
        F.expr("count(*) AS n_obs"),
        F.expr(f"array({means}) AS means"),
        F.expr(f"array({covariances}) AS covariances"),
    )
    fits = moments.filter(f"n_obs >= {min_rows}").withColumn(
        "fit",
        F.arrow_udf(_solve_normal_equations, "array<double>")("means", "covariances"),
    )
    return fits.selectExpr(
        *keys,
        "n_obs",
        "fit[0] AS intercept",
        f"slice(fit, 3, {len(regressors)}) AS slopes",
        "fit[1] * n_obs AS squared_errors",
    )


def _solve_normal_equations(means: pa.Array, covariances: pa.Array) -> pa.Array:
    """Return each group's intercept, mean squared error and slopes. The target must be the last variable."""
    mean = as_matrix(means)
    n_groups, n_variables = mean.shape
    row_idx, col_idx = np.triu_indices(n_variables)
    cov = np.empty((n_groups, n_variables, n_variables))
    cov[:, row_idx, col_idx] = cov[:, col_idx, row_idx] = np.nan_to_num(
        as_matrix(covariances), posinf=0.0, neginf=0.0
    )
    cov_xx, cov_xy = cov[:, :-1, :-1], cov[:, :-1, -1]

    std_dev = np.sqrt(np.diagonal(cov_xx, axis1=1, axis2=2).clip(0))
    has_variance = std_dev > _TOLERANCE * np.abs(mean[:, :-1])
    scale = np.divide(1.0, std_dev, out=np.zeros_like(std_dev), where=has_variance)
    corr_pinv = np.linalg.pinv(
        cov_xx * scale[:, :, None] * scale[:, None, :], rcond=_TOLERANCE, hermitian=True
    )
    slopes = scale * np.einsum("gij,gj->gi", corr_pinv, scale * cov_xy)

    intercept = mean[:, -1] - (slopes * mean[:, :-1]).sum(axis=1)
    explained_variance = 2 * (slopes * cov_xy).sum(axis=1) - np.einsum(
        "gi,gij,gj->g", slopes, cov_xx, slopes
    )
    return as_lists(
        np.column_stack(
            [intercept, (cov[:, -1, -1] - explained_variance).clip(0), slopes]
        )
    )
