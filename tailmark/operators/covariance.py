"""Annualised covariance matrices of factor returns, computed in a single aggregation over the factor columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.conventions import TRADING_DAYS
from tailmark.functions.numbers import array_literal
from tailmark.functions.text import quoted


def covariance_matrix(
    returns: DataFrame,
    keys: Sequence[str],
    factors: Mapping[str, str],
    with_correlation: bool = False,
) -> DataFrame:
    """Return one row per group and ordered factor pair, with factor_i, factor_j, covariance and n_dates.

    ``returns`` has one column of daily returns per factor. Each pair uses only the dates on which both factors
    are non-null. The optional ``correlation`` is null if either factor is constant over those dates.
    """

    def build_stats_sql(x: str, y: str) -> str:
        fields = [
            f"{TRADING_DAYS} * covar_samp({x}, {y}) AS covariance",
            f"regr_count({x}, {y}) AS n_dates",
        ]
        if with_correlation:
            paired = [
                f"IF({other} IS NULL, NULL, {column})"
                for column, other in ((x, y), (y, x))
            ]
            both_vary = " AND ".join(f"min({value}) < max({value})" for value in paired)
            stddev_product = " * ".join(f"stddev_samp({value})" for value in paired)
            fields.append(
                f"IF({both_vary}, try_divide(covar_samp({x}, {y}), {stddev_product}), NULL) AS correlation"
            )
        return f"struct({', '.join(fields)})"

    cols = [quoted(column) for column in factors]
    indices = range(len(cols))
    aggs = [
        f"{build_stats_sql(cols[i], cols[j])} AS pair_{i}_{j}"
        for i, j in combinations_with_replacement(indices, 2)
    ]
    cells = ", ".join(
        f"pair_{min(i, j)}_{max(i, j)}" for i, j in product(indices, indices)
    )
    matrix = returns.groupBy(*keys).agg(*map(F.expr, aggs))
    matrix = matrix.selectExpr(*keys, f"posexplode(array({cells})) AS (place, cell)")
    factor_names = array_literal(factors.values(), "string")
    factor_i = F.get(factor_names, F.expr(f"int(place DIV {len(cols)})")).alias(
        "factor_i"
    )
    factor_j = F.get(factor_names, F.expr(f"pmod(place, {len(cols)})")).alias(
        "factor_j"
    )
    return matrix.select(*keys, factor_i, factor_j, "cell.*")
