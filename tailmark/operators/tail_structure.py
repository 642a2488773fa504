"""Portfolio tail risk analysis: factor attribution, diversification benefit and index hedging."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.conventions import FIVE_FACTORS
from tailmark.functions.numbers import array_literal, finite, null_as_zero, ratio
from tailmark.operators.factor_risk import by_factor, portfolio_exposures
from tailmark.operators.prices import History
from tailmark.operators.scenarios import Scenarios, contributions, portfolio_pnl
from tailmark.operators.skew import JoinSide, skew_aware_join
from tailmark.operators.tiles import TileGroup
from tailmark.operators.var import DEFAULT_LEVEL, tail_size, value_at_risk

RESIDUAL = "Residual"

# A position must gain more than this on the VaR date to count as a diversifier.
MIN_GAIN = 1e-12

_STANDALONE_COLUMNS = ("standalone_var", "standalone_es")


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def attribute_tail_to_factors(
    scenarios: Scenarios,
    loadings: DataFrame,
    factor_returns: DataFrame,
    level: float = DEFAULT_LEVEL,
    factors: Mapping[str, str] = FIVE_FACTORS,
) -> DataFrame:
    """Return the ``exposure`` and the VaR and expected shortfall contributions per portfolio and ``factor``.

    A contribution is the exposure times the factor's return on the VaR date (VaR) or its mean return over the tail
    (expected shortfall). The ``RESIDUAL`` row holds the remainder, so contributions sum to the total. Positions without
    prices are excluded, as they are from VaR. ``factor_returns`` holds one market's returns by ``trade_date``, as
    fractions; missing returns are treated as 0.
    """
    keys = scenarios.keys
    calendar = scenarios.calendar
    by_date = calendar.with_index(factor_returns).groupBy("date_index")
    returns = np.zeros((len(factors), len(calendar)))
    for date_index, *values in by_date.agg(
        *[null_as_zero(F.max(finite(column))) for column in factors]
    ).collect():
        returns[:, date_index] = values
    series = array_literal(returns.tolist(), "array<double>")

    priced_loadings = loadings.select("ticker", *factors).join(
        scenarios.returns.table.select("ticker"), "ticker", "left_semi"
    )
    exposures = portfolio_exposures(
        scenarios.positions.rows, priced_loadings, factors, keys
    )

    def tail_mean(ret: Column) -> Column:
        return F.try_divide(
            _array_sum(F.transform("tail.date_index", lambda i: ret[i])), "n_tail"
        )

    attribution = value_at_risk(scenarios, [level]).join(exposures, keys)
    attribution = attribution.withColumns(
        {
            "var_part": F.zip_with(
                "exposure",
                series,
                lambda exposure, ret: exposure * ret[F.col("var_index")],
            ),
            "es_part": F.zip_with(
                "exposure", series, lambda exposure, ret: exposure * tail_mean(ret)
            ),
        }
    )
    contribution_cols = [
        F.transform(
            F.array_append(f"{name}_part", F.col(name) - _array_sum(f"{name}_part")),
            finite,
        ).alias(f"{name}_part")
        for name in ("var", "es")
    ]
    return by_factor(
        attribution, keys, [*factors.values(), RESIDUAL], "exposure", *contribution_cols
    )


def compute_diversification(
    scenarios: Scenarios, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return each portfolio's VaR and expected shortfall, their standalone sums, and its concentration.

    A ``benefit`` is the risk reduction relative to the sum over standalone positions; it is never negative for expected
    shortfall. ``n_diversifiers`` counts the positions that gain on the VaR date. ``effective_positions`` is the number
    of equally weighted positions that would have the same concentration.
    """
    n_tail = tail_size(level, len(scenarios.calendar))

    def kernel(portfolio: TileGroup):
        position_pnl = contributions(portfolio)
        weights = portfolio.values("weight")
        pnl = portfolio_pnl(portfolio, position_pnl)
        worst_first = np.argsort(pnl, kind="stable")
        var = pnl[worst_first[n_tail]]
        es = pnl[worst_first[:n_tail]].sum() / (n_tail or np.nan)
        n_diversifiers = np.count_nonzero(
            position_pnl[:, worst_first[n_tail]] > MIN_GAIN
        )
        metrics = [
            var,
            es,
            float(n_diversifiers),
            np.abs(weights).sum(),
            weights @ weights,
        ]
        yield [0], {name: [metric] for name, metric in zip(metric_names, metrics)}

    metric_names = ("var", "es", "n_diversifiers", "gross", "squares")
    partials = scenarios.map_tails(
        kernel, ", ".join(f"{name} double" for name in metric_names), [], n_tail
    )
    partials = partials.unionByName(
        _compute_standalone_risk(scenarios, n_tail), allowMissingColumns=True
    )
    aggs = [
        finite((F.max if name in ("var", "es") else F.sum)(name)).alias(name)
        for name in metric_names + _STANDALONE_COLUMNS
    ]
    es_benefit = F.col("es") - F.col("standalone_es")
    return (
        partials.groupBy(*scenarios.keys)
        .agg(*aggs)
        .select(
            *scenarios.keys,
            *metric_names[:2],
            *_STANDALONE_COLUMNS,
            F.expr("var - standalone_var AS var_benefit"),
            F.when(es_benefit < 0, 0.0).otherwise(es_benefit).alias("es_benefit"),
            F.col("n_diversifiers").cast("long"),
            ratio(F.col("gross") * F.col("gross"), "squares").alias(
                "effective_positions"
            ),
        )
    )


def _compute_standalone_risk(scenarios: Scenarios, n_tail: int) -> DataFrame:
    """Scale each ticker's VaR and expected shortfall by position weight, using the upper tail for short positions."""
    sorted_returns = scenarios.returns.table.selectExpr(
        "ticker", "sort_array(ret) AS low", "sort_array(ret, false) AS high"
    )
    ticker_risk = sorted_returns.select(
        "ticker",
        *[F.get(side, n_tail).alias(f"{side}_var") for side in ("low", "high")],
        *[
            _array_sum(F.slice(side, 1, n_tail)).alias(f"{side}_tail")
            for side in ("low", "high")
        ],
    )

    def scale_by_weight(metric: str) -> Column:
        return F.expr(
            f"weight * coalesce(IF(weight < 0, high_{metric}, low_{metric}), 0)"
        )

    positions = scenarios.positions.rows.select(*scenarios.keys, "ticker", "weight")
    joined = skew_aware_join(
        positions,
        JoinSide.measured(ticker_risk),
        ["ticker"],
        spread_by=scenarios.keys[0],
    )
    metrics = scale_by_weight("var"), F.try_divide(
        scale_by_weight("tail"), F.lit(n_tail)
    )
    return joined.select(
        *scenarios.keys,
        *[metric.alias(name) for metric, name in zip(metrics, _STANDALONE_COLUMNS)],
    )


def compute_index_hedges(
    scenarios: Scenarios, index: History, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return each portfolio's ``hedge_ratio`` against an index, with unhedged and hedged VaR and expected shortfall.

    ``index`` is the history of the index ticker alone. Only the ``n_dates`` dates with a valid index return are used.
    The minimum-variance hedge ratio is the regression slope of P&L on that return, or 0 if the return is constant.
    """
    [(prices, returns)] = index.rows.select("price", "ret").take(1) or [([], [])]
    date_indices = [i for i in range(1, len(prices)) if prices[i - 1]]
    index_returns = np.array(returns, float)[date_indices]
    deviations = (
        index_returns - index_returns.mean()
        if len(set(index_returns)) > 1
        else np.zeros(len(index_returns))
    )
    ols_weights = deviations / (deviations @ deviations or 1)
    n_tail = tail_size(level, len(date_indices))

    def to_array_col(values: np.ndarray) -> Column:
        return array_literal(values.tolist(), "double")

    def build_risk_cols(name: str) -> list[Column]:
        shortfall = ratio(_array_sum(F.slice(name, 1, n_tail)), F.lit(n_tail))
        return [
            finite(F.get(name, n_tail)).alias(f"{name}_var"),
            shortfall.alias(f"{name}_es"),
        ]

    aligned_pnl = F.transform(
        array_literal(date_indices, "int"), lambda i: F.col("pnl")[i]
    )
    slope = _array_sum(
        F.zip_with("used", to_array_col(ols_weights), lambda pnl, weight: pnl * weight)
    )
    hedged_pnl = F.zip_with(
        "used",
        to_array_col(index_returns),
        lambda pnl, ret: pnl - F.col("hedge_ratio") * ret,
    )
    with_hedge_ratio = (
        scenarios.pnl()
        .withColumn("used", aligned_pnl)
        .withColumn("hedge_ratio", finite(slope))
    )
    sorted_pnl = with_hedge_ratio.withColumns(
        {"baseline": F.sort_array("used"), "hedged": F.sort_array(hedged_pnl)}
    )
    n_dates = F.lit(len(date_indices)).alias("n_dates")
    return sorted_pnl.select(
        *scenarios.keys,
        n_dates,
        "hedge_ratio",
        *build_risk_cols("baseline"),
        *build_risk_cols("hedged"),
    )
