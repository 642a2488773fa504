"""Position-level attribution of portfolio value at risk (VaR), and the rankings derived from it.

Let ``q`` be the leave-one-out VaR, with one position removed and the other weights unchanged:

- ``removal_var = q - var`` is the improvement from selling the position.
- ``marginal_var = var + q`` is the same information in the sign convention of legacy reports. The *literal*
  ranking sorts it ascending, which puts the best hedge first. The *corrected* ranking sorts by
  ``removal_var`` descending, which puts the largest risk first.
- ``incremental_var`` is the position's contribution on the VaR date. These sum to VaR.
- ``tail_contribution`` is its mean contribution over the tail. These sum to expected shortfall (ES).
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.functions.numbers import ratio
from tailmark.operators.scenarios import Scenarios, contributions, portfolio_pnl
from tailmark.operators.skew import top_rows
from tailmark.operators.tiles import TileGroup
from tailmark.operators.var import DEFAULT_LEVEL, tail_size

_ATTRIBUTION_SCHEMA = (
    "ci double, var double, var_index int, es double, n_tail int, "
    "incremental_var double, tail_contribution double, marginal_var double, removal_var double"
)


def leave_one_out_var(
    pnl: np.ndarray, position_pnl: np.ndarray, n_tail: int
) -> np.ndarray:
    """Compute the VaR of ``pnl`` minus each row of ``position_pnl``, using selection instead of a full sort."""
    remaining_pnl = pnl - position_pnl
    remaining_pnl.partition(n_tail, axis=1)
    return remaining_pnl[:, n_tail].copy()


def attribute_lines(
    scenarios: Scenarios,
    levels: Sequence[float],
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Attribute risk like ``attribute``, but keep the row that represents a portfolio's lines with a null ticker."""
    return reduce(
        DataFrame.union, _attribute_lines_separately(scenarios, levels, keep_cols)
    )


def _attribute_lines_separately(
    scenarios: Scenarios,
    levels: Sequence[float],
    keep_cols: Sequence[str] | None = None,
) -> list[DataFrame]:
    tail_sizes = {
        float(level): tail_size(level, len(scenarios.calendar)) for level in levels
    }

    def kernel(portfolio: TileGroup):
        position_pnl = contributions(portfolio)
        pnl = portfolio_pnl(portfolio, position_pnl)
        pnl_order = np.argsort(pnl, kind="stable")
        n = len(portfolio)
        for level, n_tail in tail_sizes.items():
            tail_indices = pnl_order[:n_tail]
            var_index = pnl_order[n_tail]
            var = pnl[var_index]
            remaining_var = leave_one_out_var(pnl, position_pnl, n_tail)
            tail_count = n_tail or np.nan
            metrics = {
                "ci": np.full(n, level),
                "var": np.full(n, var),
                "var_index": np.full(n, var_index),
                "es": np.full(n, pnl[tail_indices].sum() / tail_count),
                "n_tail": np.full(n, n_tail),
                "incremental_var": position_pnl[:, var_index].copy(),
                "tail_contribution": position_pnl[:, tail_indices].sum(
                    axis=1, initial=0.0
                )
                / tail_count,
                "marginal_var": var + remaining_var,
                "removal_var": remaining_var - var,
            }
            yield np.arange(n), metrics

    position_cols = (
        scenarios.positions.rows.columns
        if keep_cols is None
        else dict.fromkeys(["ticker", *keep_cols])
    )
    passthrough_cols = [name for name in position_cols if name not in scenarios.keys]
    return scenarios.map_tails_apart(
        kernel,
        _ATTRIBUTION_SCHEMA,
        passthrough_cols,
        max(tail_sizes.values(), default=0),
    )


def attribute(
    scenarios: Scenarios,
    levels: Sequence[float] = (DEFAULT_LEVEL,),
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per position and level, with the position's columns, its risk contribution and portfolio VaR.

    Spark cannot prune unused columns from the shuffle before a kernel, so use ``keep_cols`` to limit which position
    columns are passed through.
    """
    return attribute_lines(scenarios, levels, keep_cols).filter("ticker IS NOT NULL")


def profile_portfolios(scenarios: Scenarios, level: float = DEFAULT_LEVEL) -> DataFrame:
    """Return one row per portfolio with its VaR, counts and summary statistics of its leave-one-out metrics."""
    summary_aggs = [
        F.expr(
            f"{statistic}({metric}) FILTER (WHERE ticker IS NOT NULL) AS {statistic}_{metric}"
        )
        for metric in ("marginal_var", "removal_var")
        for statistic in ("mean", "min", "max")
    ]
    portfolio_aggs = map(
        F.expr,
        ["max(var) AS var", "count(ticker) AS n_positions", "max(n_tail) AS n_tail"],
    )
    return (
        attribute_lines(scenarios, [level])
        .groupBy(*scenarios.keys)
        .agg(*portfolio_aggs, *summary_aggs)
    )


def rank_by_contribution(
    scenarios: Scenarios, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Rank all positions by absolute incremental VaR and add their percentage of the portfolio's VaR."""
    positions = [
        df.filter("ticker IS NOT NULL")
        for df in _attribute_lines_separately(scenarios, [level])
    ]
    ranked = scenarios.number_positions(
        positions, [F.abs("incremental_var").desc(), "ticker"]
    )
    risk_pct = ratio(100 * F.col("incremental_var"), "var")
    return ranked.withColumns(
        {"place": F.col("place").cast("int"), "pct_of_total_risk": risk_pct}
    )


def select_top_risk_positions(
    attributed: DataFrame, n: int, keys: Sequence[str] = ("cik",)
) -> DataFrame:
    """Return each portfolio's top ``n`` positions in both rankings. ``in_tail`` flags a negative tail contribution."""
    rankings = "stack(2, 'literal', marginal_var, 'corrected', -removal_var) AS (ranking, score)"
    scored = attributed.selectExpr(
        "*", rankings, "coalesce(tail_contribution < 0, false) AS in_tail"
    )
    return top_rows(scored, [*keys, "ci", "ranking"], ["score", "ticker"], n).drop(
        "score"
    )


def select_hedge_candidates(
    attributed: DataFrame, n: int, keys: Sequence[str] = ("cik",)
) -> DataFrame:
    """Return the top ``n`` risk positions among those with a negative tail contribution."""
    return select_top_risk_positions(
        attributed.filter("tail_contribution < 0"), n, keys
    )


def select_largest_longs(
    attributed: DataFrame, n: int, reduction: float, keys: Sequence[str] = ("cik",)
) -> DataFrame:
    """Return the ``n`` largest long positions, with the target VaR for a relative ``reduction`` and the gap to it.

    ``literal_target_var`` applies the same change in the opposite direction, to match legacy reports.
    """
    largest = top_rows(
        attributed.filter("market_value > 0"),
        [*keys, "ci"],
        [F.desc("market_value"), "ticker"],
        n,
    )
    var = F.col("var")
    target = (1 - reduction) * var
    return largest.withColumns(
        {
            "target_var": target,
            "var_gap": target - var,
            "literal_target_var": (1 + reduction) * var,
        }
    )
