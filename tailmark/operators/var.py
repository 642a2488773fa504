"""Historical value at risk (VaR) and expected shortfall (ES).

With T outcomes sorted from worst to best and ties broken by date, the first ``floor((1 - level) * T)``
form the *tail*. VaR is the next outcome and ES is the tail mean. No interpolation is applied. Both are
signed returns, so a loss is negative; ``var_loss`` reports VaR as a positive loss.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailmark.conventions import TRADING_DAYS
from tailmark.functions.arrays import as_matrix
from tailmark.functions.numbers import array_literal, percent_change, ratio
from tailmark.operators.scenarios import Scenarios

DEFAULT_LEVEL = 0.95


def validate_confidence_level(level: float) -> float:
    if not 0 < level < 1:
        raise ValueError(
            f"A confidence level must lie strictly between 0 and 1, not {level}."
        )
    return float(level)


def tail_size(level: float, n_dates: int) -> int:
    """Return the number of tail outcomes. Uses floating-point arithmetic, so level 0.90 over 100 dates gives 9."""
    return math.floor((1.0 - validate_confidence_level(level)) * n_dates)


def _worst_outcomes(scenarios: Scenarios, n: int) -> DataFrame:
    """Return each portfolio's n worst (pnl, date_index) pairs as the sorted array ``worst``.

    Sorting primitives is much cheaper than sorting structs, so structs are built only for values up to the cutoff.
    The cutoff is wrapped in ``explode`` so that Spark evaluates it once rather than once per date.
    """
    with_cutoff = scenarios.pnl().selectExpr(
        "*", f"explode(array(get(sort_array(pnl), {n - 1}))) AS cut_off"
    )
    indices_expr = (
        f"filter(sequence(0, {len(scenarios.calendar) - 1}), i -> pnl[i] <= cut_off)"
    )
    pairs_expr = (
        f"transform({indices_expr}, i -> struct(pnl[i] AS pnl, i AS date_index))"
    )
    return with_cutoff.selectExpr(
        *scenarios.keys, f"slice(sort_array({pairs_expr}), 1, {n}) AS worst"
    )


def value_at_risk(
    scenarios: Scenarios, levels: Sequence[float] = (DEFAULT_LEVEL,)
) -> DataFrame:
    """Return var, var_loss, var_date, var_index, es, n_tail and tail per portfolio and confidence level ``ci``."""
    tail_sizes = [
        {"ci": level, "n_tail": tail_size(level, len(scenarios.calendar))}
        for level in levels
    ]
    worst = _worst_outcomes(scenarios, max(size["n_tail"] for size in tail_sizes) + 1)
    by_level = worst.select(
        "*", F.inline(array_literal(tail_sizes, "struct<ci: double, n_tail: int>"))
    )
    return by_level.select(
        *scenarios.keys,
        "ci",
        F.expr("worst[n_tail].pnl AS var"),
        F.expr("0 - worst[n_tail].pnl AS var_loss"),
        scenarios.calendar.date_at(F.expr("worst[n_tail].date_index")).alias(
            "var_date"
        ),
        F.expr("worst[n_tail].date_index AS var_index"),
        F.expr(
            "try_divide(aggregate(slice(worst.pnl, 1, n_tail), 0D, (total, pnl) -> total + pnl), n_tail) AS es"
        ),
        "n_tail",
        F.expr("slice(worst, 1, n_tail) AS tail"),
    )


def tail_dates(scenarios: Scenarios, level: float = DEFAULT_LEVEL) -> DataFrame:
    """Return the dates in each portfolio's tail, ranked worst first."""
    tails = value_at_risk(scenarios, [level]).selectExpr(
        *scenarios.keys, "posexplode(tail) AS (slot, outcome)"
    )
    trade_date = scenarios.calendar.date_at("outcome.date_index").alias("trade_date")
    return tails.select(
        *scenarios.keys,
        F.expr("slot + 1 AS place"),
        trade_date,
        "outcome.date_index",
        "outcome.pnl",
    )


def with_currency_var(risk: DataFrame) -> DataFrame:
    """Add VaR as a positive currency amount and as a percentage of ``portfolio_value``."""
    amount = F.expr("0 - var * portfolio_value")
    return risk.withColumns(
        {
            "currency_var": amount,
            "var_pct_of_value": ratio(100 * amount, "portfolio_value"),
        }
    )


def compare_var(
    baseline: DataFrame, scenario: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join two ``value_at_risk`` results and add the changes from baseline to scenario."""

    def add_prefix(risk: DataFrame, prefix: str) -> DataFrame:
        return risk.selectExpr(
            *on, *[f"{name} AS {prefix}_{name}" for name in ("var", "es", "n_tail")]
        )

    joined = add_prefix(baseline, "baseline").join(
        add_prefix(scenario, "scenario"), list(on)
    )
    return joined.withColumns(
        {
            "var_change": F.expr("scenario_var - baseline_var"),
            "var_pct_change": percent_change("baseline_var", "scenario_var"),
            "es_change": F.expr("scenario_es - baseline_es"),
            "tail_change": F.expr("scenario_n_tail - baseline_n_tail"),
        }
    )


def with_change_from_previous(
    risk: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Add the change in VaR since the portfolio's previous reported period."""
    previous_var = F.lag("var").over(Window.partitionBy(*keys).orderBy(period_col))
    change_cols = {
        "var_change": F.expr("var - previous"),
        "var_pct_change": percent_change("previous", "var"),
    }
    return (
        risk.withColumn("previous", previous_var)
        .withColumns(change_cols)
        .drop("previous")
    )


def series_var(
    outcomes: DataFrame, keys: Sequence[str], value_col: str, level: float = 0.99
) -> DataFrame:
    """Compute VaR, as a positive loss, for any series with one row per ``trade_date``. Series may differ in length."""
    rank_window = Window.partitionBy(*keys).orderBy(value_col, "trade_date")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_cols = {
        "n_worse": F.row_number().over(rank_window) - 1,
        "n_dates": F.count("*").over(unbounded_window),
    }
    ranked = outcomes.dropna(subset=[value_col]).withColumns(rank_cols)
    var_rows = ranked.filter(
        F.col("n_worse")
        == F.floor((1.0 - validate_confidence_level(level)) * F.col("n_dates"))
    )
    return var_rows.selectExpr(
        *keys, "n_dates", f"0 - {value_col} AS var_loss", "trade_date AS var_date"
    )


def estimated_var(
    scenarios: Scenarios, levels: Sequence[float], rank_error: float = 0.005
) -> DataFrame:
    """Approximate VaR using a quantile sketch with a relative rank error of at most ``rank_error``."""
    n_dates = len(scenarios.calendar)
    quantiles = [
        (tail_size(level, n_dates) + 0.5) / max(n_dates, 1) for level in levels
    ]
    sketch = F.percentile_approx("pnl", quantiles, math.ceil(5 / rank_error))
    estimates = (
        scenarios.pnl_by_date()
        .groupBy(*scenarios.keys)
        .agg(sketch.alias("var_estimate"))
    )
    by_level = F.inline(
        F.arrays_zip(array_literal(levels, "double").alias("ci"), "var_estimate")
    )
    return estimates.select(*scenarios.keys, by_level).selectExpr(
        *scenarios.keys, "ci", f"{n_dates} AS n_dates", "var_estimate"
    )


def var_within_regimes(
    scenarios: Scenarios, labels: DataFrame, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute VaR for each regime and compare it with the baseline VaR over all dates.

    ``labels`` maps each ``trade_date`` to a ``regime``; dates outside the calendar are ignored.
    """
    regime_by_date = (
        scenarios.calendar.with_index(labels).groupBy("date_index").agg(F.min("regime"))
    )
    indices_by_regime: dict[int, list[int]] = {}
    for date_index, regime in regime_by_date.collect():
        indices_by_regime.setdefault(regime, []).append(date_index)
    regimes = [
        {"regime": r, "places": indices, "n_tail": tail_size(level, len(indices))}
        for r, indices in indices_by_regime.items()
    ]
    n_tail = tail_size(level, len(scenarios.calendar))
    by_regime = (
        scenarios.pnl()
        .withColumn("baseline_var", F.expr(f"sort_array(pnl)[{n_tail}]"))
        .select(
            "*",
            F.inline(
                array_literal(
                    regimes, "struct<regime: int, places: array<int>, n_tail: int>"
                )
            ),
        )
        .withColumn(
            "regime_var", F.expr("sort_array(transform(places, i -> pnl[i]))[n_tail]")
        )
    )
    return by_regime.selectExpr(
        *scenarios.keys,
        "regime",
        "size(places) AS n_dates",
        "baseline_var",
        "regime_var",
        "regime_var - baseline_var AS var_change",
        f"n_tail - {n_tail} AS tail_change",
    )


def backtest(
    scenarios: Scenarios, level: float = DEFAULT_LEVEL, window: int = TRADING_DAYS
) -> DataFrame:
    """Count VaR breaches: dates whose P&L is strictly below the VaR of the preceding ``window`` dates."""
    n_tail = tail_size(level, window)
    n_tested = max(len(scenarios.calendar) - window, 0)
    latest_var_expr = (
        f"sort_array(slice(pnl, {n_tested}, {window}))[{n_tail}]"
        if n_tested
        else "CAST(NULL AS double)"
    )
    with_breaches = scenarios.pnl().withColumn(
        "n_breaches", _breach_count(window, n_tail, n_tested)
    )
    return with_breaches.selectExpr(
        *scenarios.keys,
        f"{n_tested} AS n_tested",
        "n_breaches",
        f"try_divide(n_breaches, {n_tested}) AS breach_rate",
        f"{latest_var_expr} AS latest_var",
    )


def _breach_count(window: int, n_tail: int, n_tested: int) -> Column:
    """Count breaches without sorting: a P&L is below VaR iff at most ``n_tail`` window values are at or below it."""

    def count_breaches(pnl_arrays: pa.Array) -> pa.Array:
        pnl = as_matrix(pnl_arrays)
        tested_pnl = pnl[:, window:]
        n_at_or_below = np.zeros(tested_pnl.shape, np.int32)
        for offset in range(window):
            n_at_or_below += pnl[:, offset : offset + n_tested] <= tested_pnl
        return pa.array((n_at_or_below <= n_tail).sum(axis=1), pa.int32())

    return F.arrow_udf(count_breaches, "int")("pnl")
