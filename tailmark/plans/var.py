"""Jobs that compute each portfolio's historical value at risk (VaR)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tailmark.conventions import MARKET_INDEX
from tailmark.operators import factor_returns, var
from tailmark.operators.holdings import (
    FILE_KEYS,
    current_positions,
    quarterly_positions,
)
from tailmark.operators.prices import return_history
from tailmark.operators.regimes.detection import label_by_magnitude
from tailmark.operators.scenarios import Scenarios
from tailmark.runtime import checkpoint, run_concurrently, resolve_output_dir
from tailmark.sources import var_records
from tailmark.sources.files import write_table
from tailmark.sources.tables import read_table, read_tables

REPORTED_LEVELS = (0.99, 0.97, 0.95)

# Thresholds on the index's absolute daily return that separate the low, normal and high volatility regimes.
MARKET_MOVE_BOUNDS = (0.005, 0.015)


def load_current_scenarios(spark: SparkSession, data_dir: str) -> Scenarios:
    """Build historical scenarios for every filer's current positions over the full price history."""
    holdings, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    return Scenarios.build(current_positions(holdings), bars)


def historical_var(
    spark: SparkSession, data_dir: str, levels: Sequence[float] = REPORTED_LEVELS
) -> DataFrame:
    """Compute each portfolio's VaR, VaR scenario date and expected shortfall at each confidence level."""
    return var.value_at_risk(load_current_scenarios(spark, data_dir), levels).drop(
        "tail"
    )


def scenario_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current portfolio's hypothetical return on every historical date.

    See ``Scenarios.contributions_by_date`` for the breakdown by position.
    """
    return load_current_scenarios(spark, data_dir).pnl_by_date().drop("date_index")


def component_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's contribution to its portfolio's return on every historical date."""
    return (
        load_current_scenarios(spark, data_dir)
        .contributions_by_date()
        .drop("date_index")
    )


def tail_scenarios(
    spark: SparkSession, data_dir: str, level: float = var.DEFAULT_LEVEL
) -> DataFrame:
    """Return the tail scenarios used to compute each portfolio's expected shortfall."""
    return var.tail_dates(load_current_scenarios(spark, data_dir), level)


def currency_var(
    spark: SparkSession, data_dir: str, level: float = var.DEFAULT_LEVEL
) -> DataFrame:
    """Compute each portfolio's VaR in dollars and as a percentage of portfolio value."""
    scenarios = load_current_scenarios(spark, data_dir)
    portfolio_values = scenarios.per_portfolio(
        "coalesce(max(total_value), 0) AS portfolio_value"
    )
    risk = var.with_currency_var(
        var.value_at_risk(scenarios, [level]).join(portfolio_values, "cik")
    )
    return risk.select("cik", "portfolio_value", "currency_var", "var_pct_of_value")


def var_by_quarter(
    spark: SparkSession, data_dir: str, level: float = var.DEFAULT_LEVEL
) -> DataFrame:
    """Compute VaR for each filer and reported quarter, with the change from the filer's previous report."""
    holdings, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    risk = var.value_at_risk(
        Scenarios.build(quarterly_positions(holdings), bars, FILE_KEYS), [level]
    )
    return var.with_change_from_previous(
        risk.select(*FILE_KEYS, "var", "es"), ["cik"], "qtr"
    )


def var_by_regime(
    spark: SparkSession,
    data_dir: str,
    level: float = var.DEFAULT_LEVEL,
    bounds: Sequence[float] = MARKET_MOVE_BOUNDS,
) -> DataFrame:
    """Compute each portfolio's VaR per volatility regime, classifying dates by the index's absolute return."""
    holdings, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    scenarios, regime_labels = run_concurrently(
        spark,
        lambda: Scenarios.build(current_positions(holdings), bars),
        lambda: checkpoint(
            label_by_magnitude(
                return_history(bars).returns_of(MARKET_INDEX), "ret", bounds
            )
        ),
    )
    return var.var_within_regimes(scenarios, regime_labels, level)


def rolling_var_backtest(
    spark: SparkSession,
    data_dir: str,
    level: float = var.DEFAULT_LEVEL,
    window: int = 252,
) -> DataFrame:
    """Count how often each portfolio's loss breached the VaR estimated from the preceding ``window`` trading days."""
    return var.backtest(load_current_scenarios(spark, data_dir), level, window)


def approx_var(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[float] = REPORTED_LEVELS,
    rank_error: float = 0.005,
) -> DataFrame:
    """Approximate each portfolio's VaR within ``rank_error``, for screening over long histories."""
    return var.estimated_var(
        load_current_scenarios(spark, data_dir), levels, rank_error
    )


def series_var_loss(
    spark: SparkSession, data_dir: str, level: float = 0.99
) -> DataFrame:
    """Compute the VaR of each factor's daily returns in each market, with losses reported as positive values."""
    returns = factor_returns.percent_to_fraction(
        factor_returns.deduplicate_factor_returns(
            read_table(spark, data_dir, "factor_returns")
        )
    )
    return var.series_var(
        factor_returns.unpivot_factors(returns, factor_returns.KEY_COLUMNS),
        ["series_id", "factor"],
        "ret",
        level,
    )


def var_results_json(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    level: float = var.DEFAULT_LEVEL,
) -> DataFrame:
    """Write each portfolio's full VaR result as a nested JSON record, then read the records back and flatten them."""
    path = f"{resolve_output_dir(spark, output)}/var_results"
    write_table(
        var_records.build_var_records(load_current_scenarios(spark, data_dir), [level]),
        path,
        "json",
    )
    return var_records.flatten_var_records(
        var_records.read_var_records(spark, path)
    ).drop("ci")
