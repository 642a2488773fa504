"""Jobs that attribute portfolio tail risk to factors and measure the effects of diversification and index hedging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import MARKET_INDEX
from tailmark.functions.numbers import finite
from tailmark.operators import factor_returns, tail_structure
from tailmark.operators.holdings import current_positions
from tailmark.operators.prices import return_history
from tailmark.operators.scenarios import Scenarios
from tailmark.operators.var import DEFAULT_LEVEL
from tailmark.plans.var import load_current_scenarios
from tailmark.runtime import run_concurrently
from tailmark.sources.tables import read_tables


def tail_loss_by_factor(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Decompose each portfolio's VaR and expected shortfall into five factor contributions and a residual."""
    loadings, returns = read_tables(
        spark, data_dir, "factor_loadings", "factor_returns"
    )
    home_market_returns = factor_returns.percent_to_fraction(
        factor_returns.filter_home_market(returns)
    )
    return tail_structure.attribute_tail_to_factors(
        load_current_scenarios(spark, data_dir), loadings, home_market_returns, level
    )


def portfolio_diversification(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute each portfolio's concentration and its diversification benefit relative to standalone position risk."""
    return tail_structure.compute_diversification(
        load_current_scenarios(spark, data_dir), level
    )


def index_hedge(
    spark: SparkSession,
    data_dir: str,
    level: float = DEFAULT_LEVEL,
    index: str = MARKET_INDEX,
) -> DataFrame:
    """Size an index hedge for each portfolio, and compute its unhedged and hedged VaR and expected shortfall.

    ``hedge_notional`` is the dollar amount of the index to sell, or to buy if negative.
    """
    holdings, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    scenarios, index_history = run_concurrently(
        spark,
        lambda: Scenarios.build(current_positions(holdings), bars),
        lambda: return_history(
            bars, spark.range(1).select(F.lit(index).alias("ticker"))
        ),
    )
    portfolio_values = scenarios.per_portfolio(
        "coalesce(max(total_value), 0) AS portfolio_value"
    )
    hedges = tail_structure.compute_index_hedges(scenarios, index_history, level)
    notional = finite(F.col("hedge_ratio") * F.col("portfolio_value")).alias(
        "hedge_notional"
    )
    return hedges.join(portfolio_values, "cik").select(
        *hedges.columns[:3], notional, *hedges.columns[3:]
    )
