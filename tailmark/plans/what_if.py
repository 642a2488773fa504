"""What-if jobs that measure the impact of trades and price shocks on each portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.operators import stress, var, what_if
from tailmark.operators.holdings import current_positions, share_positions
from tailmark.operators.replies import extract_recommended_trades
from tailmark.operators.scenarios import Scenarios
from tailmark.operators.trades import valid_trades, weights_before_and_after
from tailmark.plans.var import load_current_scenarios
from tailmark.runtime import checkpoint, resolve_output_dir
from tailmark.sources.files import write_table
from tailmark.sources.tables import read_table, read_tables


def trade_comparison(
    spark: SparkSession, data_dir: str, level: float = var.DEFAULT_LEVEL
) -> DataFrame:
    """Compare VaR, expected shortfall and tail size before and after all trades, for each filer that traded."""
    holdings, trades, bars = read_tables(
        spark, data_dir, "holdings", "trades", "daily_bars"
    )
    scenarios = Scenarios.build(
        weights_before_and_after(share_positions(holdings), trades),
        bars,
        ["cik", "is_after"],
    )
    risk = checkpoint(var.value_at_risk(scenarios, [level]).drop("tail"))
    return var.compare_var(
        risk.filter("NOT is_after"), risk.filter("is_after"), ["cik"]
    )


def compare_var_after_trades(
    spark: SparkSession, data_dir: str, level: float = var.DEFAULT_LEVEL
) -> DataFrame:
    """Compute the post-trade change in VaR and expected shortfall for each portfolio with trades."""
    comparison_columns = (
        "baseline_var",
        "scenario_var",
        "var_change",
        "var_pct_change",
        "es_change",
    )
    return trade_comparison(spark, data_dir, level).select("cik", *comparison_columns)


def pre_trade_var(
    spark: SparkSession, data_dir: str, level: float = var.DEFAULT_LEVEL
) -> DataFrame:
    """Compute the change in VaR that each trade would cause in isolation."""
    holdings, trades, bars = read_tables(
        spark, data_dir, "holdings", "trades", "daily_bars"
    )
    effects = what_if.single_trade_effects(
        current_positions(holdings), bars, valid_trades(trades), level
    )
    return effects.select(
        "trade_id", "cik", "ticker", "baseline_var", "scenario_var", "var_change"
    )


def advised_sales_var(
    spark: SparkSession, data_dir: str, level: float = var.DEFAULT_LEVEL
) -> DataFrame:
    """Evaluate each stored model reply by recomputing VaR without the positions it recommends selling."""
    recommendations = extract_recommended_trades(
        read_table(spark, data_dir, "model_replies")
    )
    sales = recommendations.selectExpr(
        "reply_id", "cik", "IF(trade = 'sell', ticker, NULL) AS ticker"
    )
    return what_if.sale_effects(
        load_current_scenarios(spark, data_dir), sales, "reply_id", level
    )


def reduce_var_to_target(
    spark: SparkSession,
    data_dir: str,
    level: float = var.DEFAULT_LEVEL,
    reduction: float = 0.2,
    max_trades: int = 10,
) -> DataFrame:
    """Select positions to sell, riskiest first, until VaR has fallen by ``reduction`` or ``max_trades`` is reached."""
    return what_if.compute_var_reduction_steps(
        load_current_scenarios(spark, data_dir), reduction, max_trades, level
    )


def stress_impact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Revalue every portfolio under every stress scenario, and export one JSON record per portfolio."""
    outcomes = checkpoint(
        stress.revalue_holdings(*read_tables(spark, data_dir, "holdings", "shocks"))
    )
    scenario_results = F.sort_array(
        F.collect_list(F.struct(*outcomes.drop("cik", "total_value").columns))
    )
    records = outcomes.groupBy("cik", "total_value").agg(
        scenario_results.alias("scenarios")
    )
    write_table(records, f"{resolve_output_dir(spark, output)}/stress_results", "json")
    return outcomes


def stress_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each portfolio's worst case, best case and mean impact across the stress scenarios."""
    return stress.summarize_outcomes(
        stress.revalue_holdings(*read_tables(spark, data_dir, "holdings", "shocks"))
    )
