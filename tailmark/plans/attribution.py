"""Jobs for position-level value at risk (VaR) attribution, and the rankings and reports derived from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import MARKET_INDEX
from tailmark.operators import attribution
from tailmark.operators.reports import build_daily_report
from tailmark.operators.scenarios import Scenarios, build_return_vectors
from tailmark.operators.tiles import GroupedRows
from tailmark.operators.var import DEFAULT_LEVEL
from tailmark.plans.var import load_current_scenarios
from tailmark.runtime import checkpoint, resolve_output_dir
from tailmark.sources.files import write_and_read_back
from tailmark.sources.tables import read_table

_RANKED = ("cik", "ranking", "place", "ticker", "marginal_var", "removal_var")


def _compute_attribution(
    spark: SparkSession, data_dir: str, level: float, *keep: str
) -> DataFrame:
    return attribution.attribute(load_current_scenarios(spark, data_dir), [level], keep)


def var_attribution(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute each position's contribution to portfolio VaR and expected shortfall, and its leave-one-out impact."""
    metric_cols = (
        "weight",
        "incremental_var",
        "tail_contribution",
        "marginal_var",
        "removal_var",
    )
    return _compute_attribution(spark, data_dir, level, "weight").select(
        "cik", "ticker", *metric_cols
    )


def equal_weight_var(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute the risk of an equal-weight portfolio of all stocks, and reconcile per-stock contributions to it."""
    calendar, returns = build_return_vectors(read_table(spark, data_dir, "daily_bars"))
    stocks = returns.table.filter(F.col("ticker") != MARKET_INDEX).select("ticker")
    weight = F.try_divide(F.lit(1.0), stocks.select(F.count("*")).scalar())
    positions = stocks.withColumns(
        {"portfolio": F.lit("equal weights"), "weight": weight}
    )
    scenarios = Scenarios(GroupedRows.of(positions, ["portfolio"]), calendar, returns)
    attribution_df = checkpoint(attribution.attribute(scenarios, [level]))
    return attribution_df.select(
        "ticker",
        "var",
        scenarios.calendar.date_at("var_index").alias("var_date"),
        "es",
        "incremental_var",
        "marginal_var",
        "removal_var",
        attribution_df.select(F.sum("incremental_var"))
        .scalar()
        .alias("total_incremental"),
    )


def var_profile(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Return one row of summary risk metrics per portfolio."""
    return attribution.profile_portfolios(
        load_current_scenarios(spark, data_dir), level
    )


def top_risk_positions(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL, n: int = 10
) -> DataFrame:
    """Return each portfolio's top positions by leave-one-out VaR, in the ``literal`` and ``corrected`` rankings."""
    return attribution.select_top_risk_positions(
        _compute_attribution(spark, data_dir, level), n
    ).select(*_RANKED)


def rank_risk_drivers(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Rank all positions by absolute VaR contribution and report their percentage of portfolio VaR."""
    ranked = attribution.rank_by_contribution(
        load_current_scenarios(spark, data_dir), level
    )
    return ranked.select(
        "cik", "ticker", "place", "incremental_var", "pct_of_total_risk"
    )


def trade_candidates(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL, n: int = 10
) -> DataFrame:
    """Return candidate positions for risk-reducing trades, with their size and a tail-loss flag."""
    scenarios = load_current_scenarios(spark, data_dir)
    candidates = attribution.select_top_risk_positions(
        attribution.attribute(scenarios, [level], ["market_value"]), n
    )
    with_totals = candidates.join(
        scenarios.per_portfolio("sum(market_value) AS total_size"), "cik"
    )
    return with_totals.selectExpr(
        *_RANKED, "in_tail", "market_value AS current_size", "total_size"
    )


def rebalance_candidates(
    spark: SparkSession,
    data_dir: str,
    level: float = DEFAULT_LEVEL,
    n: int = 20,
    reduction: float = 0.2,
) -> DataFrame:
    """Return each portfolio's largest long positions, with the target VaR and the gap to that target."""
    top_longs = attribution.select_largest_longs(
        _compute_attribution(spark, data_dir, level, "market_value"), n, reduction
    )
    target_cols = ("target_var", "var_gap", "literal_target_var")
    return top_longs.selectExpr(
        "cik",
        "place",
        "ticker",
        "market_value AS current_size",
        "marginal_var",
        *target_cols,
    )


def hedge_candidates(
    spark: SparkSession, data_dir: str, level: float = DEFAULT_LEVEL, n: int = 5
) -> DataFrame:
    """Return the top hedge candidates among positions that lose money on their portfolio's tail dates."""
    return attribution.select_hedge_candidates(
        _compute_attribution(spark, data_dir, level), n
    ).select(*_RANKED)


def daily_risk_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    report_date: str | None = None,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Write a report per portfolio with its VaR, expected shortfall, counts and top five risk drivers."""
    reports = build_daily_report(
        load_current_scenarios(spark, data_dir), report_date, level
    )
    return write_and_read_back(
        reports, f"{resolve_output_dir(spark, output)}/daily_risk_report"
    )
