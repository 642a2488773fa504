"""Per-regime statistics: factor performance, regime frequency and transition counts.

*Observations* have the columns series_id, factor and daily ``ret``, plus the date's ``regime`` or
``probabilities``. Any return series can be used as a factor, including a single stock's.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailmark.conventions import TRADING_DAYS
from tailmark.functions.numbers import safe_stddev
from tailmark.functions.text import format_decimal, format_percent

_GROUP_KEYS = ["series_id", "regime", "factor"]


def hard_metrics(observations: DataFrame) -> DataFrame:
    """Compute annualized return, volatility and Sharpe ratio, cumulative return, extremes and win rate by label."""
    weighted_aggs = [F.expr("count(*) AS mass"), F.expr("sum(ret) AS weighted_sum")]
    return _derive_metrics(
        observations.groupBy(*_GROUP_KEYS).agg(
            *weighted_aggs, *_unweighted_aggregates()
        )
    )


def soft_metrics(observations: DataFrame) -> DataFrame:
    """Compute the same metrics as ``hard_metrics`` from regime probabilities, weighting only the count and mean.

    The other aggregates include every date with a positive probability, so the win rate can exceed 1.
    """
    exploded = observations.selectExpr(
        "series_id", "factor", "ret", "posexplode(probabilities) AS (regime, share)"
    )
    weighted_aggs = [
        F.expr("sum(share) AS mass"),
        F.expr("sum(share * ret) AS weighted_sum"),
    ]
    return _derive_metrics(
        exploded.filter("share > 0")
        .groupBy(*_GROUP_KEYS)
        .agg(*weighted_aggs, *_unweighted_aggregates())
    )


def _unweighted_aggregates() -> list:
    return [
        (safe_stddev("ret") * math.sqrt(TRADING_DAYS)).alias("spread"),
        F.product(F.expr("1 + ret")).alias("growth"),
        *map(
            F.expr,
            ["max(ret) AS best", "min(ret) AS worst", "count_if(ret > 0) AS wins"],
        ),
    ]


def _derive_metrics(aggregated: DataFrame) -> DataFrame:
    base_metrics = aggregated.selectExpr(
        "*",
        "floor(mass) AS n_observations",
        f"{TRADING_DAYS} * weighted_sum / mass AS mean_return",
        "IF(mass >= 2, spread, 0) AS std_dev",
    )
    return base_metrics.selectExpr(
        *_GROUP_KEYS,
        "n_observations",
        "mean_return",
        "std_dev",
        "IF(std_dev > 0, mean_return / std_dev, 0) AS sharpe",
        "IF(n_observations > 1, growth - 1, 0) AS cumulative_return",
        "IF(n_observations > 0, best, 0) AS best_return",
        "IF(n_observations > 0, worst, 0) AS worst_return",
        "IF(n_observations > 0, wins / n_observations, 0) AS win_rate",
    )


def sharpe_table(metrics: DataFrame, n_regimes: int) -> DataFrame:
    """Pivot Sharpe ratios to one row per series and factor and one column per regime (null if it never occurs)."""
    regime_cols = [
        F.expr(f"max(sharpe) FILTER (WHERE regime = {regime}) AS regime_{regime}")
        for regime in range(n_regimes)
    ]
    return metrics.groupBy("series_id", "factor").agg(*regime_cols)


def format_metrics(metrics: DataFrame) -> DataFrame:
    """Format metrics as display strings for reports."""
    percent_cols = (
        "mean_return",
        "std_dev",
        "cumulative_return",
        "best_return",
        "worst_return",
    )
    formatted = {name: format_percent(name) for name in percent_cols}
    return metrics.withColumns(
        {
            **formatted,
            "sharpe": format_decimal("sharpe", 2),
            "win_rate": format_percent("win_rate", 1),
        }
    )


def compute_mean_returns(observations: DataFrame) -> DataFrame:
    """Compute each factor's mean daily return per regime, by label (null if none match) and probability-weighted."""
    exploded = observations.selectExpr(
        "series_id",
        "factor",
        "ret",
        "regime AS label",
        "posexplode(probabilities) AS (regime, share)",
    )
    return exploded.groupBy(*_GROUP_KEYS).agg(
        F.expr("avg(ret) FILTER (WHERE label = regime) AS hard_mean"),
        F.expr("try_divide(sum(share * ret), sum(share)) AS soft_mean"),
    )


def occurrence(labels: DataFrame, n_regimes: int) -> DataFrame:
    """Compute frequency, date range and transition counts per series and regime, including unobserved regimes."""
    next_regime = F.lead("regime").over(
        Window.partitionBy("series_id").orderBy("trade_date")
    )
    transitions = labels.select(
        "series_id",
        "trade_date",
        F.col("regime").alias("label"),
        next_regime.alias("following"),
    )
    regime_filter = "FILTER (WHERE label = regime)"
    agg_exprs = [
        f"count(*) {regime_filter} AS n_dates",
        f"100 * count(*) {regime_filter} / count(*) AS pct_of_total",
        f"min(trade_date) {regime_filter} AS first_date",
        f"max(trade_date) {regime_filter} AS last_date",
        *(
            f"count_if(label = regime AND following = {regime}) AS next_{regime}"
            for regime in range(n_regimes)
        ),
    ]
    by_regime = transitions.selectExpr(
        "*", f"explode(sequence(0, {n_regimes - 1})) AS regime"
    )
    return by_regime.groupBy("series_id", "regime").agg(*map(F.expr, agg_exprs))
