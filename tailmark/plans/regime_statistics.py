"""Jobs that compute regime statistics and features.

The statistics jobs accept ``labels``, the path of a labels table written by a regime analysis. If it is omitted,
dates are labelled by the absolute market factor return, giving three regimes consistent across markets and runs.
"""

from pyspark.sql import DataFrame, SparkSession

from tailmark.conventions import FIVE_FACTORS
from tailmark.operators.covariance import covariance_matrix
from tailmark.operators.factor_returns import (
    KEY_COLUMNS,
    percent_to_fraction,
    complete_rows,
    unpivot_factors,
)
from tailmark.operators.factor_risk import by_factor
from tailmark.operators.prices import return_history
from tailmark.operators.regimes import features, statistics
from tailmark.operators.regimes.detection import (
    soft_label_by_magnitude,
    label_by_magnitude,
)
from tailmark.sources.tables import read_table

# Absolute returns in percent: the thresholds between low, normal and high volatility, and a typical value for each.
MOVE_BOUNDS = (0.5, 1.5)
TYPICAL_MOVES = (0.0, 1.0, 2.0)
N_REGIMES = len(TYPICAL_MOVES)


def _load_labelled_returns(
    spark: SparkSession, data_dir: str, labels: str | None
) -> DataFrame:
    """Load complete rows of factor returns as fractions, with ``regime`` and ``probabilities`` columns."""
    returns_df = complete_rows(read_table(spark, data_dir, "factor_returns"))
    if labels:
        return percent_to_fraction(
            returns_df.join(spark.read.parquet(labels), KEY_COLUMNS)
        )
    return percent_to_fraction(
        label_by_magnitude(
            soft_label_by_magnitude(returns_df, "mkt_rf", TYPICAL_MOVES),
            "mkt_rf",
            MOVE_BOUNDS,
        )
    )


def _load_observations(
    spark: SparkSession, data_dir: str, labels: str | None
) -> DataFrame:
    return unpivot_factors(
        _load_labelled_returns(spark, data_dir, labels),
        ["series_id", "regime", "probabilities"],
    )


def regime_metrics_hard(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Compute performance metrics per factor and regime from hard labels."""
    return statistics.hard_metrics(_load_observations(spark, data_dir, labels))


def regime_metrics_soft(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Compute performance metrics per factor and regime from regime probabilities."""
    return statistics.soft_metrics(_load_observations(spark, data_dir, labels))


def regime_sharpe_table(
    spark: SparkSession,
    data_dir: str,
    labels: str | None = None,
    n_regimes: int = N_REGIMES,
) -> DataFrame:
    """Pivot each market's Sharpe ratios to one row per factor and one column per regime."""
    return statistics.sharpe_table(
        regime_metrics_hard(spark, data_dir, labels), n_regimes
    )


def format_regime_metrics(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Format the factor performance metrics for each regime as display strings."""
    return statistics.format_metrics(regime_metrics_hard(spark, data_dir, labels))


def regime_characteristics(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Compute each regime's hard-label and probability-weighted mean daily factor returns."""
    return statistics.compute_mean_returns(_load_observations(spark, data_dir, labels))


def regime_occurrence(
    spark: SparkSession,
    data_dir: str,
    labels: str | None = None,
    n_regimes: int = N_REGIMES,
) -> DataFrame:
    """Compute the frequency, date range and transition counts per market and regime."""
    return statistics.occurrence(
        _load_labelled_returns(spark, data_dir, labels), n_regimes
    )


def regime_factor_covariance(
    spark: SparkSession, data_dir: str, labels: str | None = None
) -> DataFrame:
    """Compute factor covariances and correlations for each regime with at least two dates."""
    group_keys = ["series_id", "regime"]
    covariance_df = covariance_matrix(
        _load_labelled_returns(spark, data_dir, labels),
        group_keys,
        FIVE_FACTORS,
        with_correlation=True,
    )
    return covariance_df.filter("n_dates >= 2").select(
        *group_keys, "factor_i", "factor_j", "n_dates", "covariance", "correlation"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each market's factor returns to z-scores, using both the sample and population standard deviations."""
    returns_df = complete_rows(read_table(spark, data_dir, "factor_returns"))
    returns_with_scaling = features.with_scaling(
        returns_df, features.fit_scaling(returns_df, FIVE_FACTORS)
    )
    z_sample = features.z_score_array(FIVE_FACTORS).alias("z_sample")
    z_population = features.z_score_array(FIVE_FACTORS, sample=False).alias(
        "z_population"
    )
    return by_factor(
        returns_with_scaling,
        KEY_COLUMNS,
        list(FIVE_FACTORS.values()),
        z_sample,
        z_population,
    )


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling dispersion, momentum and range of all stock returns for each date."""
    return features.market_features(
        return_history(read_table(spark, data_dir, "daily_bars")).stocks()
    )


def approx_return_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each date's 5th, 50th and 95th percentile stock returns, as a robust measure of dispersion."""
    quantiles = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
    stock_returns = return_history(read_table(spark, data_dir, "daily_bars")).stocks()
    quantiles_df = features.return_quantiles(stock_returns, list(quantiles.values()))
    return quantiles_df.selectExpr(
        "trade_date",
        "n_tickers",
        *(f"quantiles[{i}] AS {q}" for i, q in enumerate(quantiles)),
    )
