"""End-to-end regime analysis: detect regimes, then compute their summary statistics."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.operators.factor_returns import KEY_COLUMNS, unpivot_factors
from tailmark.operators.prices import History
from tailmark.operators.regimes import statistics
from tailmark.operators.regimes.cross_section import fit_cross_sectional_regimes
from tailmark.operators.regimes.detection import (
    FittedRegimes,
    detect_regimes,
    get_model_class,
)
from tailmark.runtime import checkpoint


@dataclass(frozen=True)
class RegimeAnalysis:
    """Fitted models, per-date regime labels and per-regime summary statistics."""

    models: DataFrame
    labels: DataFrame
    metrics: DataFrame
    sharpe_table: DataFrame
    occurrence: DataFrame

    @classmethod
    def of_series(
        cls,
        returns: DataFrame,
        factors: Mapping[str, str],
        detector: str,
        n_regimes: int,
        hard_labels: bool = False,
        **settings,
    ) -> "RegimeAnalysis":
        """Analyze each series independently. ``returns`` has one row per series and date and one column per factor.

        Statistics weight each date by its regime probabilities. With ``hard_labels``, each date contributes only to
        its assigned regime.
        """
        get_model_class(detector)
        returns = checkpoint(returns)
        fitted = detect_regimes(returns, factors, detector, n_regimes, **settings)
        labeled_returns = returns.join(fitted.labels.hint("merge"), KEY_COLUMNS)
        compute_metrics = (
            statistics.hard_metrics if hard_labels else statistics.soft_metrics
        )
        metrics = compute_metrics(
            unpivot_factors(
                labeled_returns, ["series_id", "regime", "probabilities"], factors
            )
        )
        return cls._described(fitted, metrics, n_regimes)

    @classmethod
    def of_stocks(
        cls, stocks: History, detector: str, n_regimes: int
    ) -> "RegimeAnalysis":
        """Detect regimes from the cross-section of stock returns and compute probability-weighted statistics.

        The statistics treat each stock as a factor. There is only one label per date, so labels are broadcast.
        """
        stocks = stocks.checkpointed("ret")
        fitted = fit_cross_sectional_regimes(stocks, detector, n_regimes)
        observations = stocks.by_date("ret").join(
            F.broadcast(fitted.labels), "trade_date"
        )
        metrics = statistics.soft_metrics(
            observations.withColumnRenamed("ticker", "factor")
        )
        return cls._described(fitted, metrics, n_regimes)

    @classmethod
    def _described(
        cls, fitted: FittedRegimes, metrics: DataFrame, n_regimes: int
    ) -> "RegimeAnalysis":
        metrics = checkpoint(metrics)
        occurrence = statistics.occurrence(fitted.labels, n_regimes)
        return cls(
            fitted.models,
            fitted.labels,
            metrics,
            statistics.sharpe_table(metrics, n_regimes),
            occurrence,
        )
