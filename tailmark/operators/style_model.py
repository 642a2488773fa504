"""A style factor model: daily cross-sectional regressions of returns on style exposures."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.conventions import STYLE_FACTORS, TRADING_DAYS
from tailmark.functions.numbers import array_literal
from tailmark.operators.covariance import covariance_matrix
from tailmark.operators.factor_risk import FactorCovariance, portfolio_exposures
from tailmark.operators.regression import fit_least_squares
from tailmark.runtime import checkpoint


@dataclass(frozen=True)
class StyleModel:
    """An exposure panel and its per-date regression results."""

    panel: DataFrame
    fits: DataFrame

    @classmethod
    def fit(cls, panel: DataFrame) -> "StyleModel":
        """Fit a regression for each date with more rows than factors. Checkpoint the panel to avoid recomputing it."""
        panel = checkpoint(panel)
        fits = fit_least_squares(
            panel,
            ["trade_date"],
            "ret",
            list(STYLE_FACTORS),
            min_rows=len(STYLE_FACTORS) + 1,
        )
        return cls(panel, checkpoint(fits))

    def factor_returns(self) -> DataFrame:
        """Return the regression slope for each date and factor, with the number of stocks in the fit."""
        factor_names = array_literal(STYLE_FACTORS.values(), "string")
        slopes = F.inline(
            F.arrays_zip(
                factor_names.alias("factor"), F.col("slopes").alias("factor_return")
            )
        )
        return self.fits.select("trade_date", slopes, F.col("n_obs").alias("n_assets"))

    def residuals(self) -> DataFrame:
        """Compute each stock's fitted return and residual. The fits are broadcast since there is only one per date."""
        fitted_expr = " + ".join(
            [
                "intercept",
                *(f"slopes[{i}] * {name}" for i, name in enumerate(STYLE_FACTORS)),
            ]
        )
        predictions = self.panel.join(F.broadcast(self.fits), "trade_date").withColumn(
            "fitted", F.expr(fitted_expr)
        )
        return predictions.selectExpr(
            "trade_date", "ticker", "fitted", "ret - fitted AS residual"
        )

    def covariance(self) -> DataFrame:
        """Compute the annualized covariance of the factor returns."""
        returns = self.fits.selectExpr(
            *(f"slopes[{i}] AS {name}" for i, name in enumerate(STYLE_FACTORS))
        )
        return covariance_matrix(returns, [], STYLE_FACTORS)

    def specific_volatility(self) -> DataFrame:
        """Compute the annualized standard deviation of each stock's residuals."""
        volatility = (F.stddev_samp("residual") * math.sqrt(TRADING_DAYS)).alias(
            "specific_vol"
        )
        return (
            self.residuals()
            .groupBy("ticker")
            .agg(volatility, F.count("*").alias("n_dates"))
        )

    def portfolio_risk(self, positions: DataFrame) -> DataFrame:
        """Compute each filer's factor and specific variance using the latest exposures.

        Only positions with a panel row on the latest date are covered, and weights are not rescaled.
        """
        latest = self.panel.filter(
            F.col("trade_date") == self.panel.select(F.max("trade_date")).scalar()
        )
        stocks = latest.join(self.specific_volatility(), "ticker", "left")
        extra_aggs = [
            "count(trade_date) AS n_covered",
            "coalesce(sum(pow(weight * specific_vol, 2)), 0) AS specific_variance",
        ]
        exposures = portfolio_exposures(
            positions, stocks, STYLE_FACTORS, extras=extra_aggs
        )
        risk = FactorCovariance.of(self.covariance(), STYLE_FACTORS).with_variance(
            exposures
        )
        total_std = (
            "sqrt(greatest(factor_variance + specific_variance, 0)) AS total_std"
        )
        return risk.selectExpr(
            "cik", "n_covered", "factor_variance", "specific_variance", total_std
        )
