"""Jobs that build the style factor model: exposures, daily regressions, covariance and specific risk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import MARKET_INDEX, STYLE_FACTORS
from tailmark.functions.dates import is_in_dates
from tailmark.operators import exposures
from tailmark.operators.holdings import current_positions
from tailmark.operators.style_model import StyleModel
from tailmark.runtime import checkpoint, run_concurrently, resolve_output_dir
from tailmark.sources.files import write_tables
from tailmark.sources.matrices import read_covariance, write_covariance
from tailmark.sources.panel_store import PanelStore
from tailmark.sources.tables import read_table, read_tables


def _load_return_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposures.build_return_grid(read_table(spark, data_dir, "daily_bars"))


def _load_regression_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposures.build_regression_panel(
        *read_tables(spark, data_dir, "daily_bars", "market_caps")
    )


def _select_stock_metric(grid: DataFrame, column: str) -> DataFrame:
    return (
        grid.filter(F.col("ticker") != MARKET_INDEX)
        .select("ticker", "trade_date", column)
        .dropna()
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns over each stock's full history, so a late listing does not truncate other stocks' series."""
    return _select_stock_metric(_load_return_grid(spark, data_dir), "ret")


def complete_date_log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock and market log returns for the dates on which every ticker has a return."""
    return exposures.filter_complete_dates(_load_return_grid(spark, data_dir)).select(
        "trade_date", "ticker", "ret", "market_ret"
    )


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12-month momentum, skipping the latest month, wherever the start and end prices both exist."""
    return _select_stock_metric(_load_return_grid(spark, data_dir), "mom12m")


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility over a rolling 60-trading-day window, using each stock's full history."""
    return _select_stock_metric(
        exposures.with_rolling_statistics(
            _load_return_grid(spark, data_dir), exposures.volatility()
        ),
        "vol60",
    )


def rolling_beta(
    spark: SparkSession, data_dir: str, min_fraction: float = 0.8
) -> DataFrame:
    """Compute each stock's market beta over the preceding year, requiring returns on ``min_fraction`` of its dates."""
    betas = exposures.with_rolling_statistics(
        exposures.with_market_return(_load_return_grid(spark, data_dir)),
        exposures.beta(min_fraction),
    )
    return betas.filter("n_obs IS NOT NULL").select(
        "ticker", "trade_date", "beta", "n_obs"
    )


def stack_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four style exposures into one panel, including stocks and dates with incomplete histories."""
    return exposures.compute_per_ticker_exposures(
        *read_tables(spark, data_dir, "daily_bars", "market_caps")
    )


def exposure_panel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the daily panel of returns and style exposures, and write it partitioned by date."""
    store = PanelStore(spark, f"{resolve_output_dir(spark, output)}/exposures")
    inputs = read_tables(spark, data_dir, "daily_bars", "market_caps")
    panel, windows = run_concurrently(
        spark,
        lambda: checkpoint(exposures.build_regression_panel(*inputs)),
        lambda: store.windows(*inputs),
    )
    store.write(panel, windows.versions)
    return panel


def refresh_exposure_panel(
    spark: SparkSession, data_dir: str, output: str
) -> DataFrame:
    """Incrementally refresh the panel stored under ``output``, and return it with new rows flagged by ``is_new``.

    Only dates whose lookback windows contain a new, late-arriving or corrected close are computed and written, using
    the bars in those windows. Partitions for dates that no longer qualify are cleared.
    """
    store = PanelStore(spark, f"{resolve_output_dir(spark, output)}/exposures")
    join_keys = ["trade_date", "ticker"]
    windows = store.windows(*read_tables(spark, data_dir, "daily_bars", "market_caps"))
    added_dates, restated_dates, _ = store.changes(windows.versions)
    existing_keys = checkpoint(
        store.read()
        .filter(is_in_dates("trade_date", restated_dates))
        .selectExpr(*join_keys, "false AS is_new")
    )
    store.update(windows.versions, windows.panel)
    panel = store.read()
    is_refreshed = is_in_dates("trade_date", added_dates + restated_dates)
    refreshed_rows = (
        panel.filter(is_refreshed)
        .join(existing_keys, join_keys, "left")
        .fillna({"is_new": True})
    )
    return refreshed_rows.union(
        panel.filter(~is_refreshed).withColumn("is_new", F.lit(False))
    )


def style_factor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily returns of the four style factors with one cross-sectional regression per date."""
    return StyleModel.fit(_load_regression_panel(spark, data_dir)).factor_returns()


def style_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each stock's daily return into the style model's fitted value and residual."""
    return StyleModel.fit(_load_regression_panel(spark, data_dir)).residuals()


def specific_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized volatility of each stock's style model residuals."""
    return StyleModel.fit(_load_regression_panel(spark, data_dir)).specific_volatility()


def build_style_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the model from prices and market caps, write it, and return the covariance read back from the output.

    The output contains the exposure panel, factor returns, residuals, specific volatility and a covariance matrix CSV.
    """
    output = resolve_output_dir(spark, output)
    model = StyleModel.fit(_load_regression_panel(spark, data_dir))
    n_dates, *_ = run_concurrently(
        spark,
        model.fits.count,
        lambda: PanelStore(spark, f"{output}/exposures").write(model.panel),
        lambda: write_covariance(
            model.covariance(), list(STYLE_FACTORS.values()), f"{output}/covariance"
        ),
        lambda: write_tables(
            output,
            factor_returns=model.factor_returns(),
            residuals=model.residuals(),
            specific_volatility=model.specific_volatility(),
        ),
    )
    return read_covariance(spark, f"{output}/covariance").withColumn(
        "n_dates", F.lit(n_dates).cast("long")
    )


def style_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each portfolio's variance under the fitted style model into factor and specific risk."""
    model, positions = run_concurrently(
        spark,
        lambda: StyleModel.fit(_load_regression_panel(spark, data_dir)),
        lambda: checkpoint(
            current_positions(read_table(spark, data_dir, "holdings")).select(
                "cik", "ticker", "weight"
            )
        ),
    )
    return model.portfolio_risk(positions)
