"""Jobs that detect and summarize market regimes.

Each job writes the models, labels, metrics, sharpe_table and occurrence tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import FIVE_FACTORS
from tailmark.functions.dates import parse_date
from tailmark.functions.text import quoted
from tailmark.operators.factor_returns import percent_to_fraction, complete_rows
from tailmark.operators.prices import History, return_history
from tailmark.operators.regimes.analysis import RegimeAnalysis
from tailmark.operators.regimes.detection import with_probability_columns
from tailmark.operators.regimes.features import MARKET_FEATURES, market_features
from tailmark.operators.skew import skew_aware_join
from tailmark.runtime import checkpoint, resolve_output_dir
from tailmark.sources.files import read_with_headers, write_tables
from tailmark.sources.tables import read_table, require_columns


def factor_regimes(
    spark: SparkSession, data_dir: str, detector: str, n_regimes: int
) -> RegimeAnalysis:
    """Run a regime analysis on each market's five-factor returns."""
    returns_df = percent_to_fraction(
        complete_rows(read_table(spark, data_dir, "factor_returns"))
    )
    return RegimeAnalysis.of_series(returns_df, FIVE_FACTORS, detector, n_regimes)


def _load_stock_returns(spark: SparkSession, data_dir: str) -> History:
    return return_history(read_table(spark, data_dir, "daily_bars")).stocks()


def _write_analysis(analysis: RegimeAnalysis, output: str | None) -> None:
    write_tables(
        resolve_output_dir(analysis.labels.sparkSession, output), **vars(analysis)
    )


def regime_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    detector: str = "hmm",
    n_regimes: int = 3,
) -> DataFrame:
    """Detect regimes in each market's five-factor returns with gmm, hmm or kmeans, and label each date."""
    analysis = factor_regimes(spark, data_dir, detector, n_regimes)
    _write_analysis(analysis, output)
    return with_probability_columns(analysis.labels, n_regimes)


def own_factor_regimes(
    spark: SparkSession,
    table: str,
    factors: Sequence[str],
    output: str | None = None,
    date_column: str = "trade_date",
    series_column: str | None = None,
    detector: str = "gmm",
    n_regimes: int = 3,
    hard_labels: bool = False,
    in_percent: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Detect regimes in the factor columns of a user-supplied table, and return statistics per factor and regime.

    One model is fitted per value of ``series_column``; if it is unset, the whole table is one series. Only distinct
    rows with a valid date and finite factor values are used, and each series needs at least 30 of them.
    ``z_centre`` is the regime's centre in z-scores. Statistics weight each date by its regime probabilities, unless
    ``hard_labels`` is set, in which case each date contributes only to its assigned regime.
    """
    input_df = read_with_headers(spark, table, fmt)
    require_columns(
        input_df, filter(None, [date_column, series_column, *factors]), f"Table {table}"
    )
    factor_names = {f"factor_{i}": name for i, name in enumerate(factors)}
    date_text = F.col(quoted(date_column)).cast("string")
    returns_df = input_df.select(
        F.struct(
            quoted(series_column) if series_column else F.expr("0L AS series_id")
        ).alias("series"),
        F.coalesce(parse_date(date_text), date_text.try_cast("date")).alias(
            "trade_date"
        ),
        *[
            F.col(quoted(name)).try_cast("double").alias(column)
            for column, name in factor_names.items()
        ],
    )
    series_ids = checkpoint(
        returns_df.select("series")
        .distinct()
        .withColumn("series_id", F.monotonically_increasing_id())
    )
    returns_df = complete_rows(
        skew_aware_join(returns_df, series_ids, ["series"], spread_by="trade_date"),
        factor_names,
    )
    returns_df = (
        percent_to_fraction(returns_df, factor_names) if in_percent else returns_df
    )
    analysis = RegimeAnalysis.of_series(
        returns_df, factor_names, detector, n_regimes, hard_labels
    )

    def restore_series_key(df: DataFrame) -> DataFrame:
        return df.join(series_ids, "series_id").select(
            "series.*", *df.drop("series_id").columns
        )

    write_tables(
        resolve_output_dir(spark, output),
        **{name: restore_series_key(df) for name, df in vars(analysis).items()},
    )
    explode_regimes = F.posexplode(
        "centres" if detector == "kmeans" else "means"
    ).alias("regime", "centre")
    explode_factors = F.inline(
        F.arrays_zip(
            F.lit(list(factors)).alias("factor"), F.col("centre").alias("z_centre")
        )
    )
    centres = analysis.models.select("series_id", explode_regimes).select(
        "series_id", "regime", explode_factors
    )
    return restore_series_key(
        centres.join(analysis.metrics, ["series_id", "regime", "factor"])
    )


def three_factor_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit four k-means regimes per market on the market, size and value factors, and return hard-label statistics."""
    settings = {
        "detector": "kmeans",
        "n_regimes": 4,
        "hard_labels": True,
        "in_percent": True,
    }
    table = f"{data_dir}/factor_returns.parquet"
    return own_factor_regimes(
        spark,
        table,
        ["mkt_rf", "smb", "hml"],
        output,
        series_column="series_id",
        **settings,
    )


def bull_bear_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster dates into two regimes by k-means on all stock returns, including each date's distance to its centre."""
    analysis = RegimeAnalysis.of_stocks(
        _load_stock_returns(spark, data_dir), "kmeans", 2
    )
    _write_analysis(analysis, output)
    return with_probability_columns(analysis.labels.drop("series_id"), 2)


def stock_mixture_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None, n_regimes: int = 5
) -> DataFrame:
    """Detect regimes with a Gaussian mixture over all stock returns, and summarize each stock by regime.

    Each regime uses a diagonal covariance matrix, because the full matrix is singular with more stocks than dates.
    """
    analysis = RegimeAnalysis.of_stocks(
        _load_stock_returns(spark, data_dir), "gmm", n_regimes
    )
    _write_analysis(analysis, output)
    occurrence_df = analysis.occurrence.select(
        "regime", "n_dates", "pct_of_total", "first_date", "last_date"
    )
    return (
        analysis.metrics.drop("series_id")
        .withColumnRenamed("factor", "ticker")
        .join(F.broadcast(occurrence_df), "regime")
    )


def market_feature_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None, n_regimes: int = 4
) -> DataFrame:
    """Detect regimes with a Gaussian mixture over the market's dispersion, momentum and range, and label each date."""
    features_df = (
        market_features(_load_stock_returns(spark, data_dir))
        .dropna()
        .selectExpr("0L AS series_id", "*")
    )
    feature_names = {name: name for name in MARKET_FEATURES}
    analysis = RegimeAnalysis.of_series(
        features_df, feature_names, "gmm", n_regimes, tolerance=1e-7
    )
    _write_analysis(analysis, output)
    return with_probability_columns(analysis.labels, n_regimes).drop("series_id")
