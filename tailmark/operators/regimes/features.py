"""Input features for regime detectors: one row per ``series_id`` and ``trade_date`` with a feature array ``z``."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.numbers import safe_stddev
from tailmark.operators.prices import History
from tailmark.operators.skew import JoinSide

# Feature name -> (daily cross-sectional aggregate, rolling mean window in trading days).
MARKET_FEATURES = {
    "volatility": ("stddev_samp(ret)", 20),
    "momentum": ("avg(ret)", 60),
    "drawdown": ("max(ret) - min(ret)", 30),
}


def fit_scaling(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Compute per-series column means (``center``) and standard deviations (``sample_scale``, ``population_scale``)."""
    return df.groupBy("series_id").agg(
        F.array(*map(F.avg, columns)).alias("center"),
        F.array(*[safe_stddev(name) for name in columns]).alias("sample_scale"),
        F.array(*[safe_stddev(name, sample=False) for name in columns]).alias(
            "population_scale"
        ),
    )


def with_scaling(df: DataFrame, scaling: DataFrame) -> DataFrame:
    """Inner join the scaling parameters on ``series_id``, dropping series that have none."""
    scaling_params = scaling.select(
        "series_id", "center", "sample_scale", "population_scale"
    )
    return df.join(JoinSide.of(scaling_params).table, "series_id")


def z_score_array(columns: Collection[str], sample: bool = True) -> Column:
    """Build an array of z-scores from the output of ``with_scaling``. A constant column gives 0."""
    scale_column = "sample_scale" if sample else "population_scale"
    z_score_exprs = (
        f"coalesce(try_divide({name} - center[{i}], {scale_column}[{i}]), 0)"
        for i, name in enumerate(columns)
    )
    return F.expr(f"array({', '.join(z_score_exprs)})")


def standardize(
    df: DataFrame, columns: Collection[str], scaling: DataFrame, sample: bool = True
) -> DataFrame:
    """Return series_id, trade_date and the standardized columns as the array ``z``."""
    return with_scaling(df, scaling).select(
        "series_id", "trade_date", z_score_array(columns, sample).alias("z")
    )


def market_features(history: History) -> DataFrame:
    """Compute three rolling market-wide features per date, starting once all windows are full.

    Daily aggregates are exploded to every date whose window includes them, which avoids a single-partition sort.
    """
    n_dates = len(history.calendar)
    max_window = max(window for _, window in MARKET_FEATURES.values())
    daily_aggs = [
        F.expr(f"{agg_sql} AS {name}") for name, (agg_sql, _) in MARKET_FEATURES.items()
    ]
    daily = history.by_date("ret").groupBy("date_index").agg(*daily_aggs)
    exploded = daily.selectExpr("*", f"explode(sequence(0, {max_window - 1})) AS age")
    full_windows = exploded.withColumn("today", F.expr("date_index + age")).filter(
        f"today BETWEEN {max_window - 1} AND {n_dates - 1}"
    )
    rolling_means = [
        F.expr(f"avg({name}) FILTER (WHERE age < {window}) AS {name}")
        for name, (_, window) in MARKET_FEATURES.items()
    ]
    return full_windows.groupBy(
        history.calendar.date_at("today").alias("trade_date")
    ).agg(*rolling_means)


def return_quantiles(
    history: History, quantiles: Sequence[float], rank_error: float = 0.005
) -> DataFrame:
    """Compute ``n_tickers`` and approximate return ``quantiles`` per date, with rank error at most ``rank_error``."""
    approx_quantiles = F.percentile_approx(
        "ret", list(quantiles), round(5 / rank_error)
    ).alias("quantiles")
    return (
        history.by_date("ret")
        .groupBy("trade_date")
        .agg(F.count("*").alias("n_tickers"), approx_quantiles)
    )
