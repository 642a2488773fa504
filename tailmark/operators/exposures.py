"""Daily style exposures per stock: size, momentum, volatility and market beta.

Windows are row-based over the shared calendar, so they run on a dense grid with one row per ticker and date.
Each ticker's window partition is therefore bounded by the calendar length.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.conventions import MARKET_INDEX, STYLE_FACTORS, TRADING_DAYS
from tailmark.functions.numbers import finite, null_as_zero
from tailmark.operators.prices import price_history
from tailmark.runtime import spread

# Number of most recent trading days excluded from momentum.
MOMENTUM_SKIP = 21

# Floating-point noise threshold: absolute for the standard deviation of log returns,
# and relative to the raw sum of squares for a centered sum of squares.
_NOISE_TOLERANCE = 1e-14


def build_return_grid(
    bars: DataFrame, lookback: int = TRADING_DAYS, skip: int = MOMENTUM_SKIP
) -> DataFrame:
    """Build one row per ticker and date with two log returns, each null unless both of its prices are positive.

    ``ret`` is the return since the previous date. The momentum ``mom12m`` is the return over the
    ``lookback`` trading days ending ``skip`` trading days ago.
    """

    def log_return_sql(end_lag: int, start_lag: int) -> str:
        start, end = (
            f"get(price, date_index - {offset})" for offset in (start_lag, end_lag)
        )
        return f"IF({start} > 0, ln({end} / {start}), NULL)"

    history = price_history(bars).checkpointed("price")
    dates = F.posexplode(history.calendar.as_array()).alias("date_index", "trade_date")
    returns = [
        f"{log_return_sql(0, 1)} AS ret",
        f"{log_return_sql(skip, skip + lookback)} AS mom12m",
    ]
    return (
        spread(history.rows, "ticker")
        .select("*", dates)
        .selectExpr("ticker", "date_index", "trade_date", *returns)
    )


def with_market_return(grid: DataFrame, index_ticker: str = MARKET_INDEX) -> DataFrame:
    """Return the stock rows with the index return as ``market_ret``.

    The index has only one row per date, so it is broadcast.
    """
    is_index = F.col("ticker") == index_ticker
    market_returns = grid.filter(is_index).selectExpr("date_index", "ret AS market_ret")
    return grid.filter(~is_index).join(
        F.broadcast(market_returns), "date_index", "left"
    )


def filter_complete_dates(
    grid: DataFrame, index_ticker: str = MARKET_INDEX
) -> DataFrame:
    """Like ``with_market_return``, but keep only dates on which every ticker, including the index, has a return."""
    is_index = F.col("ticker") == index_ticker
    dates = grid.groupBy("date_index").agg(
        F.expr("every(ret IS NOT NULL) AS is_complete"),
        F.max(F.when(is_index, F.col("ret"))).alias("market_ret"),
    )
    complete_dates = dates.filter("is_complete AND market_ret IS NOT NULL").drop(
        "is_complete"
    )
    return grid.filter(~is_index).join(F.broadcast(complete_dates), "date_index")


def with_size_exposure(df: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Add ``size_exposure``, the log of the ticker's maximum market cap, or 0 if it has none."""
    sizes = market_caps.groupBy("ticker").agg(
        F.ln(F.max(finite("mkt_cap"))).alias("size_exposure")
    )
    return df.join(sizes, "ticker", "left").withColumn(
        "size_exposure", null_as_zero("size_exposure")
    )


class RollingStatistic(NamedTuple):
    """A per-ticker statistic over ``window`` rows, ending ``delay`` rows before the current row.

    ``terms`` maps names to the SQL expressions to sum. ``columns`` maps output columns to SQL expressions, in which
    a term's name refers to its window sum and ``all_NAME`` to its cumulative sum.
    """

    window: int
    delay: int
    terms: Mapping[str, str]
    columns: Mapping[str, str]


def volatility(window: int = 60) -> RollingStatistic:
    """Define ``vol60``, the annualized standard deviation of the last ``window`` returns, including the current one.

    It is null if any return is missing. It is computed directly over the window frame, because with cumulative
    sums of squares one bad tick would degrade the precision of all later windows.
    """
    frame = (
        f"OVER (PARTITION BY ticker ORDER BY date_index ROWS {window - 1} PRECEDING)"
    )
    stddev = f"stddev_samp(ret) {frame}"
    annualized = f"IF(n_returns = {window}, IF({stddev} > {_NOISE_TOLERANCE}, sqrt({TRADING_DAYS}) * {stddev}, 0), NULL)"
    return RollingStatistic(
        window, 0, {"n_returns": "int(ret IS NOT NULL)"}, {"vol60": annualized}
    )


def beta(min_fraction: float = 1.0, window: int = TRADING_DAYS) -> RollingStatistic:
    """Define ``beta``, the rolling slope of ``ret`` on ``market_ret``, and ``n_obs``, the count of non-null pairs.

    The window excludes the current row. Both are null until a full window of dates has elapsed and whenever it is
    less than ``min_fraction`` complete. The slope is also null if the market return is constant.
    """
    x = "IF(ret IS NULL, NULL, market_ret)"
    y = "IF(market_ret IS NULL, NULL, ret)"
    terms = {
        "n_pairs": f"int({x} IS NOT NULL)",
        "x": x,
        "y": y,
        "xx": f"{x} * market_ret",
        "xy": "market_ret * ret",
    }
    has_min_obs = f"date_index > {window} AND n_pairs >= {max(math.ceil(min_fraction * window), 1)}"
    centered_xx = "(xx - x * x / n_pairs)"
    slope = f"IF({centered_xx} > {_NOISE_TOLERANCE} * all_xx, (xy - x * y / n_pairs) / {centered_xx}, NULL)"
    return RollingStatistic(
        window,
        1,
        terms,
        {
            "beta": f"IF({has_min_obs}, {slope}, NULL)",
            "n_obs": f"IF({has_min_obs}, int(n_pairs), NULL)",
        },
    )


def with_rolling_statistics(
    grid: DataFrame, *statistics: RollingStatistic
) -> DataFrame:
    """Add rolling statistics to the grid.

    Spark re-aggregates a sliding frame for every row, so window sums are computed as differences of cumulative
    sums, whose cost is independent of the window size.
    """
    window_spec = "PARTITION BY ticker ORDER BY date_index"

    def lagged_sum(name: str, offset: int) -> str:
        return (
            f"coalesce(lag(all_{name}, {offset}) OVER ({window_spec}), 0)"
            if offset
            else f"all_{name}"
        )

    cumulative_sums, window_sums, outputs = [], [], []
    for window, delay, terms, columns in statistics:
        cumulative_sums += [
            f"sum({term}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS all_{name}"
            for name, term in terms.items()
        ]
        window_sums += [
            f"{lagged_sum(name, delay)} - {lagged_sum(name, delay + window)} AS {name}"
            for name in terms
        ]
        outputs += [f"{expr} AS {name}" for name, expr in columns.items()]
    return (
        grid.selectExpr("*", *cumulative_sums)
        .selectExpr("*", *window_sums)
        .selectExpr(*grid.columns, *outputs)
    )


def compute_per_ticker_exposures(
    bars: DataFrame, market_caps: DataFrame, min_fraction: float = 0.8
) -> DataFrame:
    """Compute all four daily exposures from each stock's own history, with nulls where it is too short."""
    stocks = with_rolling_statistics(
        with_market_return(build_return_grid(bars)), volatility(), beta(min_fraction)
    )
    return with_size_exposure(stocks, market_caps).select(
        "trade_date", "ticker", *STYLE_FACTORS
    )


def build_regression_panel(bars: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Build a panel of returns and all four exposures on complete dates, dropping rows with missing values.

    Size comes from an undated snapshot and volatility includes the same-day return. Because of this look-ahead
    bias, the panel can explain returns but must not be used to forecast them.
    """
    stocks = with_rolling_statistics(
        filter_complete_dates(build_return_grid(bars)), volatility(), beta()
    )
    return (
        with_size_exposure(stocks, market_caps)
        .select("trade_date", "ticker", "ret", *STYLE_FACTORS)
        .dropna()
    )
