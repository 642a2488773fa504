"""Closing prices and returns on a shared trading calendar.

A ticker's history is one row holding an array with one element per calendar date. Unlike a long-format table,
the array makes missing dates explicit, and its size depends only on the calendar, not on the data volume.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.conventions import MARKET_INDEX
from tailmark.functions.numbers import as_column, array_literal, finite
from tailmark.operators.skew import skew_aware_join
from tailmark.runtime import checkpoint, run_concurrently, collect_distinct_values

# About 400 years of trading days. This bounds every per-date table that is collected or broadcast.
MAX_DATES = 100_000


@dataclass(frozen=True)
class Calendar:
    """The sorted dates on which at least one ticker has a bar."""

    dates: tuple[datetime.date, ...]

    @classmethod
    def of(cls, bars: DataFrame) -> "Calendar":
        return cls(tuple(collect_distinct_values(bars, "trade_date", MAX_DATES)))

    def __len__(self) -> int:
        return len(self.dates)

    def date_at(self, index: Column | str) -> Column:
        """Return the date at a zero-based calendar index."""
        return F.get(self.as_array(), as_column(index))

    def with_index(self, df: DataFrame) -> DataFrame:
        """Add ``date_index``, the calendar index of each row's ``trade_date``."""
        date_lookup = df.sparkSession.range(0, 1, 1, 1).select(
            F.posexplode(self.as_array())
        )
        return df.join(
            F.broadcast(date_lookup.toDF("date_index", "trade_date")), "trade_date"
        )

    def by_date(
        self, df: DataFrame, keys: Sequence[str], *array_columns: str
    ) -> DataFrame:
        """Explode per-date arrays into rows with the keys, date_index, trade_date and one value per array."""
        exploded = df.select(
            *keys,
            F.posexplode(F.arrays_zip(*array_columns)).alias("date_index", "cell"),
        )
        return exploded.select(
            *keys,
            "date_index",
            self.date_at("date_index").alias("trade_date"),
            "cell.*",
        )

    def as_array(self) -> Column:
        return array_literal(self.dates, "string").cast("array<date>")


@dataclass(frozen=True)
class History:
    """One row per ticker, with per-date arrays aligned to a calendar."""

    calendar: Calendar
    rows: DataFrame

    def by_date(self, *array_columns: str) -> DataFrame:
        return self.calendar.by_date(self.rows, ["ticker"], *array_columns)

    def stocks(self, index_ticker: str = MARKET_INDEX) -> "History":
        """Return this history without the market index."""
        return History(self.calendar, self.rows.filter(F.col("ticker") != index_ticker))

    def returns_of(self, ticker: str) -> DataFrame:
        """Return one ticker's ``ret`` for every date, or all zeros if it has no bars."""
        ticker_history = self.rows.filter(F.col("ticker") == ticker)
        returns = ticker_history.selectExpr(
            f"coalesce(first(ret), array_repeat(0D, {len(self.calendar)})) AS ret"
        )
        return self.calendar.by_date(returns, [], "ret").drop("date_index")

    def checkpointed(self, *array_columns: str) -> "History":
        """Return this history with only the given arrays, checkpointed to avoid recomputation."""
        return History(
            self.calendar, checkpoint(self.rows.select("ticker", *array_columns))
        )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the bar with the highest ``bar_id`` for each ticker and date, even if its close is null."""
    latest = bars.groupBy("ticker", "trade_date").agg(
        F.expr("max_by(close_price, bar_id) AS close_price"),
        F.expr("max(bar_id) AS bar_id"),
    )
    return latest.withColumn("close_price", finite("close_price"))


def _closes_by_ticker(
    bars: DataFrame, tickers: DataFrame | None
) -> tuple[Calendar, DataFrame]:
    """Return the calendar and each ticker's deduplicated finite ``closes`` with their ``date_index``, in date order.

    One shuffle by ticker is enough unless a ticker has far more bars than there are dates. In that case the
    bars are deduplicated first, so that a skewed ticker does not overload a single task.
    """
    build_calendar = partial(Calendar.of, bars)
    if tickers is not None:
        bars = skew_aware_join(
            bars,
            tickers.select("ticker").distinct(),
            ["ticker"],
            spread_by="bar_id",
            how="left_semi",
        )
    max_count_df = bars.groupBy("ticker").count().selectExpr("coalesce(max(count), 0)")
    calendar, [(max_bars_per_ticker,)] = run_concurrently(
        bars.sparkSession, build_calendar, max_count_df.collect
    )
    if max_bars_per_ticker > 2 * len(calendar):
        bars = deduplicate_bars(bars)
    bar = F.struct("date_index", "bar_id", finite("close_price").alias("close_price"))
    by_ticker = calendar.with_index(bars).repartition("ticker").groupBy("ticker")
    bar_arrays = by_ticker.agg(F.sort_array(F.collect_list(bar)).alias("bars"))
    is_superseded = "bar.date_index <=> get(bars, i + 1).date_index"
    closes_expr = f"filter(bars, (bar, i) -> bar.close_price IS NOT NULL AND NOT {is_superseded}) AS closes"
    return calendar, bar_arrays.selectExpr("ticker", closes_expr)


def price_history(
    bars: DataFrame, carry_forward: bool = False, tickers: DataFrame | None = None
) -> History:
    """Build each ticker's daily ``price`` array. Gaps are null, or forward-filled if ``carry_forward`` is set.

    If ``tickers`` is given, only their histories are built, but the calendar is still derived from all bars.
    """
    calendar, closes = _closes_by_ticker(bars, tickers)

    def date_index_sql(close_index: str) -> str:
        return f"coalesce(get(closes, {close_index}).date_index, {len(calendar)})"

    fill_value = "close.close_price" if carry_forward else "double(NULL)"
    leading_nulls = f"array_repeat(double(NULL), {date_index_sql('0')})"
    gap_fill = (
        f"array_repeat({fill_value}, {date_index_sql('i + 1')} - close.date_index - 1)"
    )
    segments = (
        f"transform(closes, (close, i) -> array_prepend({gap_fill}, close.close_price))"
    )
    return History(
        calendar,
        closes.selectExpr(
            "ticker", f"concat({leading_nulls}, flatten({segments})) AS price"
        ),
    )


def return_history(bars: DataFrame, tickers: DataFrame | None = None) -> History:
    """Build each ticker's forward-filled ``price`` and simple return ``ret``, which is 0 where undefined."""
    prices = price_history(bars, carry_forward=True, tickers=tickers)
    ret = F.expr(
        "transform(price, (today, i) -> IF(get(price, i - 1) <> 0, today / price[i - 1] - 1, 0))"
    )
    return History(prices.calendar, prices.rows.withColumn("ret", ret))


def priced_tickers(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``bars`` with an ``is_priced`` flag."""
    return bars.select("ticker").distinct().withColumn("is_priced", F.lit(True))
