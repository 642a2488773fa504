"""Change detection for the exposure panel, so that an incremental refresh recomputes only the affected dates.

A date's rows depend only on the closing prices in its lookback windows and on the market caps. Prices are hashed to
one digest per date, and a panel date's *version* is a hash of the digests in its windows. A late-arriving bar that
completes an earlier date shifts later windows, and so changes their versions too.
"""

import datetime
import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.conventions import MARKET_INDEX, TRADING_DAYS
from tailmark.functions.dates import is_in_dates
from tailmark.operators.exposures import (
    MOMENTUM_SKIP,
    build_regression_panel,
    with_size_exposure,
)
from tailmark.operators.prices import MAX_DATES, deduplicate_bars
from tailmark.runtime import run_concurrently


class DateDigest(NamedTuple):
    """Hashes of one date's raw ``bars`` and of its valid deduplicated ``closes``, plus the count of those closes."""

    bars: int
    closes: int
    n_priced: int


@dataclass(frozen=True)
class PanelWindows:
    """The panel's inputs, their per-date ``digests``, and each panel date's version and lookback start date."""

    bars: DataFrame
    market_caps: DataFrame
    digests: dict[datetime.date, DateDigest]
    versions: dict[datetime.date, str]
    first_needed: dict[datetime.date, datetime.date]

    @classmethod
    def of(
        cls,
        bars: DataFrame,
        market_caps: DataFrame,
        cached_digests: Mapping[datetime.date, DateDigest] | None = None,
    ) -> "PanelWindows":
        """Compute digests and versions. Only bars on dates that differ from ``cached_digests`` are shuffled."""
        tickers = with_size_exposure(bars.select("ticker").distinct(), market_caps)
        has_index = F.some(F.col("ticker") == MARKET_INDEX)
        universe_stats = tickers.agg(
            F.count("*"), has_index, F.bit_xor(F.xxhash64("ticker", "size_exposure"))
        )
        digests, [(n_tickers, has_index, size_hash)] = run_concurrently(
            bars.sparkSession,
            lambda: _compute_date_digests(bars, cached_digests or {}),
            universe_stats.collect,
        )
        dates = sorted(digests)
        close_hashes = [digests[date].closes for date in dates]
        is_fully_priced = [
            has_index and digests[date].n_priced == n_tickers for date in dates
        ]
        complete_indices = [
            i
            for i in range(1, len(dates))
            if is_fully_priced[i - 1] and is_fully_priced[i]
        ]
        versions, lookback_starts = {}, {}
        for window_start, i in enumerate(complete_indices[TRADING_DAYS:]):
            window = complete_indices[window_start : window_start + TRADING_DAYS + 1]
            required_indices = [
                i - MOMENTUM_SKIP,
                i - MOMENTUM_SKIP - TRADING_DAYS,
                *window,
                *(t - 1 for t in window),
            ]
            if min(required_indices) >= 0:
                hash_input = repr(
                    [size_hash, *(close_hashes[t] for t in required_indices)]
                )
                versions[dates[i]] = hashlib.blake2b(
                    hash_input.encode(), digest_size=8
                ).hexdigest()
                lookback_starts[dates[i]] = dates[min(required_indices)]
        return cls(bars, market_caps, digests, versions, lookback_starts)

    def panel(self, dates: Sequence[datetime.date]) -> DataFrame:
        """Build the panel rows for ``dates``, reading only the bars in their lookback windows."""
        lookback_bars = self.bars.filter(self._covering(dates))
        return build_regression_panel(lookback_bars, self.market_caps).filter(
            is_in_dates("trade_date", dates)
        )

    def _covering(self, dates: Sequence[datetime.date]) -> Column:
        intervals: list[list[datetime.date]] = []
        for date in sorted(dates):
            if intervals and self.first_needed[date] <= intervals[-1][1]:
                intervals[-1][1] = date
            else:
                intervals.append([self.first_needed[date], date])
        return reduce(
            or_,
            (F.col("trade_date").between(*interval) for interval in intervals),
            F.lit(False),
        )


def _compute_date_digests(
    bars: DataFrame, cached: Mapping[datetime.date, DateDigest]
) -> dict[datetime.date, DateDigest]:
    hashes_df = bars.groupBy("trade_date").agg(
        F.bit_xor(F.xxhash64("bar_id", "ticker", "close_price"))
    )
    hashes = dict(hashes_df.limit(MAX_DATES + 1).collect())
    if len(hashes) > MAX_DATES:
        raise ValueError(f"The bars have more than {MAX_DATES} dates.")
    digests = {
        date: cached[date]
        for date, digest in hashes.items()
        if date in cached and cached[date].bars == digest
    }
    if changed_dates := sorted(hashes.keys() - digests.keys()):
        closes = deduplicate_bars(bars.filter(is_in_dates("trade_date", changed_dates)))
        close_hash = F.when(
            F.col("close_price") > 0, F.xxhash64("ticker", "close_price")
        )
        for date, digest, n_priced in (
            closes.groupBy("trade_date")
            .agg(F.bit_xor(close_hash), F.count(close_hash))
            .collect()
        ):
            digests[date] = DateDigest(hashes[date], digest or 0, n_priced)
    return digests
