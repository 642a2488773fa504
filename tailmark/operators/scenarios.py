"""Historical simulation: the return each current portfolio would have earned on every past date."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.operators.date_slices import (
    TileBlock,
    DateSlices,
    BlockMaskFn,
    build_date_slices,
)
from tailmark.operators.prices import Calendar, price_history, return_history
from tailmark.operators.skew import JoinSide, skew_aware_join, with_row_number
from tailmark.operators.tiles import (
    TileGroup,
    GroupedRows,
    Kernel,
    Tiles,
    Tiling,
    Vectors,
    sum_partial_arrays,
)
from tailmark.runtime import checkpoint, run_concurrently


def build_return_vectors(
    bars: DataFrame, tickers: DataFrame | None = None
) -> tuple[Calendar, Vectors]:
    """Build the calendar and the return vectors used by tiles, optionally restricted to ``tickers``."""
    history = return_history(bars, tickers)
    return history.calendar, Vectors.of(history.rows, ["ticker"], "ret")


def _build_price_vectors(bars: DataFrame) -> tuple[Calendar, Vectors]:
    history = price_history(bars)
    return history.calendar, Vectors.of(history.rows, ["ticker"], "price")


def contributions(portfolio: TileGroup) -> np.ndarray:
    """Return the matrix of weighted returns, with one row per position and one column per date."""
    returns = portfolio.vectors("ret")
    returns *= portfolio.values("weight")[:, None]
    return returns


def portfolio_pnl(portfolio: TileGroup, weighted_returns: np.ndarray) -> np.ndarray:
    """Return total portfolio P&L: precomputed if the portfolio is split, otherwise the sum of its contributions."""
    precomputed_pnl = portfolio.shared_vector("pnl")
    return (
        weighted_returns.sum(axis=0, initial=0.0)
        if precomputed_pnl is None
        else precomputed_pnl
    )


def _pnl_kernel(portfolio: TileGroup):
    yield [0], {"pnl": [portfolio_pnl(portfolio, contributions(portfolio))]}


def _tail_candidate_mask(block: TileBlock) -> np.ndarray:
    """Return a mask of the dates that could be in the tail with or without the position.

    Removing the position raises outcomes at or below ``_cut_off`` by at most its largest loss. A date above that
    bound both with and without the position cannot displace any of them.
    """
    return ~(
        block.sums - np.maximum(block.terms, 0.0)
        > block.numbers["_cut_off"] - block.least
    )


def _contribution_kernel(portfolio: TileGroup):
    yield np.arange(len(portfolio)), {"contribution": contributions(portfolio)}


@dataclass(frozen=True)
class Scenarios:
    """Weighted positions and the return history used to simulate their P&L.

    Both are computed once, so an instance can be reused for any number of risk measures.
    """

    positions: GroupedRows
    calendar: Calendar
    returns: Vectors

    @classmethod
    def build(
        cls,
        positions: DataFrame,
        bars: DataFrame,
        keys: Sequence[str] = ("cik",),
        only_held: bool = False,
    ) -> "Scenarios":
        """Build scenarios from positions that have the portfolio ``keys``, ``ticker`` and a non-null ``weight``.

        A ticker without bars keeps its weight but contributes no P&L. An empty calendar yields no results.
        ``only_held`` skips building history for tickers that are not held, which helps with few portfolios.
        """
        if only_held:
            grouped = GroupedRows.of(positions, keys)
            calendar, returns = build_return_vectors(bars, grouped.rows)
        else:
            grouped, (calendar, returns) = run_concurrently(
                positions.sparkSession,
                lambda: GroupedRows.of(positions, keys),
                lambda: build_return_vectors(bars),
            )
        return cls(
            grouped if calendar else GroupedRows.of(grouped.rows.limit(0), keys),
            calendar,
            returns,
        )

    @property
    def keys(self) -> list[str]:
        return list(self.positions.keys)

    @cached_property
    def tiles(self) -> Tiling:
        return self.positions.tile(len(self.calendar))

    @cached_property
    def split_pnl(self) -> DataFrame:
        """The P&L of portfolios split across tiles, checkpointed so that every part reads the same total."""
        return checkpoint(
            sum_partial_arrays(self._sum(self.tiles.split), self.keys, ["pnl"])
        )

    @cached_property
    def _slices(self) -> DateSlices:
        return build_date_slices(self.returns.table, "ret", len(self.calendar))

    def _sum(self, tiles: Tiles) -> DataFrame:
        if self.returns.is_large:
            return tiles.sums(self._slices, "pnl")
        return tiles.map(_pnl_kernel, [self.returns], "pnl array<double>")

    def pnl(self) -> DataFrame:
        """Return one row per portfolio, with its daily returns in the ``pnl`` array."""
        whole, split = self.tiles
        return self._sum(whole).union(self.split_pnl) if split else self._sum(whole)

    def pnl_by_date(self) -> DataFrame:
        """Return P&L with one row per portfolio and date."""
        return self.calendar.by_date(self.pnl(), self.keys, "pnl")

    def contributions_by_date(self) -> DataFrame:
        """Return each position's ``contribution`` (weight times return) on every date."""
        weighted_returns = self.map_portfolios(
            _contribution_kernel, "contribution array<double>", ["ticker"]
        )
        return self.calendar.by_date(
            weighted_returns.filter("ticker IS NOT NULL"),
            [*self.keys, "ticker"],
            "contribution",
        )

    def map_portfolios(
        self, kernel: Kernel, output_schema: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Apply a kernel to each portfolio, or to each part of a split portfolio along with its total P&L."""
        return reduce(
            DataFrame.union, self._map_apart(kernel, output_schema, keep_cols)
        )

    def map_tails(
        self, kernel: Kernel, output_schema: str, keep_cols: Sequence[str], n_tail: int
    ) -> DataFrame:
        """Like ``map_portfolios``, for a kernel that only reads the ``n_tail + 1`` worst outcomes.

        Those outcomes are exact for the full portfolio and with any one position removed. On dates that cannot
        affect them, a position's return may be passed as 0 and the P&L as infinite.
        """
        return reduce(
            DataFrame.union,
            self.map_tails_apart(kernel, output_schema, keep_cols, n_tail),
        )

    def map_tails_apart(
        self, kernel: Kernel, output_schema: str, keep_cols: Sequence[str], n_tail: int
    ) -> list[DataFrame]:
        """Return the ``map_tails`` results as separate DataFrames: single-tile portfolios, then any split ones."""
        if not self.returns.is_large:
            return self._map_apart(kernel, output_schema, keep_cols)
        return [
            self.map_wanted(
                kernel,
                output_schema,
                keep_cols,
                self.cut_offs(n_tail, is_split),
                _tail_candidate_mask,
                is_split,
                tails_only=True,
            )
            for is_split in ([False, True] if self.tiles.split else [False])
        ]

    def cut_offs(self, n_tail: int, is_split: bool = False) -> DataFrame:
        """Return ``_cut_off``, the next outcome after the ``n_tail`` worst, for single-tile or split portfolios."""
        pnl = self.split_pnl if is_split else self._sum(self.tiles.whole)
        return pnl.selectExpr(*self.keys, f"get(sort_array(pnl), {n_tail}) AS _cut_off")

    def map_wanted(
        self,
        kernel: Kernel,
        output_schema: str,
        keep_cols: Sequence[str],
        metrics: DataFrame,
        mask_fn: BlockMaskFn,
        is_split: bool = False,
        tails_only: bool = False,
    ) -> DataFrame:
        """Apply a kernel to each single-tile portfolio, with its P&L, ``metrics`` and the returns ``mask_fn`` selects.

        If ``is_split`` is set, apply it to each part of a split portfolio instead, along with the total P&L.
        See ``Tiles.map_sums`` for ``tails_only``.
        """
        tiles, total_pnl = (
            (self.tiles.split, self.split_pnl) if is_split else (self.tiles.whole, None)
        )
        tiles = replace(tiles, rows=self.with_figures(tiles.rows, metrics))
        input_cols = ["weight", *metrics.drop(*self.keys).columns]
        return tiles.map_sums(
            kernel,
            self._slices,
            ("pnl", "ret"),
            output_schema,
            keep_cols,
            input_cols,
            mask_fn,
            total_pnl,
            tails_only,
        )

    def with_figures(
        self, df: DataFrame, metrics: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join ``df`` to ``metrics``, which has one row per portfolio. A struct join key makes the join null-safe."""
        join_key = F.struct(*self.keys).alias("_portfolio")
        lookup = JoinSide.measured(metrics.select("*", join_key))
        lookup = lookup._replace(table=lookup.table.drop(*self.keys))
        return skew_aware_join(
            df.select("*", join_key), lookup, ["_portfolio"], "struct(*)", how
        ).drop("_portfolio")

    def _map_apart(
        self, kernel: Kernel, output_schema: str, keep_cols: Sequence[str]
    ) -> list[DataFrame]:
        whole, split = self.tiles
        results = [whole.map(kernel, [self.returns], output_schema, keep_cols)]
        if split:
            results.append(
                split.map(
                    kernel,
                    [self.returns, Vectors.of(self.split_pnl, self.keys, "pnl")],
                    output_schema,
                    keep_cols,
                )
            )
        return results

    def per_portfolio(self, *aggregates: str) -> DataFrame:
        """Evaluate SQL aggregate expressions over each portfolio's positions."""
        return self.positions.rows.groupBy(*self.keys).agg(*map(F.expr, aggregates))

    def number_positions(
        self, position_dfs: Sequence[DataFrame], order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Add a 1-based row number ``place`` within each portfolio to the per-position output of ``map_tails_apart``.

        Only split portfolios are range-partitioned, since that requires several copies of their rows.
        """
        whole, *split = position_dfs
        numbered = with_row_number(
            whole,
            self.keys,
            order_by,
            min(self.positions.largest_group, self.tiles.whole.capacity),
        )
        return reduce(
            DataFrame.union,
            [with_row_number(df, self.keys, order_by) for df in split],
            numbered,
        )


def _value_kernel(portfolio: TileGroup):
    prices = portfolio.vectors("price")
    missing = np.isnan(prices)
    prices[missing] = 0.0
    yield [0], {
        "portfolio_value": [portfolio.values("shares") @ prices],
        "n_missing": [missing.sum(0, dtype=float)],
    }


def compute_value_history(
    positions: DataFrame, bars: DataFrame, keys: Sequence[str] = ("cik",)
) -> DataFrame:
    """Compute the daily value of each portfolio's ``shares`` and the number of positions with a missing price.

    Gaps are not filled. A ticker with no bars is priced at 0 and does not count as missing.
    """
    grouped, (calendar, prices) = run_concurrently(
        positions.sparkSession,
        lambda: GroupedRows.of(positions.select(*keys, "ticker", "shares"), keys),
        lambda: _build_price_vectors(bars),
    )
    array_cols = ["portfolio_value", "n_missing"]

    def compute_values(tiles: Tiles) -> DataFrame:
        output_schema = ", ".join(f"{name} array<double>" for name in array_cols)
        return tiles.map(_value_kernel, [prices], output_schema, reads=["shares"])

    whole, split = grouped.tile(len(calendar))
    values = (
        compute_values(whole).union(
            sum_partial_arrays(compute_values(split), keys, array_cols)
        )
        if split
        else compute_values(whole)
    )
    daily = calendar.by_date(values, keys, *array_cols)
    return daily.selectExpr(
        *keys, "trade_date", "portfolio_value", "CAST(n_missing AS bigint)"
    )
