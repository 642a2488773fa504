"""What-if analysis: the impact of hypothetical trades on a portfolio's value at risk."""

from dataclasses import replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailmark.functions.numbers import finite, null_as_zero
from tailmark.operators.attribution import leave_one_out_var
from tailmark.operators.date_slices import TileBlock
from tailmark.operators.scenarios import Scenarios, contributions, portfolio_pnl
from tailmark.operators.skew import JoinSide, skew_aware_join, top_rows
from tailmark.operators.tiles import TileGroup, GroupedRows, Kernel, Tiles, Vectors
from tailmark.operators.var import DEFAULT_LEVEL, tail_size
from tailmark.runtime import checkpoint, run_concurrently

# Minimum increase in signed VaR required to justify removing a position.
MIN_GAIN = 1e-12

# Pruning heuristics. A portfolio has fewer than MAX_CANDIDATES removal candidates, each with a worst-day loss of at
# least CANDIDATE_SHARE times that of the last expected removal. VaR is expected to overshoot its target by at most
# OVERSHOOT times the riskiest position's share. All three affect only performance, never the result.
MAX_CANDIDATES = 5000
CANDIDATE_SHARE = 0.05
OVERSHOOT = 1.5

_BEFORE_AND_AFTER = "baseline_var double, scenario_var double"
_STEP = "step_no int, var_after double, reached boolean"
_CHANGE = "scenario_var - baseline_var AS var_change"


def _var(pnl: np.ndarray, n_tail: int) -> np.ndarray:
    return np.partition(pnl, n_tail, axis=-1)[..., n_tail].copy()


def _to_returns(amounts: np.ndarray, totals: np.ndarray | float) -> np.ndarray:
    """Divide amounts by their totals to get returns. A zero total has no weights, so its return is 0."""
    return np.divide(amounts, totals, out=np.zeros_like(amounts), where=totals != 0)


def single_trade_effects(
    positions: DataFrame,
    bars: DataFrame,
    trades: DataFrame,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Compute VaR before and after each trade, applied independently to its filer's positions.

    A trade changes every weight but adds only one term to the dollar P&L. That P&L is computed once
    per portfolio, so each trade costs one pass over the dates regardless of portfolio size.
    """
    dollar_scenarios = Scenarios.build(
        positions.withColumn("weight", null_as_zero("market_value")), bars
    )
    n_dates = len(dollar_scenarios.calendar)
    n_tail = tail_size(level, n_dates)

    def kernel(filer: TileGroup):
        dollar_pnl = filer.shared_vector("pnl")
        total_value = filer.values("total_value")[0]
        amounts = filer.values("amount")[:, None]
        scenario_returns = _to_returns(
            dollar_pnl + amounts * filer.vectors("ret"), total_value + amounts
        )
        baseline_var = np.full(
            len(filer), _var(_to_returns(dollar_pnl, total_value), n_tail)
        )
        yield np.arange(len(filer)), {
            "baseline_var": baseline_var,
            "scenario_var": _var(scenario_returns, n_tail),
        }

    amounts = trades.select(
        "trade_id",
        "cik",
        "ticker",
        null_as_zero(finite(F.expr("shares * price"))).alias("amount"),
    )
    totals = dollar_scenarios.per_portfolio(
        "coalesce(max(total_value), 0) AS total_value"
    )
    trades_by_filer, pnl = run_concurrently(
        trades.sparkSession,
        lambda: GroupedRows.of(
            skew_aware_join(
                amounts, totals, ["cik"], spread_by="trade_id", how="inner"
            ),
            ["cik"],
        ),
        lambda: Vectors.of(dollar_scenarios.pnl(), ["cik"], "pnl"),
    )
    tables = [dollar_scenarios.returns, pnl]
    map_kwargs = {"keep": ["trade_id", "ticker"], "reads": ["amount", "total_value"]}
    effects = [
        tiles.map(kernel, tables, _BEFORE_AND_AFTER, **map_kwargs)
        for tiles in trades_by_filer.tile(n_dates)
        if tiles
    ]
    return reduce(DataFrame.union, effects).selectExpr("*", _CHANGE)


def sale_effects(
    scenarios: Scenarios, sales: DataFrame, case_col: str, level: float = DEFAULT_LEVEL
) -> DataFrame:
    """Compute VaR before and after liquidating a list of positions, leaving the other weights unchanged.

    ``sales`` contains the list ID in ``case_col``, the portfolio keys and ``ticker``. A ticker that is null
    or not held has no effect. Lists for unknown portfolios are dropped.
    """
    keys = scenarios.keys
    n_dates = len(scenarios.calendar)
    n_tail = tail_size(level, n_dates)

    def kernel(sale: TileGroup):
        pnl = sale.shared_vector("pnl")
        weights = sale.values("weight")
        if pnl is not None:
            is_held = ~np.isnan(weights)
            baseline_var = _var(pnl, n_tail)
            scenario_var = _var(pnl - contributions(sale)[is_held].sum(axis=0), n_tail)
            yield [0], {
                "n_sold": [is_held.sum()],
                "baseline_var": [baseline_var],
                "scenario_var": [scenario_var],
            }

    weights = scenarios.positions.rows.select(*keys, "ticker", "weight")
    distinct_sales = sales.select(case_col, *keys, "ticker").distinct()
    sales_by_case, pnl = run_concurrently(
        sales.sparkSession,
        lambda: GroupedRows.of(
            skew_aware_join(
                distinct_sales,
                weights,
                [*keys, "ticker"],
                spread_by=case_col,
                costly=True,
            ),
            [case_col, *keys],
        ),
        lambda: Vectors.of(scenarios.pnl(), keys, "pnl"),
    )
    tiles, _ = sales_by_case.tile(n_dates, may_split=False)
    return tiles.map(
        kernel, [scenarios.returns, pnl], f"n_sold int, {_BEFORE_AND_AFTER}"
    ).selectExpr("*", _CHANGE)


def compute_var_reduction_steps(
    scenarios: Scenarios,
    reduction: float = 0.2,
    max_trades: int = 10,
    level: float = DEFAULT_LEVEL,
) -> DataFrame:
    """Remove each portfolio's riskiest position, again and again, until VaR has fallen by ``reduction``.

    One row per removal: step_no, ticker, var_after and whether the target is ``reached``.

    No removal raises VaR by more than the position's greatest loss. So among many tickers only the likely removals
    get their returns at first, on the dates that could enter the tail. The steps stand if nothing that was left out
    could have changed them. The other portfolios are done again with all their positions and dates.
    """
    if not scenarios.returns.is_large:
        return _reduce_over_all_positions(scenarios, reduction, max_trades, level)
    keys = scenarios.keys
    steps = checkpoint(_reduce_over_candidates(scenarios, reduction, max_trades, level))
    verified_steps = steps.filter("step_no > 0")
    unverified_keys = steps.filter("step_no = 0").select(*keys)
    positions = scenarios.positions.rows.select(*keys, "ticker", "weight")
    fallback_positions = GroupedRows.of(
        scenarios.with_figures(positions, unverified_keys, "left_semi"), keys
    )
    if not fallback_positions.n_rows:
        return verified_steps
    return verified_steps.union(
        _reduce_over_all_positions(
            replace(scenarios, positions=fallback_positions),
            reduction,
            max_trades,
            level,
        )
    )


def _compute_pruning_bounds(
    position_losses: DataFrame, keys: list[str], reduction: float, max_trades: int
) -> DataFrame:
    """Return each portfolio's largest non-candidate ``loss`` (``rest``) and the ``share`` of its largest loss."""
    window = Window.partitionBy(*keys)
    loss = F.col("loss")
    rank = F.col("place")
    preceding_loss = F.sum(loss).over(window.orderBy(rank)) - loss
    is_expected_removal = (rank <= max_trades) & (
        preceding_loss <= reduction * F.sum(loss).over(window)
    )
    loss_threshold = CANDIDATE_SHARE * F.min(F.when(is_expected_removal, loss)).over(
        window
    )
    ranked = top_rows(position_losses, keys, [loss.desc()], MAX_CANDIDATES)
    flagged = ranked.withColumn(
        "is_other", (rank == MAX_CANDIDATES) | (loss < loss_threshold)
    )
    return flagged.groupBy(*keys).agg(
        F.expr("max(IF(is_other, loss, 0)) AS rest"),
        F.expr("max(loss) / sum(loss) AS share"),
    )


def _below_ceiling_mask(block: TileBlock) -> np.ndarray:
    """Select candidates' returns on dates where removing any of them could leave P&L at or below ``ceiling``."""
    is_candidate = -block.least > block.numbers["rest"]
    pnl_lower_bound = block.sums - block.summed(
        np.maximum(block.terms, 0.0) * is_candidate
    )
    return is_candidate & ~(pnl_lower_bound > block.numbers["ceiling"])


def _make_verified_steps_kernel(
    reduction: float, max_trades: int, n_tail: int
) -> Kernel:
    """Build a kernel that yields a portfolio's steps, or one sentinel step 0 if pruned data could change them."""

    def compute_steps(portfolio: TileGroup) -> list | None:
        if (pnl := portfolio.shared_vector("pnl")) is None or not np.isfinite(
            pnl
        ).all():
            return None
        position_pnl = contributions(portfolio)
        var = _var(pnl, n_tail)
        candidate_indices = np.union1d(np.flatnonzero(position_pnl.any(axis=1)), [0])
        position_pnl = position_pnl[candidate_indices]
        max_pruned_loss = portfolio.values("rest")[0]
        ceiling = portfolio.values("ceiling")[0]
        residual_pnl = pnl - position_pnl.sum(axis=0)
        target = min((1 - reduction) * var, 0.0)
        steps = []
        while len(steps) < max_trades and var < target:
            best_index, var_after = _find_best_removal(pnl, position_pnl, n_tail)
            if not (
                var_after <= ceiling
                and (max_pruned_loss == 0 or var_after > var + max_pruned_loss)
            ):
                return None
            if var_after - var < MIN_GAIN:
                break
            steps.append(
                (
                    candidate_indices[best_index],
                    len(steps) + 1,
                    var_after,
                    var_after >= target,
                )
            )
            position_pnl[best_index] = 0.0
            pnl = residual_pnl + position_pnl.sum(axis=0)
            var = var_after
        return steps

    def kernel(portfolio: TileGroup):
        steps = compute_steps(portfolio)
        for row_index, step_no, var_after, reached in (
            [(0, 0, np.nan, False)] if steps is None else steps
        ):
            yield [row_index], {
                "step_no": [step_no],
                "var_after": [var_after],
                "reached": [reached],
            }

    return kernel


def _reduce_over_candidates(
    scenarios: Scenarios, reduction: float, max_trades: int, level: float
) -> DataFrame:
    """Run the greedy search over removal candidates only. A split portfolio's candidates fit in a single tile."""
    keys = scenarios.keys
    n_dates = len(scenarios.calendar)
    n_tail = tail_size(level, n_dates)
    return_bounds = scenarios.returns.table.selectExpr(
        "ticker", "array_min(ret) AS low", "array_max(ret) AS high"
    )
    return_bounds = JoinSide.measured(return_bounds)

    def compute_max_losses(rows: DataFrame) -> DataFrame:
        joined = skew_aware_join(
            rows.select(*keys, "ticker", "weight"),
            return_bounds,
            ["ticker"],
            spread_by=keys[0],
            how="inner",
        )
        return joined.withColumn(
            "loss", F.expr("greatest(-weight * low, -weight * high)")
        ).filter("loss > 0")

    pruning_bounds = checkpoint(
        _compute_pruning_bounds(
            compute_max_losses(scenarios.positions.rows), keys, reduction, max_trades
        )
    )
    ceiling = F.col("_cut_off") * (1 - reduction - OVERSHOOT * F.col("share"))
    thresholds = scenarios.with_figures(
        pruning_bounds, scenarios.cut_offs(n_tail)
    ).select(*keys, "rest", ceiling.alias("ceiling"))
    kernel = _make_verified_steps_kernel(reduction, max_trades, n_tail)
    steps = scenarios.map_wanted(
        kernel, _STEP, ["ticker"], thresholds, _below_ceiling_mask
    )
    if split_tiles := scenarios.tiles.split:
        top_losses = top_rows(
            compute_max_losses(split_tiles.rows),
            keys,
            [F.desc("loss"), "ticker"],
            MAX_CANDIDATES,
        )
        max_pruned_loss = F.expr(f"max(IF(place = {MAX_CANDIDATES}, loss, 0))").over(
            Window.partitionBy(*keys)
        )
        candidates = GroupedRows.of(
            top_losses.withColumns({"rest": max_pruned_loss, "ceiling": F.lit(np.inf)}),
            keys,
        )
        tables = [scenarios.returns, Vectors.of(scenarios.split_pnl, keys, "pnl")]
        tiles, _ = candidates.tile(n_dates, may_split=False)
        steps = steps.union(
            tiles.map(kernel, tables, _STEP, ["ticker"], ["weight", "rest", "ceiling"])
        )
    return steps.select(*keys, "step_no", "ticker", "var_after", "reached")


def _reduce_over_all_positions(
    scenarios: Scenarios, reduction: float, max_trades: int, level: float
) -> DataFrame:
    """Run the greedy search without pruning, in one task if the portfolio fits a tile, else one Spark job per step."""
    n_tail = tail_size(level, len(scenarios.calendar))

    def kernel(portfolio: TileGroup):
        position_pnl = contributions(portfolio)
        pnl = portfolio_pnl(portfolio, position_pnl)
        var = _var(pnl, n_tail)
        target = min((1 - reduction) * var, 0.0)
        for step_no in range(1, max_trades + 1):
            if var >= target:
                return
            best_index, var_after = _find_best_removal(pnl, position_pnl, n_tail)
            if var_after - var < MIN_GAIN:
                return
            yield [best_index], {
                "step_no": [step_no],
                "var_after": [var_after],
                "reached": [var_after >= target],
            }
            position_pnl[best_index] = 0.0
            pnl = portfolio_pnl(portfolio, position_pnl)
            var = var_after

    unsplit_tiles, split_tiles = scenarios.tiles
    steps = [unsplit_tiles.map(kernel, [scenarios.returns], _STEP, ["ticker"])]
    if split_tiles:
        steps += _reduce_split_portfolios(
            scenarios, split_tiles, reduction, max_trades, n_tail
        )
    return reduce(DataFrame.unionByName, steps).select(
        *scenarios.keys, "step_no", "ticker", "var_after", "reached"
    )


def _find_best_removal(
    pnl: np.ndarray, position_pnl: np.ndarray, n_tail: int
) -> tuple[int, float]:
    """Return the index of the first position whose removal maximises signed VaR, and the resulting VaR."""
    var_after = leave_one_out_var(pnl, position_pnl, n_tail)
    best_index = int(var_after.argmax())
    return best_index, var_after[best_index]


def _make_best_removal_kernel(n_tail: int) -> Kernel:
    def kernel(group: TileGroup):
        pnl = group.shared_vector("pnl")
        if pnl is None:
            return
        position_pnl = contributions(group)
        best_index, var_after = _find_best_removal(pnl, position_pnl, n_tail)
        if var_after - _var(pnl, n_tail) >= MIN_GAIN:
            yield [best_index], {
                "var_after": [var_after],
                "pnl": [pnl - position_pnl[best_index]],
            }

    return kernel


def _reduce_split_portfolios(
    scenarios: Scenarios, tiles: Tiles, reduction: float, max_trades: int, n_tail: int
) -> list[DataFrame]:
    """At each step, find a portfolio's best removal within each tile, then apply the best one across its tiles."""
    keys = scenarios.keys
    target = (1 - reduction) * F.expr(f"sort_array(pnl)[{n_tail}]")
    pending = scenarios.split_pnl.withColumn("target", target).filter(
        f"sort_array(pnl)[{n_tail}] < least(target, 0)"
    )
    steps: list[DataFrame] = []
    while len(steps) < max_trades and not pending.isEmpty():
        remaining_positions = tiles.rows
        if steps:
            removed_positions = reduce(DataFrame.union, steps).select(*keys, "ticker")
            remaining_positions = remaining_positions.join(
                removed_positions, [*keys, "ticker"], "left_anti"
            )
        tables = [scenarios.returns, Vectors.of(pending, keys, "pnl")]
        best_per_tile = replace(tiles, rows=remaining_positions).map(
            _make_best_removal_kernel(n_tail),
            tables,
            "var_after double, pnl array<double>",
            ["ticker"],
        )
        best_per_portfolio = best_per_tile.groupBy(*keys).agg(
            F.expr(
                "min_by(struct(ticker, var_after, pnl), (-var_after, ticker)) AS best"
            )
        )
        removals = best_per_portfolio.join(pending.drop("pnl"), keys)
        removals = checkpoint(
            removals.selectExpr(
                *keys, "best.*", "target", "best.var_after >= target AS reached"
            )
        )
        steps.append(
            removals.selectExpr(
                *keys, "ticker", f"{len(steps) + 1} AS step_no", "var_after", "reached"
            )
        )
        pending = removals.filter("NOT reached").select(*keys, "pnl", "target")
    return steps
