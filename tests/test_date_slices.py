"""Tests that date slicing gives the same risk results with little replication when returns are too large to broadcast."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tailmark.operators import (
    attribution,
    date_slices,
    skew,
    tail_structure,
    tiles,
    var,
    what_if,
)
from tailmark.operators.scenarios import Scenarios
from tailmark.plans.what_if import trade_comparison
from tests.comparison import assert_same_rows, run_sql
from tests.rows import bars, create_df, collect_as_dict, collect_sorted_rows
from tests.test_jobs_match_sql import JOBS, get_reference_sql

N_DATES = 200


@pytest.fixture(scope="module")
def broadcast(spark) -> Scenarios:
    """Build broadcast scenarios with long, short and unpriced positions, skewed weights and little ticker overlap."""
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.01, N_DATES) * rng.normal(1, 0.7, (300, 1)) + rng.normal(
        0, 0.01, (300, N_DATES)
    )
    closes = {
        f"T{n}": series.tolist()
        for n, series in enumerate(100 * np.cumprod(1 + returns, axis=1))
    }
    positions = [("unpriced", "X", 1.0), ("unnamed", None, 0.0)]
    for cik, n_positions in enumerate([1, 2, 3, 5, *[40] * 20]):
        sizes = rng.lognormal(0, 1.5, n_positions) * rng.choice(
            [1, -1], n_positions, p=[0.85, 0.15]
        )
        tickers = rng.choice(310, n_positions, replace=False)
        positions += [
            (str(cik), f"T{n}", weight)
            for n, weight in zip(tickers, sizes / np.abs(sizes).sum())
        ]
    scenarios = Scenarios.build(
        create_df(spark, "cik string, ticker string, weight double", positions),
        bars(spark, **closes),
    )
    assert scenarios.returns.is_broadcast
    return scenarios


@pytest.fixture
def sliced(broadcast) -> Scenarios:
    return replace(broadcast, returns=replace(broadcast.returns, is_broadcast=False))


@pytest.fixture
def n_copies(monkeypatch):
    """Return a function that counts the full return histories shuffled to tiles."""
    original_supply = tiles._shuffled_supply
    shuffled_dfs = []

    def supply_spy(rows, vectors):
        shuffled_dfs.append(original_supply(rows, vectors))
        return shuffled_dfs[-1]

    monkeypatch.setattr(tiles, "_shuffled_supply", supply_spy)
    return lambda: sum(df.filter("kind = 'ret'").count() for df in shuffled_dfs)


@pytest.fixture
def stored_by(monkeypatch):
    """Return a function that records a module's subsequent checkpoints in a list of DataFrames."""

    def track_checkpoints(module) -> list:
        original_checkpoint = module.checkpoint
        checkpoints = []

        def checkpoint_spy(df):
            checkpoints.append(checkpointed_df := original_checkpoint(df))
            return checkpointed_df

        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
        return checkpoints

    return track_checkpoints


@pytest.fixture
def sent(monkeypatch) -> list:
    """Record the pair of DataFrames that each cogroup shuffles to tiles."""
    original_cogroup = GroupedData.cogroup
    cogroup_inputs = []

    def cogroup_spy(left, right):
        cogroup_inputs.append((left._df, right._df))
        return original_cogroup(left, right)

    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    return cogroup_inputs


@pytest.fixture
def no_broadcasts(session_options):
    with session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_sliced_pnl_matches_broadcast_exactly_without_replicating_history(
    broadcast, sliced, n_copies, monkeypatch
):
    monkeypatch.setattr(date_slices, "SLICE_CELLS", 300 * 23)
    monkeypatch.setattr(date_slices, "BUNDLE_ROWS", 300)
    assert collect_as_dict(sliced.pnl(), "cik", "pnl") == collect_as_dict(
        broadcast.pnl(), "cik", "pnl"
    )
    assert n_copies() == 0


def test_pnl_aggregation_shuffles_one_row_per_portfolio_to_tile(
    broadcast, sliced, monkeypatch
):
    original_cogroup = GroupedData.cogroup
    row_counts = []

    def cogroup_spy(left, right):
        row_counts.append(left.count().groupBy().sum("count").first()[0])
        return original_cogroup(left, right)

    expected = collect_as_dict(broadcast.pnl(), "cik", "pnl")
    monkeypatch.setattr(GroupedData, "cogroup", cogroup_spy)
    assert collect_as_dict(sliced.pnl(), "cik", "pnl") == expected and row_counts == [
        len(expected)
    ]


def test_handles_portfolios_with_no_price_history(spark, no_broadcasts, n_copies):
    positions_df = create_df(
        spark, "cik string, ticker string, weight double", [("1", "A", 1.0)]
    )
    assert collect_as_dict(
        Scenarios.build(positions_df, bars(spark, B=[1, 2]), only_held=True).pnl(),
        "cik",
        "pnl",
    ) == {"1": [0, 0]}
    assert var.value_at_risk(Scenarios.build(positions_df, bars(spark))).isEmpty()
    assert n_copies() == 0


def test_attribution_from_near_tail_dates_matches_broadcast_exactly(
    broadcast, sliced, n_copies
):
    levels = [0.999, 0.95, 0.8]
    assert collect_sorted_rows(
        attribution.attribute(sliced, levels)
    ) == collect_sorted_rows(attribution.attribute(broadcast, levels))
    assert n_copies() == 0


def test_var_reduction_replicates_few_histories(broadcast, sliced, n_copies):
    assert_same_rows(
        what_if.compute_var_reduction_steps(sliced),
        what_if.compute_var_reduction_steps(broadcast),
    )
    assert n_copies() < sliced.positions.n_rows / 4


@pytest.mark.parametrize(
    "guess",
    [
        (what_if, "MAX_CANDIDATES", 3),
        (what_if, "OVERSHOOT", 0.1),
        (tiles, "TILE_CELLS", 39 * N_DATES),
    ],
)
def test_var_reduction_is_correct_with_poor_heuristics_and_split_portfolios(
    broadcast, sliced, monkeypatch, guess
):
    expected = what_if.compute_var_reduction_steps(broadcast, 0.5).toArrow()
    monkeypatch.setattr(*guess)
    assert_same_rows(what_if.compute_var_reduction_steps(sliced, 0.5), expected)


def test_trade_comparison_does_not_replicate_history(
    spark, awkward, no_broadcasts, n_copies
):
    assert trade_comparison(spark, awkward).filter("var_change <> 0").count() > 0
    assert n_copies() == 0


def test_diversification_does_not_replicate_history(broadcast, sliced, n_copies):
    assert_same_rows(
        tail_structure.compute_diversification(sliced),
        tail_structure.compute_diversification(broadcast),
    )
    assert n_copies() == 0


def test_checkpoint_size_does_not_grow_with_slice_count(
    broadcast, sliced, stored_by, monkeypatch
):
    expected = collect_as_dict(broadcast.pnl(), "cik", "pnl")
    checkpoint_sizes = []
    for n_dates in (50, 8):
        monkeypatch.setattr(date_slices, "SLICE_DATES", n_dates)
        checkpoints = stored_by(date_slices)
        assert collect_as_dict(replace(sliced).pnl(), "cik", "pnl") == expected
        checkpoint_sizes.append(sum(df.toArrow().nbytes for df in checkpoints))
    assert checkpoint_sizes[1] < 1.01 * checkpoint_sizes[0]


def test_split_portfolio_attribution_uses_near_tail_dates(
    broadcast, sliced, n_copies, monkeypatch
):
    levels = [0.999, 0.95, 0.8]
    expected = attribution.attribute(broadcast, levels).toArrow()
    monkeypatch.setattr(tiles, "TILE_CELLS", 19 * N_DATES)
    assert_same_rows(attribution.attribute(sliced, levels), expected)
    assert sliced.tiles.split and n_copies() == 0


def test_ranking_checkpoints_ranges_only_for_split_portfolios(
    broadcast, sliced, stored_by, monkeypatch
):
    expected = attribution.rank_by_contribution(broadcast).toArrow()
    monkeypatch.setattr(tiles, "TILE_CELLS", 39 * N_DATES)
    checkpoints = stored_by(skew)
    assert_same_rows(attribution.rank_by_contribution(sliced), expected)
    assert [df.count() for df in checkpoints if "_range" in df.columns] == [
        sliced.tiles.split.rows.count()
    ]


def check_job_and_get_shuffled_columns(
    spark, data_dir: str, job_name: str, cogroup_inputs: list
) -> set[str]:
    """Check a job against its reference SQL and return the double-typed position columns shuffled to tiles."""
    assert_same_rows(
        JOBS[job_name](spark, data_dir),
        run_sql(get_reference_sql(JOBS[job_name]), data_dir),
    )
    return {
        column
        for df, _ in cogroup_inputs
        for column, dtype in df.dtypes
        if dtype == "double"
    }


def test_rebalancing_prunes_unused_position_columns_before_shuffle(
    spark, awkward, sent
):
    assert check_job_and_get_shuffled_columns(
        spark, awkward, "rebalance_candidates", sent
    ) == {"weight", "market_value"}


def test_top_risk_positions_shuffles_only_weights(spark, awkward, no_broadcasts, sent):
    assert check_job_and_get_shuffled_columns(
        spark, awkward, "top_risk_positions", sent
    ) == {"weight"}


def test_trade_candidates_prunes_unused_position_columns_before_shuffle(
    spark, awkward, no_broadcasts, sent
):
    assert check_job_and_get_shuffled_columns(
        spark, awkward, "trade_candidates", sent
    ) == {"weight", "market_value"}


def test_near_tail_mask_uses_less_than_one_bit_per_position_and_date(sliced, sent):
    attribution.attribute(sliced)
    _, partial_sums_df = sent[-1]
    [(n_bytes,)] = partial_sums_df.selectExpr("sum(length(is_sent))").collect()
    assert 8 * n_bytes < 0.75 * sliced.positions.n_rows * N_DATES


def test_attribution_does_not_reshuffle_full_pnl(broadcast, sliced, sent):
    expected = collect_sorted_rows(attribution.attribute(broadcast))
    assert collect_sorted_rows(attribution.attribute(sliced)) == expected
    _, partial_sums_df = sent[-1]
    sums = np.frombuffer(b"".join(row.sums for row in partial_sums_df.collect()))
    assert np.isfinite(sums).mean() < 0.6
