"""Tests for prices and returns aligned to the shared calendar."""

import math

import pytest

from tailmark.operators.exposures import (
    build_return_grid,
    volatility,
    with_rolling_statistics,
)
from tailmark.operators.prices import price_history, return_history
from tests.rows import bars, day, create_df, collect_as_dict, get_physical_plan


@pytest.mark.parametrize(("n_resent", "n_shuffles"), [(0, 1), (50, 2)])
def test_handles_gaps_and_corrections_with_and_without_ticker_skew(
    spark, n_resent, n_shuffles
):
    initial_bars = [
        ("A", 1, 10),
        ("A", 2, 99),
        ("A", 4, 99),
        ("A", 5, 5),
        ("B", 0, math.nan),
        ("B", 3, None),
    ]
    corrections = [("A", 2, None), ("A", 4, 0)]
    indexed_bars = enumerate(
        [*initial_bars[:1] * n_resent, *initial_bars, *corrections]
    )
    rows = [
        (bar_id, ticker, day(t), close) for bar_id, (ticker, t, close) in indexed_bars
    ]
    bars_df = create_df(
        spark,
        "bar_id bigint, ticker string, trade_date date, close_price double",
        rows[::-1],
    )

    prices_df = price_history(bars_df).rows
    assert collect_as_dict(prices_df, "ticker", "price") == {
        "A": [None, 10, None, None, 0, 5],
        "B": [None] * 6,
    }
    assert get_physical_plan(prices_df).count("Exchange hashpartitioning") == n_shuffles
    assert collect_as_dict(return_history(bars_df).rows, "ticker", "price", "ret") == {
        "A": ([None, 10, 10, 10, 0, 5], [0, 0, 0, 0, -1, 0]),
        "B": ([None] * 6, [0] * 6),
    }


def test_outlier_outside_window_does_not_degrade_volatility_precision(spark):
    closes = [700_000, 0.01, *[700_000] * 100, *[700_000.01] * 10]
    actual = collect_as_dict(
        with_rolling_statistics(build_return_grid(bars(spark, A=closes)), volatility()),
        "date_index",
        "vol60",
    )
    assert actual[100] == 0 and actual[111] == pytest.approx(
        0.01 / 700_000 * (252 / 60) ** 0.5, rel=1e-6
    )
