"""Check regime statistics against hand-computed values."""

import math

import numpy as np
import pytest
from pytest import approx

from tailmark.functions.text import format_decimal
from tailmark.operators.regimes import statistics
from tailmark.plans import market_data_sql, regime_statistics
from tests.comparison import run_sql
from tests.rows import create_df, collect_as_dict

METRIC_COLUMNS = (
    "n_observations",
    "mean_return",
    "std_dev",
    "sharpe",
    "cumulative_return",
    "win_rate",
)


@pytest.fixture
def observations(spark):
    daily_rows = [(0.01, 0, 0.9), (-0.02, 0, 0.8), (0.03, 2, 0.1), (0.0, 2, 0.3)]
    schema = "series_id bigint, factor string, ret double, regime int, probabilities array<double>"
    return create_df(
        spark,
        schema,
        [(1, "F", ret, label, [p, 0.0, 1 - p]) for ret, label, p in daily_rows],
    )


def test_hard_metrics_skip_regimes_without_observations(observations):
    assert collect_as_dict(
        statistics.hard_metrics(observations), "regime", *METRIC_COLUMNS
    ) == {
        0: approx((2, -1.26, 0.336749, -3.741657, -0.0102, 0.5), abs=1e-6),
        2: approx((2, 3.78, 0.336749, 11.224972, 0.03, 0.5), abs=1e-6),
    }


def test_soft_metrics_weight_only_count_and_mean(observations):
    assert collect_as_dict(
        statistics.soft_metrics(observations), "regime", *METRIC_COLUMNS
    ) == {
        0: approx((2, -0.48, 0.330454, -1.452546, 0.019494, 1.0), abs=1e-6),
        2: approx((1, 3.183158, 0, 0, 0, 2.0), abs=1e-6),
    }


def test_format_decimal_uses_fixed_point_notation(spark):
    expected = {
        0.125: "0.13",
        -0.125: "-0.13",
        1.00499999999: "1.01",
        -0.001: "0.00",
        1e21: f"1{'0' * 21}.00",
        math.inf: None,
    }
    numbers_df = create_df(spark, "x double", [(x,) for x in expected])
    assert (
        collect_as_dict(
            numbers_df.withColumn("text", format_decimal("x", 2)), "x", "text"
        )
        == expected
    )


def test_approx_return_quantiles_are_within_rank_error(spark, awkward):
    returns = (
        run_sql(market_data_sql.SIMPLE_RETURNS, awkward)
        .to_pandas()
        .query("ticker != '^MKT'")
    )
    sorted_returns = returns.groupby("trade_date").ret.apply(np.sort)
    rows = regime_statistics.approx_return_tails(spark, awkward).collect()
    assert len(rows) == len(sorted_returns)
    for date, n, *estimates in rows:
        assert n == len(sorted_returns[date])
        for p, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = max(math.floor((p - 0.005) * n), 1)
            max_rank = min(math.ceil((p + 0.005) * n) + 1, n)
            assert (
                sorted_returns[date][min_rank - 1]
                <= estimate
                <= sorted_returns[date][max_rank - 1]
            )
