"""Test value at risk against hand-computed values and with portfolios split across multiple tiles."""

import json
import math

import numpy as np
import pytest
from pytest import approx

from tailmark.operators import attribution, tiles, var, what_if
from tailmark.operators.reports import build_daily_report
from tailmark.operators.scenarios import Scenarios
from tailmark.plans import attribution_sql, holdings, holdings_sql, var_sql, what_if_sql
from tailmark.plans import var as var_jobs
from tailmark.plans import what_if as what_if_jobs
from tailmark.sources import var_records
from tests.comparison import assert_same_rows, run_sql
from tests.rows import bars, day, create_df, collect_as_dict, get_physical_plan

POSITIONS_SCHEMA = "cik string, ticker string, weight double"


@pytest.fixture(scope="module")
def two_stocks(spark) -> Scenarios:
    """Build scenarios for a two-stock portfolio with daily P&L of 0, -0.05, 0.025, -0.15 and 0.05."""
    prices_df = bars(spark, A=[100, 90, 99, 79.2, 83.16], B=[50, 55, 44, 44, 46.2])
    return Scenarios.build(
        create_df(spark, POSITIONS_SCHEMA, [("1", "A", 0.75), ("1", "B", 0.25)]),
        prices_df,
    )


@pytest.fixture
def small_tiles(monkeypatch):
    """Limit tiles to about twelve rows so that the larger portfolios are split."""
    monkeypatch.setattr(tiles, "TILE_CELLS", 12 * 310)


def test_var_is_worst_pnl_outside_tail(two_stocks):
    metrics = collect_as_dict(
        var.value_at_risk(two_stocks, [0.95, 0.75]),
        "ci",
        "var",
        "es",
        "var_date",
        "n_tail",
    )
    assert metrics == {
        0.95: (approx(-0.15), None, day(3), 0),
        0.75: (approx(-0.05), approx(-0.15), day(1), 1),
    }


def test_attribution_metrics_and_top_risk_rankings(two_stocks):
    result_df = attribution.attribute(two_stocks, [0.75])
    metrics = collect_as_dict(
        result_df,
        "ticker",
        "incremental_var",
        "tail_contribution",
        "marginal_var",
        "removal_var",
    )
    assert metrics == {
        "A": approx((-0.075, -0.15, -0.05, 0.05)),
        "B": approx((0.025, 0, -0.125, -0.025)),
    }
    assert collect_as_dict(
        attribution.select_top_risk_positions(result_df, 1), "ranking", "ticker"
    ) == {"literal": "B", "corrected": "A"}


def test_empty_tail_has_null_es_and_tail_contribution(two_stocks):
    metrics = collect_as_dict(
        attribution.attribute(two_stocks, [0.95]), "ticker", "es", "tail_contribution"
    )
    assert metrics == {"A": (None, None), "B": (None, None)}


def test_contributions_by_date(two_stocks):
    contributions = collect_as_dict(
        two_stocks.contributions_by_date().where("ticker = 'B'"),
        "trade_date",
        "contribution",
    )
    assert contributions == approx(
        {day(t): value for t, value in enumerate([0, 0.025, -0.05, 0, 0.0125])}
    )


def test_report_shows_date_percentages_and_marginal_var(two_stocks):
    report = build_daily_report(two_stocks, "2025-01-06", level=0.75).first().report
    for text in (
        "2025-01-06",
        "(75%): -5.0000%",
        "shortfall: -15.0000%",
        "1. A        marginal VaR -5.000000e-02",
    ):
        assert text in report


def test_backtest_with_short_history(two_stocks):
    assert tuple(var.backtest(two_stocks).first()) == ("1", 0, 0, None, None)
    assert tuple(var.backtest(two_stocks, window=2).first()) == (
        "1",
        3,
        1,
        approx(1 / 3),
        approx(-0.15),
    )


def test_broadcast_join_of_returns_avoids_shuffle(two_stocks):
    plan = get_physical_plan(two_stocks.pnl())
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_shuffle_join_of_returns_has_no_consecutive_exchanges(spark, session_options):
    with session_options(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        positions_df = create_df(
            spark, POSITIONS_SCHEMA, [(str(cik), "A", 0.5) for cik in range(600)]
        )
        pnl_df = Scenarios.build(positions_df, bars(spark, A=[100, 90])).pnl()
        plan_nodes = [
            line.lstrip(" :+-") for line in get_physical_plan(pnl_df).splitlines()
        ]
    exchange_indices = [
        index for index, node in enumerate(plan_nodes) if node.startswith("Exchange")
    ]
    assert len(exchange_indices) <= 4 and min(np.diff(exchange_indices)) > 1
    assert collect_as_dict(pnl_df, "cik", "pnl") == {
        str(cik): approx([0, -0.05]) for cik in range(600)
    }


def test_only_held_filters_tickers_but_keeps_all_dates(spark):
    prices_df = bars(spark, A=[100, 90], B=[1, 1, 1])
    scenarios = Scenarios.build(
        create_df(spark, POSITIONS_SCHEMA, [("1", "A", 1.0)]), prices_df, only_held=True
    )
    assert collect_as_dict(scenarios.returns.table, "ticker", "ret") == {
        "A": approx([0, -0.1, 0])
    }


def test_tail_size_uses_double_precision():
    assert [
        var.tail_size(0.90, 100),
        var.tail_size(0.95, 100),
        var.tail_size(0.95, 252),
    ] == [9, 5, 12]
    with pytest.raises(ValueError, match="between 0 and 1"):
        var.tail_size(95, 100)


def test_empty_bars_produce_empty_results(spark):
    scenarios = Scenarios.build(
        create_df(spark, POSITIONS_SCHEMA, [("1", "A", 1.0)]), bars(spark)
    )
    assert (
        var.value_at_risk(scenarios).isEmpty()
        and attribution.attribute(scenarios).isEmpty()
    )


def test_split_portfolio_risk_metrics_match_reference_sql(spark, awkward, small_tiles):
    scenarios = var_jobs.load_current_scenarios(spark, awkward)
    unsplit, split = scenarios.tiles
    assert (
        not unsplit.rows.isEmpty()
        and split.rows.where("cik = '17'").select("_tile").distinct().count() > 1
    )
    results_by_sql = {
        var_sql.HISTORICAL_VAR: var.value_at_risk(scenarios, var_jobs.REPORTED_LEVELS),
        attribution_sql.VAR_ATTRIBUTION: attribution.attribute(scenarios),
        what_if_sql.REDUCE_VAR_TO_TARGET: what_if.compute_var_reduction_steps(
            scenarios
        ),
    }
    for sql, result_df in results_by_sql.items():
        expected = run_sql(sql, awkward)
        assert_same_rows(result_df.select(expected.column_names), expected)


def test_split_portfolio_value_history_and_pre_trade_var_match_reference_sql(
    spark, awkward, small_tiles
):
    value_history_df = holdings.portfolio_value_history(spark, awkward)
    assert_same_rows(
        value_history_df, run_sql(holdings_sql.PORTFOLIO_VALUE_HISTORY, awkward)
    )
    assert_same_rows(
        what_if_jobs.pre_trade_var(spark, awkward),
        run_sql(what_if_sql.PRE_TRADE_VAR, awkward),
    )


def test_split_portfolio_produces_one_record_per_confidence_level(
    spark, awkward, tmp_path, small_tiles
):
    result_df = var_jobs.var_results_json(spark, awkward, str(tmp_path))
    assert_same_rows(result_df, run_sql(var_sql.VAR_RESULTS_JSON, awkward))
    records_df = var_records.read_var_records(spark, f"{tmp_path}/var_results")
    assert records_df.groupBy("cik", "ci").count().where("count > 1").isEmpty()


def test_large_portfolio_produces_one_record(spark):
    positions_df = spark.range(100_001).selectExpr(
        "'1' AS cik", "string(id) AS ticker", "1D AS weight"
    )
    records_df = var_records.build_var_records(
        Scenarios.build(positions_df, bars(spark, A=[1, 2])), [0.95]
    )
    assert records_df.selectExpr("size(tickers)").collect() == [(100_001,)]


def test_read_var_records_accepts_flat_and_nested_marginal_var(spark, tmp_path):
    arrays = {"flat": [-0.1, 1 / 3], "wrapped": [[-0.1, 1 / 3]]}
    (tmp_path / "a.json").write_text(
        "\n".join(json.dumps({"cik": k, "marginal_var": v}) for k, v in arrays.items())
    )
    records_df = var_records.read_var_records(spark, str(tmp_path))
    assert collect_as_dict(records_df, "cik", "marginal_var") == dict.fromkeys(
        arrays, [-0.1, 1 / 3]
    )


def test_approx_var_is_within_rank_error_bound(spark, awkward):
    pnl = (
        run_sql(var_sql.SCENARIO_PNL, awkward)
        .to_pandas()
        .groupby("cik")
        .pnl.apply(np.sort)
    )
    estimates = var_jobs.approx_var(spark, awkward).collect()
    assert len(estimates) == 3 * len(pnl)
    for cik, level, n_dates, estimate in estimates:
        rank = var.tail_size(level, len(pnl[cik]))
        rank_tolerance = math.ceil(0.005 * n_dates)
        assert (
            pnl[cik][max(rank - rank_tolerance, 0)] - 1e-12
            <= estimate
            <= pnl[cik][rank + rank_tolerance] + 1e-12
        )
