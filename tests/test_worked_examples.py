"""Test jobs on a small portfolio against hand-computed values. The model reply and all file contents are synthetic.

Daily returns are 0, -0.1, 0.1, -0.2 and 0.05 for A, and 0, 0.1, -0.2, 0 and 0.05 for B. With weights 0.75 and 0.25,
the P&L is 0, -0.05, 0.025, -0.15 and 0.05. At 75% confidence the tail has one date, so VaR is -0.05 and ES is -0.15.
"""

import json

import pandas as pd
import pytest
from pytest import approx

from tailmark.operators import prompts
from tailmark.plans import commentary, holdings, var, what_if
from tests.awkward_tables import write_rows
from tests.rows import day, collect_as_dict, day_timestamp, collect_sorted_rows

CONFIDENCE_LEVEL = 0.75
CLOSES = {
    "A": [100, 90, 99, 79.2, 83.16],
    "B": [50, 55, 44, 44, 46.2],
    "^MKT": [100, 100, 100, 90, 99],
}
MODEL_FILES = {"loadings.csv": "ticker,M\nA,1\nB,2\n", "covariance.csv": ",M\nM,0.04\n"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("worked")
    positions = [
        ("2025Q2", "A", 100, 1),
        ("2025Q3", "A", 75, 1),
        ("2025Q3", "B", 25, 0.5),
    ]
    closes = [
        (ticker, day(t), close)
        for ticker, series in CLOSES.items()
        for t, close in enumerate(series)
    ]
    shocks = [
        ("crash", "Low", "A", -40),
        ("crash", "Low", "B", 20),
        ("boom", "Low", "A", 20),
    ]
    advice_json = json.dumps(
        {"trades": [{"ticker": "B", "trade": "sell"}, {"ticker": "A", "trade": "buy"}]}
    )
    rows_by_table = {
        "holdings": [
            (qtr, "1", ticker, "", value, f"{{'sshPrnamt': {n}}}")
            for qtr, ticker, value, n in positions
        ],
        "daily_bars": [(*close, 1, day_timestamp(9)) for close in closes],
        "trades": [("1", "B", 2, 50, day_timestamp(5), day_timestamp(5))],
        "shocks": shocks,
        "model_replies": [("1", "trades", day_timestamp(5), advice_json)],
    }
    for table_name, rows in rows_by_table.items():
        write_rows(
            data_dir, table_name, [(row_id, *row) for row_id, row in enumerate(rows)]
        )
    write_rows(data_dir, "portfolios", [("001", "One Fund")])
    return str(data_dir)


def test_var_by_quarter(spark, tables):
    metrics = collect_as_dict(
        var.var_by_quarter(spark, tables, CONFIDENCE_LEVEL),
        "qtr",
        "var",
        "es",
        "var_change",
        "var_pct_change",
    )
    assert metrics == {
        "2025Q2": approx((-0.1, -0.2, None, None)),
        "2025Q3": approx((-0.05, -0.15, 0.05, 50)),
    }


def test_var_by_regime(spark, tables):
    """The market index is flat on the first three dates and moves by 10% on each of the last two."""
    metric_columns = ("n_dates", "regime_var", "var_change", "tail_change")
    metrics = collect_as_dict(
        var.var_by_regime(spark, tables, CONFIDENCE_LEVEL), "regime", *metric_columns
    )
    assert metrics == {0: approx((3, -0.05, 0, -1)), 2: approx((2, -0.15, -0.1, -1))}


def test_pre_trade_var(spark, tables):
    """Buying 100 notional of B gives weights of 0.375 and 0.625, and P&L of 0, 0.025, -0.0875, -0.075 and 0.05."""
    [var_impact] = what_if.pre_trade_var(spark, tables, CONFIDENCE_LEVEL).collect()
    assert var_impact[3:] == approx((-0.05, -0.075, -0.025))


def test_advised_sales_var(spark, tables):
    [var_impact] = what_if.advised_sales_var(spark, tables, CONFIDENCE_LEVEL).collect()
    assert var_impact[2:] == approx((1, -0.05, -0.075, -0.025))


def test_reduce_var_to_target(spark, tables):
    assert collect_sorted_rows(
        what_if.reduce_var_to_target(spark, tables, CONFIDENCE_LEVEL)
    ) == [("1", 1, "A", approx(0), True)]


def test_stress_summary(spark, tables):
    assert collect_sorted_rows(what_if.stress_summary(spark, tables)) == [
        ("1", "crash", 25, "boom", 15, approx(-5))
    ]


def test_prompts_include_question_metrics_and_candidate_positions(
    spark, tables, tmp_path
):
    def stub_model(prompt: str) -> str:
        return "{}"

    commentary.risk_question(
        spark, tables, stub_model, "Why so risky?", str(tmp_path), CONFIDENCE_LEVEL
    )
    commentary.trade_commentary(
        spark, tables, stub_model, str(tmp_path), CONFIDENCE_LEVEL
    )
    commentary.trade_advice(
        spark, tables, stub_model, str(tmp_path), level=CONFIDENCE_LEVEL
    )
    kind_by_instruction = {
        instruction: kind for kind, instruction in prompts.TASK_INSTRUCTIONS.items()
    }
    facts = {}
    for row in spark.read.parquet(f"{tmp_path}/replies").collect():
        instruction, facts_line, _ = row.prompt.splitlines()
        facts[kind_by_instruction[instruction]] = json.loads(
            facts_line.removeprefix(prompts.FACTS_LABEL)
        )

    def get_position_metrics(kind: str, metric: str) -> list:
        return [
            (position["ticker"], position[metric])
            for position in facts[kind]["positions"]
        ]

    expected = {
        "question": "Why so risky?",
        "portfolio_name": "One Fund",
        "var": -0.05,
        "es": -0.15,
        "n_others": 0,
    }
    assert facts["question"].items() >= expected.items()
    assert (
        facts["comparison"].items()
        >= {"baseline_var": -0.05, "scenario_var": -0.075, "es_change": 0.0625}.items()
    )
    assert get_position_metrics("trades", "removal_var") == [("A", 0.05), ("B", -0.025)]
    assert (
        get_position_metrics("rebalance", "market_value") == [("A", 75), ("B", 25)]
        and facts["rebalance"]["target_var"] == -0.04
    )
    assert get_position_metrics("hedges", "tail_contribution") == [("A", -0.15)]


def test_rules_are_applied_when_model_reply_is_truncated(spark, tables):
    def stub_model(prompt: str) -> str:
        """Return a synthetic reply containing truncated JSON."""
        return '{"answer": "A'

    answers_df = commentary.risk_question(
        spark, tables, stub_model, "Why?", level=CONFIDENCE_LEVEL
    )
    assert collect_sorted_rows(
        answers_df.select("var_level", "top_ticker", "answer")
    ) == [("Very High", "A", None)]
    assert (
        commentary.trade_commentary(spark, tables, stub_model, level=CONFIDENCE_LEVEL)
        .first()
        .var_verdict
        == "deterioration"
    )
    assert {
        row.sell_tickers
        for row in commentary.trade_advice(
            spark, tables, stub_model, level=CONFIDENCE_LEVEL
        ).collect()
    } == {"A"}
