"""Check that skewed keys are spread across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tailmark.operators import skew
from tailmark.operators.holdings import current_positions, with_file_totals
from tailmark.plans import holdings
from tailmark.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.rows import get_physical_plan

FORCE_SHUFFLE_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def count_matching_partitions(df, condition: str) -> int:
    partition_ids_df = df.selectExpr(
        f"IF({condition}, spark_partition_id(), NULL) AS task"
    )
    return partition_ids_df.selectExpr("count(DISTINCT task)").first()[0]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, session_options, how):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(300).selectExpr("id % 200 AS key", "id AS found")
    with session_options(FORCE_SHUFFLE_OPTIONS):
        joined_df = skew.skew_aware_join(
            skewed_df, lookup_df, ["key"], spread_by="id", how=how
        )
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        if how == "left":
            assert (
                count_matching_partitions(joined_df, "key = 7") > 2
                and count_matching_partitions(joined_df, "key IS NULL") > 2
            )


def test_broadcasts_only_tables_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 100_000)
    narrow_df, wide_df = (
        spark.range(100).selectExpr("id", f"array_repeat(0D, {n}) AS vector")
        for n in (10, 1000)
    )
    assert skew.JoinSide.measured(narrow_df).is_small
    assert "BroadcastHashJoin" not in get_physical_plan(
        spark.range(100).join(skew.JoinSide.measured(wide_df).table, "id")
    )


def test_row_number_matches_window_across_range_partitions(spark, session_options):
    skewed_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, id % 50, 0) AS key", "IF(id % 2 = 0, 5, hash(id)) AS score"
    )
    expected_df = skewed_df.withColumn(
        "place",
        F.row_number()
        .over(Window.partitionBy("key").orderBy(F.desc("score")))
        .cast("long"),
    )
    with session_options(FORCE_SHUFFLE_OPTIONS):
        numbered_df = skew.with_row_number(skewed_df, ["key"], [F.desc("score")])
        assert_same_rows(numbered_df, expected_df)
        assert count_matching_partitions(numbered_df, "key = 0 AND score = 5") > 1


def test_top_rows_applies_group_limit_before_shuffle(spark):
    top_df = skew.top_rows(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 3
    )
    assert "Partial" in next(
        line
        for line in get_physical_plan(top_df).splitlines()[::-1]
        if "WindowGroupLimit" in line
    )


def test_file_totals_join_spreads_large_file_across_partitions(spark, session_options):
    holdings_df = spark.range(60_000).selectExpr(
        "id AS holding_id", "'2025Q3' AS qtr", "'1' AS cik", "1D AS market_value"
    )
    with session_options(FORCE_SHUFFLE_OPTIONS):
        assert (
            count_matching_partitions(
                with_file_totals(holdings_df), "total_value = 60000"
            )
            > 4
        )


def test_current_positions_prunes_unused_text_columns(spark, awkward, session_options):
    with session_options({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            current_positions(read_table(spark, awkward, "holdings"))
        )
    assert "shrs_or_prn_amt" not in plan and "name_of_issuer" not in plan


def test_approx_holder_counts_are_within_tolerance(spark, sample):
    exact_query = """
        SELECT qtr, ticker, count(*) AS n_lines,
               coalesce(sum(market_value) FILTER (isfinite(market_value)), 0) AS total_value,
               ticker IN (SELECT ticker FROM daily_bars) AS is_priced, count(DISTINCT cik) AS holders
        FROM holdings WHERE ticker IS NOT NULL GROUP BY qtr, ticker ORDER BY qtr, ticker"""
    expected = run_sql(exact_query, sample)
    actual = (
        holdings.approx_ticker_holders(spark, sample).orderBy("qtr", "ticker").toArrow()
    )
    assert_same_rows(
        actual.drop_columns("holders_estimate"), expected.drop_columns("holders")
    )
    assert actual["holders_estimate"].to_pylist() == pytest.approx(
        expected["holders"].to_pylist(), rel=0.05, abs=2
    )
