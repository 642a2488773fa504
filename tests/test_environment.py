"""Tests for joining portfolios to prices and instruments."""

from tailmark.plans import holdings, holdings_sql, shared_sql
from tests.comparison import assert_same_rows, run_sql


def test_cik_filter_applies_to_positions_portfolios_and_price_histories(spark, awkward):
    environment = holdings.load_environment(
        spark, awkward, ciks=["000042", "17", "idle"]
    )
    cik_filter = "cik IN ('42', '17', 'idle')"
    overview_sql = f"FROM ({holdings_sql.ASSEMBLE_ENVIRONMENT}) WHERE {cik_filter}"
    assert_same_rows(environment.overview(), run_sql(overview_sql, awkward))
    prices_sql = f"""
        WITH {shared_sql.UNPADDED_POSITIONS}, {shared_sql.PRICES}
        SELECT cik, ticker, trade_date, if(date_index IS NULL, 0, close_price) AS price
        FROM (SELECT *, unnest((SELECT list(trade_date) FROM calendar)) AS trade_date FROM positions WHERE {cik_filter})
        LEFT JOIN grid USING (ticker, trade_date)"""
    assert_same_rows(environment.position_prices(), run_sql(prices_sql, awkward))


def test_unpriced_positions_are_written(spark, awkward, tmp_path):
    holdings.price_coverage(spark, awkward, str(tmp_path))
    unpriced_sql = "SELECT cik, ticker, market_value, weight FROM positions ANTI JOIN daily_bars USING (ticker)"
    expected = run_sql(f"WITH {shared_sql.POSITIONS} {unpriced_sql}", awkward)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/unpriced_positions"), expected)
