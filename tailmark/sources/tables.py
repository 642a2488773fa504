"""Input table schemas and readers that validate required columns."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailmark.runtime import run_concurrently

_FACTOR_FIELDS = "mkt_rf double, smb double, hml double, rmw double, cma double"

SCHEMAS = {
    "holdings": (
        "holding_id bigint, qtr string, cik string, ticker string, name_of_issuer string, market_value double, "
        "shrs_or_prn_amt string, shares double, price double, weeight double"
    ),
    "filings": (
        "filing_id bigint, cik string, company_name string, company_name_long string, ticker string, "
        "form_type string, filed_at timestamp_ntz, period_of_report string, link_to_txt string, "
        "link_to_html string, link_to_filing_details string, "
        "holdings array<struct<ticker: string, name_of_issuer: string, cusip: string, market_value: double, "
        "shrs_or_prn_amt: struct<ssh_prnamt: bigint, ssh_prnamt_type: string>>>"
    ),
    "portfolios": "cik string, company_name string",
    "listings": (
        "listing_id bigint, list_name string, symbol string, act_symbol string, security_name string, "
        "venue string, etf string, test_issue string"
    ),
    "daily_bars": (
        "bar_id bigint, ticker string, trade_date date, close_price double, share_volume bigint, "
        "loaded_at timestamp_ntz"
    ),
    "market_caps": "ticker string, mkt_cap double",
    "factor_loadings": f"ticker string, {_FACTOR_FIELDS}",
    "factor_cov": f"factor string, {_FACTOR_FIELDS}",
    "factor_returns": f"series_id bigint, trade_date date, {_FACTOR_FIELDS}, rf double",
    "trades": (
        "trade_id bigint, cik string, ticker string, shares double, price double, traded_at timestamp_ntz, "
        "booked_at timestamp_ntz"
    ),
    "shocks": "shock_id bigint, scenario string, probability string, ticker string, impact_pct double",
    "model_replies": "reply_id bigint, cik string, reply_kind string, created_at timestamp_ntz, reply_text string",
}


def require_columns(
    df: DataFrame, columns: Iterable[str], source_name: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``ValueError`` listing any missing columns."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"{source_name} lacks required columns: {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``NAME.parquet``, a file or a directory, and validate that it has every column in its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"Unknown table {name!r}; choose from {', '.join(SCHEMAS)}.")
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(df, StructType.fromDDL(SCHEMAS[name]).names, f"Table {name}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read and validate several tables concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )
