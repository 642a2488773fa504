"""Jobs that clean, load and enrich holdings, apply trades and export positions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.functions.text import normalize_cik
from tailmark.operators import environment, holdings
from tailmark.operators import trades as trading
from tailmark.operators.position_changes import compute_position_changes
from tailmark.operators.scenarios import compute_value_history
from tailmark.operators.skew import skew_aware_join
from tailmark.runtime import checkpoint, run_concurrently, resolve_output_dir
from tailmark.sources.buckets import ROWS_PER_BUCKET
from tailmark.sources.cleaned_store import CleanedStore
from tailmark.sources.entities import Filters, apply_filters
from tailmark.sources.files import read_table_or_empty, write_and_read_back, write_table
from tailmark.sources.folders import is_valid_partition_value
from tailmark.sources.holdings_tree import HoldingsTree
from tailmark.sources.position_store import PositionStore
from tailmark.sources.position_tree import load_position_tree
from tailmark.sources.tables import read_table, read_tables


def clean_holdings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    quarters: Sequence[str] | None = None,
) -> DataFrame:
    """Derive shares, price and weight for each holdings row, and write the rows partitioned by quarter and filer.

    Reruns into the same ``output`` are incremental: only changed or corrupt files are rewritten, and files for
    other filers and ``quarters`` are left untouched. Rows whose serialized dict yields no share count are also
    written to a separate table.
    """
    refresh_cleaned_holdings(
        spark, data_dir, resolve_output_dir(spark, output), quarters
    )
    return holdings.clean(_read_holdings(spark, data_dir, quarters))


def refresh_cleaned_holdings(
    spark: SparkSession,
    data_dir: str,
    output: str,
    quarters: Sequence[str] | None = None,
) -> DataFrame:
    """Refresh the cleaned holdings, and report each file as added, changed, repaired or unchanged."""
    return CleanedStore(spark, resolve_output_dir(spark, output)).refresh(
        _read_holdings(spark, data_dir, quarters)
    )


def _read_holdings(
    spark: SparkSession, data_dir: str, quarters: Sequence[str] | None
) -> DataFrame:
    return apply_filters(
        read_table(spark, data_dir, "holdings"),
        None if quarters is None else {"qtr": quarters},
    )


def clean_stored_quarter(
    spark: SparkSession, store: str, quarter: str, twins: str | None = None
) -> DataFrame:
    """Clean one quarter's holdings CSV files in place, and return the outcome for each filer's file.

    The input may mix raw, legacy and already cleaned files. Each output file has ticker, shares, price, value and
    weight columns and preserves its row order. A Parquet copy is written alongside it or under the ``twins``
    directory. Files for other quarters are not read.
    """
    return HoldingsTree(spark, store, twins).clean(quarter)


def stored_holdings(
    spark: SparkSession,
    store: str,
    filters: Filters | None = None,
    twins: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read all rows from a directory tree of holdings CSV files with their values as stored, cleaned or not.

    Unreadable files are listed in ``skipped_files``.
    """
    holdings_df, skipped_files = HoldingsTree(spark, store, twins).read(filters)
    write_table(skipped_files, f"{resolve_output_dir(spark, output)}/skipped_files")
    return holdings_df


def load_positions(
    spark: SparkSession,
    root: str,
    filters: Filters | None = None,
    fmt: str = "csv",
    output: str | None = None,
) -> DataFrame:
    """Load positions from a directory tree partitioned by quarter and filer, and write the list of skipped files."""
    result = load_position_tree(spark, root, filters, fmt)
    write_table(result.skipped, f"{resolve_output_dir(spark, output)}/skipped_files")
    return result.positions


def current_position_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filer's current positions with their shares, price and weight."""
    return holdings.share_positions(read_table(spark, data_dir, "holdings"))


def position_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all holdings rows, enriched with instrument details where the ticker is listed."""
    holdings_df = read_table(spark, data_dir, "holdings").select(
        "holding_id", "qtr", "cik", "ticker"
    )
    enriched = environment.with_instruments(
        holdings_df, read_table(spark, data_dir, "listings"), spread_by="holding_id"
    )
    return enriched.select(*holdings_df.columns, "is_listed", "security_name")


def net_repeated_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net holdings into one position per filer, quarter and ticker, with the last row's weight for comparison."""
    return holdings.net_positions(read_table(spark, data_dir, "holdings"))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the positions each filer opened, added to, trimmed or closed since its previous report."""
    holdings_df = read_table(spark, data_dir, "holdings")
    return compute_position_changes(holdings.clean(holdings_df), reports=holdings_df)


def load_environment(
    spark: SparkSession, data_dir: str, ciks: Sequence[str] | None = None
) -> environment.Environment:
    """Load the five entity tables for all filers, or only for those in ``ciks``."""
    table_names = (
        "portfolios",
        "holdings",
        "listings",
        "daily_bars",
        "factor_loadings",
    )
    return environment.Environment.link(
        *read_tables(spark, data_dir, *table_names), ciks
    )


def assemble_environment(
    spark: SparkSession, data_dir: str, ciks: Sequence[str] | None = None
) -> DataFrame:
    """Return each portfolio's positions with their instrument, price summary and factor loadings."""
    return load_environment(spark, data_dir, ciks).overview()


def price_coverage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each portfolio's price history coverage, and write the unpriced positions."""
    holdings_df, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    flagged = checkpoint(
        environment.with_price_flag(holdings.current_positions(holdings_df), bars)
    )
    write_table(
        environment.unpriced(flagged),
        f"{resolve_output_dir(spark, output)}/unpriced_positions",
    )
    return environment.coverage(flagged)


def portfolio_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of each filer's current shares on every historical date."""
    holdings_df, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    return compute_value_history(holdings.share_positions(holdings_df), bars)


def portfolio_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current position's price on every date. Gaps are null, and a ticker without bars has price 0."""
    holdings_df, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    positions = (
        holdings.with_file_totals(holdings_df, current_only=True)
        .filter("ticker IS NOT NULL")
        .select("cik", "ticker")
        .distinct()
    )
    return environment.position_prices(positions, bars)


def approx_ticker_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct holder count per ticker and quarter, to find crowded stocks and material price data gaps."""
    holdings_df, bars = read_tables(spark, data_dir, "holdings", "daily_bars")
    holder_counts = environment.with_price_flag(
        holdings.estimate_ticker_holders(holdings_df), bars, spread_by="qtr"
    )
    return holder_counts.select(
        "qtr", "ticker", "n_lines", "total_value", "is_priced", "holders_estimate"
    )


def apply_trades(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Merge trades into the position store, quarantine invalid trades, and return the updated positions.

    The first run initializes the store from the holdings. Later runs fail if the holdings have changed since then.
    """
    holdings_df, trades = read_tables(spark, data_dir, "holdings", "trades")
    store = PositionStore(spark, resolve_output_dir(spark, output), rows_per_bucket)
    store.open(holdings.share_positions(holdings_df))
    store.apply(trades)
    return store.read()


def literal_trade_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-trade weights alongside the weights shown in legacy reports, for reconciliation."""
    holdings_df, trades = read_tables(spark, data_dir, "holdings", "trades")
    opening_positions = checkpoint(holdings.share_positions(holdings_df))
    weights = trading.with_literal_weight(
        trading.apply(opening_positions, trades), opening_positions, trades
    )
    return weights.select("cik", "ticker", "weight", "literal_weight")


def write_named_portfolios(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Export each named portfolio's assets and values, partitioned by portfolio name, and return the written rows.

    A rerun overwrites the entire export. Names that are not valid partition values are shortened, and the mapping
    from original to shortened name is written to ``renamed_portfolios``.
    """
    output = resolve_output_dir(spark, output)
    portfolios, holdings_df = read_tables(spark, data_dir, "portfolios", "holdings")
    names = environment.portfolio_names(portfolios.filter("company_name <> ''"))
    name_col = F.col("portfolio_name")
    short_name = F.concat(
        F.translate(F.left(name_col, F.lit(40)), "\0", " "), F.lit("~"), F.md5(name_col)
    )
    names = names.withColumn(
        "port_name",
        F.when(is_valid_partition_value("port_name", name_col), name_col).otherwise(
            short_name
        ),
    )
    positions = holdings.current_positions(
        holdings_df.withColumn("cik", normalize_cik("cik"))
    ).filter("ticker IS NOT NULL")
    named_positions = skew_aware_join(
        positions,
        names.drop("portfolio_name"),
        ["cik"],
        spread_by="ticker",
        how="inner",
        costly=True,
    )
    assets = named_positions.selectExpr(
        "cik", "ticker AS asset", "market_value AS asset_value", "port_name"
    )
    name_mapping = names.filter(name_col != F.col("port_name")).drop("cik").distinct()
    _, name_mapping = run_concurrently(
        spark,
        lambda: write_table(
            assets,
            f"{output}/portfolios",
            fmt,
            ["port_name"],
            whole=True,
            exported=True,
        ),
        lambda: write_and_read_back(name_mapping, f"{output}/renamed_portfolios"),
    )
    exported_assets = skew_aware_join(
        read_table_or_empty(spark, f"{output}/portfolios", assets.schema, fmt),
        name_mapping,
        ["port_name"],
        "asset",
    )
    return exported_assets.selectExpr(
        "cik",
        "asset",
        "coalesce(portfolio_name, port_name) AS port_name",
        "asset_value",
    )
