"""Jobs that import and load instruments, prices and factor data."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.functions.dates import compact_text
from tailmark.operators import factor_returns
from tailmark.operators.prices import price_history, return_history
from tailmark.runtime import run_concurrently, resolve_output_dir
from tailmark.sources import matrices, price_matrix, providers
from tailmark.sources.close_store import CloseStore
from tailmark.sources.entities import Filters, load_entity
from tailmark.sources.files import read_table_or_empty, write_table
from tailmark.sources.tables import read_table


def symbol_universe(
    spark: SparkSession,
    main_directory: str,
    other_directory: str,
    output: str | None = None,
    further_directories: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union the symbol directories into an instrument list, keeping every row, then write and return it.

    ``further_directories`` maps names to the paths of additional directories with the same schema as the main one.
    """
    output = resolve_output_dir(spark, output)
    paths = {
        "main": main_directory,
        "other": other_directory,
        **(further_directories or {}),
    }
    directories = {
        name: providers.read_symbol_directory(spark, path, name)
        for name, path in paths.items()
    }
    instruments_df = reduce(
        DataFrame.union,
        [
            providers.normalize_symbol_directory(df, name)
            for name, df in directories.items()
        ],
    )
    tables = {
        "instruments": instruments_df,
        **{f"{name}_directory": df for name, df in directories.items()},
    }
    run_concurrently(
        spark,
        *[
            partial(write_table, df, f"{output}/{name}", "csv")
            for name, df in tables.items()
        ],
    )
    saved_df = read_table_or_empty(
        spark, f"{output}/instruments", instruments_df.schema, "csv"
    )
    return saved_df.toDF("symbol", "security_name", "list_name").select(
        "list_name", "symbol", "security_name"
    )


def load_entities(
    spark: SparkSession,
    instruments: str,
    portfolios: str,
    instruments_format: str = "csv",
    portfolios_format: str = "csv",
    filters: Filters | None = None,
) -> DataFrame:
    """Load an instrument file and a portfolio file with the same filters, and union their keys and names."""

    def load_with_entity_type(entity: str, fmt: str, path: str) -> DataFrame:
        df = load_entity(spark, entity, fmt, path, filters).toDF(
            "entity_key", "entity_name"
        )
        return df.select(F.lit(entity).alias("entity"), "*")

    return load_with_entity_type("instrument", instruments_format, instruments).union(
        load_with_entity_type("portfolio", portfolios_format, portfolios)
    )


def import_close_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: str = "2020-09-30",
    end_date: str = "2025-09-30",
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert closing prices from ``start_date`` (inclusive) to ``end_date`` (exclusive), and return the stored series.

    Reuse the same ``output`` for incremental batches so that corrected bars overwrite the stored records.
    """
    bars = read_table(spark, data_dir, "daily_bars")
    bars = bars.filter(
        (F.col("trade_date") >= start_date) & (F.col("trade_date") < end_date)
    )
    store = CloseStore(spark, resolve_output_dir(spark, output))
    store.upsert(
        bars if tickers is None else bars.filter(F.col("ticker").isin(list(tickers)))
    )
    return store.read().select(
        "ticker", compact_text("trade_date").alias("date_text"), "close_price", "bar_id"
    )


def import_factor_returns(
    spark: SparkSession, landing: str, output: str | None = None
) -> DataFrame:
    """Convert raw five-factor files from percent to fractions, store them, and return one row per date and factor."""
    path = f"{resolve_output_dir(spark, output)}/factor_returns"
    deduplicated_df = factor_returns.deduplicate_factor_returns(
        providers.read_factor_file(spark, landing), providers.FACTOR_HEADERS
    )
    providers.write_factor_file(
        factor_returns.percent_to_fraction(deduplicated_df, providers.FACTOR_HEADERS),
        path,
    )
    return factor_returns.unpivot_factors(
        providers.read_factor_file(spark, path), factor_returns.KEY_COLUMNS
    )


def price_matrix_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Export prices as a wide date-by-ticker matrix, and read it back in long format."""
    path = f"{resolve_output_dir(spark, output)}/price_matrix"
    price_matrix.write_price_matrix(
        price_history(read_table(spark, data_dir, "daily_bars")), path, fmt=fmt
    )
    return load_price_matrix(spark, path, fmt)


def csv_price_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export prices as wide, spreadsheet-compatible CSV files, and read them back in long format."""
    return price_matrix_roundtrip(spark, data_dir, output, "csv")


def load_price_matrix(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Load a wide price matrix in long format. If ``tickers`` is set, only the blocks containing them are read."""
    return price_matrix.read_price_matrix(spark, path, fmt, tickers)


def load_factor_model(
    spark: SparkSession, loadings: str, covariance: str, loadings_format: str = "csv"
) -> DataFrame:
    """Load a wide loadings file and a square covariance file as one long table keyed by factor names."""
    (wide_loadings_df, factors), covariance_df = run_concurrently(
        spark,
        lambda: matrices.read_loadings(spark, loadings, loadings_format),
        lambda: matrices.read_covariance(spark, covariance),
    )
    long_loadings_df = factor_returns.unpivot_factors(
        wide_loadings_df, ["ticker"], factors
    ).select(F.lit("loadings"), "*")
    return long_loadings_df.union(covariance_df.select(F.lit("covariance"), "*")).toDF(
        "matrix_name", "row_label", "factor", "entry"
    )


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled price and simple return per ticker and date, as used for value at risk."""
    return (
        return_history(read_table(spark, data_dir, "daily_bars"))
        .by_date("price", "ret")
        .drop("date_index")
    )
