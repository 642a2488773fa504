"""Readers and writers for data provider formats: filing records, symbol directories and factor returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import FIVE_FACTORS
from tailmark.functions.dates import parse_date
from tailmark.functions.text import blank_as_null, quoted
from tailmark.sources.files import read_with_headers, create_reader, write_table
from tailmark.sources.tables import SCHEMAS, require_columns

# Symbol directory headers. The "other" directory uses a different header for the symbol.
SYMBOL_HEADER = "Symbol"
OTHER_SYMBOL_HEADER = "ACT Symbol"
NAME_HEADER = "Security Name"

# The value columns of a factor file, as column -> header.
FACTOR_HEADERS = {**FIVE_FACTORS, "rf": "RF"}


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """Read filing records from JSON Lines. A malformed record fails the read rather than silently dropping a filer."""
    return (
        create_reader(spark, "json", mode="FAILFAST")
        .schema(SCHEMAS["filings"])
        .load(path)
    )


def _get_symbol_header(list_name: str) -> str:
    return OTHER_SYMBOL_HEADER if list_name == "other" else SYMBOL_HEADER


def read_symbol_directory(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Read all columns of a pipe-delimited symbol directory as strings."""
    required = [_get_symbol_header(list_name), NAME_HEADER]
    directory = read_with_headers(
        spark,
        path,
        "csv",
        ", ".join(f"{quoted(name)} string" for name in required),
        sep="|",
    )
    return require_columns(directory, required, f"Directory {path}")


def normalize_symbol_directory(directory: DataFrame, list_name: str) -> DataFrame:
    """Select symbols and names under standard column names, and add a ``List`` column naming the source list."""
    return directory.select(
        blank_as_null(quoted(_get_symbol_header(list_name))).alias(SYMBOL_HEADER),
        blank_as_null(quoted(NAME_HEADER)).alias(NAME_HEADER),
        F.lit(list_name).alias("List"),
    )


def read_factor_file(spark: SparkSession, path: str) -> DataFrame:
    """Read wide factor returns with compact or ISO dates, matching columns by header. Values keep the file's unit."""
    schema = ", ".join(
        [
            "series_id bigint",
            "date string",
            *(f"{quoted(h)} double" for h in FACTOR_HEADERS.values()),
        ]
    )
    df = read_with_headers(spark, path, "csv", schema, multiLine=False)
    require_columns(
        df, ["series_id", "date", *FACTOR_HEADERS.values()], f"Factor file {path}"
    )
    value_columns = [
        F.col(quoted(header)).alias(column) for column, header in FACTOR_HEADERS.items()
    ]
    return df.select(
        "series_id", parse_date("date").alias("trade_date"), *value_columns
    )


def write_factor_file(df: DataFrame, path: str) -> None:
    """Write wide factor returns with ISO dates, under headers such as Mkt-RF."""
    write_table(
        df.withColumnsRenamed({"trade_date": "date", **FACTOR_HEADERS}), path, "csv"
    )
