"""Daily factor returns for multiple markets, with one row per ``series_id`` and date and one column per factor."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.conventions import FIVE_FACTORS
from tailmark.functions.numbers import array_literal, finite
from tailmark.functions.text import quoted

KEY_COLUMNS = ["series_id", "trade_date"]


def deduplicate_factor_returns(
    factor_returns: DataFrame, columns: Iterable[str] = FIVE_FACTORS
) -> DataFrame:
    """Select the keys and ``columns``, replace non-finite values with null and drop duplicate rows."""
    return factor_returns.select(
        *KEY_COLUMNS, *[finite(column).alias(column) for column in columns]
    ).distinct()


def complete_rows(
    factor_returns: DataFrame, columns: Iterable[str] = FIVE_FACTORS
) -> DataFrame:
    """Return the deduplicated rows in which all ``columns`` are finite."""
    return deduplicate_factor_returns(factor_returns, columns).dropna()


def percent_to_fraction(
    df: DataFrame, columns: Iterable[str] = FIVE_FACTORS
) -> DataFrame:
    """Convert ``columns`` from percentages to fractions."""
    return df.withColumns({column: F.expr(f"{column} / 100") for column in columns})


def filter_home_market(factor_returns: DataFrame) -> DataFrame:
    """Filter to the home market, defined as the one with the lowest ``series_id``."""
    return factor_returns.filter(
        F.col("series_id") == factor_returns.select(F.min("series_id")).scalar()
    )


def get_home_market_returns(factor_returns: DataFrame) -> DataFrame:
    """Return the home market's complete rows, with the factor returns and risk-free rate as fractions."""
    columns = [*FIVE_FACTORS, "rf"]
    return percent_to_fraction(
        complete_rows(filter_home_market(factor_returns), columns), columns
    )


def unpivot_factors(
    df: DataFrame,
    id_columns: Sequence[str],
    factors: Mapping[str, str] = FIVE_FACTORS,
    value_column: str = "ret",
) -> DataFrame:
    """Unpivot the factor columns to long format, with each factor's name in ``factor``."""
    values = F.array(*map(quoted, factors)).alias(value_column)
    return df.select(
        *id_columns,
        F.inline(
            F.arrays_zip(
                array_literal(factors.values(), "string").alias("factor"), values
            )
        ),
    )
