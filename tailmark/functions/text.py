"""Helpers for parsing identifiers and formatting numbers for display."""

from collections.abc import Iterator
from itertools import product
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailmark.functions.numbers import as_column, finite

# Captures the sshPrnamt value from a string like {'sshPrnamt': 1200, 'sshPrnamtType': 'SH'}.
_SHARE_COUNT_PATTERN = r"""['"]sshPrnamt['"]\s*:\s*(-?[0-9]+(?:\.[0-9]+)?)\s*[,}]"""


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can contain special characters, e.g. Mkt-RF or BRK.B."""
    return "`" + name.replace("`", "``") + "`"


def case_variants(word: str) -> Iterator[str]:
    """Generate every uppercase/lowercase variant of a word, starting with all lowercase."""
    return map("".join, product(*zip(word.lower(), word.upper())))


def extract_share_count(dict_text: Column | str) -> Column:
    """Extract the share count from a filing's stringified dict, or return null if it is missing."""
    return finite(
        F.regexp_extract(dict_text, _SHARE_COUNT_PATTERN, 1).try_cast("double")
    )


def normalize_cik(cik: Column | str) -> Column:
    """Strip leading zeros from a CIK (filer id) so that padded and unpadded ids match."""
    return F.ltrim(cik, F.lit("0"))


def blank_as_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def format_decimal(value: Column | str, decimals: int) -> Column:
    """Format a number in fixed-point notation, rounding half away from zero.

    Rounding to eight decimals first prevents floating-point summation error from affecting how ties are rounded.
    """
    rounded = F.round(F.round(finite(value), 8), decimals)
    return F.when(rounded.isNotNull(), F.format_string(f"%.{decimals}f", rounded))


def format_percent(fraction: Column | str, decimals: int = 2) -> Column:
    """Format a fraction as a percentage, e.g. -1.50%."""
    return F.concat(format_decimal(as_column(fraction) * 100, decimals), F.lit("%"))


def render_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, defaulting to the column of that name. Nulls render as n/a."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name:
            parts.append(
                F.coalesce(
                    as_column(values.get(field_name, field_name)).cast("string"),
                    F.lit("n/a"),
                )
            )
    return F.concat(*parts)
