"""Column expressions for parsing and formatting dates."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailmark.functions.numbers import as_column, array_literal

# YYYYMMDD or YYYY-MM-DD, for years 0001 to 9999.
_DATE_PATTERN = r"\A(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})\z"


def parse_date(text: Column | str) -> Column:
    """Parse a YYYYMMDD or YYYY-MM-DD string. Return null for other formats and invalid dates."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_DATE_PATTERN),
        F.regexp_replace(trimmed, _DATE_PATTERN, "$1-$3-$4").try_cast("date"),
    )


def iso_text(date: Column | str) -> Column:
    return F.to_date(date).cast("string")


def compact_text(date: Column | str) -> Column:
    return F.translate(iso_text(date), "-", "")


def quarter_label(date: Column | str) -> Column:
    """Format a date or timestamp as a calendar quarter, e.g. 2025Q3."""
    return F.concat(
        F.year(date).cast("string"), F.lit("Q"), F.quarter(date).cast("string")
    )


def is_in_dates(date: Column | str, dates: Sequence[datetime.date]) -> Column:
    """Check whether ``date`` is in ``dates``. The redundant range check enables predicate pushdown."""
    if not dates:
        return F.lit(False)
    date = as_column(date)
    return date.between(min(dates), max(dates)) & F.array_contains(
        array_literal(dates, "date"), date
    )


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")
