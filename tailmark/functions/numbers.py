"""Numeric column expressions that represent missing, infinite and undefined values as null."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if it is undefined."""
    return finite(F.try_divide(numerator, denominator))


def null_as_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def percent_change(before: Column | str, after: Column | str) -> Column:
    """Return the change as a percentage of ``abs(before)``, or 0 if ``before`` is 0."""
    before = as_column(before)
    after = as_column(after)
    return F.when(before == 0, 0.0).otherwise(
        ratio(100 * (after - before), F.abs(before))
    )


def safe_stddev(value: Column | str, sample: bool = True) -> Column:
    """Return a standard deviation aggregate that is exactly 0 for a single value or identical values."""
    stddev = F.stddev_samp(value) if sample else F.stddev_pop(value)
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(stddev)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large or nested array literal from JSON, avoiding one JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )
