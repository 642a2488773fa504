"""Position changes between each filer's consecutive holdings reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailmark.functions.numbers import finite, null_as_zero
from tailmark.operators.holdings import FILE_KEYS
from tailmark.operators.skew import skew_aware_join

# Share changes within this tolerance are treated as rounding error.
SHARE_TOLERANCE = 1e-6


def compute_position_changes(
    lines: DataFrame, reports: DataFrame | None = None
) -> DataFrame:
    """Compare each report with the filer's previous one (``prev_qtr``), returning a row per ticker held in either.

    ``lines`` are cleaned holdings, summed per ticker. ``reports`` is an optional, cheaper source of their filers and
    quarters. The ``action`` is opened, closed, unknown (a line has no share count), added, trimmed or unchanged.
    A filer's first report is only a baseline. Comparisons span skipped quarters, and positions are not marked closed
    when a filer stops reporting.

    Each line is emitted for its own report and again as the next one's baseline, so a single aggregation is enough.
    """
    filer_window = Window.partitionBy("cik").orderBy("qtr")
    quarters = (lines if reports is None else reports).select(*FILE_KEYS).distinct()
    quarters = quarters.withColumns(
        {
            "before": F.lag("qtr").over(filer_window),
            "after": F.lead("qtr").over(filer_window),
        }
    )
    joined = skew_aware_join(
        lines.filter("ticker IS NOT NULL"),
        quarters,
        FILE_KEYS,
        spread_by="holding_id",
        costly=True,
    )
    stack_expr = (
        "stack(2, qtr, before, true, after, qtr, false) AS (qtr, prev_qtr, is_now)"
    )
    stacked = joined.selectExpr(
        "cik", "ticker", "shares", "market_value", stack_expr
    ).dropna(subset=["qtr", "prev_qtr"])
    is_current = F.col("is_now")
    sums = [
        null_as_zero(F.sum(F.when(condition, F.col(column)))).alias(f"{prefix}{column}")
        for prefix, condition in (("", is_current), ("prev_", ~is_current))
        for column in ("shares", "market_value")
    ]
    flags = (
        "some(is_now) AS is_held",
        "some(NOT is_now) AS was_held",
        "some(shares IS NULL) AS is_unknown",
    )
    compared = stacked.groupBy("cik", "qtr", "ticker", "prev_qtr").agg(
        *sums, *map(F.expr, flags)
    )
    share_change = F.col("shares") - F.col("prev_shares")
    action = (
        F.when(~F.col("was_held"), "opened")
        .when(~F.col("is_held"), "closed")
        .when(F.col("is_unknown"), "unknown")
        .when(share_change > SHARE_TOLERANCE, "added")
        .when(share_change < -SHARE_TOLERANCE, "trimmed")
        .otherwise("unchanged")
    )
    return compared.select(
        "cik",
        "qtr",
        "ticker",
        "prev_qtr",
        action.alias("action"),
        finite("shares").alias("shares"),
        finite(share_change).alias("share_change"),
        finite("market_value").alias("market_value"),
        finite(F.col("market_value") - F.col("prev_market_value")).alias(
            "value_change"
        ),
    )
