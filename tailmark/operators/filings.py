"""Filter, deduplicate, list and flatten quarterly holdings reports (Form 13F)."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.dates import quarter_label
from tailmark.functions.numbers import finite, null_as_zero, ratio
from tailmark.operators.holdings import get_last_line_per_ticker
from tailmark.operators.skew import WINDOW_ROWS, with_row_number

BATCH_SIZE = 50
SUMMARY_COLUMNS = (
    "cik",
    "company_name",
    "company_name_long",
    "ticker",
    "link_to_txt",
    "link_to_html",
    "link_to_filing_details",
)


def filter_holdings_reports(
    filings: DataFrame, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Filter to 13F filings within an inclusive range of ISO dates and add the filing quarter as ``qtr``."""
    reports = filings.filter(F.col("form_type").startswith("13F"))
    if start_date:
        reports = reports.filter(F.col("filed_at") >= _midnight_timestamp(start_date))
    if end_date:
        reports = reports.filter(
            F.col("filed_at") < _midnight_timestamp(end_date, days_later=1)
        )
    return reports.withColumn("qtr", quarter_label("filed_at"))


def _midnight_timestamp(date: str, days_later: int = 0) -> Column:
    day = datetime.date.fromisoformat(date) + datetime.timedelta(days_later)
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def filter_missing_filer(reports: DataFrame) -> DataFrame:
    """Return the reports that cannot be stored because their ``cik`` is null or empty."""
    rejected = reports.filter("cik IS NULL OR cik = ''")
    return rejected.selectExpr(
        "filing_id", "form_type", "filed_at", "company_name", "'no cik' AS reason"
    ).distinct()


def filing_precedence(keep: str) -> Column:
    """Build a sort key that ranks the ``latest`` or ``earliest`` filing highest, breaking ties by ``filing_id``."""
    signs = {"latest": "+", "earliest": "-"}
    if keep not in signs:
        raise ValueError(f"keep must be 'latest' or 'earliest', not {keep!r}.")
    sign = signs[keep]
    return F.expr(
        f"struct({sign}(filed_at - TIMESTAMP_NTZ '1970-01-01') AS age, {sign}filing_id AS id)"
    )


def deduplicate_reports(reports: DataFrame, keep: str = "latest") -> DataFrame:
    """Keep one report per quarter and filer, ignoring reports with no ``cik`` or no holdings."""
    valid_reports = reports.filter("cik <> '' AND size(holdings) > 0")
    selected_filing = F.max_by(
        F.struct("filing_id", "filed_at", "holdings"), filing_precedence(keep)
    )
    return (
        valid_reports.groupBy("qtr", "cik")
        .agg(selected_filing.alias("chosen"))
        .select("qtr", "cik", "chosen.*")
    )


def entries(reports: DataFrame) -> DataFrame:
    """Explode each report's ``holdings`` array into one row per entry, with a one-based ``line_no``."""
    exploded = reports.selectExpr("*", "posexplode(holdings) AS (slot, entry)")
    return exploded.selectExpr(
        *(name for name in reports.columns if name not in ("holdings", "filed_at")),
        "slot + 1 AS line_no",
        "entry.ticker",
        "entry.name_of_issuer",
        "entry.cusip",
        "entry.market_value",
        "entry.shrs_or_prn_amt.ssh_prnamt AS shares",
        "entry.shrs_or_prn_amt.ssh_prnamt_type AS share_type",
    )


def as_stored_lines(reports: DataFrame) -> DataFrame:
    """Flatten reports to the raw holdings schema, with the share count serialized as a JSON object."""
    return entries(reports).selectExpr(
        "qtr",
        "cik",
        "filing_id",
        "bigint(line_no) AS holding_id",
        "ticker",
        "name_of_issuer",
        "market_value",
        "to_json(named_struct('sshPrnamt', shares, 'sshPrnamtType', share_type)) AS shrs_or_prn_amt",
        *(f"double(NULL) AS {name}" for name in ("shares", "price", "weeight")),
    )


def to_cleaned_lines(reports: DataFrame) -> DataFrame:
    """Flatten reports to the cleaned holdings schema, with shares, price and weight."""
    return _entries_with_total_value(reports).select(
        "qtr",
        "cik",
        "filing_id",
        F.col("line_no").cast("long").alias("holding_id"),
        "ticker",
        F.col("shares").cast("double"),
        ratio("market_value", "shares").alias("price"),
        finite("market_value").alias("market_value"),
        ratio("market_value", "total_value").alias("weight"),
    )


def _entries_with_total_value(reports: DataFrame) -> DataFrame:
    total = F.aggregate(
        "holdings.market_value",
        F.lit(0.0),
        lambda acc, value: acc + null_as_zero(finite(value)),
    )
    return entries(reports.withColumn("total_value", total))


def weighted_positions(reports: DataFrame) -> DataFrame:
    """Return one weighted position per report and ticker, using the ticker's last entry.

    Entries without a ticker are included in the total and collapse into one row with a null ticker.
    """
    lines = _entries_with_total_value(reports)
    positions = get_last_line_per_ticker(
        lines,
        ["qtr", "cik", "filing_id"],
        ["shares", "market_value", "total_value"],
        "line_no",
    )
    price = ratio("market_value", "shares")
    weight = ratio("market_value", "total_value")
    return positions.select(
        "qtr",
        "cik",
        "ticker",
        "filing_id",
        "shares",
        price.alias("price"),
        weight.alias("weight"),
    )


def company_list(reports: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return report summaries with zero-based sequence and batch numbers, assigned newest first per quarter."""
    summaries = reports.select("qtr", "filed_at", "filing_id", *SUMMARY_COLUMNS)
    numbered = with_row_number(summaries, ["qtr"], [F.desc("filed_at"), "filing_id"])
    numbering_exprs = [
        "place - 1 AS seq_no",
        f"(place - 1) DIV {batch_size} AS batch_no",
    ]
    return numbered.selectExpr("qtr", *numbering_exprs, "filing_id", *SUMMARY_COLUMNS)


def paginate_reports(
    reports: DataFrame,
    start_offset: int = 0,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
) -> DataFrame:
    """Paginate the distinct reports, newest first, returning at most ``max_batches`` batches from ``start_offset``."""
    summaries = reports.selectExpr(
        "filing_id",
        "cik",
        "form_type",
        "filed_at",
        "coalesce(array_size(holdings), 0) AS n_holdings",
    )
    summaries = summaries.distinct()
    order_by = [F.desc("filed_at"), F.asc_nulls_last("cik"), "filing_id"]
    end_offset = (
        None if max_batches is None else start_offset + batch_size * max_batches
    )
    if end_offset is not None and end_offset <= WINDOW_ROWS:
        summaries = summaries.orderBy(*order_by).limit(end_offset)
    page = with_row_number(summaries, [], order_by, largest_group=end_offset).filter(
        f"place > {start_offset}"
    )
    return (
        page if end_offset is None else page.filter(f"place <= {end_offset}")
    ).selectExpr(
        "place - 1 AS seq_no",
        f"int((place - 1 - {start_offset}) DIV {batch_size}) AS batch_no",
        "filing_id",
        "cik",
        "form_type",
        "date(filed_at) AS filed_date",
        "n_holdings",
    )
