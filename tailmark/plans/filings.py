"""Jobs that ingest, list and merge 13F filings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.functions.dates import compact_text, iso_text, parse_date
from tailmark.functions.numbers import finite, null_as_zero
from tailmark.operators import filings
from tailmark.runtime import checkpoint, run_concurrently, resolve_output_dir
from tailmark.sources.buckets import ROWS_PER_BUCKET
from tailmark.sources.filer_store import FilerBuckets, FilerStore, FolderPerFiler
from tailmark.sources.files import write_table, write_twins
from tailmark.sources.providers import read_filings
from tailmark.sources.tables import read_table

FIRST_FILING_DATE = "2025-07-01"
LAST_FILING_DATE = "2025-11-30"


def ingest_filings(
    spark: SparkSession,
    landing: str,
    output: str | None = None,
    start_date: str = FIRST_FILING_DATE,
    end_date: str = LAST_FILING_DATE,
    keep: str = "earliest",
) -> DataFrame:
    """Ingest JSON filings from ``landing`` into one holdings file per quarter and filer, and return the stored rows.

    Also writes each quarter's filer list and the filings skipped because of a missing filer ID. Safe to rerun
    after an interruption: filers that are already stored are not written twice.
    """
    output = resolve_output_dir(spark, output)
    reports = checkpoint(
        filings.filter_holdings_reports(
            read_filings(spark, landing), start_date, end_date
        )
    )
    store = FilerStore(
        FolderPerFiler(spark, f"{output}/holdings"), filings.entries, keep
    )
    filers = reports.select(
        F.col("qtr").alias("quarter"), "filing_id", *filings.SUMMARY_COLUMNS
    ).distinct()
    run_concurrently(
        spark,
        lambda: store.upsert(reports),
        lambda: write_twins(filers, f"{output}/filers", ["quarter"]),
        lambda: write_table(
            filings.filter_missing_filer(reports), f"{output}/skipped_filings"
        ),
    )
    return store.read().select(
        "qtr",
        "cik",
        "line_no",
        "filing_id",
        "ticker",
        "cusip",
        "market_value",
        "shares",
    )


def filing_company_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: str = FIRST_FILING_DATE,
    end_date: str = LAST_FILING_DATE,
    batch_size: int = filings.BATCH_SIZE,
    from_batch: int = 0,
) -> DataFrame:
    """Write each quarter's filings, newest first, in batches and in full, preserving batches before ``from_batch``."""
    output = resolve_output_dir(spark, output)
    reports = filings.filter_holdings_reports(
        read_table(spark, data_dir, "filings"), start_date, end_date
    )
    company_list = checkpoint(filings.company_list(reports, batch_size))
    by_quarter = company_list.withColumnRenamed("qtr", "quarter")
    batches = by_quarter.filter(f"batch_no >= {from_batch}")
    write_sorted = partial(write_twins, order_by=["seq_no"])
    run_concurrently(
        spark,
        lambda: write_sorted(
            batches,
            f"{output}/summaries",
            ["quarter", "batch_no"],
            whole=not from_batch,
        ),
        lambda: write_sorted(
            by_quarter, f"{output}/company_list", ["quarter"], whole=True
        ),
    )
    return company_list


def merge_filings_into_holdings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Upsert new and amended filings into the holdings store, and return one summary row per quarter and filer.

    A filing replaces all of its filer's holdings for the quarter. The first run seeds the store from the holdings
    table. The merge is idempotent.
    """
    buckets = FilerBuckets(
        spark, f"{resolve_output_dir(spark, output)}/holdings", rows_per_bucket
    )
    store = FilerStore(buckets, filings.as_stored_lines)
    store.seed(read_table(spark, data_dir, "holdings"))
    store.upsert(
        filings.filter_holdings_reports(read_table(spark, data_dir, "filings"))
    )
    summary = store.read().groupBy("qtr", "cik")
    summary = summary.agg(
        F.max("filing_id").alias("filing_id"),
        F.count("*").alias("n_lines"),
        F.count_distinct("ticker").alias("n_tickers"),
        null_as_zero(F.sum(finite("market_value"))).alias("total_value"),
    )
    flagged = summary.join(
        store.seeded_files().withColumn("was_stored", F.lit(True)),
        ["qtr", "cik"],
        "left",
    )
    outcome_expr = "CASE WHEN filing_id IS NULL THEN 'kept' WHEN was_stored THEN 'replaced' ELSE 'inserted' END AS outcome"
    return flagged.selectExpr(
        "qtr", "cik", outcome_expr, "filing_id", "n_lines", "n_tickers", "total_value"
    )


def latest_filings(
    spark: SparkSession,
    data_dir: str,
    start_offset: int = 10,
    batch_size: int = filings.BATCH_SIZE,
    max_batches: int | None = 2,
) -> DataFrame:
    """Paginate the 13F filings, newest first."""
    reports = filings.filter_holdings_reports(read_table(spark, data_dir, "filings"))
    return filings.paginate_reports(reports, start_offset, batch_size, max_batches)


def normalize_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's report period as a date and as ISO and compact strings. Invalid dates yield nulls."""
    report_dates = read_table(spark, data_dir, "filings").select(
        "filing_id", parse_date("period_of_report").alias("report_date")
    )
    return report_dates.distinct().withColumns(
        {
            "iso_text": iso_text("report_date"),
            "compact_text": compact_text("report_date"),
        }
    )
