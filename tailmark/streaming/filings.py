"""Streaming updates of weighted positions from filings and amendments."""

from pyspark.sql import DataFrame, SparkSession

from tailmark.operators import filings
from tailmark.runtime import run_concurrently
from tailmark.sources.buckets import ROWS_PER_BUCKET
from tailmark.sources.filer_store import FilerBuckets, FilerStore
from tailmark.sources.files import append_new_keys
from tailmark.streaming.feed import Pace, run_file_stream


def stream_filing_positions(
    spark: SparkSession,
    landing: str,
    output: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert positions from the latest filing for each filer and quarter, regardless of arrival order.

    Returns the stored positions. Filings without a filer id are appended to ``output/skipped_filings``. A batch
    rewrites only its filers' buckets, which are split when they grow too large.
    """
    store = FilerStore(
        FilerBuckets(spark, f"{output}/positions", rows_per_bucket),
        filings.weighted_positions,
    )

    def process_batch(batch: DataFrame) -> None:
        reports = filings.filter_holdings_reports(batch)
        run_concurrently(
            spark,
            lambda: store.upsert(reports),
            lambda: append_new_keys(
                filings.filter_missing_filer(reports),
                f"{output}/skipped_filings",
                "filing_id",
            ),
        )

    run_file_stream(spark, "filings", landing, output, process_batch, pace)
    return store.read().filter("ticker IS NOT NULL")
