"""Streaming updates of daily trade totals from a feed with duplicate and late messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.operators.trades import invalid_trades, totals, valid_trades
from tailmark.runtime import checkpoint, run_concurrently
from tailmark.sources.buckets import ROWS_PER_BUCKET, Buckets
from tailmark.sources.files import append_new_keys, read_table_or_empty, write_table
from tailmark.sources.ledger import Ledger
from tailmark.streaming.feed import Pace, run_file_stream

_TOTALS = (
    "cik string, ticker string, trade_date date, n_trades bigint, net_shares double, gross_value double, "
    "last_price double"
)


def stream_trade_totals(
    spark: SparkSession,
    landing: str,
    output: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each position's daily net shares, turnover and last price, and return the stored totals.

    Duplicates of a trade share its date and filer, so recomputing the affected dates and filer buckets deduplicates
    them however far apart they arrive. Buckets are split when they grow too large. Invalid trades are appended to
    ``output/rejected`` with the rejection reason.
    """
    buckets = Buckets(f"{output}/received", ["trade_date"], rows_per_bucket)

    def update_totals(batch: DataFrame) -> None:
        """Recompute affected totals. The ledger is split last, so a replayed batch gets the same buckets and splits."""
        ledger = Ledger.open(spark, buckets.path, "part")
        dated_trades = valid_trades(batch).withColumn(
            "trade_date", F.to_date("traded_at")
        )
        deduplicated = checkpoint(
            ledger.record(buckets.assign(dated_trades)).distinct()
        )
        rebucketed = buckets.split(deduplicated)
        daily_totals = totals(rebucketed, ["cik", "ticker", "trade_date", "part"])
        write_table(
            daily_totals, f"{output}/totals", partition_by=["trade_date", "part"]
        )
        if rebucketed is not deduplicated:
            ledger.rewrite(rebucketed)

    def process_batch(batch: DataFrame) -> None:
        rejected = invalid_trades(batch)
        run_concurrently(
            spark,
            lambda: update_totals(batch),
            lambda: append_new_keys(rejected, f"{output}/rejected", "trade_id"),
        )

    run_file_stream(spark, "trades", landing, output, process_batch, pace)
    return read_table_or_empty(spark, f"{output}/totals", _TOTALS)
