"""Daily close price store, updated incrementally as new, late-arriving and corrected bars are ingested."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tailmark.functions.dates import month_start
from tailmark.operators.prices import deduplicate_bars
from tailmark.sources.files import read_table_or_empty, write_table
from tailmark.sources.ledger import Ledger

_CLOSES = (
    "ticker string, trade_date date, close_price double, bar_id bigint, month date"
)


def _skip_repartition(rows: DataFrame) -> DataFrame:
    """Sort locally so each task writes one file per month. There are too few months to justify a shuffle."""
    return rows.sortWithinPartitions("month")


def record_bars(bars: DataFrame, root: str) -> DataFrame:
    """Append bars to the ledger at ``root/received`` and return the deduplicated closes for the affected months."""
    incoming = bars.select(
        "ticker",
        "trade_date",
        "close_price",
        "bar_id",
        month_start("trade_date").alias("month"),
    )
    affected_bars = Ledger.open(bars.sparkSession, f"{root}/received", "month").record(
        incoming, _skip_repartition
    )
    return deduplicate_bars(affected_bars).withColumn(
        "month", month_start("trade_date")
    )


@dataclass(frozen=True)
class CloseStore:
    """Close prices with one row per ticker and date, partitioned by month."""

    spark: SparkSession
    root: str

    def upsert(self, bars: DataFrame) -> None:
        """Upsert a batch of bars, keeping the highest bar ID. Idempotent and independent of batch order."""
        write_table(
            record_bars(bars, self.root),
            f"{self.root}/closes",
            partition_by=["month"],
            arrange=_skip_repartition,
        )

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, f"{self.root}/closes", _CLOSES).drop(
            "month"
        )
