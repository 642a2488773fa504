"""Streaming updates of monthly regime counts from factor returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.conventions import FIVE_FACTORS
from tailmark.functions.dates import month_start
from tailmark.operators.factor_returns import KEY_COLUMNS, complete_rows
from tailmark.operators.regimes.kmeans import assign_nearest_centre
from tailmark.sources.files import read_table_or_empty, write_table
from tailmark.sources.ledger import Ledger
from tailmark.streaming.feed import Pace, run_file_stream

# Default centroids, in percent to match the feed: a mild gain, a value rally and a sell-off.
DEFAULT_CENTRES = (
    (0.301, 0.1, -0.1, 0.0, 0.0),
    (-0.202, 0.0, 0.8, 0.2, 0.4),
    (-2.003, -0.8, -0.4, 0.5, 0.2),
)

_COUNTS = (
    "series_id bigint, month_start date, regime int, n_dates bigint, last_date date"
)


def stream_regime_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    centres: Sequence[Sequence[float]] = DEFAULT_CENTRES,
    pace: Pace = Pace(),
) -> DataFrame:
    """Assign each market's dates to the nearest centroid, deduplicate them, and return the stored monthly counts."""

    def process_batch(batch: DataFrame) -> None:
        ledger = Ledger.open(spark, f"{output}/labels", "month_start")
        labelled = assign_nearest_centre(
            complete_rows(batch), F.array(*FIVE_FACTORS), centres
        )
        ledger_rows = ledger.record(
            labelled.select(
                *KEY_COLUMNS, "regime", month_start("trade_date").alias("month_start")
            )
        )
        monthly_groups = ledger_rows.distinct().groupBy(
            "series_id", "month_start", "regime"
        )
        counts = monthly_groups.agg(
            F.count("*").alias("n_dates"), F.max("trade_date").alias("last_date")
        )
        write_table(counts, f"{output}/counts", partition_by=["month_start"])

    run_file_stream(spark, "factor_returns", landing, output, process_batch, pace)
    return read_table_or_empty(spark, f"{output}/counts", _COUNTS)
