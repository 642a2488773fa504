"""Stream a table's files from a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tailmark.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. Without an ``interval``, such as "1 minute", the query stops once it has caught up."""

    interval: str | None = None
    max_files_per_batch: int = 1000


def run_file_stream(
    spark: SparkSession,
    table: str,
    landing: str,
    output: str,
    process_batch: Callable[[DataFrame], None],
    trigger_config: Pace,
) -> None:
    """Process new Parquet files in micro-batches, checkpointing under ``output`` so the query can resume.

    An interrupted batch is replayed on restart, so ``process_batch`` must be idempotent.
    """
    stream = spark.readStream.load(
        landing,
        "parquet",
        SCHEMAS[table],
        maxFilesPerTrigger=trigger_config.max_files_per_batch,
    )
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch, _: process_batch(batch)
    ).trigger(**trigger_options)
    writer.start(checkpointLocation=f"{output}/progress").awaitTermination()
