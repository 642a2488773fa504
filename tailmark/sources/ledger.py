"""Append-only table of all ingested records, used to rebuild serving tables."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tailmark.runtime import run_concurrently, collect_distinct_values
from tailmark.sources.files import MAX_PARTITIONS, read_partitions, write_table
from tailmark.sources.staging import Stage

# Compact a partition once it contains files from more than this many writes.
MAX_APPENDS = 16


@dataclass(frozen=True)
class Ledger:
    """Ingested rows, partitioned by one low-cardinality column of dates, numbers or similar strings, such as a month.

    Serving tables are never rebuilt from their own rows, so an interrupted rewrite causes no data loss.
    A replayed batch is appended again, so downstream consumers must deduplicate.
    """

    path: str
    partition: str
    stage: Stage

    @classmethod
    def open(cls, spark: SparkSession, path: str, partition: str) -> "Ledger":
        """Open the ledger at ``path``, first completing any interrupted rewrite."""
        stage = Stage(
            spark,
            f"{path}_staged",
            lambda rows: write_table(rows, path, partition_by=[partition]),
        )
        stage.finish()
        return cls(path, partition, stage)

    def record(
        self, rows: DataFrame, arrange: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Append rows and return all rows in the affected partitions. ``arrange`` is passed to ``write_table``."""
        spark = rows.sparkSession
        affected_partitions, _ = run_concurrently(
            spark,
            lambda: collect_distinct_values(rows, self.partition, MAX_PARTITIONS),
            lambda: write_table(
                rows,
                self.path,
                partition_by=[self.partition],
                append=True,
                arrange=arrange,
            ),
        )

        def load_partitions(partitions: list) -> DataFrame:
            return read_partitions(
                spark, self.path, self.partition, partitions, rows.schema
            )

        ledger_df = load_partitions(affected_partitions)
        if fragmented_partitions := _find_fragmented_partitions(ledger_df.inputFiles()):
            self.rewrite(load_partitions(fragmented_partitions).distinct())
            return load_partitions(affected_partitions)
        return ledger_df

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. Safe even if ``rows`` is read from those same partitions."""
        self.stage.replace(rows)


def _find_fragmented_partitions(files: list[str]) -> list[str]:
    """Return the partitions exceeding ``MAX_APPENDS`` writes. Files from one write share a UUID in their names."""
    writes = {
        match.groups()
        for file in files
        if (match := re.search(r"=([^/]*)/part-\d+-([\w-]{36})[^/]*$", file))
    }
    return [
        partition
        for partition, count in Counter(value for value, _ in writes).items()
        if count > MAX_APPENDS
    ]
