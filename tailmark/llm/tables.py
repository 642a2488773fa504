"""Readers for the tables in a corpus directory, and train/holdout splits of its labels."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.sources.file_sets import FileSet
from tailmark.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id",),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *extra_columns: str
) -> DataFrame:
    """Read ``NAME.parquet`` (a file or directory) and check that it has its required columns and ``extra_columns``."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(
        table, [*REQUIRED_COLUMNS[name], *extra_columns], f"Table {name}"
    )


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> int:
    """Hash the tables' file paths, sizes and modification times. The result changes when any file is rewritten."""
    listings = [
        FileSet(spark, f"{data_dir}/{name}.parquet", [""]).listing() for name in names
    ]
    return reduce(DataFrame.union, listings).agg(F.bit_xor(F.xxhash64("*"))).first()[0]


class HoldoutSplit(NamedTuple):
    """A column of ``labels`` and the fold held out for evaluation. Folds are assigned by the CRC-32 of ``doc_id``."""

    column: str
    n_folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Return whether each document is in the held-out fold. A null ``doc_id`` gives false."""
        fold = F.crc32(F.col("doc_id").cast("string")) % self.n_folds
        return fold.eqNullSafe(self.held_out_fold).alias("held_out")

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_corpus_table(spark, data_dir, "labels")
        return labels.filter(~self.held_out()).select(
            "doc_id", F.col(self.column).alias("label")
        )


TOXICITY_SPLIT = HoldoutSplit("toxic", n_folds=5, held_out_fold=0)
QUALITY_SPLIT = HoldoutSplit("quality", n_folds=4, held_out_fold=2)
