"""Clean and sample training labels for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its binary ``label``.

    Rows with a null id, a null label or a label other than 0 or 1 are dropped, as are documents with conflicting
    labels.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .dropna()
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_labels(labels: DataFrame, rows_per_label: int) -> list[DataFrame]:
    """Return hash-based samples of ``clean_labels`` for labels 0 and 1, each with at most ``rows_per_label`` rows."""
    hash_ordered = clean_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id")
    return [
        hash_ordered.filter(F.col("label") == label).limit(rows_per_label)
        for label in (0, 1)
    ]
