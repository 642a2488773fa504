"""Build a training mix from raw documents, removing toxic text, near duplicates, benchmark contamination and PII.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT``. ``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark``.

Null texts are treated as empty and remain null in the output. Texts are never truncated. Repeated rows are deduplicated
like any other duplicates, keeping the lowest id. Empty input produces empty output. Extra columns pass through every
stage, except that the last stage overwrites any column named ``copy``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.llm.decontamination import drop_contaminated
from tailmark.llm.mixing import mix_sources, cyclic_weights
from tailmark.llm.near_duplicates import drop_near_duplicates
from tailmark.llm.personal_data import fit_span_model, redact_personal_data
from tailmark.llm.queries import SOURCE_WEIGHTS
from tailmark.llm.saved import with_small_arrow_batches
from tailmark.llm.tables import TOXICITY_SPLIT, read_corpus_table, fingerprint_tables
from tailmark.llm.toxicity import drop_toxic, fit_toxicity
from tailmark.runtime import build_session, resolve_output_dir
from tailmark.sources import folders
from tailmark.sources.files import is_complete, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of ``docs`` and drop the documents it flags."""
    docs = with_small_arrow_batches(docs)
    return drop_toxic(
        docs, fit_toxicity(docs, TOXICITY_SPLIT.training_labels(spark, data_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(with_small_arrow_batches(docs))


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(
        with_small_arrow_batches(docs), read_corpus_table(spark, data_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if the column exists."""
    docs = with_small_arrow_batches(docs)
    redacted = redact_personal_data(docs, fit_span_model(docs))
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. ``copy`` numbers each document's copies from 1."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads. ``output`` defaults to a new
    directory under the shared directory. Rerunning with the same ``output`` resumes after the last committed stage. If
    the input tables have changed, the run fails without overwriting anything.
    """
    output_dir = resolve_output_dir(spark, output)
    docs = read_corpus_table(spark, sf_dir, "documents", "source")
    read_corpus_table(spark, sf_dir, "labels", TOXICITY_SPLIT.column)
    read_corpus_table(spark, sf_dir, "benchmark")
    _register_inputs(
        spark,
        output_dir,
        [
            fingerprint_tables(spark, sf_dir, "documents", "labels", "benchmark"),
            *dict(STAGES),
        ],
    )
    can_skip = True
    for stage_name, stage in STAGES:
        if not (
            can_skip := can_skip and is_complete(spark, f"{output_dir}/{stage_name}")
        ):
            write_table(stage(spark, docs, sf_dir), f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs


def _register_inputs(spark: SparkSession, folder: str, inputs: list) -> None:
    """Record the input metadata. Raise FileExistsError if ``folder`` has stage outputs from different inputs."""
    if folders.read_metadata(spark, f"{folder}/_inputs") != inputs:
        if not dict(STAGES).keys().isdisjoint(folders.list_dir(spark, folder)):
            raise FileExistsError(
                f"{folder} holds the results of other inputs; choose a new folder."
            )
        folders.write_metadata(spark, f"{folder}/_inputs", inputs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
