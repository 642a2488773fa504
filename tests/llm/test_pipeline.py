"""Tests for the corpus pipeline and its jobs. The injected insults and PII are synthetic."""

import hashlib
import zlib

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

import corpus_pipeline
from tailmark.llm import queries, queries_sql
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_words,
    make_edge_case_texts,
    prose,
    insert_insults,
)
from tests.rows import list_data_files, create_df, collect_as_dict
from tests.stops import stopped_before_writing

TOXIC_DOC_IDS = range(0, 200, 5)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def write_corpus(spark, data_dir, rows) -> str:
    docs = documents(spark, rows).withColumns(
        {"source": F.expr("string(doc_id % 3)"), "n_chars": F.length("text")}
    )
    tables = {
        "documents": docs,
        "labels": create_df(
            spark,
            "doc_id long, toxic int",
            [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(150)],
        ),
        "benchmark": create_df(
            spark,
            "item_id long, text string",
            [(9, prose(-1, 30)), (10, prose(-1, 11))],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def texts() -> dict:
    return {
        **{
            doc_id: (
                insert_insults(prose(doc_id + 10), doc_id)
                if doc_id in TOXIC_DOC_IDS
                else prose(doc_id + 10)
            )
            for doc_id in range(200)
        },
        201: prose(11),
        202: replace_words(prose(12), 40),
        203: prose(15),
        204: f"{prose(300)} {prose(-1, 12)} {prose(301)}",
        205: f"{prose(302)} +1 212 555 0134 or jo@example.org",
        **make_edge_case_texts(210, long_words=5000),
    }


@pytest.fixture(scope="module")
def corpus(spark, texts, tmp_path_factory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*texts.items(), (3, texts[3])]
    )


def test_resumed_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, texts, corpus, tmp_path
):
    with stopped_before_writing(corpus_pipeline, "decontamination"):
        corpus_pipeline.run(spark, corpus, str(tmp_path))
    committed_files = list_data_files(tmp_path)
    mixed_df = corpus_pipeline.run(spark, corpus, str(tmp_path))
    assert committed_files and committed_files < list_data_files(tmp_path)
    columns = spark.read.parquet(f"{corpus}/documents.parquet").columns
    remaining_ids = sorted([*texts, 3])
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC_DOC_IDS, [3, 201, 202, 211], [204], []]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            stage_df.columns == columns
            and sorted(row.doc_id for row in stage_df.collect()) == remaining_ids
        )
    redacted_texts = {doc_id: texts[doc_id] for doc_id in remaining_ids} | {
        205: f"{prose(302)} [PHONE] or [EMAIL]"
    }
    expected = {
        doc_id: (text, None if text is None else len(text))
        for doc_id, text in redacted_texts.items()
    }
    assert collect_as_dict(stage_df, "doc_id", "text", "n_chars") == expected
    word_counts = collect_as_dict(
        mixed_df.groupBy("source").agg(
            F.sum(F.regexp_count("text", F.lit(r"\S+"))).alias("n")
        ),
        "source",
        "n",
    )
    assert (
        word_counts["1"] == pytest.approx(2 * word_counts["0"], abs=130)
        and mixed_df.columns == columns
    )
    assert {row.copy for row in mixed_df.select("copy").collect()} == {1, 2}


def test_empty_corpus_returns_no_rows_and_resume_rejects_different_inputs(
    spark, corpus, tmp_path
):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, []), f"{tmp_path}/out"
        ).collect()
        == []
    )
    with pytest.raises(FileExistsError, match="other inputs"):
        corpus_pipeline.run(spark, corpus, f"{tmp_path}/out")


def test_missing_column_fails_before_first_stage(spark, tmp_path):
    documents(spark, {1: "text"}).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="lacks required columns: source"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_reports_include_digests_of_findings(spark, texts, corpus):
    contamination_df = queries.benchmark_contamination(spark, corpus)
    assert_same_rows(
        contamination_df.distinct(),
        run_sql(queries_sql.BENCHMARK_CONTAMINATION, corpus),
    )
    contamination_by_doc = collect_as_dict(
        contamination_df, "doc_id", "n_hit", "items_sha256", "contaminated"
    )
    assert contamination_by_doc == dict.fromkeys(texts, (0, sha256(""), False)) | {
        204: (12, sha256("10,9"), True)
    }

    span_stats = collect_as_dict(
        queries.repeated_spans(spark, corpus),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    for doc_id, (spans, deduplicated) in brute_force.deduplicate_substrings(
        texts
    ).items():
        n_bytes = len((texts[doc_id] or "").encode())
        assert span_stats[doc_id] == (
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated),
        )

    serialized_spans = ",".join(
        ":".join(map(str, span)) for span in brute_force.find_base_pii_spans(texts[205])
    )
    pii_by_doc = {
        row[0]: row[1:] for row in queries.personal_data(spark, corpus).collect()
    }
    assert pii_by_doc == dict.fromkeys(texts, (0, 0, 0, 0, sha256(""), "")) | {
        205: (1, 0, 0, 1, sha256(serialized_spans), serialized_spans)
    }


@pytest.mark.parametrize(
    ("job", "label", "n_folds", "fold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 4, 2),
    ],
)
def test_classifier_accuracy_on_held_out_sample(
    spark, sample, job, label, n_folds, fold
):
    predictions = collect_as_dict(job(spark, sample), "doc_id", "held_out", "predicted")
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % n_folds == fold)
        for doc_id, (held_out, _) in predictions.items()
    )
    labels = [
        row
        for row in parquet.read_table(f"{sample}/labels.parquet").to_pylist()
        if predictions[row["doc_id"]][0]
    ]
    assert sum(
        predictions[row["doc_id"]][1] == row[label] for row in labels
    ) >= 0.96 * len(labels)
