"""The repetitive and random texts are synthetic test data."""

import base64
import random
import string

import numpy as np
import zstandard

from tailmark.llm import queries, queries_sql
from tailmark.llm.compression_bands import (
    Bands,
    drop_low_quality_documents,
    fit_bands,
    apply_quality_rules,
    measure_documents,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_words, make_edge_case_texts, prose
from tests.rows import collect_as_dict

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def make_repetitive_text(n_words: int) -> str:
    """Return highly compressible text with no repeated word trigrams."""
    return " ".join(f"item{i:012d}" for i in range(n_words))


def test_counts_and_ratios_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "b ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\N{NO-BREAK SPACE}",
        "😀",
        "#",
        "<|>",
        "a b c ",
        "\x1c",
        "\0",
    ]
    texts = (
        {doc_id: "".join(rng.choices(fragments, k=doc_id)) for doc_id in range(300)}
        | make_edge_case_texts(1000)
        | {None: "a a a a"}
    )
    quality_df = apply_quality_rules(
        measure_documents(documents(spark, [*texts.items(), (7, texts[7])])),
        Bands.wide(),
    )
    assert collect_as_dict(quality_df, "doc_id", *COUNT_COLUMNS) == {
        doc_id: brute_force.text_counts(text) for doc_id, text in texts.items()
    }
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    ratios = {
        doc_id: len(zstandard.compress(data)) / len(data) if data else None
        for doc_id, data in encoded.items()
    }
    assert (
        collect_as_dict(quality_df, "doc_id", "ratio") == ratios
        and quality_df.count() == len(texts) + 1
    )


def test_quality_rules_report_expected_rejection_reasons(spark):
    expected_reasons = {
        prose(1, 49): "base rules",
        f"{prose(1, 30)} {prose(1, 30)} {prose(2, 59)}": "base rules",
        f"{prose(1, 30)} {prose(1, 30)} {prose(2, 60)}": None,
        make_repetitive_text(200): "repetitive",
        make_random_text(1, 200): "incompressible",
        f"{prose(1, 1500)} {make_repetitive_text(450)}": "repetitive chunks",
        f"{prose(1, 600)} {make_repetitive_text(120)} {make_random_text(1, 270)}": "incompressible chunks",
        **{prose(n, n): None for n in (50, 500, 5000, 300_000)},
    }
    docs = documents(spark, dict(enumerate(expected_reasons)))
    quality_df = apply_quality_rules(measure_documents(docs), Bands.wide())
    assert collect_as_dict(quality_df, "doc_id", "reason") == dict(
        enumerate(expected_reasons.values())
    )
    filtered_df = drop_low_quality_documents(docs)
    assert filtered_df.columns == docs.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [2, 7, 8, 9, 10]


def test_fitted_bands_are_narrower_per_length_and_robust_to_near_duplicates(spark):
    clean_texts = {
        doc_id: prose(doc_id, 150 if doc_id % 2 else 1200) for doc_id in range(300)
    }
    low_quality_text = "#### ".join(prose(1, 700).split())
    near_duplicates = {
        1000 + i: replace_words(low_quality_text, i, tag=i) for i in range(300)
    }
    metrics_df = measure_documents(documents(spark, clean_texts | near_duplicates))
    fitted_bands = fit_bands(metrics_df)
    wide_bands = Bands.wide()
    assert apply_quality_rules(metrics_df, wide_bands).filter("kept").count() == 600
    assert {
        row.doc_id
        for row in apply_quality_rules(metrics_df, fitted_bands)
        .filter("kept")
        .collect()
    } == set(clean_texts)
    short_doc_band, *_, long_doc_band = fitted_bands.whole[
        (fitted_bands.whole != wide_bands.whole).any(axis=-1)
    ]
    assert (short_doc_band > long_doc_band).all() and np.ptp(
        fitted_bands.chunk[0]
    ) < np.ptp(wide_bands.chunk[0]) / 2


def test_bands_are_fitted_and_applied_per_script(spark):
    def map_to_script(text: str, first_letter: str) -> str:
        letters = "".join(chr(ord(first_letter) + offset) for offset in range(28))
        return text.translate(str.maketrans(f"{string.ascii_lowercase}éü", letters))

    latin = {doc_id: prose(doc_id, 150 + doc_id % 400) for doc_id in range(800)}
    cyrillic = {
        doc_id: map_to_script(prose(doc_id, 200), "\N{CYRILLIC SMALL LETTER A}")
        for doc_id in range(800, 920)
    }
    georgian = {
        doc_id: map_to_script(prose(doc_id, 100), "\N{GEORGIAN LETTER AN}")
        for doc_id in range(920, 923)
    }
    padded = {
        1000: map_to_script(
            "aaaaaa ".join(prose(1, 100).split()), "\N{CYRILLIC SMALL LETTER A}"
        )
    }
    metrics_df = measure_documents(
        documents(spark, latin | cyrillic | georgian | padded)
    )
    bands = fit_bands(metrics_df)
    assert collect_as_dict(
        apply_quality_rules(metrics_df, bands).filter("NOT kept"), "doc_id", "reason"
    ) == {1000: "repetitive"}
    as_latin_df = apply_quality_rules(
        metrics_df.withColumn("script", 0 * metrics_df.script), bands
    )
    assert as_latin_df.filter("kept AND doc_id >= 800").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality_documents(documents(spark, [])).collect() == []


def test_job_matches_sql_and_keeps_high_quality_documents(spark, sample):
    quality_df = queries.quality_rules(spark, sample)
    expected = run_sql(queries_sql.TEXT_COUNTS, sample)
    assert_same_rows(quality_df.select(expected.column_names), expected)
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample}/labels.parquet"), "doc_id"
    )
    retention_rates = collect_as_dict(
        labelled_df.selectExpr("quality", "int(kept)").groupBy("quality").avg(),
        "quality",
        "avg(kept)",
    )
    assert (
        retention_rates[1] >= 0.98
        and retention_rates[0] < 0.8
        and quality_df.filter("kept AND base_failed").isEmpty()
    )
