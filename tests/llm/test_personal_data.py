"""All addresses, numbers, names and keys in this module are synthetic test data."""

import random

import numpy as np
import pytest

from tailmark.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    fit_span_model,
    redact_personal_data,
    sample_spans,
)
from tailmark.llm.span_candidates import BASE_KINDS
from tests.llm import brute_force
from tests.llm.corpora import documents, make_edge_case_texts, prose
from tests.rows import collect_as_dict

FAKE_TOKEN = "0f3a9c1b7d5e4f2a8b6c0d1e9f7a5b3c2d4e6f80"
PII_REDACTION_CASES = {
    f'token = "{FAKE_TOKEN}"': 'token = "[SECRET]"',
    "IBAN GB82 WEST 1234 5698 7654 32": "IBAN [ACCOUNT]",
    "her ssn is 123-45-6789": "her ssn is [NATIONAL_ID]",
    "call (212) 555-0134": "call [LOCAL_PHONE]",
    "born on 1980-02-29": "born on [BIRTH_DATE]",
    "she lives at 12 Maple Street": "she lives at [ADDRESS]",
    "write to jo [at] example [dot] org": "write to [MASKED_EMAIL]",
    "ask Dr. Maria Quenby": "ask Dr. [NAME]",
    "Dear Mr John Michael Smith,": "[NAME],",
    "Dear José García,": "[NAME],",
    "patient name: Maria Müller-Öztürk": "patient name: [NAME]",
    "signed Élise O'Brien": "signed [NAME]",
    "😀 jo@example.org from 10.2.3.4": "😀 [EMAIL] from [IP]",
    "pay 4111 1111 1111 1111 or +1 (212) 555-0134.": "pay [CARD] or [PHONE].",
    "4111111111111111@10.2.3.4": "[EMAIL]",
}
NON_PII_TEXTS = [
    f"commit {FAKE_TOKEN}",
    "order 1234567812345678",
    "due 2024-02-29",
    "the Maple Syrup",
    "twentyodd" * 3,
]
NON_PII_TEXTS += ["Ten Ways To Bake Better Bread"]


@pytest.fixture(scope="module")
def corpus(spark):
    phrases = [*PII_REDACTION_CASES, *NON_PII_TEXTS] * 5
    docs = documents(
        spark,
        {
            doc_id: f"{prose(doc_id, 9)} {phrase} {prose(-doc_id, 9)}"
            for doc_id, phrase in enumerate(phrases)
        },
    )
    return phrases, docs, fit_span_model(docs)


def test_redacts_pii_without_false_positives(corpus):
    phrases, docs, model = corpus
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_as_dict(redacted_df, "doc_id", "text") == {
        doc_id: f"{prose(doc_id, 9)} {PII_REDACTION_CASES.get(phrase, phrase)} {prose(-doc_id, 9)}"
        for doc_id, phrase in enumerate(phrases)
    }


def test_base_spans_match_reference_regexes(spark, corpus):
    rng = random.Random(1)
    fragments = [
        *"@@..--  +()_aé😀07",
        "255.",
        "256",
        "1.2",
        "a@b.c",
        "4111111111111111",
        "+49 30 1234",
        "0000",
    ]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=60)) for doc_id in range(600)
    } | make_edge_case_texts(1000)
    texts[2000] = "0" * 5000 + "1.2.3.4"
    detected_spans = collect_as_dict(
        find_personal_data(documents(spark, texts), corpus[2]), "doc_id", "spans"
    )
    base_spans = {
        doc_id: [tuple(span) for span in spans if span.kind in BASE_KINDS]
        for doc_id, spans in detected_spans.items()
    }
    assert base_spans == {
        doc_id: brute_force.find_base_pii_spans(text) for doc_id, text in texts.items()
    }
    assert {span[0] for spans in base_spans.values() for span in spans} == set(
        BASE_KINDS
    )


def test_handles_long_repetitive_texts_nulls_and_duplicate_rows(spark):
    repetitive_texts = [
        "a" * 10**6,
        "7" * 10**6,
        "1 " * 10**5,
        "+1" + "(" * 10**6,
        "Aa " * 10**5,
        "a." * 10**5 + "@",
        "@a" * 10**5,
    ]
    rows = [
        *enumerate(repetitive_texts),
        (None, None),
        (8, ""),
        (9, "jo@example.org"),
        (9, "jo@example.org"),
    ]
    docs = documents(spark, rows)
    redacted_texts = [
        row.text for row in redact_personal_data(docs, fit_span_model(docs)).collect()
    ]
    assert redacted_texts == [*repetitive_texts, None, "", "[EMAIL]", "[EMAIL]"]


def test_reliabilities_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((50_000, 4)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 4)) < 0.7)
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(true_reliabilities, abs=0.015)


@pytest.mark.parametrize("broadcasts", ["10m", "-1"])
def test_samples_smallest_hashes_per_vote_pattern_regardless_of_frequency(
    spark, session_options, broadcasts
):
    vote_expr = "CASE WHEN id < 7 THEN -1 WHEN id < 200 THEN 0 ELSE 1 END"
    spans = spark.range(0, 60_000, 1, 20).selectExpr(
        "'name' AS kind", f"array({vote_expr}) AS votes", "array(id) features"
    )
    hashed_rows = sorted(spans.selectExpr("xxhash64(features)", "votes[0]").collect())
    expected = [
        hash_value
        for pattern in (-1, 0, 1)
        for hash_value in [
            hash_value for hash_value, vote in hashed_rows if vote == pattern
        ][:30]
    ]
    with session_options({"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        assert (
            sample_spans(spans, 30)["hash"].to_pylist() == sorted(expected)
            and len(expected) == 67
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert find_personal_data(docs, fit_span_model(docs)).collect() == []
