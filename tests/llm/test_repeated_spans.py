import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailmark.llm.repeated_spans import remove_repeated_spans
from tailmark.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_words, make_edge_case_texts, prose


def collect_removals(df) -> dict:
    return {row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in df.collect()}


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 200]), min_size=14),
    st.sampled_from([[1], [1, 0x9E3779B97F4A7C15], [3**39]]),
)
def test_suffix_sort_handles_hash_collisions(values, bases):
    """Base 1 reduces the hash to the sum of the bytes, which causes frequent collisions."""
    data, depth = bytes(values), 11
    n = len(data) - depth + 1
    suffix_array, run_boundaries = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(n), np.array([0, 3, n]), depth, bases
    )
    sort_keys = [(start >= 3, data[start : start + depth]) for start in suffix_array]
    assert sorted(suffix_array) == list(range(n)) and sort_keys == sorted(sort_keys)
    assert list(run_boundaries) == [*sorted(set(map(sort_keys.index, sort_keys))), n]


def test_removals_match_brute_force(spark):
    text = prose(1, 400)
    texts = {
        9: text,
        4: f"{prose(2)} {text[300:900]} {prose(3)}",
        12: replace_words(text, 100, 130, 135),
        13: "a" * 99,
        14: "a" * 100,
        15: "a" * 101,
        16: "ab" * 2000,
        17: text[:60],
        18: text[60:140],
        19: "é" * 49 + "x" + "é" * 60,
        **make_edge_case_texts(20, long_words=40_000),
        **dict.fromkeys(range(100, 130), text),
    }
    assert collect_removals(
        remove_repeated_spans(documents(spark, texts))
    ) == brute_force.deduplicate_substrings(texts)


@pytest.mark.parametrize("shard_segments", [40, 10_000])
def test_dense_repeats_match_brute_force_with_and_without_anchor_skew(
    spark, session_options, shard_segments
):
    rng = random.Random(1)
    texts = {
        doc_id: "".join(rng.choices("abc", [6, 3, 1], k=rng.randrange(200)))
        for doc_id in rng.sample(range(999), 60)
    }
    options = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(options):
        actual = collect_removals(
            remove_repeated_spans(documents(spark, texts), 12, shard_segments)
        )
    assert actual == brute_force.deduplicate_substrings(texts, 12)


def test_duplicate_rows_get_same_result_and_null_id_sorts_last(spark):
    docs = documents(spark, [(None, "xöabcdef"), (5, "¶abcdef"), (5, "¶abcdef")])
    rows = remove_repeated_spans(docs, length=6).select("doc_id", "text").collect()
    assert sorted(map(tuple, rows), key=repr) == [
        (5, "¶abcdef"),
        (5, "¶abcdef"),
        (None, "x\N{REPLACEMENT CHARACTER}"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
