"""Tests that multi-megabyte texts are hashed in chunks without affecting any results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tailmark.llm import hashing
from tailmark.llm.compression_bands import measure_documents
from tailmark.llm.decontamination import find_contamination
from tailmark.llm.hashing import PrefixHashes, minimizers, mix64, span_hashes
from tailmark.llm.inverted_index import build_index
from tailmark.llm.lexical_search import search
from tailmark.llm.near_duplicates import near_duplicate_groups
from tailmark.llm.paragraphs import remove_repeated_paragraphs
from tailmark.llm.repeated_spans import remove_repeated_spans
from tailmark.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_words, prose
from tests.rows import create_df, collect_as_dict, collect_sorted_rows

N_WORDS = 1_000_000
SUFFIX_TEXT = " ".join(f"last{i}" for i in range(60))


@pytest.fixture(scope="module")
def book() -> str:
    """Return a single-line text of over 6 MB whose suffix occurs nowhere else in it."""
    return f"{prose(5, N_WORDS)} {SUFFIX_TEXT}"


def test_prefix_hashes_match_polynomial_hash():
    values = np.random.default_rng(0).integers(0, 256, 3000, np.uint8)
    base = 1_000_003
    spans = [(0, 0), (0, 1), (1023, 1025), (5, 3000), (2999, 3000)]
    terms_by_span = (enumerate(values[start:end].tolist(), 1) for start, end in spans)
    expected = [
        sum(value * pow(base, power, 2**64) for power, value in terms) % 2**64
        for terms in terms_by_span
    ]
    assert PrefixHashes(values, base).spans(*np.array(spans).T).tolist() == expected


@pytest.mark.parametrize("piece", [1, 7, 64, 10_000])
def test_hashes_are_independent_of_chunk_size(monkeypatch, piece):
    monkeypatch.setattr(hashing, "PIECE_VALUES", piece)
    rng = np.random.default_rng(piece)
    values = np.concatenate(
        [rng.integers(0, 3, 400), np.zeros(100), rng.integers(0, 256, 400)]
    ).astype(np.uint8)
    prefix_hashes = PrefixHashes(values)
    starts = np.sort(np.append(rng.integers(0, 900, 100), 900))
    ends = np.minimum(starts + 150, 900)
    assert (
        span_hashes(values, starts, ends).tolist()
        == mix64(prefix_hashes.spans(starts, ends)).tolist()
    )

    hashes = prefix_hashes.spans(slice(None, -4), slice(4, None)).view(np.int64)
    expected_minimizers = {}
    for window_start in range(len(values) - 11):
        position = window_start + np.argmin(
            hashes[window_start : window_start + 9] >> 32
        )
        expected_minimizers.setdefault(
            position, [window_start, position, hashes[position]]
        )
    assert minimizers(values, 12, 4).T.tolist() == list(expected_minimizers.values())
    assert minimizers(values[:11], 12, 4).shape == (3, 0)


def test_hashing_peak_memory_is_a_small_multiple_of_text_size(book):
    texts = pa.array([book])
    data = np.frombuffer(book.encode(), np.uint8)
    for hash_fn, max_memory_ratio in [
        (lambda: Words.of(texts).shingles(5), 10),
        (lambda: minimizers(data, 100, 33), 4),
    ]:
        tracemalloc.start()
        hash_fn()
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < max_memory_ratio * len(data)


def test_detects_near_duplicate_of_long_text(spark, book):
    groups = near_duplicate_groups(
        documents(spark, {1: book, 2: replace_words(book, 9, N_WORDS), 3: SUFFIX_TEXT})
    )
    assert collect_as_dict(groups, "doc_id", "group_id") == {1: 1, 2: 1, 3: 3}


def test_keeps_long_text_suffix_and_removes_later_duplicate(spark, book):
    docs = documents(spark, {1: book, 2: f"[{SUFFIX_TEXT}]"})
    assert collect_as_dict(remove_repeated_spans(docs), "doc_id", "text") == {
        1: book,
        2: "[]",
    }
    assert collect_as_dict(remove_repeated_paragraphs(docs), "doc_id", "text") == {
        1: book,
        2: "[]",
    }


def test_contamination_search_and_counts_include_long_text_suffix(spark, book):
    texts = [(1, book), (2, prose(1)), (3, "last7")]
    query_rows = [(8, SUFFIX_TEXT)]
    docs = documents(spark, texts)
    items = create_df(spark, "item_id bigint, text string", query_rows)
    hits = collect_as_dict(find_contamination(docs, items), "doc_id", "hit_words")
    assert hits == {1: list(range(N_WORDS, N_WORDS + 60)), 2: [], 3: []}
    assert collect_sorted_rows(
        search(build_index(docs), items)
    ) == brute_force.rank_documents(texts, query_rows)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert collect_as_dict(measure_documents(docs), "doc_id", *count_columns)[
        1
    ] == brute_force.text_counts(book)
