import random
from collections import Counter

import pytest

from tailmark.llm import queries
from tailmark.llm.mixing import fixed_weights, mix_sources, plan_mix, cyclic_weights
from tests.llm import brute_force
from tests.llm.corpora import add_conflicting_columns
from tests.rows import create_df, collect_as_dict

SCHEMA = "doc_id bigint, text string, source string"
CYCLIC_WEIGHTS = cyclic_weights([1, 2, 3])

# Sources are sorted by Unicode code point, nulls last.
DOC_COUNTS_BY_SOURCE = {
    "": 3,
    "Zed": 40,
    "big": 900,
    "hollow": 2,
    "￿": 150,
    "😀": 200,
    None: 100,
}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = [source for source, n in DOC_COUNTS_BY_SOURCE.items() for _ in range(n)]
    texts = [
        None if source == "hollow" else "a\xa0word\x0b" * rng.randrange(40)
        for source in sources
    ]
    return list(zip(range(len(sources)), texts, sources))


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark, rows):
    plan_df = plan_mix(
        add_conflicting_columns(create_df(spark, SCHEMA, rows)),
        CYCLIC_WEIGHTS,
        bucket_bits=5,
    )
    actual = collect_as_dict(
        plan_df, "doc_id", "size", "source_size", "target", "copies"
    )
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        assert (
            actual[doc_id][0] == len((text or "").encode().split())
            and actual[doc_id][3] <= 3
        )
        source_sizes[source] += actual[doc_id][0]
        sampled_sizes[source] += actual[doc_id][0] * actual[doc_id][3]
    targets = brute_force.mix_targets(
        source_sizes,
        {source: 1 + i % 3 for i, source in enumerate(DOC_COUNTS_BY_SOURCE)},
    )
    assert all(
        actual[doc_id][1:3] == (source_sizes[source], pytest.approx(targets[source]))
        for doc_id, _, source in rows
    )
    assert (
        sampled_sizes == pytest.approx(targets, abs=20)
        and sampled_sizes["Zed"] == 3 * source_sizes["Zed"]
    )

    mixed_rows = mix_sources(
        add_conflicting_columns(create_df(spark, SCHEMA, rows[::-1])).repartition(3),
        CYCLIC_WEIGHTS,
    ).collect()
    expected_copies = [
        (doc_id, copy_index + 1)
        for doc_id, plan_row in actual.items()
        for copy_index in range(plan_row[3])
    ]
    assert (
        sorted((row.doc_id, row.copy) for row in mixed_rows) == sorted(expected_copies)
        and mixed_rows[0].draw == "draw"
    )


def test_larger_budget_samples_a_superset(spark, rows):
    docs = create_df(spark, SCHEMA, rows)
    weights = fixed_weights({"big": 3, None: 1})
    small_plan, large_plan = (
        collect_as_dict(plan_mix(docs, weights, budget=budget), "doc_id", "copies")
        for budget in (0.2, 0.5)
    )
    assert all(
        small_plan[doc_id] <= large_plan[doc_id] for doc_id in small_plan
    ) and 0 < sum(small_plan.values()) < sum(large_plan.values())
    assert {source for doc_id, _, source in rows if large_plan[doc_id]} == {"big", None}


def test_handles_duplicate_rows_null_ids_and_long_texts(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c " * 300_000, "s"), (2, "", "s")]
    assert sorted(
        row.size * row.copies
        for row in plan_mix(create_df(spark, SCHEMA, rows), CYCLIC_WEIGHTS).collect()
    ) == [
        0,
        2,
        2,
        300_000,
    ]


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(create_df(spark, SCHEMA, []), CYCLIC_WEIGHTS).collect() == []


def test_job_samples_documents_in_hash_order(spark, rows, tmp_path):
    docs = create_df(spark, SCHEMA, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_as_dict(
        queries.source_mix(spark, str(tmp_path)),
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
    )
    hashes = collect_as_dict(
        docs.selectExpr("doc_id", "xxhash64(0, doc_id, nvl(text, '')) >>> 4 AS draw"),
        "doc_id",
        "draw",
    )
    cumulative_words = Counter()
    for doc_id, _, source in sorted(rows, key=lambda row: hashes[row[0]]):
        size, source_size, target, sampled_size = actual[doc_id]
        full_epochs, remainder = divmod(target, source_size or 1)
        assert sampled_size == size * (
            full_epochs + (2 * (remainder - cumulative_words[source]) >= size)
        )
        cumulative_words[source] += size
