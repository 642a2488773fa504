from itertools import pairwise

import numpy as np
import pytest

from tailmark.llm import queries, queries_sql
from tailmark.llm.batches import sizes_to_offsets
from tailmark.llm.best_first import ImpactLists, Queries, RangeMaxTable, top_k_documents
from tailmark.llm.inverted_index import build_index
from tailmark.llm.lexical_search import search
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    prose,
    add_conflicting_columns,
)
from tests.rows import create_df, collect_sorted_rows


def items(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


@pytest.mark.parametrize("broadcasts", ["10m", "-1"])
def test_rankings_match_brute_force(spark, tmp_path, session_options, broadcasts):
    """Search two indexes in one directory with several query blocks; a third of the documents are tied duplicates."""
    texts = [
        (i * 7 % 601, prose(i if i % 3 else 0, 5 + i % 3 * i % 90)) for i in range(600)
    ]
    texts += [
        *make_edge_case_texts(1000).items(),
        (None, prose(0, 5)),
        (None, "Zebra"),
        (2000, "ZEBRA!"),
        (2000, "ZEBRA!"),
    ]
    query_rows = [
        (item_id, prose(item_id, 1 + item_id)) for item_id in range(30)
    ] * 2 + [(44, prose(9, 9000))]
    query_rows += [
        (40, prose(0, 5)),
        (41, None),
        (42, "?!"),
        (43, "unheard"),
        (None, "zebra zebra Öl öl"),
    ]
    for shard_id, shard in enumerate([texts[::2], texts[1::2]]):
        index = build_index(documents(spark, shard).repartition(3))
        index.withColumn(
            "segment", index.segment - index.segment % 16 + shard_id
        ).write.parquet(str(tmp_path), "append")
    with session_options({"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        actual = collect_sorted_rows(
            search(
                spark.read.parquet(str(tmp_path)),
                items(spark, query_rows),
                block_terms=1000,
            )
        )
    assert actual == brute_force.rank_documents(texts, query_rows)
    assert [row[2] for row in actual if row[0] is None] == [2000, 2000, None, 1004]


def test_empty_tables_and_texts_return_no_rows(spark):
    assert (
        search(build_index(documents(spark, [])), items(spark, [(1, "one")])).collect()
        == []
    )
    assert (
        search(
            build_index(documents(spark, {1: None, 2: "one"})), items(spark, [])
        ).collect()
        == []
    )


def test_job_matches_sql(spark, sample):
    assert_same_rows(
        queries.lexical_search(spark, sample),
        run_sql(queries_sql.LEXICAL_SEARCH, sample),
    )


def test_sparse_table_returns_maximum_for_every_range():
    offsets = sizes_to_offsets([33, 16, 16, 5, 1])
    values = np.random.default_rng(0).integers(0, 1000, offsets[-1])
    spans = [
        (start, end)
        for low, high in pairwise(offsets)
        for start in range(low, high + 1)
        for end in range(start, high + 1)
    ]
    actual = RangeMaxTable(values, offsets).between(*np.array(spans).T)
    assert actual.tolist() == [values[start:end].max(initial=0) for start, end in spans]


def test_top_k_search_prunes_most_documents():
    class CountingImpactLists(ImpactLists):
        n_splits = 0

        def bounds(self, queries, query, edges):
            self.n_splits += len(query)
            return super().bounds(queries, query, edges)

    rng = np.random.default_rng(1)
    sizes = [50_000, 2000, 300]
    weights = np.array([1, 30, 50])
    doc_ids = np.concatenate(
        [np.sort(rng.choice(50_000, size, replace=False)) for size in sizes]
    )
    impacts = rng.integers(1, 10**6, len(doc_ids))
    impact_lists = CountingImpactLists(
        doc_ids, impacts, sizes_to_offsets(sizes), 50_000
    )
    actual = top_k_documents(
        impact_lists,
        Queries(np.arange(3), weights, np.array([0, 3])),
        np.array([1]),
        10,
    )
    scores = np.bincount(doc_ids, impacts * np.repeat(weights, sizes))
    assert (
        actual[:, 1].tolist() == np.argsort(-scores)[:10].tolist()
        and impact_lists.n_splits < 500
    )
