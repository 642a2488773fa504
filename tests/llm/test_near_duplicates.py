import random

import numpy as np
import pyarrow as pa
import pytest

from tailmark.llm import banding, queries
from tailmark.llm.components import connected_components
from tailmark.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    prob_min_hash,
)
from tailmark.llm.shingle_bags import BagMatcher, Bags
from tailmark.operators import skew
from tests.llm import brute_force
from tests.llm.corpora import documents, replace_words, make_edge_case_texts, prose
from tests.rows import create_df, collect_as_dict

WEIGHTED_TEXTS = ["a a a a a a b c d e", "a b b b c d e f f", "a b c d e", "x"]


def test_signature_collision_rate_approximates_probability_jaccard():
    signatures = prob_min_hash(
        Bags.of(pa.array(WEIGHTED_TEXTS), 1, weighted=True), 4000
    )
    first, *others = (brute_force.shingle_counts(text, 1) for text in WEIGHTED_TEXTS)
    expected = [brute_force.probability_jaccard(first, other) for other in others]
    assert (signatures[1:] == signatures[0]).mean(axis=1) == pytest.approx(
        expected, abs=0.025
    )
    assert (
        prob_min_hash(Bags.of(pa.array(WEIGHTED_TEXTS[1:2]), 1, weighted=True), 4000)
        == signatures[1]
    ).all()


@pytest.mark.parametrize("other", [1, 2])
def test_verification_is_exact(other):
    exact_similarity = brute_force.probability_jaccard(
        *(brute_force.shingle_counts(WEIGHTED_TEXTS[n], 1) for n in (0, other))
    )
    bags = Bags.of(pa.array(WEIGHTED_TEXTS), 1, weighted=True)
    assert [
        len(BagMatcher(bags, exact_similarity + epsilon).similar(0, np.array([other])))
        for epsilon in (0, 1e-9)
    ] == [1, 0]


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((9999, leaf) for leaf in range(1000, 3000)),
        (5000, 5000),
    ]
    result_df = connected_components(
        create_df(spark, "node long, other long", edges).repartition(7)
    ).rows
    assert collect_as_dict(result_df, "node", "component") == brute_force.components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_brute_force_with_small_tiles_and_no_broadcasts(
    spark, monkeypatch, session_options
):
    """Near the similarity threshold, many members of an LSH bucket match each other but not the bucket's pivot."""
    monkeypatch.setattr(banding, "TILE_TEXTS", 16)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = random.Random(2)
    texts = {
        **{
            doc_id: replace_words(
                prose(1, 100), *rng.sample(range(0, 100, 10), rng.randint(1, 4))
            )
            for doc_id in range(70)
        },
        **{
            doc_id: replace_words(prose(2, 300), doc_id, tag=doc_id)
            for doc_id in range(100, 160)
        },
        **dict.fromkeys(range(200, 300), prose(3)),
        **{doc_id: prose(doc_id) for doc_id in range(300, 320)},
        400: "again and again " * 50,
        401: "Again, and again! " * 90,
        402: "again and again " * 2 + prose(4, 3),
        **make_edge_case_texts(500),
    }
    with session_options({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_as_dict(
            near_duplicate_groups(documents(spark, texts)),
            "doc_id",
            "group_id",
            "group_size",
            "kept",
        )
    groups = brute_force.cluster_by_similarity(texts, brute_force.probability_jaccard)
    assert actual == {
        doc_id: (group_id, list(groups.values()).count(group_id), doc_id == group_id)
        for doc_id, group_id in groups.items()
    }
    assert 1 < len({groups[doc_id] for doc_id in range(70)}) < 40 and (
        groups[401],
        groups[501],
    ) == (400, 500)


def test_prunes_comparisons_of_templated_pages_without_losing_matches(
    spark, monkeypatch
):
    """The three shortest pages match on the template alone, so they collide only in hot buckets shared by all pages."""
    monkeypatch.setattr(banding, "CROWDED_SIDES", 0)
    original = banding._verified_components
    compared_node_counts = []

    def count_and_verify(members, *args):
        compared_node_counts.append(members.select("node").distinct().count())
        return original(members, *args)

    monkeypatch.setattr(banding, "_verified_components", count_and_verify)
    template = f"{prose(1, 100)} {prose(1, 30)}"
    texts = {doc_id: f"{template} {prose(doc_id, 30)}" for doc_id in range(100, 300)}
    texts |= {
        doc_id: f"{template} {prose(-(doc_id // 2) - 1000, 9)} {prose(doc_id, 15)}"
        for doc_id in range(300, 320)
    }
    texts |= {doc_id: f"{template} {prose(doc_id, 12)}" for doc_id in range(400, 403)}
    actual = collect_as_dict(
        near_duplicate_groups(documents(spark, texts)), "doc_id", "group_id"
    )
    assert actual == brute_force.cluster_by_similarity(
        texts, brute_force.probability_jaccard
    )
    assert len(set(actual.values())) == 211 and (actual[301], actual[402]) == (300, 400)
    assert compared_node_counts == [len(texts), 3]


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (7, prose(1)),
        (7, prose(1)),
        (None, prose(1)),
        (None, prose(2)),
        (3, prose(3)),
        (3, prose(4)),
        (8, None),
    ]
    docs = documents(spark, [*rows, (9, replace_words(prose(3), 0)), (10, "")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=repr) == sorted(
        [rows[0], *rows[3:]], key=repr
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_groups_match_exact_similarity_clustering(spark, sample):
    texts = collect_as_dict(
        spark.read.parquet(f"{sample}/documents.parquet"), "doc_id", "text"
    )
    actual = collect_as_dict(
        queries.near_duplicates(spark, sample), "doc_id", "group_id"
    )
    assert actual == brute_force.cluster_by_similarity(
        texts, brute_force.probability_jaccard
    )
