import numpy as np
import pytest

from tailmark.llm import queries
from tailmark.llm.embeddings import embedding_groups, build_vector_tiles
from tests.llm import brute_force
from tests.llm.corpora import add_conflicting_columns
from tests.rows import create_df, collect_as_dict, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.mark.parametrize(("width", "tile_rows"), [(64, 8192), (20, 24)])
def test_edge_counts_and_components_match_brute_force(spark, width, tile_rows):
    """Cover clusters and a chain with cosine similarities around the threshold, plus near and exact duplicates."""
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(30, width))
    chain = np.array(
        [[np.cos(0.4 * step), np.sin(0.4 * step)] for step in range(8)]
    ) @ np.eye(2, width)
    clusters = np.repeat(centroids[2:], 8, axis=0) + 0.33 * rng.normal(
        size=(224, width)
    )
    near_duplicates = centroids[0] + 0.05 * rng.normal(size=(150, width))
    exact_duplicates = np.tile(clusters[0], (60, 1))
    matrix = np.vstack(
        [
            chain * 1e-20,
            clusters,
            near_duplicates * 1e20,
            exact_duplicates,
            rng.normal(size=(50, width)),
        ]
    )
    vectors = dict(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    groups = embedding_groups(
        add_conflicting_columns(create_df(spark, SCHEMA, vectors.items())),
        tile_rows=tile_rows,
    )
    expected = {
        vec_id: (*assignment, vec_id == assignment[1])
        for vec_id, assignment in brute_force.cluster_by_cosine(vectors).items()
    }
    assert (
        collect_as_dict(groups, "vec_id", "n_links", "component_id", "kept") == expected
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ] * 2
    valid_rows = [
        (20, [1, 1]),
        (20, [1, 1]),
        (None, [2, 2.1]),
        (21, [1, 1, 0]),
        (22, [-1, -1]),
        (23, [5]),
        (24, [7]),
    ]
    groups = embedding_groups(
        create_df(spark, SCHEMA, [*enumerate(invalid_vectors), *valid_rows])
    )
    singleton_rows = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 21, 22]]
    connected_rows = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert collect_sorted_rows(groups) == sorted(
        singleton_rows + connected_rows, key=repr
    )


def test_job_cosine_similarity_threshold_is_inclusive(spark, tmp_path):
    vectors = [(1, [1, 0, 0, 0]), (2, [9, 3, 3, 1]), (3, [9, -3, -3, -1.00001])]
    create_df(spark, SCHEMA, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    groups = queries.embedding_duplicates(spark, str(tmp_path))
    assert collect_sorted_rows(groups) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


@pytest.mark.parametrize("width", [64, 768])
def test_vector_is_replicated_once_per_block_regardless_of_dimension(spark, width):
    nodes = spark.range(1000).selectExpr(
        "id AS node", f"array_repeat(float(id), {width}) AS vector"
    )
    assert collect_sorted_rows(
        build_vector_tiles(nodes, tile_rows=100)
        .groupBy("node")
        .count()
        .select("count")
        .distinct()
    ) == [(10,)]


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(create_df(spark, SCHEMA, [])).collect() == []
