import numpy as np
import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from tailmark.llm import queries
from tailmark.llm.hard_negatives import mine_hard_negatives
from tailmark.llm.segment_summaries import SegmentSummaries
from tests.llm import brute_force
from tests.llm.corpora import add_conflicting_columns
from tests.rows import create_df, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<float>, label string"


@pytest.mark.parametrize(("width", "tile_rows"), [(64, 16_384), (5, 40)])
def test_negatives_match_brute_force(spark, width, tile_rows):
    """Half the rows share one label, and a third share one vector, which produces tied scores."""
    rng = np.random.default_rng(width)
    matrix = rng.normal(0.05, 0.1, (600, width))
    matrix[::3] = matrix[0]
    rows = list(
        zip(
            rng.permutation(600).tolist(),
            matrix.tolist(),
            rng.choice(list("aaabcd"), 600).tolist(),
        )
    )
    embeddings = add_conflicting_columns(create_df(spark, SCHEMA, rows))
    result_df = mine_hard_negatives(
        embeddings, F.expr("vec_id % 10 = 0"), tile_rows=tile_rows
    )
    expected = brute_force.hard_negatives(rows, lambda vec_id: vec_id % 10 == 0)
    assert collect_sorted_rows(result_df) == expected and len(expected) > 1000


def test_handles_edge_case_rows_and_score_band_boundaries(spark):
    def make_row(vec_id, score, label):
        return vec_id, [score / 256], label

    invalid_rows = [
        (50, vector, "b")
        for vector in (
            None,
            [None],
            [float("nan")],
            [float("inf")],
            [1e30],
            [],
            [0.35, 0],
        )
    ]
    anchors = [make_row(0, 1, "a"), make_row(0, 1, None), (0, [], "alone")]
    positives = [make_row(1, 100, "a"), make_row(2, 0, "a"), make_row(3, -10, "a")]
    candidates = [
        make_row(vec_id, score, "b")
        for vec_id, score in [
            (4, 101),
            (None, 100),
            (5, 100),
            (6, 80),
            (6, 80),
            (7, 79),
        ]
    ]
    rows = [
        *anchors,
        *positives,
        *candidates,
        make_row(8, 0, "b"),
        make_row(9, -9, "b"),
        make_row(10, 90, None),
        *invalid_rows,
    ]
    result_df = mine_hard_negatives(
        create_df(spark, SCHEMA, rows), F.col("vec_id") == 0
    )
    in_band = [
        (0, 1, 1, 5, 100, 100),
        (0, 1, 2, None, 100, 100),
        (0, 1, 3, 6, 100, 80),
        (0, 1, 4, 6, 100, 80),
    ]
    assert collect_sorted_rows(result_df) == [*in_band, (0, 2, 1, 8, 0, 0)]


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(create_df(spark, SCHEMA, []), F.lit(True)).collect() == []
    )


def test_job_matches_brute_force_on_full_table(spark, sample):
    table = parquet.read_table(
        f"{sample}/embeddings.parquet", columns=["vec_id", "embedding", "label"]
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    expected = brute_force.hard_negatives(rows, lambda vec_id: vec_id % 100 == 0)
    assert collect_sorted_rows(queries.hard_negatives(spark, sample)) == expected


def test_shorter_segments_prune_more_pairs_without_false_negatives():
    rng = np.random.default_rng(0)
    codes = np.repeat(rng.integers(-99, 99, (900, 9)), 8, axis=1) + rng.integers(
        -30, 30, (900, 72)
    )
    left = np.arange(40)
    right = np.arange(900)
    scores = codes[:40] @ codes.T
    low, high = np.quantile(scores, [0.985, 0.995], axis=1, method="nearest")
    in_band = (low[:, None] <= scores) & (scores <= high[:, None])
    candidate_fractions = []
    for segment_sizes in [(32,), (32, 8), (32, 8, 2), (32, 8, 2, 1)]:
        is_candidate = SegmentSummaries(codes, segment_sizes).narrowed(
            left, right, np.ones(scores.shape, bool), low, high
        )
        assert is_candidate[in_band].all()
        candidate_fractions.append(is_candidate.mean())
    assert (
        candidate_fractions == sorted(candidate_fractions, reverse=True)
        and candidate_fractions[2] < 0.03
        and (is_candidate == in_band).all()
    )
