"""Top-k retrieval within one index segment, using best-first search over document intervals.

An interval's score upper bound is the sum, over query terms, of the term's weight times its maximum impact in the
interval. Sparse tables answer each range maximum query in constant time. The interval with the highest bound is split
at its document with the highest weighted impact, which is also scored. This repeats until no bound reaches the current
top-k threshold.
"""

from typing import NamedTuple

import numpy as np

from tailmark.llm.batches import (
    top_n_per_group,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)

# Approximate limit on term lookups per round of splits.
TERMS_PER_ROUND = 2**17

_DOC_BITS = 24
_DOC_MASK = 2**_DOC_BITS - 1


class RangeMaxTable:
    """Sparse tables for range maximum queries over lists of non-negative values, concatenated longest first.

    Level j stores the maximum of each window of 2**j values, and covers only lists of at least that length.
    """

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        levels = [values]
        while n_lists := np.count_nonzero(
            np.diff(offsets) >= (window_size := 2 ** len(levels))
        ):
            n_windows = offsets[n_lists] - window_size + 1
            levels.append(
                np.maximum(
                    levels[-1][:n_windows], levels[-1][window_size // 2 :][:n_windows]
                )
            )
        self.level_starts = sizes_to_offsets([len(level) for level in levels])
        self.table = np.concatenate([*levels, [0]])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the maximum of each range [start, end), or 0 if it is empty. Each range must lie within one list."""
        level = np.frexp(np.maximum(ends - starts, 1))[1] - 1
        base = self.level_starts[level]
        return np.maximum(
            self.table[base + starts], self.table[base + ends - (1 << level)]
        ) * (ends > starts)


class Queries(NamedTuple):
    """A query batch. Query ``q`` is the non-empty slice ``offsets[q]:offsets[q + 1]`` of ``lists`` and ``weights``."""

    lists: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


class ImpactLists:
    """Posting lists of document ids (below ``n_docs``) and impact scores, with the longest list first."""

    def __init__(
        self, docs: np.ndarray, impacts: np.ndarray, offsets: np.ndarray, n_docs: int
    ):
        self.n_docs = n_docs
        self.keys = offsets_to_run_ids(offsets) << _DOC_BITS | docs
        # Break impact ties randomly so that a run of duplicates is split at its midpoint on average.
        tiebreakers = np.random.default_rng(0).permutation(n_docs)
        self.doc_of_lot = np.argsort(tiebreakers)
        self.maxima = RangeMaxTable(impacts << _DOC_BITS | tiebreakers[docs], offsets)

    def bounds(
        self, queries: Queries, query_ids: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the score upper bound and split point of each interval. ``boundaries`` has one row per query id."""
        term_counts = np.diff(queries.offsets)[query_ids]
        terms = concat_ranges(queries.offsets[query_ids], term_counts)
        query_starts = sizes_to_offsets(term_counts)[:-1]
        positions = np.searchsorted(
            self.keys,
            queries.lists[terms, None] << _DOC_BITS
            | np.repeat(boundaries, term_counts, axis=0),
        )
        packed_maxima = self.maxima.between(positions[:, :-1], positions[:, 1:])
        term_bounds = queries.weights[terms, None] * (packed_maxima >> _DOC_BITS)
        pivot_keys = (
            np.minimum(term_bounds, 2 ** (62 - _DOC_BITS)) << _DOC_BITS
            | packed_maxima & _DOC_MASK
        )
        return (
            np.add.reduceat(term_bounds, query_starts),
            self.doc_of_lot[np.maximum.reduceat(pivot_keys, query_starts) & _DOC_MASK],
        )


def top_k_documents(
    postings: ImpactLists, queries: Queries, min_scores: np.ndarray, top_k: int
) -> np.ndarray:
    """Return (query, document, score) rows for each query's ``top_k`` documents, breaking ties by document id.

    Documents must reach the query's minimum score, which must be positive. All queries are processed together. In each
    round, a query splits its highest-bound intervals, up to twice as many as in the previous round.
    """
    min_scores, query_ids = min_scores.copy(), np.arange(len(min_scores))
    full_ranges = np.tile([0, postings.n_docs], (len(query_ids), 1))
    frontier = np.column_stack(
        [query_ids, full_ranges, *postings.bounds(queries, query_ids, full_ranges)]
    )
    results, n_splits = np.empty((0, 3), np.int64), 1
    while len(frontier := frontier[frontier[:, 3] >= min_scores[frontier[:, 0]]]):
        split_indices, _ = top_n_per_group(frontier[:, 0], n_splits, -frontier[:, 3])
        query_ids, start, end, _, pivot = frontier[split_indices].T
        boundaries = np.column_stack([start, pivot, pivot + 1, end])
        upper_bounds, pivots = postings.bounds(queries, query_ids, boundaries)
        subintervals = [
            np.column_stack(
                [query_ids, boundaries[:, i : i + 2], upper_bounds[:, i], pivots[:, i]]
            )
            for i in (0, 2)
        ]
        frontier = np.concatenate(
            [np.delete(frontier, split_indices, axis=0), *subintervals]
        )

        scored_pivots = np.column_stack([query_ids, pivot, upper_bounds[:, 1]])
        results = np.concatenate(
            [results, scored_pivots[upper_bounds[:, 1] >= min_scores[query_ids]]]
        )
        top_indices, ranks = top_n_per_group(
            results[:, 0], top_k, -results[:, 2], results[:, 1]
        )
        results = results[top_indices]
        queries_with_k_results, _, kth_scores = results[ranks == top_k - 1].T
        min_scores[queries_with_k_results] = kth_scores
        n_splits = min(2 * n_splits, max(TERMS_PER_ROUND // len(queries.lists), 1))
    return results
