"""Represent texts as bags of shingles and compute their exact similarity."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tailmark.llm.batches import (
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    reduce_runs,
)
from tailmark.llm.words import Words

_ROUNDING_TOLERANCE = 1e-12


class Bags(NamedTuple):
    """Weighted bags in CSR layout. Bag ``b`` has ``elements[offsets[b]:offsets[b + 1]]``, which index ``hashes``."""

    hashes: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(cls, hashes: np.ndarray, offsets: np.ndarray) -> "Bags":
        """Build one bag per run from its distinct hashes, weighted by their frequency in that run."""
        encoded = pa.array(hashes).dictionary_encode()
        entries, counts = np.unique(
            offsets_to_run_ids(offsets) << 32 | encoded.indices.to_numpy(),
            return_counts=True,
        )
        offsets = np.searchsorted(entries, np.arange(len(offsets)) << 32)
        return cls(
            encoded.dictionary.to_numpy(),
            entries & 0xFFFFFFFF,
            counts.astype(float),
            offsets,
        )

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int, weighted: bool) -> "Bags":
        bags = cls.counting(*Words.of(texts).shingles(shingle_words))
        return bags if weighted else bags._replace(weights=np.ones_like(bags.weights))


class BagMatcher:
    """Match a non-empty bag against candidates by probability Jaccard (the Jaccard index when weights are equal)."""

    def __init__(self, bags: Bags, threshold: float):
        self.bags = bags
        self.threshold = threshold - _ROUNDING_TOLERANCE
        self.sizes = np.diff(bags.offsets)
        self.totals = reduce_runs(bags.weights, bags.offsets)
        self.spread_out = np.zeros(len(bags.hashes))

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate bags whose similarity to the query bag meets the threshold.

        If shared elements hold fractions a and b of two bags' weights, their similarity is at most 1 / (1/a + 1/b - 1),
        with equality when all weights are 1. Only weighted pairs that pass this upper bound need the full formula.
        """
        _, elements, weights, offsets = self.bags
        query_slice = slice(offsets[query], offsets[query + 1])
        entries = concat_ranges(offsets[candidates], self.sizes[candidates])
        bounds = sizes_to_offsets(self.sizes[candidates])
        self.spread_out[elements[query_slice]] = weights[query_slice]
        x = self.spread_out[elements[entries]]
        y = weights[entries]
        self.spread_out[elements[query_slice]] = 0
        a = np.add.reduceat(x, bounds[:-1]) / self.totals[query]
        b = np.add.reduceat(y * (x > 0), bounds[:-1]) / self.totals[candidates]
        is_match = (a > 0) & (a * b >= self.threshold * (a + b - a * b))
        is_weighted = (self.totals[candidates] > self.sizes[candidates]) | (
            self.totals[query] > self.sizes[query]
        )
        for index in np.flatnonzero(is_match & is_weighted):
            pair_slice = slice(bounds[index], bounds[index + 1])
            is_match[index] = (
                _probability_jaccard(x[pair_slice], y[pair_slice], self.totals[query])
                >= self.threshold
            )
        return candidates[is_match]


def _probability_jaccard(x: np.ndarray, y: np.ndarray, x_total: float) -> float:
    """Compute probability Jaccard similarity, given both bags' weights aligned to y's elements.

    This is the sum over shared elements i of 1 / sum_j max(x[j] / x[i], y[j] / y[i]). After sorting by x / y, the first
    term is the maximum for all j >= i, so cumulative sums give every denominator.
    """
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sums = x_total - (np.cumsum(x) - x)
    y_prefix_sums = np.cumsum(y) - y
    return float(np.sum(x * y / (x_suffix_sums * y + y_prefix_sums * x)))
