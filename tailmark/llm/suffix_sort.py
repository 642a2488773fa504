"""Suffix sorting with logarithmic-time comparisons, regardless of common prefix length."""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np

from tailmark.llm.batches import offsets_to_run_ids, concat_ranges
from tailmark.llm.hashing import PrefixHashes, random_odd_numbers

_HASH_BASES = tuple(random_odd_numbers(0, 8).tolist())


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    bucket_offsets: np.ndarray,
    depth: int,
    bases: Iterable[int] = _HASH_BASES,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bucket's suffixes sorted by their first ``depth`` bytes, and the offsets of equal-prefix runs.

    A hash collision could misplace a suffix, so adjacent suffixes are verified byte by byte. If any are out of order,
    the sort is retried with the next hash base, falling back to direct byte comparison once the bases are exhausted.
    """
    prefixes = np.ndarray(len(data) - depth + 1, f"S{depth}", data, strides=(1,))
    same_bucket = np.diff(offsets_to_run_ids(bucket_offsets)) == 0
    for base in bases:
        sorted_suffixes = _merge_sort(
            suffixes,
            bucket_offsets,
            partial(_precedes, data, PrefixHashes(data, base), depth),
        )
        sort_keys = prefixes[sorted_suffixes]
        if not (same_bucket & (sort_keys[:-1] > sort_keys[1:])).any():
            break
    else:
        sorted_suffixes = _merge_sort(
            suffixes,
            bucket_offsets,
            lambda left, right: prefixes[left] < prefixes[right],
        )
        sort_keys = prefixes[sorted_suffixes]
    return sorted_suffixes, np.flatnonzero(
        np.r_[True, ~same_bucket | (sort_keys[:-1] != sort_keys[1:]), True]
    )


def common_prefix_lengths(
    hashes: PrefixHashes, left: np.ndarray, right: np.ndarray, max_length: int
) -> np.ndarray:
    """Return each suffix pair's longest common prefix (LCP) length in bytes, by binary search on prefix hashes."""
    left_sum = hashes.sums[left]
    left_scale = hashes.inverse_powers[left]
    right_sum = hashes.sums[right]
    right_scale = hashes.inverse_powers[right]
    lcp = np.zeros(len(left), np.int64)
    for bit in reversed(range(max_length.bit_length())):
        candidate_lcp = np.minimum(lcp + (1 << bit), max_length)
        left_hash = (hashes.sums[left + candidate_lcp] - left_sum) * left_scale
        right_hash = (hashes.sums[right + candidate_lcp] - right_sum) * right_scale
        lcp = np.where(left_hash == right_hash, candidate_lcp, lcp)
    return lcp


def _precedes(
    data: np.ndarray,
    hashes: PrefixHashes,
    depth: int,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    lcp = common_prefix_lengths(hashes, left, right, depth - 1)
    return data[left + lcp] < data[right + lcp]


def _merge_sort(
    values: np.ndarray,
    bucket_offsets: np.ndarray,
    less_than: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge sort all buckets at once, bottom-up, inserting each right-run value into its left run by binary search."""
    values = values.copy()
    starts = bucket_offsets[:-1]
    sizes = np.diff(bucket_offsets)
    width = 1
    while (is_unsorted := sizes > width).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        n_merges = (sizes + width - 1) // (2 * width)
        left_starts = np.repeat(starts, n_merges) + 2 * width * concat_ranges(
            0, n_merges
        )
        right_sizes = np.minimum(
            np.repeat(starts + sizes, n_merges) - left_starts - width, width
        )
        left_values = values[
            concat_ranges(left_starts, np.full(len(left_starts), width))
        ]
        right_values = values[concat_ranges(left_starts + width, right_sizes)]
        low = np.repeat(left_starts, right_sizes)
        high = low + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_before = less_than(right_values[active], values[middle])
            high[active[is_before]] = middle[is_before]
            low[active[~is_before]] = middle[~is_before] + 1
        # The running maximum keeps the target indices distinct even if a hash collision made comparisons inconsistent.
        target_indices = np.maximum.accumulate(low) + concat_ranges(0, right_sizes)
        is_free = np.zeros(len(values), bool)
        is_free[concat_ranges(left_starts, width + right_sizes)] = True
        is_free[target_indices] = False
        values[is_free], values[target_indices] = left_values, right_values
        width *= 2
    return values
