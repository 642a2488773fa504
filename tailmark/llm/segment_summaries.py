"""Inner product bounds based on the means and standard deviations of vector segments.

The inner product of two n-component segments x and y is n * (mean_x * mean_y + correlation * std_x * std_y), where the
correlation lies between -1 and 1. Shorter segments give tighter bounds but cost more, so candidate pairs are pruned
with long segments first, and only the remaining pairs are checked with shorter ones.
"""

import math
from collections.abc import Sequence

import numpy as np

SEGMENT_SIZES = (32, 8, 2)

# Number of vector components gathered per batch when computing inner products of indexed pairs.
_GATHER_BATCH_VALUES = 2**17

# Below this fraction of candidate pairs, computing only their products is cheaper than a full matrix multiplication.
_SPARSE_SHARE = 1 / 32

# Every bound is widened by this value squared times both vectors' norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-6


class SegmentSummaries:
    """Integer vectors with their segment means and standard deviations at each segment size, scaled by sqrt(size)."""

    def __init__(self, codes: np.ndarray, segment_sizes: Sequence[int] = SEGMENT_SIZES):
        self.codes, self.levels = codes, []
        padded = np.pad(
            codes.astype(float),
            ((0, 0), (0, -codes.shape[1] % math.lcm(*segment_sizes))),
        )
        tolerance = _BOUND_TOLERANCE * np.linalg.norm(padded, axis=1, keepdims=True)
        for size in segment_sizes:
            segments = padded.reshape(len(codes), padded.shape[1] // size, size)
            scale = math.sqrt(size)
            self.levels.append(
                (
                    scale * segments.mean(axis=2),
                    np.hstack([scale * segments.std(axis=2), tolerance]),
                )
            )

    def narrowed(
        self,
        left: np.ndarray,
        right: np.ndarray,
        mask: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the candidate pairs whose score bounds overlap the left vector's score range."""
        for means, deviations in self.levels:
            if not mask.any():
                break
            midpoint, radius = (
                _masked_inner_products(stats[left], stats[right], mask)
                for stats in (means, deviations)
            )
            mask = (
                mask
                & (midpoint + radius >= min_scores[:, None])
                & (midpoint - radius <= max_scores[:, None])
            )
        return mask

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact inner product for each pair of vector indices."""
        return _indexed_inner_products(self.codes, self.codes, left, right)


def _masked_inner_products(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute pairwise inner products of left and right rows. Pairs outside ``mask`` may be left as zero."""
    if mask.mean() >= _SPARSE_SHARE:
        return left @ right.T
    products = np.zeros(mask.shape)
    products[mask] = _indexed_inner_products(left, right, *np.nonzero(mask))
    return products


def _indexed_inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_rows), left.dtype)
    batch_size = _GATHER_BATCH_VALUES // (left.shape[1] + 1) + 1
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(products), batch_size)
    ):
        products[batch] = np.einsum(
            "pc,pc->p", left.take(left_rows[batch], 0), right.take(right_rows[batch], 0)
        )
    return products
