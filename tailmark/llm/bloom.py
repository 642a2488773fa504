"""A bounded-size Bloom filter for discarding most non-matching hashes before a join."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit cells. More keys raise the false positive rate but never cause false negatives.
MAX_CELLS = 2**21

# A key's low bits select its cell, and the six bits at each of these offsets select a bit within that cell.
_BIT_PLACES = (32, 38, 44, 50)


def build_bloom_filter(keys: DataFrame, n_keys: int) -> np.ndarray:
    """Build the filter's cells from a single-column DataFrame of at most ``n_keys`` well-mixed 64-bit hashes."""
    cells = np.zeros(min(1 << (8 * n_keys).bit_length(), MAX_CELLS), np.int64)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_PLACES
        )
    )
    cell_index = F.col("key").bitwiseAND(len(cells) - 1).alias("cell")
    cell_masks = (
        keys.toDF("key")
        .groupBy(cell_index)
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    indices = np.arange(len(hashes))
    bits = cells[(hashes & (len(cells) - 1)).view(np.int64)]
    for shift in _BIT_PLACES:
        matches = np.flatnonzero(bits >> (hashes >> shift & 63) & 1 == 1)
        indices = indices[matches]
        bits = bits[matches]
        hashes = hashes[matches]
    return indices
