"""64-bit hashing of arrays and array spans. All arithmetic wraps on overflow."""

from itertools import pairwise

import numpy as np

from tailmark.llm.batches import run_offsets

# Prefix hashes take 16 bytes per value, so long sequences are hashed in chunks of this many values.
PIECE_VALUES = 2**16

_POWERS_PER_ROW = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def random_odd_numbers(start: int, count: int) -> np.ndarray:
    """Return ``count`` values from a fixed sequence of odd pseudo-random numbers, beginning at index ``start``."""
    return (
        mix64(
            np.arange(start + 1, start + count + 1, dtype=np.uint64)
            * 0x9E3779B97F4A7C15
        )
        | 1
    )


class PrefixHashes:
    """Polynomial hashes of all prefixes of a sequence, used to hash any span in constant time."""

    def __init__(self, values: np.ndarray, base: int = 0x9E3779B97F4A7C15):
        self.sums = _powers(base, len(values) + 1)
        terms = self.sums[1:]
        terms *= values
        self.sums[0] = 0
        np.cumsum(terms, out=terms)
        self.inverse_powers = _powers(pow(base, -1, 2**64), len(values) + 1)

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverse_powers[starts]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the hash of each span, finalized with ``mix64``. Both ``starts`` and ``ends`` must be sorted ascending.

    Values are processed in chunks, and no span is split across chunks.
    """
    hashes = np.empty(len(starts), np.uint64)
    boundaries = np.searchsorted(
        starts, np.arange(0, len(values) + PIECE_VALUES + 1, PIECE_VALUES)
    )
    for start_idx, stop_idx in pairwise(np.unique(boundaries)):
        offset = starts[start_idx]
        chunk = slice(start_idx, stop_idx)
        prefixes = PrefixHashes(values[offset : ends[stop_idx - 1]])
        hashes[chunk] = mix64(
            prefixes.spans(starts[chunk] - offset, ends[chunk] - offset)
        )
    return hashes


def minimizers(values: np.ndarray, window: int, span: int) -> np.ndarray:
    """Find runs of consecutive windows that share a minimizer, the span with the smallest hash.

    Returns three rows: each run's first window, minimizer position and minimizer hash. Chunks overlap so that every
    window is covered, and runs that cross a chunk boundary are merged, so chunking does not affect the result.
    """
    chunk_runs = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(values) - window + 1, PIECE_VALUES):
        prefixes = PrefixHashes(values[offset : offset + PIECE_VALUES + window - 1])
        hashes = prefixes.spans(slice(None, -span), slice(span, None)).view(np.int64)
        min_idx = sliding_argmin(hashes, window - span + 1)
        run_starts = run_offsets(min_idx)[:-1]
        chunk_runs.append(
            np.array(
                [
                    offset + run_starts,
                    offset + min_idx[run_starts],
                    hashes[min_idx[run_starts]],
                ]
            )
        )
    runs = np.concatenate(chunk_runs, axis=1)
    return runs[:, run_offsets(runs[1])[:-1]]


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` hashes.

    Only the high 32 bits are compared, and ties go to the leftmost hash.
    """
    minima = hashes.view(np.int64) & -(2**32) | np.arange(len(hashes))
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima & 0xFFFFFFFF


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` via an outer product, several times faster than one ``cumprod``."""
    low = np.full(min(count, _POWERS_PER_ROW), base, np.uint64)
    high = np.full(
        -(-count // _POWERS_PER_ROW), pow(base, _POWERS_PER_ROW, 2**64), np.uint64
    )
    low[0] = high[0] = 1
    return np.outer(high.cumprod(), low.cumprod()).ravel()[:count]
