"""Helpers for splitting Arrow batches into bounded chunks and for ragged arrays stored as values and offsets."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text; this chunk size keeps them in the CPU cache.
CHUNK_BYTES = 2**19


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices containing about ``CHUNK_BYTES`` of text, or one longer text."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch[column]).to_numpy()
        ):
            yield batch[row_slice]


def iter_bounded_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Yield row slices totalling about ``CHUNK_BYTES`` each, including a small per-row overhead."""
    return starmap(
        slice,
        pairwise(run_offsets(np.cumsum(sizes + np.int64(64)) // CHUNK_BYTES).tolist()),
    )


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield about ``CHUNK_BYTES`` of whole groups at a time, with their offsets. Expects rows sorted by integer keys."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        starts = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        for first, last in pairwise(
            run_offsets(starts[:-1] * (rows.nbytes / len(rows)) // CHUNK_BYTES)
        ):
            yield rows.slice(starts[first], starts[last] - starts[first]), starts[
                first : last + 1
            ] - starts[first]
        pending = rows.slice(starts[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the parent row index of each."""
    return lists.flatten(), np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def as_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def as_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def reduce_runs(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each run with ``ufunc``, returning 0 for empty runs."""
    is_nonempty = np.diff(offsets) > 0
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def lookup_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def top_n_per_group(
    groups: np.ndarray, n: int, *sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the first ``n`` rows per group, ordered by ascending ``sort_keys``."""
    sorted_indices = np.lexsort([*reversed(sort_keys), groups])
    ranks = concat_ranges(0, np.diff(run_offsets(groups[sorted_indices])))
    return sorted_indices[ranks < n], ranks[ranks < n]
