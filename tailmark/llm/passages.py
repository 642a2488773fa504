"""Find exact and near-duplicate passages in running text using MinHash LSH over sliding windows.

A copied passage has no line break to mark its start, so every fixed-length *window* of words is treated as a paragraph.
Its signature is the sliding minimum of its shingle hashes. This rarely changes between adjacent windows, so a band's
bucket is only emitted where it changes. Windows are grouped into *blocks*. Each block is paired with the earliest block
in the same bucket, and duplicates are verified by the exact Jaccard similarity of all their window pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.llm.batches import (
    as_list_array,
    iter_bounded_slices,
    flatten_lists,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
)
from tailmark.llm.documents import KEY, KEY_SCHEMA
from tailmark.llm.hashing import random_odd_numbers, mix64
from tailmark.llm.saved import save
from tailmark.llm.words import Words
from tailmark.runtime import get_shuffle_partitions

BLOCK_WINDOWS = 128

# Number of bands shuffled per pass, which bounds shuffle disk usage.
BANDS_PER_PASS = 3

# Bucket entries are shuffled as lists, each built from ``CHUNKS_PER_LIST`` text chunks, with one shard per
# ``SHARD_BYTES`` of the corpus.
CHUNKS_PER_LIST = 8
SHARD_BYTES = 2**24

_ROUNDING_TOLERANCE = 1e-6
_BLOCK_KEY = [*KEY, "block"]
_SOURCE_BLOCK_KEY = [f"source_{name}" for name in _BLOCK_KEY]
_ENTRY_FIELDS = {
    "bucket": "long",
    "doc_order": "long",
    "doc_digest": "int",
    "block": "int",
    "is_paired": "boolean",
}
_BUCKET_LIST_SCHEMA = "shard int, " + ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _ENTRY_FIELDS.items()
)
_LINK_SCHEMA = f"{KEY_SCHEMA}, block int, source_doc_order long, source_doc_digest int, source_block int"


@dataclass(frozen=True)
class WindowBanding:
    """LSH parameters and similarity threshold for sliding windows, analogous to ``Banding`` for whole texts."""

    window_words: int
    shingle_words: int
    n_bands: int
    band_rows: int
    threshold: float

    @property
    def window_shingles(self) -> int:
        return self.window_words - self.shingle_words + 1


def find_repeated_passages(
    texts: DataFrame, n_bytes: int, banding: WindowBanding
) -> DataFrame:
    """Return ``KEY`` and the byte offsets ``start`` and ``end`` of each duplicate passage.

    ``texts`` must be unique by key, and ``n_bytes`` is their approximate total size.

    A window is a duplicate if it is similar to a window in an earlier text, or to an earlier non-overlapping window in
    the same text. The span runs from their first shared shingle to their last. Links only point backwards, so the first
    occurrence is kept. A continuous repetition of the same few words is not a duplicate of itself.
    """
    n_shards = max(get_shuffle_partitions(texts.sparkSession), n_bytes // SHARD_BYTES)

    def find_links(bands: Sequence[int]) -> DataFrame:
        lists = texts.mapInArrow(
            partial(_build_bucket_lists, banding, bands, n_shards), _BUCKET_LIST_SCHEMA
        )
        return save(
            lists.repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_link_blocks, _LINK_SCHEMA)
        ).rows

    links_per_pass = map(find_links, batched(range(banding.n_bands), BANDS_PER_PASS))
    links = save(reduce(DataFrame.union, links_per_pass).distinct()).rows
    blocks = links.select(*_BLOCK_KEY).union(links.select(*_SOURCE_BLOCK_KEY))
    candidate_texts = save(
        blocks.groupBy(*KEY).agg(F.collect_set("block").alias("blocks"))
    ).shuffled_to(texts, KEY)
    excerpts = save(
        candidate_texts.mapInArrow(
            partial(_extract_excerpts, banding),
            f"{KEY_SCHEMA}, block int, start long, text string",
        )
    )
    sources = excerpts._replace(
        rows=excerpts.rows.drop("start").toDF(*_SOURCE_BLOCK_KEY, "source_text")
    )
    pairs = sources.shuffled_to(
        excerpts.shuffled_to(links, _BLOCK_KEY),
        _SOURCE_BLOCK_KEY,
        spread_by="struct(doc_order, block)",
    )
    return pairs.mapInArrow(
        partial(_verify_candidates, banding), f"{KEY_SCHEMA}, start long, end long"
    )


def _build_bucket_lists(
    banding: WindowBanding,
    bands: Sequence[int],
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bucket entries packed into per-shard lists.

    To avoid hot keys, a bucket keeps only one contiguous run of blocks per list. Each of its other blocks is emitted
    under a salted bucket id, paired with the first block of that run.
    """
    for chunks in batched(iter_text_chunks(batches), CHUNKS_PER_LIST):
        entries = pa.concat_batches(
            [
                band_entries
                for chunk in chunks
                for band_entries in _compute_buckets(banding, bands, chunk)
            ]
        )
        later_idx, first_idx = _find_collisions(entries)
        is_separate_run = _rows_differ(entries, [*KEY, "since"], later_idx, first_idx)
        later_idx, first_idx = later_idx[is_separate_run], first_idx[is_separate_run]
        salted_buckets = np.zeros(len(later_idx), np.uint64)
        for name in ("bucket", *_BLOCK_KEY):
            salted_buckets = mix64(
                salted_buckets + entries[name].to_numpy()[later_idx].astype(np.uint64)
            )
        paired = [
            entries.take(indices).set_column(
                0, "bucket", pa.array(salted_buckets.view(np.int64))
            )
            for indices in (later_idx, first_idx)
        ]
        unpaired = entries.filter(np.bincount(later_idx, minlength=len(entries)) == 0)
        entries = pa.concat_batches([unpaired, *paired]).drop_columns("since")
        entries = entries.append_column(
            "is_paired", pa.array(np.arange(len(entries)) >= len(unpaired))
        )
        shards = entries["bucket"].to_numpy() % n_shards
        order = np.sort(shards << 32 | np.arange(len(shards))) & 0xFFFFFFFF
        offsets = run_offsets(shards[order])
        lists = [
            as_list_array(offsets, column) for column in entries.take(order).columns
        ]
        yield pa.record_batch(
            [shards[order[offsets[:-1]]].astype(np.int32), *lists],
            ["shard", *entries.column_names],
        )


def _compute_buckets(
    banding: WindowBanding, bands: Sequence[int], chunk: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """For each band, yield one entry per run of windows in a block that share a ``bucket``.

    ``since`` is the index of the window where the run began, which may be in an earlier block.
    """
    hashes, offsets = Words.of(chunk["text"], ascii_case=True).shingles(
        banding.shingle_words
    )
    n_windows = np.maximum(np.diff(offsets) - banding.window_shingles + 1, 0)
    window_starts = concat_ranges(offsets[:-1], n_windows)
    window_idx = concat_ranges(0, n_windows)
    text_idx = offsets_to_run_ids(sizes_to_offsets(n_windows))
    is_block_start = window_idx % BLOCK_WINDOWS == 0
    for band in bands:
        buckets = np.zeros(len(window_starts), np.uint64)
        for factor in random_odd_numbers(band * banding.band_rows, banding.band_rows):
            min_hashes = (hashes * factor >> 32).astype(np.uint32)
            width = 1
            while step := min(width, banding.window_shingles - width):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            buckets += min_hashes[window_starts] * factor
        is_run_start = (buckets != np.roll(buckets, 1)) | (window_idx == 0)
        emit_idx = np.flatnonzero(is_run_start | is_block_start)
        run_starts = window_idx[
            np.maximum.accumulate(emit_idx * is_run_start[emit_idx])
        ]
        columns = [
            mix64(buckets[emit_idx]).view(np.int64),
            *chunk.select(KEY).take(text_idx[emit_idx]).columns,
        ]
        blocks = (window_idx[emit_idx] // BLOCK_WINDOWS).astype(np.int32)
        yield pa.record_batch(
            [*columns, blocks, run_starts], ["bucket", *_BLOCK_KEY, "since"]
        )


def _find_collisions(entries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned index arrays: every entry after the earliest in its bucket, and that earliest entry."""
    buckets = entries["bucket"].dictionary_encode().indices.to_numpy()
    colliding_idx = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
    order = colliding_idx[
        np.lexsort(
            [
                *(
                    entries[name].to_numpy()[colliding_idx]
                    for name in reversed(_BLOCK_KEY)
                ),
                buckets[colliding_idx],
            ]
        )
    ]
    offsets = run_offsets(buckets[order])
    first_idx = np.repeat(order[offsets[:-1]], np.diff(offsets))
    return order[order != first_idx], first_idx[order != first_idx]


def _rows_differ(
    entries: pa.RecordBatch, columns: Sequence[str], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    return np.logical_or.reduce(
        [
            values[left] != values[right]
            for values in (entries[c].to_numpy() for c in columns)
        ]
    )


def _link_blocks(lists: pa.Table) -> pa.Table:
    entries = pa.record_batch(
        {name: lists[name].combine_chunks().flatten() for name in _ENTRY_FIELDS}
    )
    later_idx, first_idx = _find_collisions(entries)
    should_link = (
        _rows_differ(entries, KEY, later_idx, first_idx)
        | entries["is_paired"].to_numpy(zero_copy_only=False)[later_idx]
    )
    columns = [
        column
        for indices in (later_idx, first_idx)
        for column in entries.select(_BLOCK_KEY).take(indices[should_link]).columns
    ]
    return (
        pa.table(columns, [*_BLOCK_KEY, *_SOURCE_BLOCK_KEY])
        .group_by([*_BLOCK_KEY, *_SOURCE_BLOCK_KEY], use_threads=False)
        .aggregate([])
    )


def _extract_excerpts(
    banding: WindowBanding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``text`` and ``start`` offset of each candidate block.

    An excerpt extends past its block for as far as one of the block's bucket runs can continue.
    """
    for chunk in iter_text_chunks(batches):
        words, (blocks, text_idx) = Words.of(
            chunk["text"], ascii_case=True
        ), flatten_lists(chunk["blocks"])
        first_word = words.offsets[text_idx] + blocks.to_numpy() * BLOCK_WINDOWS
        last_word = (
            np.minimum(
                first_word + BLOCK_WINDOWS + 2 * banding.window_words,
                words.offsets[text_idx + 1],
            )
            - 1
        )
        starts, ends, data = (
            words.starts[first_word],
            words.ends[last_word],
            words.data.tobytes(),
        )
        rows = chunk.select(KEY).take(text_idx).append_column("block", blocks)
        rows = rows.append_column("start", pa.array(starts - words.origins[text_idx]))
        for row_slice in iter_bounded_slices(ends - starts):
            bounds = zip(starts[row_slice].tolist(), ends[row_slice].tolist())
            yield rows[row_slice].append_column(
                "text",
                pa.array([data[start:end] for start, end in bounds], pa.string()),
            )


class _Windows(NamedTuple):
    """An excerpt's ``shingles``, with the ``starts`` and distinct shingle counts (``sizes``) of its candidate windows."""

    shingles: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _verify_candidates(
    banding: WindowBanding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words, source_words = (
            Words.of(chunk[name], ascii_case=True) for name in ("text", "source_text")
        )
        target, source = (
            [chunk[name].to_numpy() for name in names]
            for names in (_BLOCK_KEY, _SOURCE_BLOCK_KEY)
        )
        word_distances = np.where(
            (target[0] == source[0]) & (target[1] == source[1]),
            (target[2] - source[2]) * BLOCK_WINDOWS,
            np.inf,
        )
        target, source = _find_candidate_windows(banding, words, source_words)
        pairs = np.array(sorted(target.keys() & source.keys()), np.int64)
        ranges_per_pair = [
            _find_repeated_ranges(
                banding, target[pair], source[pair], word_distances[pair]
            )
            for pair in pairs
        ]
        text_idx = np.repeat(pairs, [len(ranges) for ranges in ranges_per_pair])
        start_word, end_word = (
            np.concatenate([np.empty((0, 2), np.int64), *ranges_per_pair])
            + words.offsets[text_idx, None]
        ).T
        byte_shift = chunk["start"].to_numpy()[text_idx] - words.origins[text_idx]
        bounds = [
            words.starts[start_word] + byte_shift,
            words.ends[end_word - 1] + byte_shift,
        ]
        yield pa.record_batch(
            [*chunk.select(KEY).take(text_idx).columns, *bounds], [*KEY, "start", "end"]
        )


def _find_candidate_windows(
    banding: WindowBanding, target: Words, source: Words
) -> Iterator[dict[int, _Windows]]:
    """Yield the candidate windows of ``target`` and then ``source``, keyed by pair index.

    A window is a candidate if enough of its shingles occur anywhere in the pair's other excerpt.
    """
    hashes, offsets = zip(
        *(side.shingles(banding.shingle_words) for side in (target, source))
    )
    salted = np.concatenate(
        [
            side_hashes + offsets_to_run_ids(bounds).view(np.uint64)
            for side_hashes, bounds in zip(hashes, offsets)
        ]
    )
    codes = np.split(
        pa.array(salted).dictionary_encode().indices.to_numpy().astype(np.int64),
        [len(hashes[0])],
    )
    width = banding.window_shingles
    for shingles, other_shingles, bounds, max_windows in zip(
        codes, codes[::-1], offsets, (BLOCK_WINDOWS, len(salted))
    ):
        starts = concat_ranges(
            bounds[:-1], np.minimum(np.diff(bounds) - width + 1, max_windows)
        )
        cumulative_shared = sizes_to_offsets(
            np.bincount(other_shingles, minlength=len(salted))[shingles] > 0
        )
        sorted_keys = np.sort(shingles << 32 | np.arange(len(shingles)))
        repeats_in_window = np.diff(sorted_keys) < width
        previous_idx, repeat_idx = (
            sorted_keys[:-1][repeats_in_window] & 0xFFFFFFFF,
            sorted_keys[1:][repeats_in_window] & 0xFFFFFFFF,
        )
        n_entering, n_leaving = (
            np.bincount(indices, minlength=len(shingles))
            for indices in ((repeat_idx - width + 1).clip(0), previous_idx + 1)
        )
        sizes = width - np.cumsum(n_entering - n_leaving)[starts]
        is_candidate = (
            cumulative_shared[starts + width] - cumulative_shared[starts]
            >= (banding.threshold - _ROUNDING_TOLERANCE) * sizes
        )
        starts, sizes = starts[is_candidate], sizes[is_candidate].astype(np.float32)
        pair_offsets = np.searchsorted(starts, bounds)
        slices_by_pair = {
            pair: slice(pair_offsets[pair], pair_offsets[pair + 1])
            for pair in np.flatnonzero(np.diff(pair_offsets))
        }
        yield {
            pair: _Windows(
                shingles[bounds[pair] : bounds[pair + 1]],
                starts[pair_slice] - bounds[pair],
                sizes[pair_slice],
            )
            for pair, pair_slice in slices_by_pair.items()
        }


def _find_repeated_ranges(
    banding: WindowBanding, target: _Windows, source: _Windows, word_distance: float
) -> np.ndarray:
    """Return the [start, end) word ranges of ``target`` that duplicate ``source``.

    ``target`` starts ``word_distance`` words after ``source``. The distance is infinite between different texts.
    """
    trimmed_shingles = [
        side.shingles[side.starts[0] : side.starts[-1] + banding.window_shingles]
        for side in (target, source)
    ]
    vocabulary, codes = np.unique(np.concatenate(trimmed_shingles), return_inverse=True)
    windows, indicators = [], []
    for side, side_codes in zip(
        (target, source),
        (codes[: len(trimmed_shingles[0])], codes[len(trimmed_shingles[0]) :]),
    ):
        windows.append(
            side_codes[
                side.starts[:, None]
                - side.starts[0]
                + np.arange(banding.window_shingles)
            ]
        )
        indicators.append(np.zeros((len(side.starts), len(vocabulary)), np.float32))
        indicators[-1][np.arange(len(side.starts))[:, None], windows[-1]] = 1
    intersection = indicators[0] @ indicators[1].T
    jaccard = intersection / (target.sizes[:, None] + source.sizes - intersection)
    jaccard *= (
        source.starts + banding.window_words <= target.starts[:, None] + word_distance
    )
    is_similar = jaccard.max(axis=1) >= banding.threshold - _ROUNDING_TOLERANCE
    starts = target.starts[is_similar]
    best_match = jaccard.argmax(axis=1)[is_similar]
    is_shared = indicators[1][best_match[:, None], windows[0][is_similar]]
    bounds = (
        starts + is_shared.argmax(axis=1),
        starts + banding.window_words - is_shared[:, ::-1].argmax(axis=1),
    )
    start_counts, end_counts = (
        np.bincount(indices, minlength=len(target.shingles) + banding.shingle_words)
        for indices in bounds
    )
    return np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    ).reshape(-1, 2)
