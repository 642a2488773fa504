"""Exact deduplication of fixed-length substrings across a corpus, using a sharded suffix array.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer: the ``length // 3``-byte substring
with the smallest hash. Identical windows have the same anchor at the same offset, so the suffix array can be sharded by
anchor. A *segment* is the text of consecutive windows that share an anchor, so tens of suffixes shuffle as one row.

1. Count anchors. A window whose anchor occurs once in the corpus is unique and is never shuffled.
2. Extract the remaining segments and deduplicate them, keeping the earliest.
3. Sort their suffixes within each anchor to find the first occurrence in each run of identical windows.
4. Remove from each document the windows from step 2 that are not first occurrences.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.llm.batches import (
    as_list_array,
    as_struct_array,
    flatten_bytes,
    flatten_lists,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    run_offsets,
    iter_text_chunks,
    iter_group_chunks,
)
from tailmark.llm.documents import KEY, KEY_SCHEMA, select_with_key
from tailmark.llm.hashing import minimizers
from tailmark.llm.saved import CheckpointedTable, save
from tailmark.llm.suffix_sort import sort_suffixes
from tailmark.runtime import spread

_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start long, anchor long, lead long, bytes binary"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)
_SEGMENTS_PER_BATCH = 2**14


def remove_repeated_spans(
    docs: DataFrame, length: int = 100, max_shard_segments: int = 2048
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans``, ``kept`` bytes, and those bytes as ``text``.

    A byte of UTF-8 text is removed if it lies in a ``length``-byte substring that also starts in a document with a
    smaller ID or earlier in the same document. Substrings never cross documents and are matched against the original
    input. Spans are the maximal removed byte ranges, end exclusive. If a span splits a character, ``text`` contains a
    replacement character. Nothing is removed from null, empty or short texts, and duplicate rows of the same document
    are not deduplicated against each other.

    A task sorts at most ``max_shard_segments`` segments per anchor; larger shards are split with the same result.
    """
    if length < 3:
        raise ValueError("The length must be at least 3 bytes.")
    texts = select_with_key(
        docs,
        "doc_id",
        F.coalesce(F.col("text").cast("string"), F.lit(""))
        .cast("binary")
        .alias("text"),
    )
    shared_segments = _find_shared_segments(texts, length)

    segments = shared_segments.shuffled_to(texts.drop("doc_id"), KEY).mapInArrow(
        partial(_extract_segments, length), _SEGMENT_SCHEMA
    )
    shards = spread(
        _split_skewed_shards(segments, length, max_shard_segments), "anchor"
    ).sortWithinPartitions("anchor")
    first_occurrences = shards.mapInArrow(
        partial(_find_first_occurrences, length), f"{KEY_SCHEMA}, start long, end long"
    )

    boundaries = first_occurrences.groupBy(*KEY).agg(
        F.flatten(F.collect_list(F.array("start", "end"))).alias("original_edges")
    )
    annotated_texts = (
        save(shared_segments.rows.join(boundaries, KEY, "left"))
        .shuffled_to(texts, KEY, "left")
        .drop(*KEY)
    )
    result = annotated_texts.mapInArrow(
        partial(_remove_spans, length),
        f"{texts.select('doc_id').schema.toDDL()}, {_RESULT_SCHEMA}",
    )
    return result.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


class _Segments(NamedTuple):
    """Segments of a batch of texts. Text ``t`` has segments ``offsets[t]:offsets[t + 1]``; positions index ``data``."""

    data: np.ndarray
    text_offsets: np.ndarray
    offsets: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray
    anchor_positions: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "_Segments":
        data, text_offsets = flatten_bytes(texts)
        run_starts, positions, anchors = minimizers(data, length, length // 3)
        boundaries = np.union1d(
            run_starts, np.minimum(text_offsets, max(len(data) - length + 1, 0))
        )
        text_ids = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
        n_windows = (
            np.minimum(boundaries[1:], text_offsets[text_ids + 1] - length + 1)
            - boundaries[:-1]
        )
        starts = boundaries[:-1][n_windows > 0]
        n_windows = n_windows[n_windows > 0]
        run_ids = np.searchsorted(run_starts, starts, "right") - 1
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            data,
            text_offsets,
            offsets,
            starts,
            n_windows,
            positions[run_ids],
            anchors[run_ids],
        )

    def chosen(self, local_indices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text lists of segment indices to batch-level segment indices and their text indices."""
        values, text_ids = flatten_lists(local_indices)
        return self.offsets[text_ids] + values.to_numpy(), text_ids


def _find_shared_segments(texts: DataFrame, length: int) -> CheckpointedTable:
    """Return, in ``shared``, the indices of each document's segments whose anchor occurs more than once."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            segments = _Segments.of(chunk["text"], length)
            yield chunk.select(KEY).append_column(
                "anchors", as_list_array(segments.offsets, segments.anchors)
            )

    anchor_lists = texts.drop("doc_id").mapInArrow(
        extract_anchors, f"{KEY_SCHEMA}, anchors array<long>"
    )
    anchors = anchor_lists.select(
        *KEY, F.posexplode("anchors").alias("number", "anchor")
    )
    shared_anchors = save(anchors.groupBy("anchor").count().filter("count > 1"))
    matches = shared_anchors.shuffled_to(anchors, ["anchor"], spread_by="doc_order")
    return save(matches.groupBy(*KEY).agg(F.collect_set("number").alias("shared")))


def _extract_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        segments = _Segments.of(chunk["text"], length)
        shared_ids, shared_text_ids = segments.chosen(chunk["shared"])
        sliding_view = sliding_window_view(
            np.pad(segments.data, (0, 2 * length)), 2 * length
        )
        for offset in range(0, len(shared_ids), _SEGMENTS_PER_BATCH):
            segment_ids, text_ids = (
                values[offset : offset + _SEGMENTS_PER_BATCH]
                for values in (shared_ids, shared_text_ids)
            )
            starts = segments.first_windows[segment_ids]
            sizes = segments.n_windows[segment_ids] + length - 1
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(text_ids) for name in KEY},
                    "start": starts - segments.text_offsets[text_ids],
                    "anchor": segments.anchors[segment_ids],
                    "lead": segments.anchor_positions[segment_ids] - starts,
                    "bytes": _as_binary(
                        sizes_to_offsets(sizes),
                        sliding_view[starts][np.arange(2 * length) < sizes[:, None]],
                    ),
                }
            )


def _split_skewed_shards(
    segments: DataFrame, length: int, max_shard_segments: int
) -> DataFrame:
    """Deduplicate segments, keeping the earliest, and subdivide them under longer anchors until no shard is too large.

    Map-side aggregation prevents heavily duplicated segments from skewing the shuffle. Splitting stops at the latest
    when the anchor is a whole window, since such an anchor has only one distinct segment.
    """
    shards, n_windows = [], length
    while True:
        earliest = segments.groupBy("anchor", "lead", "bytes").agg(
            F.min(F.struct(*KEY, "start")).alias("place")
        )
        deduplicated = save(earliest.select("place.*", "anchor", "lead", "bytes")).rows
        hot_anchors = save(
            deduplicated.groupBy("anchor")
            .count()
            .filter(F.col("count") > max_shard_segments)
        )
        if not hot_anchors.n_rows or n_windows == 1:
            return reduce(DataFrame.union, [*shards, deduplicated])
        shards.append(
            hot_anchors.attach(
                deduplicated, ["anchor"], "left_anti", spread_by="bytes"
            ).select(deduplicated.columns)
        )
        n_windows = max(n_windows // 6, 1)
        segments = _subdivide_segments(
            hot_anchors.attach(
                deduplicated, ["anchor"], "left_semi", spread_by="bytes"
            ),
            length,
            n_windows,
        )


def _subdivide_segments(segments: DataFrame, length: int, n_windows: int) -> DataFrame:
    """Split segments by window-to-anchor distance in steps of ``n_windows``, keeping identical windows co-located.

    The windows in one step overlap in all but ``n_windows - 1`` bytes, and that overlap becomes their new anchor.
    """
    last_window_sql = f"(length(bytes) - {length})"
    steps_sql = f"sequence((lead - {last_window_sql}) DIV {n_windows} * {n_windows}, lead, {n_windows})"
    subsegments = segments.selectExpr("*", f"explode({steps_sql}) AS step").selectExpr(
        "*",
        f"greatest(lead - step - {n_windows - 1}, 0) AS low",
        f"least(lead - step, {last_window_sql}) AS high",
    )
    return subsegments.selectExpr(
        *KEY,
        "start + low AS start",
        f"xxhash64(step, substring(bytes, lead - step + 1, {length - n_windows + 1})) AS anchor",
        "lead - low AS lead",
        f"substring(bytes, low + 1, high - low + {length}) AS bytes",
    )


def _find_first_occurrences(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each anchor's segments and yield the ranges of windows that are first occurrences."""
    for chunk, anchor_offsets in iter_group_chunks(batches, ["anchor"]):
        data, offsets = flatten_bytes(chunk["bytes"])
        order, digest, start, lead = (
            chunk[name].to_numpy() for name in (*KEY, "start", "lead")
        )
        byte_to_segment = offsets_to_run_ids(offsets)
        n_windows = np.diff(offsets) - length + 1
        suffixes = concat_ranges(offsets[:-1], n_windows)
        buckets = np.repeat(
            offsets_to_run_ids(anchor_offsets) * length + lead, n_windows
        ) - concat_ranges(0, n_windows)
        bucket_order = np.argsort(buckets)
        sorted_suffixes, equal_runs = sort_suffixes(
            data, suffixes[bucket_order], run_offsets(buckets[bucket_order]), length
        )

        ranks = np.argsort(np.lexsort([start + lead, digest, order]))[
            byte_to_segment[sorted_suffixes]
        ]
        is_first = np.zeros(len(data), bool)
        is_first[sorted_suffixes] = ranks == np.repeat(
            np.minimum.reduceat(ranks, equal_runs[:-1]), np.diff(equal_runs)
        )
        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        segment_ids = byte_to_segment[starts]
        shift = start[segment_ids] - offsets[segment_ids]
        yield pa.record_batch(
            [order[segment_ids], digest[segment_ids], starts + shift, ends + shift],
            [*KEY, "start", "end"],
        )


def _remove_spans(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        segments = _Segments.of(chunk["text"], length)
        data = segments.data
        text_offsets = segments.text_offsets
        shared_ids, _ = segments.chosen(chunk["shared"])
        original_edges, text_ids = flatten_lists(chunk["original_edges"])
        shared_starts = segments.first_windows[shared_ids]
        # First occurrences lie within shared segments, so boundaries with an odd count delimit the duplicates.
        boundaries = [
            shared_starts,
            shared_starts + segments.n_windows[shared_ids],
            text_offsets[text_ids] + original_edges.to_numpy(),
        ]
        boundaries, counts = np.unique(np.concatenate(boundaries), return_counts=True)
        starts, ends = (boundaries[counts % 2 == 1].reshape(-1, 2) + [0, length - 1]).T

        text_ids = np.searchsorted(text_offsets, starts, "right") - 1
        runs = run_offsets(text_ids, np.cumsum(starts > np.roll(ends, 1)))
        starts = starts[runs[:-1]]
        ends = ends[runs[1:] - 1]
        text_ids = text_ids[runs[:-1]]
        span_offsets = np.searchsorted(starts, text_offsets)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
        spans = as_struct_array(
            start=starts - text_offsets[text_ids], end=ends - text_offsets[text_ids]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(text_offsets),
                "spans": as_list_array(span_offsets, spans),
                "kept": _as_binary(
                    text_offsets - sizes_to_offsets(ends - starts)[span_offsets],
                    kept_bytes,
                ),
            }
        )


def _as_binary(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
