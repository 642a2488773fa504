"""Remove exact and near-duplicate paragraphs across a corpus, keeping the first occurrence.

Lines are deduplicated first. Passages within and across lines (see ``passages``) are then deduplicated in the remaining
text, so a passage is only removed in favour of a copy that is retained.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.banding import Banding, bands_for_recall, cluster_texts
from tailmark.llm.batches import (
    iter_bounded_slices,
    flatten_bytes,
    reduce_runs,
    iter_text_chunks,
)
from tailmark.llm.documents import KEY, select_with_key, sanitize_text
from tailmark.llm.hashing import random_odd_numbers
from tailmark.llm.passages import WindowBanding, find_repeated_passages
from tailmark.llm.saved import save, checkpoint_by_key
from tailmark.llm.shingle_bags import Bags

# Typical bytes per word in most scripts, used to estimate the word count of lines without spaces.
WORD_BYTES = 6

# Sentinel for a removed span. This byte never occurs in valid UTF-8.
_REMOVAL_MARKER = b"\xff"


def min_hash(bags: Bags, length: int) -> np.ndarray:
    """Compute each bag's MinHash signature using ``length`` hash permutations."""
    hashes = bags.hashes[bags.elements]
    return np.stack(
        [
            np.minimum.reduceat(hashes * factor, bags.offsets[:-1])
            for factor in random_odd_numbers(0, length)
        ],
        1,
    )


def remove_repeated_paragraphs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    min_words: int = 20,
    passage_words: int = 50,
    band_rows: tuple[int, int] = (4, 3),
    recall: tuple[float, float] = (0.999, 0.98),
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with duplicate paragraphs removed, and ``n_chars_removed``.

    A paragraph is a line of at least ``min_words`` words (shorter lines recur by chance) or any ``passage_words``
    consecutive words. Two paragraphs match when the exact Jaccard similarity of their shingles reaches ``threshold``.
    LSH bands of ``band_rows`` rows are tuned to find a pair at the threshold with probability ``recall``; both are
    (lines, passages) tuples. The first occurrence by ``doc_id`` and start offset is kept. A non-blank text identical to
    an earlier one is emptied regardless of its line lengths.

    A fully removed line also loses its line break. All other text is unchanged, and null texts become empty strings.
    Duplicate rows of the same document are not deduplicated against each other.
    """
    line_params, passage_params = (
        (bands_for_recall(threshold, *tuning), tuning[0])
        for tuning in zip(band_rows, recall)
    )
    texts, _, n_bytes = checkpoint_by_key(
        select_with_key(docs, "doc_id", sanitize_text().alias("text")), KEY
    )
    duplicate_lines = find_repeated_lines(
        texts,
        Banding(min_hash, *line_params, threshold, shingle_words, weighted=False),
        min_words,
    )
    line_deduped = (
        _with_spans(texts, duplicate_lines)
        .withColumns({"n_chars": F.length("text"), "text": _remove_lines()})
        .drop("spans")
    )
    window_banding = WindowBanding(
        passage_words, shingle_words, *passage_params, threshold
    )
    duplicate_passages = find_repeated_passages(
        line_deduped.select(*KEY, "text").dropDuplicates(KEY), n_bytes, window_banding
    )

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_spans(text.as_py(), text_spans.as_py())
                for text, text_spans in zip(texts, spans)
            ),
            pa.string(),
        )

    affected_text = F.when(F.col("spans").isNotNull(), F.col("text").cast("binary"))
    deduped = _with_spans(line_deduped, duplicate_passages).withColumn(
        "text", F.coalesce(remove_spans_udf(affected_text, "spans"), "text")
    )
    return deduped.selectExpr(
        "doc_id", "text", "bigint(n_chars - length(text)) AS n_chars_removed"
    )


def find_repeated_lines(
    texts: DataFrame, banding: Banding, min_words: int
) -> DataFrame:
    """Find duplicate lines and whole texts, returning ``KEY``, ``doc_id``, ``start``, ``end`` and ``first``.

    Similar lines are clustered into connected components. The earliest in each is the original, located by ``first``.
    """
    schema = f"{texts.drop('text').schema.toDDL()}, start long, end long, text string"
    lines = cluster_texts(
        texts,
        texts.mapInArrow(partial(_extract_long_lines, min_words), schema),
        banding,
    )
    full_text_exprs = (
        "0L AS start",
        "bigint(octet_length(text)) AS end",
        "unhex(sha2(text, 256)) AS cluster",
    )
    spans = lines.unionByName(
        save(
            texts.filter(F.col("text").rlike(r"\S")).selectExpr(
                *KEY, "doc_id", *full_text_exprs
            )
        ).rows
    )
    position = F.struct(*KEY, "start", "end", "doc_id")
    first_occurrences = spans.groupBy("cluster").agg(
        F.min(position).alias("first"), F.count("*").alias("count")
    )
    clusters = save(first_occurrences.filter("count > 1"))
    duplicates = clusters.shuffled_to(spans, ["cluster"], spread_by="doc_order").filter(
        F.col("first") < position
    )
    return duplicates.select(
        *KEY, "doc_id", "start", "end", F.col("first").dropFields(*KEY).alias("first")
    )


def _extract_long_lines(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield lines of at least ``min_words`` words, counted by whitespace or estimated from ``WORD_BYTES``."""
    for chunk in iter_text_chunks(batches):
        data, offsets = flatten_bytes(chunk["text"])
        newlines = np.flatnonzero(data == ord("\n"))
        starts = np.sort(np.r_[offsets[:-1], newlines + 1])
        ends = np.sort(np.r_[newlines, offsets[1:]])
        is_visible = np.append(data > ord(" "), False)
        is_word_start = is_visible & ~np.roll(is_visible, 1)
        is_word_start[starts] = is_visible[starts]
        word_starts = np.flatnonzero(is_word_start)
        n_words = np.searchsorted(word_starts, ends) - np.searchsorted(
            word_starts, starts
        )
        n_bytes = reduce_runs(is_visible, np.append(starts, len(is_visible))) + n_words
        is_long = (n_words > 0) & (
            np.maximum(n_words, n_bytes // WORD_BYTES) >= min_words
        )

        starts, ends = starts[is_long], ends[is_long]
        text_idx, content = (
            np.searchsorted(offsets, starts, "right") - 1,
            data.tobytes(),
        )
        rows = chunk.drop_columns("text").take(text_idx)
        rows = rows.append_column("start", starts - offsets[text_idx]).append_column(
            "end", ends - offsets[text_idx]
        )
        for row_slice in iter_bounded_slices(ends - starts):
            bounds = zip(starts[row_slice].tolist(), ends[row_slice].tolist())
            yield rows[row_slice].append_column(
                "text",
                pa.array([content[start:end] for start, end in bounds], pa.string()),
            )


def _with_spans(texts: DataFrame, duplicates: DataFrame) -> DataFrame:
    spans = F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
    return save(duplicates.groupBy(*KEY).agg(spans)).shuffled_to(texts, KEY, "left")


def _remove_lines() -> Column:
    """Build an expression that removes ``spans``, each a whole line or the whole text, from ``text``.

    A newline is temporarily appended so that every line, including the last, can be removed with its line break.
    """
    starts = "array_prepend(transform(spans, span -> span[1] + 1), 0L)"
    ends = "array_append(transform(spans, span -> span[0]), len(data))"
    segments = f"zip_with({starts}, {ends}, (first, last) -> string(substring(data, first + 1, last - first)))"
    joined = (
        f"transform(array(binary(text || chr(10))), data -> concat_ws('', {segments}))"
    )
    trimmed = f"transform({joined}, rest -> left(rest, len(rest) - 1))[0]"
    is_full_duplicate = "array_contains(spans, array(0L, octet_length(text)))"
    return F.expr(
        f"CASE WHEN spans IS NULL THEN text WHEN {is_full_duplicate} THEN '' ELSE {trimmed} END"
    )


def _remove_spans(text: bytes | None, spans: list[list[int]] | None) -> bytes | None:
    if text is None:
        return None
    segments, cursor = [], 0
    for start, end in spans:
        segments.append(text[cursor:start])
        cursor = max(cursor, end)
    lines = _REMOVAL_MARKER.join([*segments, text[cursor:]]).split(b"\n")
    return b"\n".join(
        line for line in lines if not line or line.strip(_REMOVAL_MARKER)
    ).replace(_REMOVAL_MARKER, b"")
