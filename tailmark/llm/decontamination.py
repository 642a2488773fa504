"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles with positions. A passage that contains ``needed`` of a
window's m shingles must contain at least one of any m - needed + 1 of them. Only that many are therefore joined to the
corpus: the window's prefix, with shingles sorted by ascending corpus frequency.

A window shared by many items, such as part of an instruction, is joined and verified once. It carries a digest of its
item set, and digests are resolved to item ids only once per distinct combination found in the documents.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.batches import (
    as_list_array,
    as_struct_array,
    sizes_to_offsets,
    iter_text_chunks,
)
from tailmark.llm.bloom import build_bloom_filter, probe_bloom_filter
from tailmark.llm.documents import KEY, select_with_key, sanitize_text, exclude_by_key
from tailmark.llm.saved import CheckpointedTable, save
from tailmark.llm.words import WORD_PATTERN, Words, ascii_lower

_OCCURRENCES = "n_words long, occurrences array<struct<shingle: long, position: long, lead: long, context: string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
    containment: float = 1.0,
) -> DataFrame:
    """Return each row's ``KEY``, ``doc_id``, ``n_words``, sorted ``hit_words`` and sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are compared after ASCII lowercasing. A window is any
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches a passage of the same
    length that has at least a fraction ``containment`` of its shingles (all by default) at the same offsets.
    ``hit_words`` holds the zero-based position of every word in a matching passage. Null and empty texts have no words.
    Duplicate items count once; an item with a null id contributes to ``hit_words`` but not to ``item_ids``.
    """
    if not (0 < containment <= 1 and 0 < shingle_words <= window_words):
        raise ValueError(
            "Containment must be in (0, 1], and a shingle must fit in a window."
        )
    texts = select_with_key(docs, "doc_id", sanitize_text().alias("text"))
    windows = save(_build_windows(benchmark, window_words, shingle_words, containment))
    sizes = [
        size for (size,) in windows.rows.select("shingle_size").distinct().collect()
    ]
    prefixes = save(_prefixes(texts, windows, sizes, window_words))

    scan_batches = partial(
        _find_occurrences,
        _broadcast_bloom_filter(prefixes.rows, prefixes.n_rows),
        sizes,
        window_words,
    )
    scanned_docs = save(
        texts.mapInArrow(
            scan_batches, f"{texts.drop('text').schema.toDDL()}, {_OCCURRENCES}"
        )
    ).rows
    occurrences = scanned_docs.select(*KEY, "n_words", F.inline("occurrences"))
    candidates = prefixes.attach(occurrences, ["shingle"], spread_by="doc_order")
    start = F.col("position") - F.col("offset")
    length = F.size("words")
    in_bounds = (
        (F.col("n_words") >= length)
        & (start >= 0)
        & (start + length <= F.col("n_words"))
    )
    passage = F.slice(
        _tokenize(F.col("context")),
        (F.col("lead") - F.col("offset") + 1).cast("int"),
        length,
    )
    matches = candidates.withColumn("passage", F.when(in_bounds, passage)).filter(
        _count_contained_shingles() >= F.col("needed")
    )

    hits = matches.groupBy(*KEY).agg(
        F.sort_array(
            F.array_distinct(
                F.flatten(F.collect_set(F.sequence(start, start + length - 1)))
            )
        ).alias("hit"),
        F.sort_array(F.collect_set("item_set")).alias("item_sets"),
    )
    annotated_docs = save(_resolve_item_sets(save(hits).rows, windows.rows)).attach(
        scanned_docs, KEY, "left"
    )
    return annotated_docs.select(
        *KEY,
        "doc_id",
        "n_words",
        F.coalesce("hit", F.array()).alias("hit_words"),
        F.coalesce("items", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match."""
    return exclude_by_key(
        docs,
        find_contamination(docs, benchmark, **options).filter(F.size("hit_words") > 0),
    )


def _digest(values: str) -> Column:
    return F.unhex(F.md5(F.to_json(values)))


def _resolve_item_sets(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """Replace each row's ``item_sets`` digests with ``items``, the sorted union of those sets."""
    hits = hits.withColumn("combination", _digest("item_sets"))
    members = hits.dropDuplicates(["combination"]).select(
        "combination", F.explode("item_sets").alias("item_set")
    )
    item_sets = save(windows.select("item_set", "items").dropDuplicates(["item_set"]))
    items = F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias(
        "items"
    )
    combinations = save(
        item_sets.attach(members, ["item_set"], spread_by="combination")
        .groupBy("combination")
        .agg(items)
    )
    return combinations.attach(hits, ["combination"], spread_by="doc_order").drop(
        "combination", "item_sets"
    )


def _tokenize(lowercase_text: Column) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)


def _count_contained_shingles() -> Column:
    """Count the window's shingles that appear at the same offset in the passage, comparing word by word."""

    def is_contained(start: Column) -> Column:
        return F.slice("passage", start, F.col("shingle_size")) == F.slice(
            "words", start, F.col("shingle_size")
        )

    return F.size(
        F.filter(
            F.sequence(F.lit(1), F.size("words") - F.col("shingle_size") + 1),
            is_contained,
        )
    )


def _build_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return distinct windows with ``words``, ``shingles``, ``shingle_size``, ``needed`` match count and ``items``."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, offsets = Words.of(chunk["text"], ascii_case=True).shingles(
                shingle_words
            )
            yield chunk.append_column(
                "shingles", as_list_array(offsets, hashes.view(np.int64))
            )

    items = benchmark.select("item_id", ascii_lower(sanitize_text()).alias("text"))
    items = items.mapInArrow(
        add_shingles, f"{items.schema.toDDL()}, shingles array<long>"
    ).filter(F.size("shingles") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("words", _tokenize(F.col("text"))).withColumn(
        "start", F.explode(starts)
    )
    windows = windows.select(
        "item_id",
        F.slice("words", F.col("start"), window_words).alias("words"),
        F.slice("shingles", F.col("start"), window_words - shingle_words + 1).alias(
            "shingles"
        ),
    )
    shingle_size = F.least(F.size("words"), F.lit(shingle_words))
    min_matches = F.ceil(F.size("shingles") * containment - 1e-9).cast("int")
    deduplicated = windows.groupBy("words", "shingles").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    return deduplicated.withColumns(
        {
            "shingle_size": shingle_size,
            "needed": min_matches,
            "item_set": _digest("items"),
        }
    )


def _prefixes(
    texts: DataFrame,
    windows: CheckpointedTable,
    sizes: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Return one row per window and prefix ``shingle``, with the shingle's ``offset`` in the window."""
    entries = windows.rows.drop("items").select(
        "*", F.posexplode("shingles").alias("offset", "shingle")
    )
    count_shingles = partial(
        _count_shingles,
        _broadcast_bloom_filter(entries, windows.n_rows * window_words),
        sizes,
    )
    counts = texts.select("text").mapInArrow(count_shingles, "shingle long, n long")
    frequencies = save(counts.groupBy("shingle").agg(F.sum("n").alias("frequency")))
    entries = frequencies.attach(
        entries, ["shingle"], "left", spread_by="words"
    ).fillna(0, "frequency")
    by_rarity = F.sort_array(F.collect_list(F.struct("frequency", "shingle", "offset")))
    ordered = entries.groupBy("item_set", "words", "shingle_size", "needed").agg(
        by_rarity.alias("by_rarity")
    )
    prefix = F.slice("by_rarity", 1, F.size("by_rarity") - F.col("needed") + 1)
    return ordered.select("*", F.inline(prefix)).drop("by_rarity", "frequency")


def _broadcast_bloom_filter(rows: DataFrame, n_rows: int) -> Broadcast:
    return rows.sparkSession.sparkContext.broadcast(
        build_bloom_filter(rows.select("shingle"), n_rows)
    )


def _matching_shingles(
    words: Words, cells: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    """Return (text index, position, shingle) rows for shingles of the given sizes that pass the Bloom filter.

    Rows are sorted by text index.
    """
    matches = [np.empty((0, 3), np.int64)]
    for size in sizes:
        hashes, offsets = words.shingles(size)
        hit_idx = probe_bloom_filter(cells, hashes)
        text_idx = np.searchsorted(offsets, hit_idx, "right") - 1
        rows = np.column_stack(
            [text_idx, hit_idx - offsets[text_idx], hashes[hit_idx].view(np.int64)]
        )
        matches.append(rows[words.counts[text_idx] >= size])
    rows = np.concatenate(matches)
    return rows[np.argsort(rows[:, 0], kind="stable")]


def _count_shingles(
    cells: Broadcast, sizes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        matches = _matching_shingles(
            Words.of(chunk["text"], ascii_case=True), cells.value, sizes
        )
        yield pa.record_batch(
            list(np.unique(matches[:, 2], return_counts=True)), ["shingle", "n"]
        )


def _find_occurrences(
    cells: Broadcast,
    sizes: Sequence[int],
    window_words: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's word count and the occurrences of shingles that pass the Bloom filter.

    An occurrence's ``context`` starts ``lead`` words before it and covers every window that could contain it.
    """
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"], ascii_case=True)
        text_idx, position, shingle = _matching_shingles(words, cells.value, sizes).T
        lead = np.minimum(position, window_words - 1)
        starts = words.starts[words.offsets[text_idx] + position - lead]
        ends = words.ends[
            words.offsets[text_idx]
            + np.minimum(position + window_words, words.counts[text_idx])
            - 1
        ]
        data = words.data.tobytes()
        context = pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.string(),
        )
        occurrences = as_struct_array(
            shingle=shingle, position=position, lead=lead, context=context
        )
        occurrences_by_doc = as_list_array(
            sizes_to_offsets(np.bincount(text_idx, minlength=len(chunk))), occurrences
        )
        with_counts = chunk.drop_columns("text").append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_counts.append_column("occurrences", occurrences_by_doc)
