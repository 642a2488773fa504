"""Build an inverted index as a plain table, partition by partition and without a shuffle.

Documents are indexed in *segments* of bounded size, so row size does not grow with the corpus, even for frequent terms.
Segment ids are random, so indexes of different documents can be unioned or written to one directory and searched
together.
"""

import secrets
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tailmark.llm.batches import (
    as_list_array,
    iter_bounded_slices,
    sizes_to_offsets,
    offsets_to_run_ids,
    iter_text_chunks,
)
from tailmark.llm.documents import sanitize_text
from tailmark.llm.words import dictionary_encode_words

# Sentinel term for the row that lists a segment's documents. It never occurs as a real term.
ALL_DOCUMENTS_TERM = ""

_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "docs": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def build_index(docs: DataFrame, segment_bytes: int = 2**24) -> DataFrame:
    """Build one posting list per ``segment`` and ``term``: the matching ``docs`` and term frequencies (``counts``).

    Terms are ASCII-lowercased words. Within a segment, documents are numbered from 0 in id order, nulls last. The
    segment's ``ALL_DOCUMENTS_TERM`` row holds their ``doc_ids`` and lengths in terms. Every input row, including
    duplicates, is indexed in full as a separate document. Documents with no terms, such as null texts, are skipped.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(_index_partition, segment_bytes), from_arrow_schema(_SCHEMA)
    )


def _index_partition(
    segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_bytes = 0

    def assign_segment(chunk: pa.RecordBatch) -> int:
        nonlocal n_bytes
        n_bytes += chunk.nbytes + 64 * len(chunk)
        return n_bytes // segment_bytes

    for _, chunks in groupby(iter_text_chunks(batches), assign_segment):
        yield from _index_segment(chunks)


def _index_segment(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index one segment, converting each chunk to postings as it arrives to avoid holding all the text in memory."""
    doc_ids, doc_lengths, vocabs, postings, n_docs, vocab_offset = [], [], [], [], 0, 0
    for chunk in chunks:
        words, offsets = dictionary_encode_words(pc.ascii_lower(chunk["text"]))
        has_terms = np.diff(offsets) > 0
        pairs, counts = np.unique(
            offsets_to_run_ids(np.unique(offsets)) << 32 | words.indices.to_numpy(),
            return_counts=True,
        )
        postings.append(
            np.array(
                [vocab_offset + (pairs & 0xFFFFFFFF), n_docs + (pairs >> 32), counts],
                np.int32,
            )
        )
        doc_ids.append(chunk["doc_id"].filter(has_terms))
        doc_lengths.append(np.diff(offsets)[has_terms])
        vocabs.append(words.dictionary)
        n_docs, vocab_offset = n_docs + len(doc_ids[-1]), vocab_offset + len(
            words.dictionary
        )
    if not n_docs:
        return
    doc_ids = pa.concat_arrays(doc_ids)
    terms = pa.concat_arrays(vocabs).dictionary_encode()
    segment_id = secrets.randbits(63)
    id_order = pc.sort_indices(doc_ids).to_numpy()
    doc_arrays = (
        np.arange(n_docs),
        np.concatenate(doc_lengths)[id_order],
        doc_ids.take(id_order),
    )
    sentinel_row = [
        [segment_id],
        [ALL_DOCUMENTS_TERM],
        *(as_list_array(np.array([0, n_docs]), values) for values in doc_arrays),
    ]
    yield pa.record_batch(sentinel_row, _SCHEMA.names).cast(_SCHEMA)

    vocab_idx, doc_idx, counts = np.concatenate(postings, axis=1)
    term_idx, doc_idx = (
        terms.indices.to_numpy()[vocab_idx],
        np.argsort(id_order).astype(np.int32)[doc_idx],
    )
    order = np.argsort(term_idx.astype(np.int64) << 32 | doc_idx)
    sizes = np.bincount(term_idx)
    posting_lists = [
        as_list_array(sizes_to_offsets(sizes), values[order])
        for values in (doc_idx, counts)
    ]
    columns = [
        np.full(len(sizes), segment_id),
        terms.dictionary,
        *posting_lists,
        pa.nulls(len(sizes)),
    ]
    batch = pa.record_batch(columns, _SCHEMA.names).cast(_SCHEMA)
    yield from (batch[row_slice] for row_slice in iter_bounded_slices(8 * sizes))
