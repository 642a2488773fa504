"""Exact word, symbol and repetition counts used by the text quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tailmark.llm.batches import (
    flatten_bytes,
    offsets_to_run_ids,
    reduce_runs,
    iter_text_chunks,
)
from tailmark.llm.hashing import PrefixHashes, mix64
from tailmark.llm.words import dictionary_encode_words

# A word delimited by ASCII whitespace, and a symbol that is far more common in markup and spam than in prose.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

REPEAT_WORDS = 3

_COUNTS_TYPE = pa.struct(
    dict.fromkeys(["n_words", "word_chars", "n_repeat_words", "family"], pa.int64())
)


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long")


def repeated_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return F.transform(
        F.array(lines), lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )[0].cast("long")


def word_counts(text: Column) -> Column:
    """Return a struct of ``n_words``, ``word_chars``, ``n_repeat_words`` and ``family`` for each text.

    A word counts as repeated if it is in an n-gram of ``REPEAT_WORDS`` words that occurs more than once in the text.
    ``family`` is the MinHash of all the text's n-grams, repeated or not, so near-duplicates usually share it.
    """

    @F.arrow_udf(from_arrow_type(_COUNTS_TYPE))
    def counts(texts: pa.Array) -> pa.Array:
        results = [
            _compute_word_counts(chunk["text"])
            for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(results, _COUNTS_TYPE).combine_chunks()

    return counts(text)


def _compute_word_counts(texts: pa.Array) -> pa.StructArray:
    """Compute the counts for a batch. Each n-gram gets a collision-free code, built from its text id word by word."""
    words, offsets = dictionary_encode_words(texts, NON_WHITESPACE_PATTERN)
    word_ids = words.indices.to_numpy()
    text_ids = offsets_to_run_ids(offsets)
    data, vocab_offsets = flatten_bytes(words.dictionary)
    word_hashes = PrefixHashes(data).spans(vocab_offsets[:-1], vocab_offsets[1:])

    starts = np.flatnonzero(
        text_ids[: 1 - REPEAT_WORDS] == text_ids[REPEAT_WORDS - 1 :]
    )
    codes = text_ids[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(REPEAT_WORDS):
        next_word_ids = word_ids[starts + step]
        codes = (
            pa.array(codes << 32 | next_word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        hashes = mix64(hashes + word_hashes[next_word_ids])
    is_repeated = np.zeros(len(words), np.int64)
    is_repeated[
        starts[np.bincount(codes)[codes] > 1, None] + np.arange(REPEAT_WORDS)
    ] = 1
    counts = [
        np.diff(offsets),
        reduce_runs(pc.utf8_length(words.dictionary).to_numpy()[word_ids], offsets),
        reduce_runs(is_repeated, offsets),
        reduce_runs(
            hashes.view(np.int64), np.searchsorted(starts, offsets), np.minimum
        ),
    ]
    return pa.StructArray.from_arrays(counts, fields=list(_COUNTS_TYPE))
