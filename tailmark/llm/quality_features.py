"""Document quality features: surface-level text statistics and hashed word unigrams and bigrams."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tailmark.llm.batches import (
    flatten_bytes,
    offsets_to_run_ids,
    lookup_sorted,
    run_offsets,
    reduce_runs,
)
from tailmark.llm.hashing import PIECE_VALUES, mix64
from tailmark.llm.shingle_bags import Bags
from tailmark.llm.words import STOP_WORDS, Words

# Byte categories. The fraction of a text's bytes in each category is a feature.
BYTE_KINDS = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
WORD_MEASURES = (
    "log_words",
    "word_length",
    "stop_words",
    "stutters",
    "distinct_words",
    "top_word",
    "distinct_triples",
)
N_MEASURES = len(BYTE_KINDS) + len(WORD_MEASURES)

# Number of hash buckets for unigrams and bigrams.
N_TERMS = 2**18

_STOP_WORD_HASHES = np.sort(Words.of(pa.array(sorted(STOP_WORDS))).hashes)


class Features(NamedTuple):
    """Dense statistics and sparse term vectors for a batch of texts.

    Text ``t`` has one row of ``measures`` and the distinct terms ``terms[offsets[t]:offsets[t + 1]]``, which represent
    an L2-normalized binary vector. An empty text has no terms and all-zero measures.
    """

    measures: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        words = Words.of(texts)
        ngram_hashes = np.array(
            [words.hashes, mix64(words.hashes + 3 * words.preceding(words.hashes, 0))]
        )
        entries = np.sort(
            offsets_to_run_ids(words.offsets) * N_TERMS
            + (ngram_hashes % N_TERMS).view(np.int64),
            axis=None,
        )
        entries = entries[run_offsets(entries)[:-1]]
        offsets = np.searchsorted(entries, np.arange(len(texts) + 1) * N_TERMS)
        return cls(
            _compute_measures(texts, words),
            (entries % N_TERMS).astype(np.int32),
            offsets,
        )

    def term_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's term vector with the per-term ``weights``."""
        return reduce_runs(weights.take(self.terms), self.offsets) / self.lengths()

    def text_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the term vectors, given one weight per text."""
        return np.bincount(
            self.terms,
            np.repeat(weights / self.lengths(), np.diff(self.offsets)),
            N_TERMS,
        )

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.diff(self.offsets), 1))


def _count_byte_kinds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's bytes per ``BYTE_KINDS`` category, with uncategorized bytes in column 0."""
    n_kinds = len(BYTE_KINDS) + 1
    byte_to_kind = np.zeros(256, np.int64)
    for kind, chars in enumerate(BYTE_KINDS.values(), 1):
        byte_to_kind[list(chars.encode())] = kind
    counts = np.zeros((len(offsets) - 1) * n_kinds, np.int64)
    for chunk_start in range(0, len(data), PIECE_VALUES):
        chunk = data[chunk_start : chunk_start + PIECE_VALUES]
        text_ids = offsets_to_run_ids(np.clip(offsets - chunk_start, 0, len(chunk)))
        counts += np.bincount(
            text_ids * n_kinds + byte_to_kind[chunk], minlength=len(counts)
        )
    return counts.reshape(-1, n_kinds)


def _compute_measures(texts: pa.Array, words: Words) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    byte_counts = _count_byte_kinds(data, offsets)
    trigrams, trigram_offsets = words.shingles(3)
    vocabulary = Bags.counting(words.hashes, words.offsets)
    n_words = np.maximum(words.counts, 1)
    measures = {
        "log_words": np.log1p(words.counts),
        "word_length": reduce_runs(words.ends - words.starts, words.offsets) / n_words,
        "stop_words": reduce_runs(
            lookup_sorted(_STOP_WORD_HASHES, words.hashes) >= 0, words.offsets
        )
        / n_words,
        "stutters": reduce_runs(
            words.hashes == words.preceding(words.hashes, 0), words.offsets
        )
        / n_words,
        "distinct_words": np.diff(vocabulary.offsets) / n_words,
        "top_word": reduce_runs(vocabulary.weights, vocabulary.offsets, np.maximum)
        / n_words,
        "distinct_triples": np.diff(Bags.counting(trigrams, trigram_offsets).offsets)
        / np.maximum(words.counts - 2, 1),
    }
    byte_fractions = byte_counts[:, 1:] / np.maximum(np.diff(offsets), 1)[:, None]
    return np.column_stack(
        [byte_fractions, *(measures[name] for name in WORD_MEASURES)]
    )
