"""Vectorised tokenisation of text batches into hashed words and word shingles."""

import re
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tailmark.llm.batches import flatten_bytes, sizes_to_offsets, concat_ranges
from tailmark.llm.hashing import span_hashes

# Matches a word in lower-cased text: a sequence of digits, letters a to z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The most common function words in English, German, French and Spanish, in that order.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
    she so that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht sich
    sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se son sont
    sur un une vous
    al como con del el este ha las lo los más no o para pero por su sus una y
    """.split())


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def dictionary_encode_words(
    texts: pa.Array, pattern: str = WORD_PATTERN
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words, dictionary-encoded by exact spelling, and each text's offsets into them.

    ``pattern`` must be a repeated character class that includes all non-ASCII characters and excludes the space.
    """
    is_word_byte = np.array([bool(re.match(pattern, chr(byte))) for byte in range(256)])
    data, text_offsets = flatten_bytes(pc.binary_replace_slice(texts, 0, 0, " "))
    in_word = is_word_byte[data]
    boundaries = np.flatnonzero(np.diff(in_word, append=False)) + 1
    offsets = sizes_to_offsets(boundaries[1::2] - boundaries[0::2])
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[in_word])
    )
    return words.dictionary_encode(), np.searchsorted(boundaries[0::2], text_offsets)


class Words(NamedTuple):
    """A tokenised batch of texts, in which word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at ``data[origins[t]]`` and contains the words in the range ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ascii_case: bool = False) -> "Words":
        """Lower-case the texts (only A to Z with ``ascii_case``) and tokenise them into ``WORD_PATTERN`` matches."""
        lowered = pc.ascii_lower(texts) if ascii_case else pc.utf8_lower(texts)
        data, text_offsets = flatten_bytes(pc.binary_replace_slice(lowered, 0, 0, " "))
        in_word = (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)
        boundaries = np.flatnonzero(np.diff(in_word, append=False)) + 1
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        hashes = span_hashes(data, starts, ends)
        return cls(
            data,
            text_offsets[:-1] + 1,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            hashes,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``size``-word shingle hashes and each text's offsets. A shorter text with any words is one shingle."""
        sizes = np.minimum(self.counts, size)
        n_shingles = np.where(sizes > 0, self.counts - sizes + 1, 0)
        starts = concat_ranges(self.offsets[:-1], n_shingles)
        return span_hashes(
            self.hashes, starts, starts + np.repeat(sizes, n_shingles)
        ), sizes_to_offsets(n_shingles)

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return each word's first ``n_bytes`` bytes (at most seven) as a little-endian integer."""
        byte_windows = np.ndarray(
            len(self.data), "<i8", np.pad(self.data, (0, 8)), strides=(1,)
        )
        return (
            byte_windows[self.starts]
            & (1 << 8 * np.minimum(self.ends - self.starts, n_bytes)) - 1
        )

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-word values by one within each text, using ``fill_value`` for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts > 0]] = fill_value
        return shifted
