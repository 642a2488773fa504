"""Quality filtering by compression ratio: repetitive text compresses unusually well, and noise unusually poorly.

The *ratio* is the Zstandard-compressed size divided by the UTF-8 size. It decreases with text length, so each text is
checked against the *band* (accepted range of ratios) for its length. Fixed-size chunks share a single band and catch
texts whose padding and noise cancel out in the overall ratio. Prose with more bytes per character compresses better,
so texts are bucketed into *scripts* by bytes per character alone, and each script has its own bands. Texts are scanned
once; bands are fitted and applied on the resulting metrics table.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tailmark.functions.numbers import array_literal
from tailmark.llm.documents import KEY, select_with_key, sanitize_text, exclude_by_key
from tailmark.llm.saved import save
from tailmark.llm.text_counts import repeated_line_count, symbol_count, word_counts

LEVEL = 3
CHUNK_BYTES = 1024

# Limits are stored on a log scale of text length, with this many steps per doubling, and interpolated in between.
STEPS_PER_DOUBLING = 2
_STEPS = np.arange(32 * STEPS_PER_DOUBLING)

# Script buckets: about 1, 1.5, 2, 2.5 and 3+ bytes per character (e.g. English, Vietnamese, Russian, Hindi and Thai).
N_SCRIPTS = 5

# Text length in bytes -> (min, max) ratio, set well outside the range of prose in the common scripts.
_DEFAULT_RATIO_LIMITS = {
    64: (0.50, 1.30),
    256: (0.40, 1.00),
    1024: (0.30, 0.77),
    4096: (0.24, 0.68),
    16_384: (0.20, 0.62),
    65_536: (0.17, 0.58),
    1_048_576: (0.14, 0.55),
}

_COMPRESSED_SIZES_TYPE = pa.struct(
    {"whole": pa.int64(), "chunks": pa.list_(pa.int16())}
)
_CHUNK_STEP = -1
_BINS_PER_UNIT = 1024
_WEIGHT_PER_TEXT = 2**21


class BaseRules(NamedTuple):
    """Word count and repetition thresholds that a text must meet before its compression ratio is checked."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


class Bands(NamedTuple):
    """Per-script minimum and maximum ratios for a ``whole`` text at each length step, and for a ``chunk``."""

    whole: np.ndarray
    chunk: np.ndarray

    @classmethod
    def wide(cls) -> "Bands":
        """Return the default bands, which need no fitting and reject only ratios far outside the range of prose."""
        steps = STEPS_PER_DOUBLING * np.log2(list(_DEFAULT_RATIO_LIMITS))
        whole = np.column_stack(
            [
                np.interp(_STEPS, steps, limits)
                for limits in zip(*_DEFAULT_RATIO_LIMITS.values())
            ]
        )
        return cls(
            np.array([whole] * N_SCRIPTS),
            np.array([_DEFAULT_RATIO_LIMITS[CHUNK_BYTES]] * N_SCRIPTS),
        )

    def limits(self, script: Column, n_bytes: Column) -> list[Column]:
        """Return the minimum and maximum allowed ratio for a whole text, interpolated by length."""
        step = _length_step(n_bytes)
        index = script * len(_STEPS) + F.floor(step).cast("int")
        fraction = step - F.floor(step)
        tables = (
            array_literal(limits.tolist(), "double")
            for limits in self.whole.reshape(-1, 2).T
        )
        return [
            (1 - fraction) * table[index] + fraction * table[index + 1]
            for table in tables
        ]

    def chunk_sizes(self, script: Column) -> list[Column]:
        """Return the minimum and maximum allowed compressed size of a chunk, in bytes."""
        return [
            array_literal(sizes.tolist(), "double")[script]
            for sizes in CHUNK_BYTES * self.chunk.T
        ]


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``KEY``, ``doc_id``, counts (see ``text_counts``), ``script``, ``ratio`` and ``chunks``.

    ``chunks`` holds the compressed size of each chunk. Chunks cover the entire text; the last one overlaps the previous
    one if needed to be full size. A text shorter than one chunk has none, and an empty or null text also has a null
    ratio. The result is checkpointed.
    """

    @F.arrow_udf(from_arrow_type(_COMPRESSED_SIZES_TYPE))
    def compressed_sizes(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(LEVEL).compress
        sizes = []
        for data in (text.as_py() for text in texts.cast(pa.large_binary())):
            last_start = len(data) - CHUNK_BYTES
            starts = (
                [*range(0, last_start, CHUNK_BYTES), last_start]
                if last_start >= 0
                else []
            )
            sizes.append(
                (
                    len(compress(data)),
                    [
                        len(compress(data[start : start + CHUNK_BYTES]))
                        for start in starts
                    ],
                )
            )
        return pa.array(sizes, _COMPRESSED_SIZES_TYPE)

    text = F.col("text")
    metrics = select_with_key(docs, "doc_id", sanitize_text().alias("text")).select(
        *KEY,
        "doc_id",
        word_counts(text).alias("words"),
        compressed_sizes(text).alias("sizes"),
        symbol_count(text).alias("n_symbols"),
        repeated_line_count(text).alias("n_dup_lines"),
        F.octet_length(text).alias("n_bytes"),
        _script_class(text).alias("script"),
    )
    ratio = F.try_divide("sizes.whole", "n_bytes").alias("ratio")
    return save(
        metrics.select("*", "words.*", ratio, "sizes.chunks").drop("words", "sizes")
    ).rows


def fit_bands(
    metrics: DataFrame,
    base_rules: BaseRules = BaseRules(),
    deviations: tuple[float, float] = (3, 6),
    min_relative_std: float = 0.025,
    min_texts: int = 50,
) -> Bands:
    """Narrow the default bands to ``deviations`` standard deviations below and above the median ratio.

    Bands are fitted per script, for each length step and for chunks, from exact histograms over all texts that pass the
    base rules. Each near-duplicate family counts once, so heavily duplicated texts cannot bias a band. The standard
    deviation is estimated from the interquartile range and is at least ``min_relative_std`` times the median. A band
    with fewer than ``min_texts`` families keeps its defaults, so a rare script never gets the limits of a common one.
    """
    passing = metrics.where(~base_rules.failed() & F.col("ratio").isNotNull())
    representative = F.min_by(
        F.struct("script", "n_bytes", "ratio", "chunks"), F.xxhash64(*KEY)
    )
    texts = passing.groupBy("family").agg(representative.alias("text")).select("text.*")
    text_ratios = texts.select(
        "script",
        F.round(_length_step(F.col("n_bytes"))).cast("int"),
        "ratio",
        F.lit(_WEIGHT_PER_TEXT),
    )
    chunks = texts.select(
        "script", F.size("chunks").alias("n"), F.explode("chunks").alias("size")
    )
    chunks = chunks.selectExpr(
        "script", str(_CHUNK_STEP), f"size / {CHUNK_BYTES}", f"{_WEIGHT_PER_TEXT} div n"
    )
    binned = text_ratios.union(chunks).toDF("script", "step", "ratio", "votes")
    binned = binned.withColumn("bin", F.round(F.col("ratio") * _BINS_PER_UNIT))
    histograms = (
        binned.groupBy("script", "step", "bin")
        .agg(F.sum("votes"))
        .toArrow()
        .sort_by("bin")
    )
    scripts, steps, bins, weights = (column.to_numpy() for column in histograms.columns)

    bands = Bands.wide()
    for script, step in set(zip(scripts, steps)):
        in_group = (scripts == script) & (steps == step)
        ratios = bins[in_group] / _BINS_PER_UNIT
        cum_weights = np.cumsum(weights[in_group])
        if cum_weights[-1] >= min_texts * _WEIGHT_PER_TEXT:
            q1, median, q3 = ratios[
                np.searchsorted(
                    cum_weights, cum_weights[-1] * np.array([0.25, 0.5, 0.75])
                )
            ]
            std = max((q3 - q1) / 1.349, min_relative_std * median)
            limits = (
                bands.chunk[script]
                if step == _CHUNK_STEP
                else bands.whole[script, step]
            )
            if limits[0] < median < limits[1]:
                limits[:] = np.clip(
                    [median - deviations[0] * std, median + deviations[1] * std],
                    *limits,
                )
    return bands


def apply_quality_rules(
    metrics: DataFrame,
    bands: Bands,
    base_rules: BaseRules = BaseRules(),
    max_chunk_share: float = 1 / 3,
) -> DataFrame:
    """Return each row's counts, ``base_failed`` and ``kept`` flags, rejection ``reason`` and ``ratio``.

    A text is kept if it passes the base rules, its ratio is within its band (inclusive), and neither the fraction of
    chunks below the chunk band nor the fraction above it exceeds ``max_chunk_share``. Null and empty texts have no
    words and fail the base rules. Identical texts, including duplicate rows, get the same result.
    """
    ratio, (min_ratio, max_ratio) = F.col("ratio"), bands.limits(
        F.col("script"), F.col("n_bytes")
    )
    min_size, max_size = bands.chunk_sizes(F.col("script"))
    max_outliers = max_chunk_share * F.size("chunks")
    reason = (
        F.when(base_rules.failed(), "base rules")
        .when(ratio < min_ratio, "repetitive")
        .when(ratio > max_ratio, "incompressible")
        .when(
            F.size(F.filter("chunks", lambda size: size < min_size)) > max_outliers,
            "repetitive chunks",
        )
        .when(
            F.size(F.filter("chunks", lambda size: size > max_size)) > max_outliers,
            "incompressible chunks",
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_columns = (
        base_rules.failed().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )
    return metrics.select(*KEY, "doc_id", *count_columns, *result_columns, "ratio")


def drop_low_quality_documents(
    docs: DataFrame, bands: Bands | None = None
) -> DataFrame:
    """Drop rows that fail the quality rules, preserving all columns. Bands are fitted to ``docs`` if not given."""
    metrics = measure_documents(docs)
    return exclude_by_key(
        docs,
        apply_quality_rules(metrics, bands or fit_bands(metrics)).where("NOT kept"),
    )


def _script_class(text: Column) -> Column:
    bytes_per_char = F.coalesce(
        F.try_divide(F.octet_length(text), F.length(text)), F.lit(1)
    )
    return F.least(F.round(2 * (bytes_per_char - 1)).cast("int"), F.lit(N_SCRIPTS - 1))


def _length_step(n_bytes: Column) -> Column:
    return STEPS_PER_DOUBLING * F.log2(F.greatest(n_bytes, F.lit(1)))
