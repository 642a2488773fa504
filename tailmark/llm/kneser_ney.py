"""Two full-vocabulary Kneser-Ney models, one per class, stored as Spark tables with shared backoff counts.

Each model interpolates bigrams with unigrams, unigrams with long stems, and long stems with short stems::

    P(x) = (rate(x) * (n(x) - D) + D * n_types * P(backoff(x))) / total

``n`` is the Kneser-Ney continuation count, shared by both classes: the number of distinct words preceding a bigram,
distinct bigrams ending in a word, or distinct words with a stem. Duplicate texts or passages therefore do not increase
it. ``n_types`` is the number of distinct features that can occur in that position. A class's ``rate`` is its share of
``n`` divided by its share of all counts. The share of ``n`` is smoothed towards the backoff feature's share, more
strongly when evidence is sparse, so rare features add little noise and need no pruning.

A text's log-likelihood ratio under the two models is then the sum of one weight per bigram, word and stem.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.batches import offsets_to_run_ids, iter_text_chunks
from tailmark.llm.saved import save
from tailmark.llm.words import Words

# Prefix lengths in bytes. A word backs off to the longer prefix, which backs off to the shorter one.
STEM_BYTES = (6, 4)

# Count bigrams in several passes to bound shuffle disk usage.
COUNTING_PASSES = 3

CLASSES = ("toxic", "ordinary")

# Code of the boundary token before and after every text. Words use 31-bit hashes, and bigrams pack two codes.
_BOUNDARY = 1
_WORD_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for the class models.

    ``discount`` is D. At 1, a feature seen only once relies entirely on its backoff. ``prior_odds`` is the prior odds
    that a feature has its own class share. ``drift_variance`` is the variance in a share's log odds due to language
    and topic alone, which keeps a small class imbalance from counting as strong evidence.
    """

    discount: float = 1.0
    prior_odds: float = 1e-4
    drift_variance: float = 0.2

    def share(self, n: Column, n_toxic: Column, backoff: Column) -> Column:
        """Return the smoothed toxic share: the observed and backoff shares weighted by posterior probability."""
        observed = (n_toxic + backoff) / (n + 1)
        log_ratio = n_toxic * F.log(observed / backoff) + (n - n_toxic) * F.log(
            (1 - observed) / (1 - backoff)
        )
        posterior = 1 / (
            1
            + F.exp(
                -log_ratio / (1 + self.drift_variance * n * observed * (1 - observed))
            )
            / self.prior_odds
        )
        return F.least(
            F.greatest(posterior * observed + (1 - posterior) * backoff, F.lit(1e-6)),
            F.lit(1 - 1e-6),
        )


class Tokens:
    """Word ``codes``, prefixes (``heads``) and bigrams (``pairs``) of texts, with a boundary token after each text."""

    def __init__(self, texts: pa.Array):
        words = Words.of(texts)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.codes = np.insert(
            np.maximum(words.hashes >> 33, 2).view(np.int64),
            words.offsets[1:],
            _BOUNDARY,
        )
        self.heads = np.insert(words.heads(STEM_BYTES[0]), words.offsets[1:], 0)
        self.pairs = np.roll(self.codes, 1) << 32 | self.codes


def stem_key(prefix: np.ndarray | Column, n_bytes: int) -> np.ndarray | Column:
    """Encode a stem's bytes and length as a negative key, which cannot collide with word or bigram keys."""
    return -(prefix % 256**n_bytes + n_bytes * 256**7)


def log_ratio_weights(
    examples: DataFrame, smoothing: Smoothing
) -> tuple[DataFrame, float] | None:
    """Return each feature's ``key`` and ``weight`` plus a per-token bias, or None if either class is missing.

    ``examples`` has ``text`` and ``label`` (1 for toxic) columns. Weights of exactly 0 are omitted.
    """
    discount = smoothing.discount
    is_word = F.col("key") <= _WORD_MASK
    counts = save(_count_ngrams(examples, discount)).rows
    [(n_toxic, n_total)] = (
        counts.filter(is_word).agg(F.sum("n_toxic"), F.sum("n")).collect()
    )
    if not n_total or not 0 < n_toxic < n_total:
        return None
    base_rate = n_toxic / n_total

    stems = [stem_key(F.col("head"), n_bytes) for n_bytes in (*STEM_BYTES, 0)]
    prefixes = (
        examples.mapInArrow(_emit_words, "key long, head long")
        .groupBy("key")
        .agg(F.max("head").alias("head"))
    )
    words = save(
        counts.filter(is_word).drop("n_followers").join(prefixes.hint("merge"), "key")
    ).rows
    levels = [words.withColumn("lower", stems[0])] + [
        words.groupBy(stem.alias("key"), shorter_stem.alias("lower")).agg(
            F.count("*").alias("n"), F.expr("sum(n_toxic / n) AS n_toxic")
        )
        for stem, shorter_stem in pairwise(stems)
    ]

    def join_backoff(level: DataFrame, lower_level: DataFrame) -> DataFrame:
        """Join the backoff statistics. AQE can split skewed keys because no later step needs their rows co-located."""
        backoff = lower_level.selectExpr(
            "key AS lower",
            *(f"{name} AS lower_{name}" for name in ("n", "share", *CLASSES)),
        )
        return level.join(backoff.hint("merge"), "lower")

    def with_class_counts(df: DataFrame) -> DataFrame:
        """Add the smoothed ``share`` and each class's discounted count."""
        df = df.withColumn(
            "share", smoothing.share(F.col("n"), F.col("n_toxic"), F.col("lower_share"))
        )
        rates = (F.col("share") / base_rate, (1 - F.col("share")) / (1 - base_rate))
        return df.withColumns(
            {
                f"own_{name}": rate * (F.col("n") - discount)
                for name, rate in zip(CLASSES, rates)
            }
        )

    def compute_weight(backoff_mass: Column) -> Column:
        toxic, ordinary = (
            F.log1p(F.col(f"own_{name}") / (backoff_mass * F.col(f"lower_{name}")))
            for name in CLASSES
        )
        return (toxic - ordinary).alias("weight")

    uniform_backoff = {
        "lower_share": F.lit(base_rate),
        **{f"lower_{name}": F.lit(1.0) for name in CLASSES},
    }
    class_sum_exprs = [F.sum(f"own_{name}").alias(name) for name in CLASSES]
    lower_level, weights, token_bias = None, [], 0.0
    for level in reversed(levels):
        df = with_class_counts(
            save(
                level.withColumns(uniform_backoff)
                if lower_level is None
                else join_backoff(level, lower_level)
            ).rows
        )
        [(n_types, *class_sums)] = df.agg(F.count("*"), *class_sum_exprs).collect()
        totals = dict(zip(CLASSES, np.add(class_sums, discount * n_types).tolist()))
        backoff_mass = (
            discount
            * n_types
            / ((F.lit(n_types) if lower_level is None else F.col("lower_n")) + 1)
        )
        probs = [
            (
                (F.col(f"own_{c}") + backoff_mass * F.col(f"lower_{c}")) / totals[c]
            ).alias(c)
            for c in CLASSES
        ]
        lower_level = df.select("key", "n", "share", *probs)
        weights.append(df.select("key", compute_weight(backoff_mass)))
        token_bias += math.log(totals["ordinary"] / totals["toxic"])

    key_parts = (f"key & {_WORD_MASK} AS lower", "key >> 32 AS history")
    bigrams = counts.filter(~is_word).selectExpr("key", "n", "n_toxic", *key_parts)
    histories = counts.filter(is_word).selectExpr("key AS history", "n_followers")
    bigrams = with_class_counts(
        join_backoff(bigrams.join(histories.hint("merge"), "history"), lower_level)
    )
    backoff_mass = discount * F.col("n_followers")
    history_totals = bigrams.groupBy("history", "n_followers").agg(*class_sum_exprs)
    normalisers = F.log(
        (F.col("ordinary") + backoff_mass) / (F.col("toxic") + backoff_mass)
    )
    weights += [
        bigrams.select("key", compute_weight(backoff_mass)),
        history_totals.select("history", normalisers),
    ]
    total_weights = (
        reduce(DataFrame.union, weights)
        .filter("weight <> 0")
        .groupBy("key")
        .agg(F.sum("weight").alias("weight"))
    )
    return total_weights, token_bias


def _count_ngrams(examples: DataFrame, discount: float) -> DataFrame:
    """Compute ``n`` and ``n_toxic`` for every word and for bigrams whose count exceeds ``discount``.

    Words also get ``n_followers``. Each context counts once, split between the classes in proportion to its
    occurrences in each.
    """
    columns = ("n", "n_toxic", "n_followers")
    sum_exprs = [F.sum(name).alias(name) for name in columns]
    word_fields = f"key & {_WORD_MASK}, 1L, n_toxic / n, 0L"
    history_fields = "key >> 32, 0L, 0D, 1L"
    bigram_fields = f"IF(n > {discount}, key, NULL), n, n_toxic, 0L"

    def run_counting_pass(number: int) -> DataFrame:
        occurrences = examples.mapInArrow(
            partial(_emit_bigrams, number), "key long, context int, label int"
        )
        trigrams = occurrences.groupBy("key", "context").agg(
            F.avg("label").alias("share")
        )
        bigrams = trigrams.groupBy("key").agg(
            F.count("*").alias("n"), F.sum("share").alias("n_toxic")
        )
        stacked = bigrams.selectExpr(
            f"stack(3, {word_fields}, {history_fields}, {bigram_fields})"
        ).toDF("key", *columns)
        return save(stacked.dropna().groupBy("key").agg(*sum_exprs)).rows

    return (
        reduce(DataFrame.union, map(run_counting_pass, range(COUNTING_PASSES)))
        .groupBy("key")
        .agg(*sum_exprs)
    )


def _emit_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        tokens = Tokens(chunk["text"])
        words = pa.table({"key": tokens.codes, "head": tokens.heads})
        yield from words.group_by(words.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _emit_bigrams(
    number: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every bigram occurrence assigned to pass ``number``, with the preceding word as its ``context``."""
    for chunk in iter_text_chunks(batches):
        tokens = Tokens(chunk["text"])
        contexts = np.where(
            tokens.pairs >> 32 == _BOUNDARY, _BOUNDARY, np.roll(tokens.codes, 2)
        ).astype(np.int32)
        labels = chunk["label"].take(offsets_to_run_ids(tokens.offsets))
        occurrences = pa.record_batch(
            {"key": tokens.pairs, "context": contexts, "label": labels}
        )
        yield occurrences.filter(
            (tokens.codes + np.roll(tokens.codes, 1)) % COUNTING_PASSES == number
        )
