"""Detect and redact personal data (PII) using weak supervision, without hand-labelled spans.

Labelers vote on every candidate span in the corpus. Expectation-maximisation estimates each labeler's reliability from
their agreement. The reliabilities convert votes into probabilistic labels, which are used to train a span classifier.
"""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.arrays import as_matrix
from tailmark.llm.batches import top_n_per_group
from tailmark.llm.documents import sanitize_text
from tailmark.llm.saved import save
from tailmark.llm.span_candidates import BASE_KINDS, find_candidates
from tailmark.llm.span_labelers import LABELERS

N_WEIGHTS = 2**14

# Each labeler has a prior of 8 correct votes out of 10. Reliability is clipped so that no labeler is treated as
# uninformative or perfect.
PRIOR_RIGHT, PRIOR_VOTES = 8, 10
RELIABILITY_RANGE = (0.6, 0.99)

# Probability that a span is personal data when all labelers abstain.
ABSTAIN_PROBABILITY = 0.05

# Extra draws that keep the probability of undersampling a pattern below 10**-20 per fit, for any sample size.
_OVERSAMPLE_MARGIN = 50


class SpanModel(NamedTuple):
    """Each labeler's accuracy when it does not abstain, and the classifier's weights for hashed span features."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def probability(self, span: Column) -> Column:
        weights = F.from_json(
            F.lit(json.dumps(self.weights.round(4).tolist())), "array<double>"
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    _hash_features(span),
                    F.lit(0.0),
                    lambda acc, index: acc + weights[index],
                )
            )
        )

    def spans(self, threshold: float) -> Column:
        """Return the spans of ``text`` whose kind is in ``BASE_KINDS`` or whose probability reaches ``threshold``."""
        accepted_spans = F.filter(
            find_candidates(sanitize_text()),
            lambda span: span["kind"].isin(*BASE_KINDS)
            | (self.probability(span) >= threshold),
        )
        return F.transform(
            accepted_spans,
            lambda span: F.struct(
                *[span[name].alias(name) for name in ("kind", "start", "end")]
            ),
        )


def fit_span_model(docs: DataFrame, spans_per_pattern: int = 300) -> SpanModel:
    """Estimate labeler reliabilities from the votes on all candidate spans, then train the classifier.

    Training uses a hash-based stratified sample of at most ``spans_per_pattern`` distinct spans per kind and vote
    pattern, so rare patterns are represented. Without candidates, reliabilities keep their prior and all weights are 0.
    """
    span = F.col("span")
    spans = docs.select(find_candidates(sanitize_text()).alias("spans")).select(
        F.explode_outer("spans").alias("span")
    )
    featurized = spans.dropna().select(
        "span.kind",
        _apply_labelers(span).alias("votes"),
        _hash_features(span).alias("features"),
    )
    distinct_spans = save(featurized.groupBy("kind", "votes", "features").count()).rows
    patterns = (
        distinct_spans.groupBy("votes").agg(F.sum("count").alias("count")).toArrow()
    )
    reliabilities = estimate_reliabilities(
        as_matrix(patterns["votes"], len(LABELERS)), patterns["count"].to_numpy()
    )

    sample = sample_spans(distinct_spans, spans_per_pattern)
    targets = vote_probabilities(
        as_matrix(sample["votes"], len(LABELERS)), reliabilities
    )
    weights = (
        _fit_logistic_regression(as_matrix(sample["features"]), targets)
        if len(sample)
        else np.zeros(N_WEIGHTS)
    )
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights)


def sample_spans(distinct_spans: DataFrame, spans_per_pattern: int) -> pa.Table:
    """Sample distinct (``kind``, ``votes``, ``features``) rows, taking the lowest hashes per kind and vote pattern.

    Each pattern's count sets a hash cutoff that passes about twice the requested number of rows. Only those rows are
    collected, so a frequent pattern is never gathered in full on one node, however many tasks it spans.
    """
    hashed = distinct_spans.select(
        F.xxhash64("kind", "votes").alias("pattern"), "votes", "features"
    )
    pattern_counts = save(hashed.groupBy("pattern").count())
    with_counts = pattern_counts.attach(
        hashed.withColumn("hash", F.xxhash64("features")), ["pattern"], spread_by="hash"
    )
    expected_rank = (F.col("hash") / 2.0**64 + 0.5) * F.col("count")
    oversampled = (
        with_counts.filter(expected_rank <= 2 * spans_per_pattern + _OVERSAMPLE_MARGIN)
        .drop("count")
        .toArrow()
    )
    sample_idx, _ = top_n_per_group(
        oversampled["pattern"].to_numpy(),
        spans_per_pattern,
        oversampled["hash"].to_numpy(),
    )
    return oversampled.take(sample_idx).sort_by(
        [("hash", "ascending"), ("pattern", "ascending")]
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.55
) -> DataFrame:
    """Add or replace ``spans``: an array of ``kind``, ``start`` and ``end`` (in code points), sorted by kind and start.

    Valid e-mail and IP addresses, card numbers and international phone numbers are always included. Secrets, account
    numbers, names and other ambiguous kinds are included when the classifier accepts them. Spans of different kinds may
    overlap, as may the segments of one long name. Null and empty texts have no spans.
    """
    return docs.withColumn("spans", model.spans(threshold))


def redact_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.55
) -> DataFrame:
    """Replace each detected span in ``text`` with a tag such as ``[EMAIL]``, keeping all rows.

    Overlapping spans are merged and take the first span's tag. Null texts stay null.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_spans = pc.greater(pc.list_value_length(spans), 0)
        redacted_texts = map(
            _redact_text,
            texts.filter(has_spans).to_pylist(),
            spans.filter(has_spans).to_pylist(),
        )
        return pc.replace_with_mask(
            pa.nulls(len(texts), pa.string()),
            has_spans,
            pa.array(redacted_texts, pa.string()),
        )

    return docs.withColumn(
        "text", F.coalesce(redact_udf(sanitize_text(), model.spans(threshold)), "text")
    )


def vote_probabilities(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability of personal data for each row of votes, assuming independent labeler errors."""
    log_odds = votes @ np.log(reliabilities / (1 - reliabilities))
    return np.where(votes.any(axis=1), 1 / (1 + np.exp(-log_odds)), ABSTAIN_PROBABILITY)


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler reliabilities by expectation-maximisation over vote patterns and their counts.

    Patterns with a single vote are ignored because they carry no information about that labeler's reliability.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    reliabilities = np.full(votes.shape[1], PRIOR_RIGHT / PRIOR_VOTES)
    for _ in range(1000):
        posteriors = vote_probabilities(votes, reliabilities)[:, None]
        n_correct = counts @ ((votes > 0) * posteriors + (votes < 0) * (1 - posteriors))
        reliabilities = np.clip(
            (n_correct + PRIOR_RIGHT) / (counts @ np.abs(votes) + PRIOR_VOTES),
            *RELIABILITY_RANGE,
        )
    return reliabilities.round(6)


def _apply_labelers(span: Column) -> Column:
    return F.array(*[labeler(span) for labeler in LABELERS.values()])


def _hash_features(span: Column) -> Column:
    """Return a span's feature indices: one per vote, plus its shape, length and context hashed with its kind."""
    shape = F.regexp_replace(
        F.mask(span["value"], F.lit("A"), F.lit("a"), F.lit("9")), r"(.)\1++", "$1"
    )
    features = [
        F.lit(""),
        F.substring(shape, 1, 6),
        F.floor(2 * F.log2(F.length(span["value"]))),
        F.regexp_extract(F.lower(span["before"]), r"(\pL++)\PL*+$", 1),
        F.right(span["before"], F.lit(1)),
        F.left(span["after"], F.lit(1)),
    ]
    hashes = [
        F.hash(F.lit(index), span["kind"], feature)
        for index, feature in enumerate(features)
    ]
    n_vote_features = 3 * len(LABELERS)
    vote_features = F.transform(
        _apply_labelers(span), lambda vote, index: 3 * index + vote + 1
    )
    return F.concat(
        vote_features,
        F.array(
            *[
                n_vote_features
                + F.pmod(feature_hash, F.lit(N_WEIGHTS - n_vote_features))
                for feature_hash in hashes
            ]
        ),
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, ridge: float = 0.1
) -> np.ndarray:
    """Minimise cross-entropy on soft targets by accelerated gradient descent, scaling steps by a curvature bound."""
    n_active = features.shape[1]
    step_sizes = 1 / (
        np.bincount(features.ravel(), minlength=N_WEIGHTS) * n_active / 4 + ridge
    )
    weights = lookahead = np.zeros(N_WEIGHTS)
    for iteration in range(500):
        errors = 1 / (1 + np.exp(-lookahead[features].sum(axis=1))) - targets
        new_weights = lookahead - step_sizes * (
            np.bincount(features.ravel(), np.repeat(errors, n_active), N_WEIGHTS)
            + ridge * lookahead
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return weights


def _redact_text(text: str, spans: list[dict]) -> str:
    segments, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            segments += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*segments, text[cursor:]])
