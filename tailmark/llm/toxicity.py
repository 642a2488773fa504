"""Toxicity scoring by the length-normalised log-likelihood ratio of two Kneser-Ney models, one per class.

The models (see ``kneser_ney``) are stored as a weight table that grows with the labelled sample, not with the corpus.
The weights are therefore broadcast in bounded-size shards, with one corpus pass per shard. One shard usually suffices.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.batches import lookup_sorted, reduce_runs, iter_text_chunks
from tailmark.llm.documents import KEY, select_with_key, pack_rows, sanitize_text
from tailmark.llm.kneser_ney import (
    STEM_BYTES,
    Smoothing,
    Tokens,
    log_ratio_weights,
    stem_key,
)
from tailmark.llm.labels import sample_labels
from tailmark.llm.saved import save

# Approximate maximum number of weights per model shard, at 12 bytes each.
PIECE_WEIGHTS = 2**23


class ToxicityModel(NamedTuple):
    """Broadcast weight shards (``pieces``), a per-token bias, the ratio that scores 0.5, and the calibration scale."""

    pieces: list[Broadcast]
    per_token: float = 0.0
    threshold: float = 1.0
    scale: float = 1.0

    def log_ratios(self, docs: DataFrame) -> DataFrame:
        """Return each ``row`` as a struct with its mean log-likelihood ``ratio`` per token, including end-of-text."""
        scored = pack_rows(docs).withColumn("ratio", F.lit(self.per_token))
        for shard_id, shard in enumerate(self.pieces):
            if shard_id:
                scored = save(scored.select(*KEY, "ratio").dropDuplicates(KEY)).attach(
                    pack_rows(docs), KEY
                )
            scored = scored.withColumn(
                "ratio", F.col("ratio") + _mean_weight(shard, sanitize_text("row.text"))
            )
        return scored.select("row", "ratio")

    def score(self) -> Column:
        """Map the ratio to an increasing score in [0, 1] that saturates slowly, so high ratios keep their order."""
        return 1 / (1 + F.exp(-F.asinh((F.col("ratio") - self.threshold) / self.scale)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 100_000,
    smoothing: Smoothing = Smoothing(),
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or non-toxic (0).

    At most ``rows_per_label`` untruncated documents are sampled per class, then deduplicated by text and label, keeping
    the first. Every unigram and bigram is counted. Null and conflicting labels are ignored. If either class is missing,
    the model classifies everything as non-toxic.
    """
    non_toxic, toxic = sample_labels(labels, rows_per_label)
    texts = select_with_key(
        docs, F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    labelled = save(non_toxic.union(toxic)).attach(texts, ["doc_id"])
    deduped = labelled.groupBy(F.xxhash64("text"), "doc_digest", "label").agg(
        F.min("doc_order").alias("doc_order")
    )
    examples = (
        save(deduped.select(*KEY, "label"))
        .attach(texts, KEY)
        .select("doc_id", "text", "label")
    )
    if not (fitted := log_ratio_weights(examples, smoothing)):
        return ToxicityModel([])
    model = ToxicityModel(_pieces(fitted[0]), fitted[1])
    scored = (
        model.log_ratios(examples)
        .groupBy("row.doc_id", "row.label")
        .agg(F.max("ratio").alias("ratio"))
        .toArrow()
    )
    return _calibrate_model(
        model, scored["ratio"].to_numpy(), scored["label"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, where 0.5 and above means toxic.

    The score depends only on the full text, so duplicates score the same. Null and empty texts score as non-toxic.
    """
    return (
        model.log_ratios(docs)
        .select(F.col("row").withField("score", model.score()).alias("row"))
        .select("row.*")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only the rows that score strictly below ``threshold``."""
    return model.log_ratios(docs).filter(model.score() < threshold).select("row.*")


def _pieces(weights: DataFrame) -> list[Broadcast]:
    """Broadcast the weights in shards. Each holds sorted keys and their weights, plus a trailing 0 for missing keys."""
    table = save(weights.select("key", F.col("weight").cast("float")))
    n_shards = table.n_rows // PIECE_WEIGHTS + 1
    shards = []
    for shard_id in range(n_shards):
        shard_table = (
            table.rows.filter(F.pmod(F.xxhash64("key"), F.lit(n_shards)) == shard_id)
            .orderBy("key")
            .toArrow()
        )
        shard = shard_table["key"].to_numpy(), np.append(
            shard_table["weight"].to_numpy(), np.float32(0)
        )
        shards.append(weights.sparkSession.sparkContext.broadcast(shard))
    return shards


def _mean_weight(shard: Broadcast, text: Column) -> Column:
    @F.arrow_udf("double")
    def mean_weight(texts: pa.Array) -> pa.Array:
        (keys, weights), means = shard.value, [np.empty(0)]
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
            tokens, totals = Tokens(chunk["text"]), 0.0
            for values, stem_sizes in (
                (tokens.pairs, ()),
                (tokens.codes, ()),
                (tokens.heads, STEM_BYTES),
            ):
                distinct, inverse = np.unique(values, return_inverse=True)
                queries = [stem_key(distinct, n_bytes) for n_bytes in stem_sizes] or [
                    distinct
                ]
                totals += sum(
                    weights[lookup_sorted(keys, query)].astype(float)
                    for query in queries
                )[inverse]
            means.append(reduce_runs(totals, tokens.offsets) / np.diff(tokens.offsets))
        return pa.array(np.concatenate(means))

    return mean_weight(text)


def _calibrate_model(
    model: ToxicityModel, ratios: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Set the threshold in the interval that minimises misclassifications, closer to the class with the smaller IQR."""
    values, inverse = np.unique(ratios, return_inverse=True)
    if len(values) < 2:
        return model._replace(threshold=float(values[0]) + 1)
    best = np.argmin(np.cumsum(np.bincount(inverse, 2 * labels - 1))[:-1])
    non_toxic = ratios[labels == 0]
    toxic = ratios[labels == 1]
    iqrs = [
        np.ptp(np.quantile(class_ratios, [0.25, 0.75])) + 1e-12
        for class_ratios in (non_toxic, toxic)
    ]
    threshold = values[best] + (values[best + 1] - values[best]) * np.clip(
        iqrs[0] / sum(iqrs), 0.02, 0.98
    )
    return model._replace(
        threshold=float(threshold),
        scale=float(abs(threshold - np.median(non_toxic)) / 20 + 1e-15),
    )
