"""Score document quality with a Bradley-Terry model trained on preference pairs, thresholded at a corpus quantile."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.arrays import as_lists, as_matrix
from tailmark.llm.batches import (
    as_list_array,
    iter_bounded_slices,
    sizes_to_offsets,
    lookup_sorted,
    iter_text_chunks,
)
from tailmark.llm.bradley_terry import fit_weights
from tailmark.llm.documents import sanitize_text
from tailmark.llm.labels import clean_labels, sample_labels
from tailmark.llm.quality_features import N_MEASURES, N_TERMS, Features
from tailmark.llm.saved import save
from tailmark.operators.skew import with_row_number

# Strengths are clipped to +/- MAX_STRENGTH and binned for ranking, which keeps the corpus histogram small and exact.
BIN_WIDTH = 0.001
MAX_STRENGTH = 100


class Ranker(NamedTuple):
    """Additive model of a text's strength: its term weights plus a piecewise linear function of each measure."""

    knots: np.ndarray
    weights: np.ndarray
    term_weights: np.ndarray

    def ramps(self, measures: np.ndarray) -> np.ndarray:
        """Encode each measure as its relative position in each knot interval, clipped to [0, 1]."""
        widths = np.diff(self.knots, axis=1)
        fractions = (measures[:, :, None] - self.knots[:, :-1]) / np.where(
            widths > 0, widths, np.inf
        )
        return np.clip(fractions, 0, 1, out=fractions).reshape(
            len(measures), widths.size
        )

    def strengths(self, features: Features) -> np.ndarray:
        return (self.ramps(features.measures) * self.weights).sum(
            axis=1
        ) + features.term_sums(self.term_weights)


def preferences_from_labels(
    labels: DataFrame, rows_per_label: int = 20_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build pairs of a ``winner`` (label 1) and a ``loser`` (label 0), sampling ``rows_per_label`` rows per class.

    Each majority-class document is paired round-robin with ``pairs_per_doc`` minority-class documents, so the number of
    pairs grows linearly.
    """
    numbered = [
        save(
            with_row_number(
                label_sample,
                ["label"],
                [F.xxhash64("doc_id"), "doc_id"],
                rows_per_label,
            )
        )
        for label_sample in sample_labels(labels, rows_per_label)
    ]
    (minority_col, minority), (majority_col, majority) = sorted(
        zip(("loser", "winner"), numbered), key=lambda side: side[1].n_rows
    )
    exploded = majority.rows.withColumn(
        "turn", F.explode(F.sequence(F.lit(1), F.lit(pairs_per_doc)))
    )
    minority_row_number = (
        F.pmod(
            F.col("place") * pairs_per_doc + F.col("turn"),
            F.lit(max(minority.n_rows, 1)),
        )
        + 1
    )
    pairs = minority.attach(
        exploded.select(
            F.col("doc_id").alias(majority_col), minority_row_number.alias("place")
        ),
        ["place"],
    )
    return pairs.withColumnRenamed("doc_id", minority_col).select("winner", "loser")


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 40_000,
    max_terms: int = 2**25,
    n_intervals: int = 6,
    ridge: float = 0.1,
) -> Ranker:
    """Minimise the logistic loss of strength(winner) - strength(loser), which is linear in the feature difference.

    ``preferences`` has the id columns ``winner`` and ``loser``; pairs with a null or unknown id are ignored. To bound
    memory usage, distinct pairs are sampled in hash order, up to ``max_pairs`` pairs and ``max_terms`` total terms
    across their full texts. Without pairs, all strengths are 0.
    """
    distinct_pairs = (
        preferences.select(F.col("winner").cast("long"), F.col("loser").cast("long"))
        .dropna()
        .distinct()
    )
    hash_order = [F.xxhash64("winner", "loser"), "winner", "loser"]
    pairs = save(distinct_pairs.orderBy(*hash_order).limit(max_pairs)).rows
    paired_doc_ids = save(
        pairs.select(F.explode(F.array("winner", "loser")).alias("doc_id")).distinct()
    )
    texts = paired_doc_ids.attach(
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text")),
        ["doc_id"],
    )
    featurized = texts.mapInArrow(
        _extract_features, "doc_id long, measures array<double>, terms array<int>"
    )
    featurized = save(
        featurized.withColumn("node", F.monotonically_increasing_id())
    ).rows

    shortest_row = F.min(
        F.struct(F.size("terms").alias("n_terms"), "measures", "node")
    ).alias("first")
    doc_lookup = (
        featurized.groupBy("doc_id")
        .agg(shortest_row)
        .select("doc_id", "first.n_terms", "first.node")
        .toArrow()
    )
    doc_ids, term_counts, nodes = (
        column.to_numpy() for column in doc_lookup.sort_by("doc_id").columns
    )
    pairs_table = pairs.orderBy(*hash_order).toArrow()
    doc_idx = np.column_stack(
        [lookup_sorted(doc_ids, column.to_numpy()) for column in pairs_table.columns]
    )
    train_pairs = nodes[
        _limit_pairs_to_budget(
            doc_idx[(doc_idx >= 0).all(axis=1)], term_counts, max_terms
        )
    ]
    ranker = Ranker(
        np.zeros((N_MEASURES, n_intervals + 1)),
        np.zeros(N_MEASURES * n_intervals),
        np.zeros(N_TERMS),
    )
    if not len(train_pairs):
        return ranker

    train_nodes = F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({"node": np.unique(train_pairs)}))
    )
    sample = (
        featurized.join(train_nodes, "node", "left_semi").orderBy("doc_id").toArrow()
    )
    node_order = np.argsort(sample["node"].to_numpy())
    measures = as_matrix(sample["measures"], N_MEASURES)
    train_pairs = node_order[np.searchsorted(np.unique(train_pairs), train_pairs)]
    ranker = ranker._replace(
        knots=np.quantile(
            measures[train_pairs.ravel()], np.linspace(0, 1, n_intervals + 1), axis=0
        ).T
    )
    return Ranker(
        ranker.knots,
        *fit_weights(
            ranker.ramps(measures), list(_parts(sample)), *train_pairs.T, ridge
        ),
    )


def rank_documents(docs: DataFrame, ranker: Ranker) -> DataFrame:
    """Return a checkpointed DataFrame of each row's ``doc_id``, full-text ``strength`` and strength ``bin``."""
    broadcast_ranker = docs.sparkSession.sparkContext.broadcast(tuple(ranker))

    @F.arrow_udf("double")
    def strength_udf(texts: pa.Array) -> pa.Array:
        features = (
            Features.of(chunk["text"])
            for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
        )
        return pa.array(
            np.concatenate(
                [[], *map(Ranker(*broadcast_ranker.value).strengths, features)]
            )
        )

    clipped_strength = F.least(
        F.greatest(F.col("strength"), F.lit(-MAX_STRENGTH)), F.lit(MAX_STRENGTH)
    )
    strengths = docs.select("doc_id", strength_udf(sanitize_text()).alias("strength"))
    return save(strengths.withColumn("bin", F.floor(clipped_strength / BIN_WIDTH))).rows


def find_best_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the corpus quantile whose cutoff misclassifies the fewest ``labels``, or 0 if there are no labels.

    Ties are broken in favour of the cutoff in the widest gap between strengths.
    """
    with_labels = save(clean_labels(labels)).attach(ranked, ["doc_id"], "left")
    bins, quantiles, net_positives = _histogram(
        with_labels, F.coalesce(F.sum(2 * F.col("label") - 1), F.lit(0))
    )
    if not net_positives.any():
        return 0.0
    errors = np.cumsum(np.r_[0, net_positives])
    gaps = np.diff(bins, prepend=-np.inf, append=np.inf)
    return float(np.r_[0, quantiles][np.lexsort([-gaps, errors])[0]])


def score_quality(
    ranked: DataFrame, quantile: float, pass_mark: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` in [0, 1] and ``kept`` flag.

    Rows in the bottom ``quantile`` by strength are not kept. The score is the probability of being preferred to a
    document at the cutoff, with the odds shifted so that rows are kept from a score of ``pass_mark`` upwards. Tied and
    duplicate rows get the same result, and are kept if the quantile falls among them. Null texts score as empty ones.
    """
    bins, quantiles = _histogram(ranked)
    n_dropped_bins = np.searchsorted(quantiles, quantile, "right")
    cutoff = (
        float(
            np.r_[bins[:1] - 1, bins, bins[-1:] + 1][
                n_dropped_bins : n_dropped_bins + 2
            ].sum()
            // 2
        )
        + 0.5
    )
    log_odds = (F.col("bin") - cutoff) * BIN_WIDTH + float(
        np.log(pass_mark / (1 - pass_mark))
    )
    score = 1 / (1 + F.exp(-log_odds))
    return ranked.select(
        "doc_id",
        "strength",
        score.alias("score"),
        (F.col("bin") > cutoff).alias("kept"),
    )


def _histogram(ranked: DataFrame, *aggregations: Column) -> list[np.ndarray]:
    """Return the sorted non-empty bins, the cumulative fraction of rows through each, and any per-bin aggregates."""
    table = (
        ranked.groupBy("bin").agg(F.count("*"), *aggregations).toArrow().sort_by("bin")
    )
    bins, counts, *agg_values = (column.to_numpy() for column in table.columns)
    return [bins, np.cumsum(counts) / max(counts.sum(), 1), *agg_values]


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        measures, terms, offsets = Features.of(chunk["text"])
        columns = [chunk["doc_id"], as_lists(measures), as_list_array(offsets, terms)]
        yield pa.record_batch(columns, ["doc_id", "measures", "terms"])


def _limit_pairs_to_budget(
    pairs: np.ndarray, sizes: np.ndarray, budget: int
) -> np.ndarray:
    """Return the longest prefix of ``pairs`` whose distinct documents have a total size within ``budget``."""
    costs, (doc_idx, first_idx) = np.zeros(pairs.size, np.int64), np.unique(
        pairs, return_index=True
    )
    costs[first_idx] = sizes[doc_idx]
    return pairs[np.cumsum(costs)[1::2] <= budget]


def _parts(sample: pa.Table) -> Iterator[Features]:
    for batch in sample.to_batches():
        term_counts = batch["terms"].value_lengths().to_numpy()
        for row_slice in iter_bounded_slices(term_counts):
            rows = batch[row_slice]
            yield Features(
                as_matrix(rows["measures"]),
                rows["terms"].flatten().to_numpy(),
                sizes_to_offsets(term_counts[row_slice]),
            )
