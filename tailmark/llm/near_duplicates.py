"""Detect near-duplicate documents with ProbMinHash (Ertl, 2020) over count-weighted word shingles."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.llm.banding import Banding, bands_for_recall, cluster_texts
from tailmark.llm.batches import offsets_to_run_ids
from tailmark.llm.documents import (
    KEY,
    select_with_key,
    pack_rows,
    sanitize_text,
    exclude_by_key,
)
from tailmark.llm.hashing import random_odd_numbers, mix64
from tailmark.llm.saved import save
from tailmark.llm.shingle_bags import Bags


def prob_min_hash(bags: Bags, length: int) -> np.ndarray:
    """Compute signatures whose per-position collision probability equals the bags' probability Jaccard similarity.

    Each element seeds a Poisson process whose rate is its weight. Each arrival goes to a random register, which keeps
    the element that arrived first. An element stops drawing once its arrival time exceeds those of all its bag's
    registers, so a bag of n elements needs about n + length * log(length) arrivals rather than n * length.
    """
    n_bags = len(bags.offsets) - 1
    min_times = np.full(n_bags * length, np.inf)
    signatures = np.zeros(n_bags * length, np.uint64)
    seeds = bags.hashes[bags.elements]
    rates = bags.weights
    bag_ids = offsets_to_run_ids(bags.offsets)
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        n_draws = 1 + n_drawn // 3
        draws = mix64(random_odd_numbers(n_drawn, n_draws)[:, None] + seeds)
        intervals = -np.log(((draws >> 24).view(np.int64) + 0.5) / 2**40)
        arrival_times = last_times + np.cumsum(intervals, axis=0) / rates
        registers = bag_ids * length + (
            (draws & 0xFFFFFF).view(np.int64) * length >> 24
        )
        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        earliest_idx = np.flatnonzero(arrival_times == min_times[registers])
        signatures[registers.ravel()[earliest_idx]] = seeds[earliest_idx % len(seeds)]
        active = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(n_bags, length).max(axis=1)[bag_ids]
        )
        seeds = seeds[active]
        rates = rates[active]
        bag_ids = bag_ids[active]
        last_times = arrival_times[-1][active]
        n_drawn += n_draws
    return signatures.reshape(n_bags, length)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    band_rows: int = 6,
    recall: float = 0.9999,
) -> DataFrame:
    """Return each row's ``KEY``, ``doc_id``, ``group_id`` (the group's minimum id), ``group_size`` (rows) and ``kept``.

    Two documents match when the exact probability Jaccard similarity of their shingle counts is at least ``threshold``,
    and groups are the connected components of these matches. LSH banding finds a pair at the threshold with probability
    ``recall``, and more similar pairs with higher probability. A text shorter than ``shingle_words`` forms one shingle.
    Texts with no words, including null and empty ones, match only identical texts. ``kept`` flags each group's first
    document, including all its duplicate rows.
    """
    n_bands = bands_for_recall(threshold, band_rows, recall)
    banding = Banding(
        prob_min_hash, n_bands, band_rows, threshold, shingle_words, weighted=True
    )
    texts = select_with_key(docs, "doc_id", sanitize_text().alias("text"))
    clustered = cluster_texts(
        texts, texts.selectExpr("*", "0 AS start", "octet_length(text) AS end"), banding
    )
    doc_key = F.struct(*KEY, "doc_id")
    groups = clustered.groupBy("cluster").agg(
        F.min(doc_key).alias("first"), F.count("*").alias("count")
    )
    grouped = save(groups.filter("count > 1")).attach(
        clustered, ["cluster"], "left", spread_by="doc_order"
    )
    canonical_key = F.coalesce("first", doc_key)
    return grouped.select(
        *KEY,
        "doc_id",
        canonical_key["doc_id"].alias("group_id"),
        F.coalesce("count", F.lit(1)).alias("group_size"),
        (canonical_key == doc_key).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, even if its first document has duplicate rows."""
    duplicates = near_duplicate_groups(docs, **options).filter("group_size > 1")
    affected_keys = save(
        duplicates.groupBy(*KEY, "kept").count().filter("NOT kept OR count > 1")
    ).rows
    unaffected_docs = exclude_by_key(docs, affected_keys)
    repeated_keys = save(affected_keys.filter("kept").select(*KEY))
    if not repeated_keys.n_rows:
        return unaffected_docs
    deduplicated = (
        repeated_keys.attach(pack_rows(docs), KEY)
        .groupBy(*KEY)
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))
