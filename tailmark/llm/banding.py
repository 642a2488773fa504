"""Cluster similar texts using LSH banding, candidate pair verification and connected components."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tailmark.llm.batches import (
    as_list_array,
    sizes_to_offsets,
    offsets_to_run_ids,
    reduce_runs,
    iter_text_chunks,
    iter_group_chunks,
)
from tailmark.llm.components import connected_components
from tailmark.llm.documents import KEY
from tailmark.llm.hashing import random_odd_numbers, mix64
from tailmark.llm.saved import CheckpointedTable, save
from tailmark.llm.shingle_bags import BagMatcher, Bags
from tailmark.llm.tiles import TILE_KEY, Roles, assign_tiles, replicate_to_tiles

# Approximate capacity of one side of a tile: a text count, or a byte size for longer texts.
TILE_TEXTS = 128
TILE_BYTES = 2**20

# A bucket is skewed if its hosts fill more tile sides than this: replicating texts costs more than shuffling shingles.
CROWDED_SIDES = 4

_SUM_ROUNDING = 1e-6


@dataclass(frozen=True)
class Banding:
    """Signature and similarity settings for locality-sensitive hashing (LSH).

    ``sign`` takes non-empty shingle bags and a signature length, and returns one signature per bag. Two texts with
    similarity s share a bucket with probability 1 - (1 - s ** band_rows) ** n_bands.
    """

    sign: Callable[[Bags, int], np.ndarray]
    n_bands: int
    band_rows: int
    threshold: float
    shingle_words: int
    weighted: bool


def bands_for_recall(threshold: float, band_rows: int, recall: float) -> int:
    """Return the minimum number of bands for a pair at the threshold to collide with probability ``recall``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1).")
    return (
        1
        if threshold == 1
        else int(np.ceil(np.log1p(-recall) / np.log1p(-(threshold**band_rows))))
    )


def cluster_texts(sources: DataFrame, spans: DataFrame, banding: Banding) -> DataFrame:
    """Replace each span's ``text`` with a ``cluster`` id shared by all texts in its connected component.

    A span is the byte range from ``start`` to ``end`` of the text with the same ``KEY`` in ``sources``. Two texts are
    connected if they are identical, or share a bucket and meet the similarity threshold. Exact duplicates are verified
    once, and only texts that share a bucket with a different text are reread for verification.
    """
    spans = spans.withColumn(
        "fingerprint", F.unhex(F.substring(F.sha2("text", 256), 1, 32))
    )
    schema = spans.drop("text").schema.add("buckets", ArrayType(LongType()))
    hashed_spans = spans.mapInArrow(partial(_compute_signatures, banding), schema)
    hashed_spans = save(
        hashed_spans.withColumn("node", F.monotonically_increasing_id())
    ).rows
    components = _cluster_candidates(
        save(_find_colliding_texts(sources, hashed_spans)), banding
    )
    clusters = save(
        components.select("fingerprint", F.unhex(F.hex("component")).alias("cluster"))
    )
    joined = clusters.attach(
        hashed_spans.drop("node", "buckets"),
        ["fingerprint"],
        "left",
        spread_by="doc_order",
    )
    return joined.withColumn("cluster", F.coalesce("cluster", "fingerprint")).drop(
        "fingerprint"
    )


def _compute_signatures(
    banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = random_odd_numbers(0, banding.n_bands * banding.band_rows)
    for chunk in iter_text_chunks(batches):
        bags = Bags.of(chunk["text"], banding.shingle_words, banding.weighted)
        has_words = np.diff(bags.offsets) > 0
        signatures = banding.sign(
            bags._replace(offsets=np.unique(bags.offsets)), len(multipliers)
        )
        buckets = mix64(
            (signatures * multipliers).reshape(-1, banding.band_rows).sum(axis=1)
        ).view(np.int64)
        bucket_lists = as_list_array(
            sizes_to_offsets(has_words * banding.n_bands), buckets
        )
        yield chunk.drop_columns("text").append_column("buckets", bucket_lists)


def _find_colliding_texts(sources: DataFrame, hashed_spans: DataFrame) -> DataFrame:
    """Return one representative ``node`` per distinct text that shares ``buckets`` with a different text."""
    entries = hashed_spans.select(
        "node", F.hash("fingerprint").alias("tag"), F.explode("buckets").alias("bucket")
    )
    bucket_stats = entries.groupBy("bucket").agg(
        F.count("*").alias("count"), F.expr("min(tag) != max(tag) AS is_mixed")
    )
    collisions = save(bucket_stats.filter("is_mixed")).shuffled_to(
        entries, ["bucket"], "left_semi", spread_by="node"
    )
    nodes = (
        collisions.groupBy("node")
        .agg(F.collect_set("bucket").alias("buckets"))
        .join(hashed_spans.drop("buckets"), "node")
    )
    deduplicated = nodes.groupBy("fingerprint").agg(
        F.min(F.struct("node", *KEY, "start", "end", "buckets")).alias("unit")
    )
    candidates = save(deduplicated.select("fingerprint", "unit.*")).shuffled_to(
        sources, KEY
    )
    text_expr = "string(substring(binary(text), start + 1, end - start)) AS text"
    return candidates.selectExpr(
        "node", "fingerprint", "buckets", text_expr
    ).dropDuplicates(["node"])


def _cluster_candidates(texts: CheckpointedTable, banding: Banding) -> DataFrame:
    """Assign each ``node`` a ``component``, with the same result as verifying all pairs in every bucket.

    The first pass compares each text only with its buckets' pivots, merging large near-duplicate groups in linear time.
    In buckets that still span multiple components, the second pass compares texts outside the largest component with
    the other members. Skewed buckets are first pruned of texts that cannot meet the threshold.
    """
    load = F.greatest(F.octet_length("text") / TILE_BYTES, F.lit(1 / TILE_TEXTS))
    nodes = texts.rows.select(
        "node", "fingerprint", "buckets", F.least(load, F.lit(0.5)).alias("load")
    )
    nodes = nodes.withColumn("component", F.col("node"))
    members = nodes.select(
        "node", "component", "load", F.explode("buckets").alias("bucket")
    )
    pivots = save(members.groupBy("bucket").agg(F.min("node").alias("pivot")))
    members = pivots.attach(members, ["bucket"], spread_by="node")

    pivot_groups = members.selectExpr(
        "pivot AS bucket", "node", "component", "load", "node = pivot AS is_host"
    ).distinct()
    pivot_components = _verified_components(pivot_groups, texts, banding)

    non_pivots = _relabel_components(
        members.filter("node != pivot").drop("pivot"), pivot_components
    )
    component_loads = non_pivots.groupBy("bucket", "component").agg(
        F.sum("load").alias("load")
    )
    bucket_stats = component_loads.groupBy("bucket").agg(
        F.max_by("component", "load").alias("largest"),
        (F.sum("load") - F.max("load") > CROWDED_SIDES).alias("is_crowded"),
        F.count("*").alias("n"),
    )
    nodes = _relabel_components(nodes, pivot_components)
    unresolved_buckets = save(bucket_stats.filter("n > 1").drop("n"))
    if not unresolved_buckets.n_rows:
        return nodes
    remaining = unresolved_buckets.attach(non_pivots, ["bucket"], spread_by="node")
    remaining = remaining.withColumn(
        "is_host", F.col("component") != F.col("largest")
    ).drop("largest")
    if not unresolved_buckets.rows.filter("is_crowded").isEmpty():
        remaining = save(remaining).rows
        remaining = remaining.filter("NOT is_crowded").unionByName(
            _prune_bucket_members(remaining.filter("is_crowded"), texts, banding)
        )
    return _relabel_components(
        nodes, _verified_components(remaining.drop("is_crowded"), texts, banding)
    )


def _prune_bucket_members(
    members: DataFrame, texts: CheckpointedTable, banding: Banding
) -> DataFrame:
    """Keep only members with enough shingle overlap to possibly match another component in their bucket.

    Templated pages collide without being similar, which would require an all-pairs comparison. A text's ``share`` is
    the fraction of its weight on shingles that also occur in another component. Texts with shares a and b have a
    similarity of at most 1 / (1/a + 1/b - 1), so a text can be dropped without losing an edge if this bound is below
    the threshold even against the highest share in its bucket.
    """
    member_texts = save(members.select("node", "component").distinct()).attach(
        texts.rows.select("node", "text"), ["node"]
    )
    schema = "node long, component long, shingle long, share double"
    entries = member_texts.mapInArrow(partial(_explode_shingles, banding), schema)
    is_mixed = F.expr("min(component) != max(component) AS is_mixed")
    shared_shingles = save(
        entries.groupBy("shingle")
        .agg(F.count("*").alias("count"), is_mixed)
        .filter("is_mixed")
    )
    shared_entries = shared_shingles.attach(
        entries, ["shingle"], "left_semi", spread_by="node"
    )
    scored_members = save(
        shared_entries.groupBy("node").agg(F.sum("share").alias("share"))
    ).attach(members, ["node"])
    max_shares = save(
        scored_members.groupBy("bucket").agg(
            F.max("share").alias("best"), F.count("*").alias("count")
        )
    )
    can_match = (
        F.expr("1 / (1 / share + 1 / best - 1)") >= banding.threshold - _SUM_ROUNDING
    )
    return (
        max_shares.attach(scored_members, ["bucket"], spread_by="node")
        .filter(can_match)
        .select(*members.columns)
    )


def _explode_shingles(
    banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text and distinct ``shingle``, with its ``share`` of the text's total weight."""
    for chunk in iter_text_chunks(batches):
        bags = Bags.of(chunk["text"], banding.shingle_words, banding.weighted)
        text_indices = offsets_to_run_ids(bags.offsets)
        rows = chunk.select(["node", "component"]).take(text_indices)
        rows = rows.append_column(
            "shingle", pa.array(bags.hashes[bags.elements].view(np.int64))
        )
        yield rows.append_column(
            "share",
            pa.array(
                bags.weights / reduce_runs(bags.weights, bags.offsets)[text_indices]
            ),
        )


def _relabel_components(rows: DataFrame, merged: CheckpointedTable) -> DataFrame:
    label_mapping = merged._replace(
        rows=merged.rows.selectExpr("node AS component", "component AS merged")
    )
    joined = label_mapping.attach(rows, ["component"], "left", spread_by="node")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _verified_components(
    members: DataFrame, texts: CheckpointedTable, banding: Banding
) -> CheckpointedTable:
    """Compare ``is_host`` rows with bucket members from other components, and merge components that match."""
    tile_assignments = assign_tiles(save(members).rows, ["bucket"], F.col("load"))
    with_texts = save(tile_assignments).attach(
        texts.rows.select("node", "text"), ["node"]
    )
    edges = replicate_to_tiles(with_texts, ["bucket"]).mapInArrow(
        partial(_verify_candidates, banding), "node long, other long"
    )
    return connected_components(save(edges).rows)


def _verify_candidates(
    banding: Banding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a spanning forest of each tile's similarity graph, skipping pairs that are already connected."""
    for rows, tile_offsets in iter_group_chunks(batches, ["bucket", *TILE_KEY]):
        matcher = BagMatcher(
            Bags.of(rows["text"], banding.shingle_words, banding.weighted),
            banding.threshold,
        )
        roles, labels, edges = Roles.of(rows), rows["component"].to_numpy().copy(), []
        for start, stop in pairwise(tile_offsets):
            probes = start + np.flatnonzero(roles.probes_here[start:stop])
            for host in start + np.flatnonzero(roles.hosts_here[start:stop]):
                candidates = probes[
                    (labels[probes] != labels[host]) & roles.meet(host, probes)
                ]
                if len(candidates) and len(
                    matched_labels := np.unique(
                        labels[matcher.similar(host, candidates)]
                    )
                ):
                    edges += [(label, labels[host]) for label in matched_labels]
                    labels[start:stop][np.isin(labels[start:stop], matched_labels)] = (
                        labels[host]
                    )
        if edges:
            yield pa.record_batch(list(np.array(edges).T), ["node", "other"])
