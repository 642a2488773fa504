"""Hard negative mining: find rows with a different label that score nearly as high as one of an anchor's positives.

Positives and negatives use the same query: the rows that score highest against an anchor within a *band* (score range).
Anchors are compared with rows in tiles of bounded size. Within a tile, segment summaries prune pairs that cannot fall
in a band, the remaining pairs are scored exactly, and a band's lower bound is raised once it has enough matches.
A window function then selects the top rows across all tiles, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.functions.arrays import as_matrix
from tailmark.llm.batches import (
    flatten_lists,
    top_n_per_group,
    concat_ranges,
    run_offsets,
    iter_group_chunks,
)
from tailmark.llm.saved import save
from tailmark.llm.segment_summaries import SEGMENT_SIZES, SegmentSummaries
from tailmark.llm.tiles import TILE_KEY, Roles, assign_tiles, replicate_to_tiles
from tailmark.operators.skew import top_rows

# Anchors in a tile are searched STRIP_ANCHORS at a time, against batches of rows that double in size up to RUN_ROWS.
STRIP_ANCHORS = 64
RUN_ROWS = 1024

_MAX_LONG = 2**63 - 1
_MATCH_SCHEMA = (
    "anchor long, anchor_id long, band struct<place: int, vec_id: long, score: long, low: long, high: long>, "
    "node long, vec_id long, score long"
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    band_percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    segment_sizes: Sequence[int] = SEGMENT_SIZES,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; other columns are used only by ``is_anchor``. A score is
    the exact inner product of two vectors whose elements are multiplied by ``scale`` and rounded down. An anchor's
    positives are the top-scoring other rows with the same label. A positive's negatives are the top-scoring rows with a
    different label whose score is within ``band_percent`` of the positive's, ranked from 1. Ties are broken by
    ascending id, nulls last.

    A row is skipped if its label or vector is null, an element is null or non-finite, or its scores could overflow
    64 bits. Vectors may have any dimension and are compared only with those of the same dimension. Rows are not
    deduplicated, so a row can be a positive for its own duplicate. Anchors without positives, positives with a negative
    score and empty input produce no rows.
    """
    if not 0 <= band_percent[0] <= band_percent[1] <= 100:
        raise ValueError(
            "The band must lie between 0 and 100 percent of the positive's score."
        )
    scaled = F.transform("embedding", lambda value: scale * value.cast("double"))
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, value: acc + (F.abs(value) + 1) ** 2
    )
    valid_rows = embeddings.filter(
        F.col("label").isNotNull() & (squared_norm_bound < 0.999 * _MAX_LONG)
    ).select(
        F.col("vec_id").cast("long"),
        "label",
        F.transform(scaled, lambda value: F.floor(value)).alias("code"),
        F.size("embedding").alias("width"),
        is_anchor.eqNullSafe(True).alias("is_host"),
    )
    rows = save(valid_rows.withColumn("node", F.monotonically_increasing_id())).rows

    def find_top_matches(with_bands: DataFrame, same_label: bool, n: int) -> DataFrame:
        group_keys = ["width", "pool"]
        pool = F.xxhash64("label") if same_label else F.lit(0)
        tiles = replicate_to_tiles(
            assign_tiles(
                with_bands.withColumn("pool", pool), group_keys, F.lit(1 / tile_rows)
            ),
            group_keys,
        )
        matches = tiles.mapInArrow(
            partial(_search_tiles, same_label, n, segment_sizes), _MATCH_SCHEMA
        )
        return top_rows(
            matches,
            ["anchor", "band.place"],
            [F.desc("score"), F.asc_nulls_last("vec_id"), "node"],
            n,
        )

    unbounded = f"array(struct(0 AS place, vec_id, 0L AS score, -{_MAX_LONG} AS low, {_MAX_LONG} AS high))"
    positives = find_top_matches(
        rows.withColumn("bands", F.expr(f"IF(is_host, {unbounded}, NULL)")),
        True,
        n_positives,
    )
    low, high = (
        F.col("score").cast("decimal(19, 0)") * percent / 100
        for percent in band_percent
    )
    limits = F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias(
        "high"
    )
    by_anchor = positives.filter("score >= 0").groupBy(F.col("anchor").alias("node"))
    bands = save(
        by_anchor.agg(
            F.collect_list(F.struct("place", "vec_id", "score", *limits)).alias("bands")
        )
    )
    with_bands = bands.attach(rows, ["node"], "left").withColumn(
        "is_host", F.col("bands").isNotNull()
    )
    return find_top_matches(with_bands, False, n_negatives).selectExpr(
        "anchor_id",
        "band.vec_id AS positive_id",
        "place AS rank",
        "vec_id AS negative_id",
        "band.score AS positive_score",
        "score AS negative_score",
    )


def _search_tiles(
    same_label: bool,
    n: int,
    segment_sizes: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, tile_offsets in iter_group_chunks(batches, ["width", "pool", *TILE_KEY]):
        for start, stop in pairwise(tile_offsets):
            tile = rows.slice(start, stop - start).sort_by(
                [("vec_id", "ascending"), ("node", "ascending")]
            )
            roles = Roles.of(tile)
            labels = tile["label"].dictionary_encode().indices.to_numpy()
            summaries = SegmentSummaries(
                as_matrix(tile["code"], tile["width"][0].as_py()), segment_sizes
            )
            hosts, probes = np.flatnonzero(roles.hosts_here), np.flatnonzero(
                roles.probes_here
            )
            for anchors in (
                hosts[offset : offset + STRIP_ANCHORS]
                for offset in range(0, len(hosts), STRIP_ANCHORS)
            ):
                bands, anchor_idx = flatten_lists(tile["bands"].take(anchors))
                pair_mask = (
                    (labels[anchors, None] == labels[probes]) == same_label
                ) & (anchors[:, None] != probes)
                limits = (bands.field(name).to_numpy() for name in ("low", "high"))
                band, row, score = _top_n_per_band(
                    summaries,
                    anchors,
                    probes,
                    pair_mask,
                    run_offsets(anchor_idx),
                    *limits,
                    n,
                ).T
                anchor_cols, match_cols = (
                    tile.select(["node", "vec_id"]).take(idx).columns
                    for idx in (anchors[anchor_idx[band]], row)
                )
                names = ["anchor", "anchor_id", "band", "node", "vec_id", "score"]
                yield pa.record_batch(
                    [*anchor_cols, bands.take(band), *match_cols, score], names
                )


def _top_n_per_band(
    summaries: SegmentSummaries,
    anchors: np.ndarray,
    probes: np.ndarray,
    pair_mask: np.ndarray,
    band_offsets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    n: int,
) -> np.ndarray:
    """Return (band, probe, score) rows for the top ``n`` matches per band. ``probes`` must be in tie-breaking order."""
    matches = np.empty((0, 3), np.int64)
    low = low.copy()
    band_starts = band_offsets[:-1]
    start = 0
    while start < len(probes):
        batch = slice(start, start := start + min(max(start, 4 * n), RUN_ROWS))
        min_score = np.minimum.reduceat(low, band_starts)
        max_score = np.maximum.reduceat(high, band_starts)
        anchor_idx, probe_idx = np.nonzero(
            summaries.narrowed(
                anchors, probes[batch], pair_mask[:, batch], min_score, max_score
            )
        )
        probe = probes[batch][probe_idx]
        score = summaries.scores(anchors[anchor_idx], probe)
        n_bands = np.diff(band_offsets)[anchor_idx] * (score >= min_score[anchor_idx])
        band = concat_ranges(band_starts[anchor_idx], n_bands)
        probe = np.repeat(probe, n_bands)
        score = np.repeat(score, n_bands)
        in_band = (low[band] <= score) & (score <= high[band])
        matches = np.concatenate(
            [matches, np.column_stack([band, probe, score])[in_band]]
        )
        top_idx, ranks = top_n_per_group(
            matches[:, 0], n, -matches[:, 2], matches[:, 1]
        )
        matches = matches[top_idx]
        full_bands, _, cutoff_scores = matches[ranks == n - 1].T
        low[full_bands] = cutoff_scores + 1
    return matches
