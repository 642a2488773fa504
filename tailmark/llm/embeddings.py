"""Near-duplicate detection for embeddings using a subspace pigeonhole join, with no false negatives.

Unit vectors with cosine similarity of at least t are within squared distance 2 - 2t. A random rotation spreads that
distance evenly, then the coordinates are split into blocks, at least one of which contributes no more than the average.
Candidate pairs are therefore found by a range join in each low-dimensional block and verified on the original vectors.

Vectors are hash-partitioned, and each pair of partitions forms a tile that runs the range joins for all blocks. A
vector is thus shuffled once per partition, rather than once per block and neighbouring cell as in a distributed grid
join. Rotated coordinates are quantized to integers, with the radius widened to cover the rounding error. The first
block in which a pair is close can then be determined exactly, and only that block counts the pair, so the pair list is
never materialized or shuffled.
"""

import math
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.functions.arrays import as_matrix
from tailmark.llm.batches import iter_group_chunks
from tailmark.llm.components import connected_components, local_connected_components
from tailmark.llm.saved import save
from tailmark.llm.tiles import TILE_KEY, Roles, replicate_to_tiles
from tailmark.runtime import get_parallelism

# Approximate number of vector elements per tile side, unless tile_rows is set. A task needs about 25 bytes per element.
TILE_VALUES = 2**23

# Norm of a unit vector after quantization. Squared distances stay exact in single precision.
QUANTIZATION_SCALE = 1024

_STRIP_ROWS = 64
_VERIFY_BATCH_VALUES = 2**19


def embedding_groups(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_size: int = 8,
    tile_rows: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if and only if the cosine similarity of their ``embedding``, in double precision, is at least
    ``threshold``. ``component_id`` is the smallest id in the row's connected component. Vectors that are null, empty,
    zero, or contain a null or non-finite value have no links, and vectors of different dimensions are never linked.
    Identical vectors are compared once, but every occurrence is counted, including duplicate rows. Null ids sort last.
    Vectors are never truncated, other columns are ignored, and empty input returns no rows. A task holds about twice
    ``tile_rows`` vectors, regardless of how similar they are.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must be between 0 and 1.")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    rows = embeddings.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("vector")
    )
    distinct = rows.groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("count")
    )
    nodes = save(
        distinct.filter("vector IS NOT NULL").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    tiles = build_vector_tiles(nodes.rows.drop("first"), tile_rows)
    edges = save(
        tiles.mapInArrow(
            partial(_join_tiles, threshold, block_size),
            "node long, other long, n_links long",
        )
    )

    components = connected_components(edges.rows)
    link_counts = save(
        edges.rows.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    with_components = components.attach(
        link_counts.attach(nodes.rows, ["node"], "left"), ["node"], "left"
    )
    min_ids = save(
        with_components.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("first").alias("least"))
    )
    duplicates = min_ids.attach(
        with_components.filter("count > 1 OR n_links > 0"),
        ["component"],
        "left",
        spread_by="node",
    )
    groups = duplicates.selectExpr(
        "vector", "nvl(n_links, 0) + count - 1 AS n_links", "nvl(least, first) AS least"
    )
    with_groups = save(groups).attach(rows, ["vector"], "left", spread_by="vec_id")
    component_id = F.coalesce("least", "vec_id")
    return with_groups.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def build_vector_tiles(nodes: DataFrame, tile_rows: int | None = None) -> DataFrame:
    """Replicate the ``vector`` of each ``node`` to one tile per partition of the vectors with the same ``width``.

    Uses the fewest partitions that fit in task memory, or more if needed to give every core a tile.
    """
    rows = nodes.withColumns({"width": F.size("vector"), "is_host": F.lit(True)})
    rows_per_side = (
        F.lit(tile_rows)
        if tile_rows
        else F.greatest(TILE_VALUES / F.col("width"), F.lit(1))
    )
    min_parts = F.least(
        F.lit(math.ceil(math.sqrt(2 * get_parallelism(nodes.sparkSession)))),
        F.count("*") / _STRIP_ROWS,
    )
    part_counts = save(
        rows.groupBy("width").agg(
            F.ceil(F.greatest(F.count("*") / rows_per_side, min_parts)).alias(
                "host_parts"
            )
        )
    )
    assigned = part_counts.attach(rows, ["width"], spread_by="node").withColumn(
        "probe_parts", F.col("host_parts")
    )
    return replicate_to_tiles(assigned, ["width"]).filter("host_part <= probe_part")


def _squared_radius(threshold: float, width: int) -> float:
    """Return the squared search radius, allowing a rounding error of up to 1 in each coordinate of a difference."""
    return (QUANTIZATION_SCALE * np.sqrt(2 - 2 * threshold) + np.sqrt(width)) ** 2 + 1


@cache
def _rotation_matrix(width: int, padded_width: int) -> np.ndarray:
    return np.linalg.qr(np.random.RandomState(0).randn(padded_width, width)).Q.T


def _quantize_vectors(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Normalize and rotate the vectors, quantize them to integer coordinates and split them into blocks."""
    width = vectors.shape[1]
    codes = np.empty((len(vectors), width + -width % block_size), np.float32)
    batch_size = _VERIFY_BATCH_VALUES // width + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(vectors), batch_size)
    ):
        scaled = _rescale_vectors(vectors[batch])
        normalized = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        codes[batch] = np.rint(
            QUANTIZATION_SCALE * normalized @ _rotation_matrix(width, codes.shape[1])
        )
    return codes.reshape(len(vectors), -1, block_size)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale by a power of two, which preserves cosines and keeps squares from overflowing."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _join_tiles(
    threshold: float, block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and local component root (``other``) of every linked vector in each tile."""
    for rows, tile_offsets in iter_group_chunks(batches, ["width", *TILE_KEY]):
        for start, stop in pairwise(tile_offsets):
            tile = rows.slice(start, stop - start)
            node_ids = tile["node"].to_numpy()
            row_counts = tile["count"].to_numpy()
            n_links = np.zeros(len(tile), np.int64)
            roots = np.arange(len(tile))
            for hosts, probes in _find_similar_pairs(tile, threshold, block_size):
                np.add.at(n_links, hosts, row_counts[probes])
                np.add.at(n_links, probes, row_counts[hosts])
                roots = local_connected_components(
                    len(tile), roots[hosts], roots[probes]
                )[roots]
            yield pa.record_batch(
                {"node": node_ids, "other": node_ids[roots], "n_links": n_links}
            ).filter(n_links > 0)


def _find_similar_pairs(
    tile: pa.RecordBatch, threshold: float, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tile's similar pairs in bounded batches, emitting each only from the first block where it is close."""
    roles, vectors = Roles.of(tile), as_matrix(tile["vector"])
    roles, codes = roles._replace(is_host=roles.hosts_here), _quantize_vectors(
        vectors, block_size
    )
    squared_radius = _squared_radius(threshold, codes[0].size)
    block_squared_radius = np.float32(squared_radius // codes.shape[1])
    batch_size = max(_VERIFY_BATCH_VALUES // codes[0].size, 1)
    joined = (
        (i, pairs)
        for i in range(codes.shape[1])
        for pairs in _range_join(codes[:, i], roles, block_squared_radius)
    )
    for block, candidates in joined:
        for start in range(0, candidates.shape[1], batch_size):
            hosts, probes = candidates[:, start : start + batch_size]
            differences = codes[hosts] - codes[probes]
            in_radius = (
                np.einsum("pbc,pbc->p", differences, differences) <= squared_radius
            )
            if in_radius.any():
                is_first_match = (
                    (differences[in_radius, :block] ** 2).sum(axis=2)
                    > block_squared_radius
                ).all(axis=1)
                hosts = hosts[in_radius][is_first_match]
                probes = probes[in_radius][is_first_match]
                left = _rescale_vectors(vectors[hosts])
                right = _rescale_vectors(vectors[probes])
                cosines = (left * right).sum(axis=1) / (
                    np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
                )
                yield hosts[cosines >= threshold], probes[cosines >= threshold]


def _range_join(
    points: np.ndarray, roles: Roles, squared_radius: float
) -> Iterator[np.ndarray]:
    """Yield (host, probe) pairs within ``squared_radius`` by sweeping strips of probes along the last axis."""
    sweep_coords = points[:, -1]
    order = np.argsort(sweep_coords)
    hosts = order[roles.hosts_here[order]]
    probes = order[roles.probes_here[order]]
    squared_norms = (points**2).sum(axis=1)
    ones = np.ones(len(points), np.float32)
    host_terms = np.vstack([-2 * points.T, squared_norms, ones])[:, hosts].copy()
    probe_terms = np.column_stack([points, ones, squared_norms])
    host_coords = sweep_coords[hosts]
    radius = np.sqrt(squared_radius) + 1
    for start in range(0, len(probes), _STRIP_ROWS):
        strip = probes[start : start + _STRIP_ROWS]
        low, high = np.searchsorted(
            host_coords,
            [sweep_coords[strip[0]] - radius, sweep_coords[strip[-1]] + radius],
        )
        match_idx = np.flatnonzero(
            probe_terms[strip] @ host_terms[:, low:high] <= squared_radius
        )
        pairs = np.array(
            [hosts[low + match_idx % (high - low)], strip[match_idx // (high - low)]]
        )
        yield pairs[:, roles.meet(*pairs)]
