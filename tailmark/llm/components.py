"""Distributed connected components."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.llm.saved import CheckpointedTable, save

_BATCHES_PER_CONTRACTION = 50


def connected_components(edges: DataFrame) -> CheckpointedTable:
    """Label each ``node`` in the edge list (``node``, ``other``) with its ``component``, the smallest reachable node.

    In each iteration, tasks contract their local edges into stars. If tasks assign a node different parents, the node
    and all its parents are linked to the minimum parent of its minimum parent (pointer jumping), so long chains shrink
    geometrically. A node has at most one parent per contraction and nothing is grouped by parent, so a large component
    does not cause task skew.
    """
    while True:
        stars = edges.select("node", "other").mapInArrow(
            _contract_edges, "node long, parent long"
        )
        parents = stars.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        nodes = save(parents.withColumn("component", F.array_min("parents")))
        if nodes.rows.filter(F.size("parents") > 1).isEmpty():
            return nodes._replace(rows=nodes.rows.drop("parents"))
        parent_lookup = nodes._replace(
            rows=nodes.rows.selectExpr("node AS component", "component AS other")
        )
        with_grandparent = parent_lookup.attach(
            nodes.rows, ["component"], spread_by="node"
        )
        edges = with_grandparent.select(
            F.explode(F.array_append("parents", F.col("node"))).alias("node"), "other"
        )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component. Nodes are numbered from 0."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batch_group).columns]
        )
        nodes, local_ids = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "parent": nodes[
                    local_connected_components(len(nodes), *local_ids.reshape(2, -1))
                ],
            }
        )
