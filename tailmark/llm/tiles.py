"""Tiled pairwise comparison within groups of any size, with bounded task size and no materialised pair rows.

Each host row (``is_host``) must be compared with every other row in its group. Pairs of non-host rows are skipped.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.saved import save
from tailmark.runtime import spread, get_shuffle_partitions

TILE_KEY = ["host_part", "probe_part"]

_PART_COUNT_COLUMNS = ["host_parts", "probe_parts"]


def assign_tiles(df: DataFrame, group_keys: Sequence[str], load: Column) -> DataFrame:
    """Add the group's bucket counts, ``host_parts`` and ``probe_parts``, to each row (``node``, ``is_host``).

    A group's host rows are hashed into buckets with a total ``load`` of about 1. All its rows are bucketed the same way
    on the probe side. A tile pairs one host bucket with one probe bucket. Most groups fit in a single tile; for a group
    with few host rows, the number of tiles grows linearly with its size.
    """
    counts = df.groupBy(*group_keys).agg(
        F.ceil(F.sum(F.when(F.col("is_host"), load))).alias("host_parts"),
        F.ceil(F.sum(load)).alias("probe_parts"),
    )
    return (
        save(counts.filter("probe_parts > 1"))
        .attach(df, group_keys, "left", spread_by="node")
        .fillna(1, _PART_COUNT_COLUMNS)
    )


def replicate_to_tiles(
    assigned: DataFrame, group_keys: Sequence[str], fan_out: int = 1024
) -> DataFrame:
    """Replicate rows to their tiles, so that each tile's rows are contiguous within one partition.

    A row that needs n > ``fan_out`` copies is exploded in two stages: sqrt(n) relay rows are shuffled, then each yields
    sqrt(n) copies. This keeps a single task from producing every copy of a host row in a very large group. A group's
    tiles are assigned to partitions round-robin.
    """
    is_host, copy_index, (host_parts, probe_parts) = (
        F.col("is_host"),
        F.col("copy"),
        map(F.col, _PART_COUNT_COLUMNS),
    )
    n_copies = host_parts + F.when(is_host, probe_parts - 1).otherwise(0)
    is_two_stage = n_copies > fan_out
    n_relays = F.when(is_two_stage, F.ceil(F.sqrt(n_copies))).otherwise(1)
    relay_rows = assigned.filter(is_two_stage).withColumn(
        "relay", F.explode(F.sequence(F.lit(0), n_relays - 1))
    )
    source_rows = (
        assigned.filter(~is_two_stage)
        .withColumn("relay", F.lit(0))
        .union(spread(relay_rows, "node", "relay"))
    )

    hashed_host_part, hashed_probe_part = (
        F.pmod(F.xxhash64("node"), count) for count in (host_parts, probe_parts)
    )
    is_probe = copy_index < host_parts
    host_part = F.when(is_probe, copy_index).otherwise(hashed_host_part)
    probe_part = (
        hashed_probe_part + F.when(is_probe, 0).otherwise(copy_index - host_parts + 1)
    ) % probe_parts
    replicated = source_rows.withColumn(
        "copy", F.explode(F.sequence("relay", n_copies - 1, n_relays))
    ).select(
        *assigned.columns,
        host_part.alias("host_part"),
        probe_part.alias("probe_part"),
        (is_host & (host_part == hashed_host_part)).alias("hosts_here"),
        is_probe.alias("probes_here"),
    )
    n_partitions = get_shuffle_partitions(assigned.sparkSession)
    tile_index = (
        F.hash(*group_keys) + F.col("host_part") * probe_parts + F.col("probe_part")
    )
    partitioned = replicated.repartitionById(
        n_partitions, F.pmod(tile_index, F.lit(n_partitions)).cast("int")
    )
    return partitioned.drop(*_PART_COUNT_COLUMNS).sortWithinPartitions(
        *group_keys, *TILE_KEY
    )


class Roles(NamedTuple):
    """The node id and host/probe flags of each row in a batch of tiles."""

    node: np.ndarray
    is_host: np.ndarray
    hosts_here: np.ndarray
    probes_here: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "Roles":
        return cls(
            *(batch[name].to_numpy(zero_copy_only=False) for name in cls._fields)
        )

    def meet(
        self, host_indices: np.ndarray | int, probe_indices: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs to compare in this tile. Host-host pairs occur in both orders; one is kept."""
        return ~self.is_host[probe_indices] | (
            self.node[host_indices] < self.node[probe_indices]
        )
