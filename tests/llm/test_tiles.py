from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tailmark.llm.tiles import assign_tiles, replicate_to_tiles
from tests.rows import create_df

# Group name -> (host count, row count).
GROUPS = {"star": (1, 256), "mixed": (20, 50), "small": (2, 3), "no hosts": (0, 30)}


@pytest.mark.parametrize("fan_out", [2, 1024])
def test_tiles_cover_each_host_probe_pair_once_and_are_evenly_partitioned(
    spark, fan_out
):
    rows = [
        (name, node, node < n_hosts)
        for name, (n_hosts, size) in GROUPS.items()
        for node in range(size)
    ]
    assigned_df = assign_tiles(
        create_df(spark, "name string, node bigint, is_host boolean", rows),
        ["name"],
        F.lit(1 / 8),
    )
    tiles = defaultdict(list)
    for row in (
        replicate_to_tiles(assigned_df, ["name"], fan_out)
        .withColumn("task", F.spark_partition_id())
        .collect()
    ):
        tiles[row.name, row.task, row.host_part, row.probe_part].append(row)

    pair_counts = Counter(
        (host.name, host.node, probe.node)
        for tile in tiles.values()
        for host in tile
        for probe in tile
        if host.hosts_here and probe.probes_here and host.node < probe.node
    )
    assert pair_counts == {
        (name, host, probe): 1
        for name, (n_hosts, size) in GROUPS.items()
        for host, probe in combinations(range(size), 2)
        if host < n_hosts
    }
    assert Counter(
        task for name, task, _, _ in tiles if name == "star"
    ) == dict.fromkeys(range(8), 4)
