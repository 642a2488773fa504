"""Data-parallel passes over the rows of all series, for fitting models shared across series."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.functions.arrays import as_lists, as_matrix
from tailmark.runtime import checkpoint, get_parallelism

# Blocks are small enough for a statistic's intermediate arrays to fit in the CPU cache.
BLOCK_ROWS = 1000
BLOCK_CELLS = 2**17
TASK_CELLS = 10_000_000

# Above this many tasks, partial sums are aggregated in Spark before being collected to the driver.
MAX_FETCHED_PARTS = 64


@dataclass(frozen=True)
class PooledRows:
    """Feature rows packed into matrix blocks for repeated scans during iterative fitting."""

    rows: DataFrame
    blocks: DataFrame
    n_rows: int
    n_tasks: int

    def total(self, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``statistic`` over all blocks in one pass. It must return a flat array of fixed length."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in batch.to_pylist())
            total = sum(
                statistic(np.frombuffer(block["cells"]).reshape(block["n_rows"], -1))
                for block in blocks
            )
            if np.ndim(total):
                yield pa.record_batch({"part": as_lists(total[None, :])})

        partial_sums = self.blocks.mapInArrow(sum_partition, "part array<double>")
        if self.n_tasks <= MAX_FETCHED_PARTS:
            return as_matrix(partial_sums.toArrow()["part"]).sum(axis=0)
        sums = partial_sums.select(F.posexplode("part")).groupBy("pos").sum("col")
        return np.array([value for _, value in sorted(sums.collect())])

    def far_apart(self, n_starts: int, n_points: int, seed: int) -> np.ndarray:
        """Sample initial points for each run from all rows, weighted by distance to the nearest point already chosen.

        The distance exponent cycles through 2, 4 and 8 across runs, so that some runs find small, distant clusters.
        Each row gets an exponential variate, derived from a hash of its key, with its weight as the rate. The row with
        the smallest variate is selected, so the result is independent of row order and partitioning.
        """
        key_sql = ", ".join(self.rows.drop("z").columns)
        samples = [[] for _ in range(n_starts)]
        for point_index in range(n_points):
            sample_exprs = []
            for run_id, points in enumerate(samples):
                distance_exprs = [
                    " + ".join(
                        f"pow(z[{i}] - ({x!r}D), 2)" for i, x in enumerate(point)
                    )
                    for point in points
                ]
                variate_sql = f"-ln((shiftrightunsigned(xxhash64({seed}, {run_id}, {point_index}, {key_sql}), 12) + 0.5D) / {2**52}D)"
                min_distance_sql = (
                    f"array_min(array({', '.join(distance_exprs or ['1'])})) + 1e-100"
                )
                sample_exprs.append(
                    f"min_by(z, ln({variate_sql}) - {2 ** (run_id % 3)} * ln({min_distance_sql}))"
                )
            for points, point in zip(
                samples, self.rows.selectExpr(*sample_exprs).first()
            ):
                points.append(point)
        return np.array(samples)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        z = as_matrix(batch["z"])
        blocks = np.array_split(
            z, min(math.ceil(max(len(z) / BLOCK_ROWS, z.size / BLOCK_CELLS)), len(z))
        )
        yield pa.record_batch(
            {
                "n_rows": list(map(len, blocks)),
                "cells": [block.tobytes() for block in blocks],
            }
        )


@contextmanager
def pooled(
    features: DataFrame, keys: Sequence[str] = ("series_id", "trade_date")
) -> Iterator[PooledRows]:
    """Checkpoint feature rows and keep their blocks cached while a model is fitted."""
    rows = checkpoint(features)
    n_rows, n_cells = rows.selectExpr("count(*)", "sum(size(z))").first()
    if not n_rows:
        raise ValueError("There are no complete rows to fit a model on.")
    n_tasks = max(get_parallelism(rows.sparkSession), math.ceil(n_cells / TASK_CELLS))
    repartitioned = rows.repartition(n_tasks, *keys).select("z")
    blocks = repartitioned.mapInArrow(
        _pack_blocks, "n_rows long, cells binary"
    ).persist()
    try:
        yield PooledRows(rows, blocks, n_rows, n_tasks)
    finally:
        blocks.unpersist()
