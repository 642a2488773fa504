"""Join per-date vectors to the rows that use them without shuffling one row per position and date.

Joining positions to daily returns multiplies the row count by the calendar length, and widely held
tickers skew that join. Instead, groups of rows (usually portfolios) are hash-partitioned into *tiles*
of bounded size. Each tile receives one copy of every vector it needs, however many of its rows use it,
and a single task processes the tile's groups. A group too large for one tile is split across several.

With many tickers, rows in a tile share few vectors, so ``Tiles.map_sums`` sends pre-aggregated group sums instead.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailmark.functions.arrays import as_lists, as_matrix
from tailmark.operators.date_slices import (
    DateSlices,
    BlockMaskFn,
    assemble_tile,
    build_bundles,
    sort_tile_rows,
    aggregate_tile_slices,
)
from tailmark.operators.skew import JoinSide, skew_aware_join
from tailmark.runtime import checkpoint, get_parallelism

# Cell budget (rows x dates) per tile: 256 MB of doubles in the worst case, when no two rows share a vector.
TILE_CELLS = 2**25
MIN_TILE_ROWS = 128

# Sentinel index for rows without a vector. It points to the trailing row of zeros in each of a tile's matrices.
_NO_VECTOR = -1


@dataclass(frozen=True)
class Vectors:
    """A table with one per-date array, named ``column``, for each value of ``keys``."""

    table: DataFrame
    keys: Sequence[str]
    column: str
    is_broadcast: bool = False
    n_bytes: int = 0

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], column: str) -> "Vectors":
        """Materialise the vectors and measure their size, since Spark's size estimates ignore array lengths."""
        join_side = JoinSide.measured(table.select(*keys, column))
        return cls(join_side.table, keys, column, join_side.is_small, join_side.n_bytes)

    @property
    def is_large(self) -> bool:
        """Whether the table is too large for Spark to broadcast automatically."""
        return (
            not self.is_broadcast
            or self.n_bytes
            > self.table.sparkSession._jconf.autoBroadcastJoinThreshold()
        )


@dataclass(frozen=True)
class TileGroup:
    """Kernel input for one group in a tile: its rows, sorted by ticker, and their vectors."""

    span: slice
    numbers: Mapping[str, np.ndarray]
    matrices: Mapping[str, np.ndarray]
    slots: Mapping[str, np.ndarray]

    def __len__(self) -> int:
        return self.span.stop - self.span.start

    def values(self, column: str) -> np.ndarray:
        """Return the group's values for a numeric column, with nulls as NaN."""
        return self.numbers[column][self.span]

    def vectors(self, column: str) -> np.ndarray:
        """Return a new rows-by-dates matrix, zero-filled for rows that have no vector."""
        return self.matrices[column][self.slots[column][self.span]]

    def shared_vector(self, column: str) -> np.ndarray | None:
        """Return the vector shared by all rows in the group, or None if it is missing."""
        index = (
            self.slots[column][self.span.start] if column in self.slots else _NO_VECTOR
        )
        return None if index == _NO_VECTOR else self.matrices[column][index]


# A kernel yields pairs of (row indices within the group, output columns for those rows).
Kernel = Callable[[TileGroup], Iterable[tuple[Sequence[int], Mapping[str, Sequence]]]]


@dataclass(frozen=True)
class Tiles:
    """Grouped rows, each assigned a ``_tile`` ID in ``range(n_tiles)``."""

    rows: DataFrame
    keys: tuple[str, ...]
    n_tiles: int
    n_dates: int
    capacity: int
    n_rows: int

    def map(
        self,
        kernel: Kernel,
        tables: Sequence[Vectors],
        kernel_ddl: str,
        keep: Sequence[str] = (),
        reads: Sequence[str] = ("weight",),
    ) -> DataFrame:
        """Apply a kernel to each group in each tile, passing it the numeric columns listed in ``reads``.

        The result contains the group keys, the ``keep`` columns and the kernel output columns declared
        in ``kernel_ddl``. NaN in the kernel output is converted to null.
        """
        passthrough_cols = [*self.keys, *keep]
        kernel_schema = StructType.fromDDL(kernel_ddl)
        composite_keys = [
            keys
            for keys in (self.keys, *(vectors.keys for vectors in tables))
            if len(keys) > 1
        ]
        projected = self.rows.select(
            *dict.fromkeys(["_tile", "ticker", *passthrough_cols, *reads])
        )
        rows = projected.repartitionById(self.n_tiles, "_tile")
        if all(vectors.is_broadcast for vectors in tables):
            vector_rows = reduce(
                DataFrame.union,
                [_broadcast_vectors_to_tiles(rows, vectors) for vectors in tables],
            )
        else:
            vector_rows = reduce(
                DataFrame.union,
                [_shuffled_supply(projected, vectors) for vectors in tables],
            )
            vector_rows = vector_rows.repartitionById(self.n_tiles, "tile")
        keyed_rows = rows.withColumns(
            {_composite_key_name(keys): _composite_key(keys) for keys in composite_keys}
        )

        join_keys = {
            vectors.column: _composite_key_name(vectors.keys) for vectors in tables
        }
        task = _TileTask(
            kernel,
            _composite_key_name(self.keys),
            join_keys,
            reads,
            passthrough_cols,
            to_arrow_schema(kernel_schema),
            self.n_dates,
        )
        schema = StructType(
            [rows.schema[name] for name in passthrough_cols] + kernel_schema.fields
        ).toNullable()
        cogrouped = keyed_rows.groupBy("_tile").cogroup(vector_rows.groupBy("tile"))
        return cogrouped.applyInArrow(
            lambda tile_rows, tile_vectors: task.run(tile_rows, tile_vectors), schema
        )

    def sums(self, slices: DateSlices, name: str) -> DataFrame:
        """Return each group's keys and weighted sum. Tiles receive only the keys, to avoid reshuffling the rows."""

        def kernel(group: TileGroup):
            yield [0], {name: [group.shared_vector(name)]}

        groups = self.rows.select("_tile", *self.keys).distinct()
        groups = (
            groups if "ticker" in self.keys else groups.withColumn("ticker", F.lit(""))
        )
        partials = self._pieces(slices, ["weight"], None)
        kernel_ddl = f"{name} array<double>"
        return replace(self, rows=groups)._map_pieces(
            kernel, partials, (name,), kernel_ddl, (), ()
        )

    def map_sums(
        self,
        kernel: Kernel,
        slices: DateSlices,
        vector_names: tuple[str, str],
        kernel_ddl: str,
        keep: Sequence[str] = (),
        reads: Sequence[str] = ("weight",),
        mask_fn: BlockMaskFn | None = None,
        group_totals: DataFrame | None = None,
        tails_only: bool = False,
    ) -> DataFrame:
        """Like ``map``, with two ``vector_names``: the group's weighted sum and the row values selected by ``mask_fn``.

        ``group_totals`` holds the keys and full sum of each split group. If given, it replaces each part's partial sum.
        With ``tails_only``, ``reads`` columns other than ``weight`` are used only for masking and are not passed to the
        kernel. A sum is then infinite on dates where the mask selects none of the group's rows.
        """
        if group_totals is not None:
            totals_by_tile = (
                self.rows.select("_tile", *self.keys)
                .distinct()
                .join(group_totals, list(self.keys))
            )
            group_totals = totals_by_tile.select(
                "_tile", _composite_key(self.keys), vector_names[0]
            ).toDF("tile", "label", "whole")
        partials = self._pieces(slices, reads, mask_fn, group_totals, tails_only)
        return self._map_pieces(
            kernel,
            partials,
            vector_names,
            kernel_ddl,
            keep,
            ["weight"] if tails_only else reads,
        )

    def _pieces(
        self,
        slices: DateSlices,
        reads: Sequence[str],
        mask_fn: BlockMaskFn | None,
        group_totals: DataFrame | None = None,
        tails_only: bool = False,
    ) -> DataFrame:
        keyed_rows = self.rows.withColumn("_group", _composite_key(self.keys))
        bundles = build_bundles(
            keyed_rows, self.n_rows, self.n_tiles, reads, group_totals
        )
        return aggregate_tile_slices(bundles, slices, reads, mask_fn, tails_only)

    def _map_pieces(
        self,
        kernel: Kernel,
        partials: DataFrame,
        vector_names: Sequence[str],
        kernel_ddl: str,
        keep: Sequence[str],
        reads: Sequence[str],
    ) -> DataFrame:
        passthrough_cols = [*self.keys, *keep]
        kernel_schema = StructType.fromDDL(kernel_ddl)
        rows = self.rows.select(
            *dict.fromkeys(["_tile", "ticker", *passthrough_cols, *reads])
        )
        rows = rows.repartitionById(self.n_tiles, "_tile").withColumn(
            "_group", _composite_key(self.keys)
        )
        task = _TileTask(
            kernel,
            "_group",
            {},
            reads,
            passthrough_cols,
            to_arrow_schema(kernel_schema),
            self.n_dates,
        )
        schema = StructType(
            [rows.schema[name] for name in passthrough_cols] + kernel_schema.fields
        ).toNullable()
        cogrouped = rows.groupBy("_tile").cogroup(
            partials.repartitionById(self.n_tiles, "tile").groupBy("tile")
        )
        return cogrouped.applyInArrow(
            lambda tile_rows, tile_partials: task.run_on_sums(
                tile_rows, tile_partials, vector_names
            ),
            schema,
        )


def _broadcast_vectors_to_tiles(
    partitioned_rows: DataFrame, vectors: Vectors
) -> DataFrame:
    """Replicate each vector once per tile that uses it, via a broadcast join to the already partitioned rows."""
    tile_keys = partitioned_rows.select("_tile", *vectors.keys).distinct()
    return _to_tile_vectors(tile_keys.join(vectors.table, list(vectors.keys)), vectors)


def _shuffled_supply(rows: DataFrame, vectors: Vectors) -> DataFrame:
    """Replicate vectors to tiles via a shuffle join, collecting tile IDs per key first to avoid hot-key skew."""
    tiles_by_key = rows.groupBy(*vectors.keys).agg(
        F.collect_set("_tile").alias("_tiles")
    )
    return _to_tile_vectors(
        tiles_by_key.join(vectors.table, list(vectors.keys)).withColumn(
            "_tile", F.explode("_tiles")
        ),
        vectors,
    )


def _to_tile_vectors(replicated: DataFrame, vectors: Vectors) -> DataFrame:
    return replicated.select(
        F.expr("_tile AS tile"),
        F.expr(f"'{vectors.column}' AS kind"),
        _composite_key(vectors.keys).alias("label"),
        F.expr(f"{vectors.column} AS vector"),
    )


class Tiling(NamedTuple):
    """Tile assignments for unsplit groups (``whole``) and for any groups that span several tiles (``split``)."""

    whole: Tiles
    split: Tiles | None = None


@dataclass(frozen=True)
class GroupedRows:
    """Checkpointed rows with a ``ticker`` column, and the row counts needed to partition their groups into tiles."""

    rows: DataFrame
    keys: tuple[str, ...]
    n_rows: int
    largest_group: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "GroupedRows":
        rows = checkpoint(rows)
        [(n_rows, max_group_size)] = (
            rows.groupBy(*keys).count().selectExpr("sum(count)", "max(count)").collect()
        )
        return cls(rows, tuple(keys), n_rows or 0, max_group_size or 0)

    def tile(self, n_dates: int, may_split: bool = True) -> Tiling:
        """Hash-partition groups into tiles, splitting any that exceed the memory budget or one task's share of rows."""
        rows_per_task = math.ceil(self.n_rows / get_parallelism(self.rows.sparkSession))
        capacity = min(max(rows_per_task, MIN_TILE_ROWS), TILE_CELLS // max(n_dates, 1))
        n_tiles = max(math.ceil(self.n_rows / capacity), 1)

        def assign_tiles(rows: DataFrame, salt_expr: str, n_rows: int) -> Tiles:
            tile_id = F.expr(
                f"int(pmod(bigint(hash({', '.join(self.keys)})) + {salt_expr}, {n_tiles}))"
            )
            return Tiles(
                rows.withColumn("_tile", tile_id),
                self.keys,
                n_tiles,
                n_dates,
                capacity,
                n_rows,
            )

        if self.largest_group <= capacity or not may_split:
            return Tiling(assign_tiles(self.rows, "0", self.n_rows))
        large_groups = checkpoint(
            self.rows.groupBy(*self.keys).count().where(f"count > {capacity}")
        )
        [(n_split_rows,)] = large_groups.selectExpr("sum(count)").collect()
        # There are fewer large groups than tiles, so they can always be broadcast.
        split_counts = F.broadcast(
            large_groups.selectExpr(*self.keys, f"ceil(count / {capacity}) AS _parts")
        )
        joined = self.rows.join(split_counts, list(self.keys), "left")
        split_tiles = assign_tiles(
            joined.where("_parts IS NOT NULL"),
            "pmod(xxhash64(*), _parts)",
            n_split_rows,
        )
        return Tiling(
            assign_tiles(
                joined.where("_parts IS NULL"), "0", self.n_rows - n_split_rows
            ),
            split_tiles,
        )


def sum_partial_arrays(
    partials: DataFrame, keys: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Sum the partial arrays of each split group element-wise (by date)."""
    exploded = partials.select(
        *keys, F.posexplode(F.arrays_zip(*array_cols)).alias("place", "cell")
    )
    sums = exploded.groupBy(*keys, "place").agg(
        *[F.expr(f"sum(cell.{name}) AS {name}") for name in array_cols]
    )
    sorted_sums = sums.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("place", *array_cols))).alias("cells")
    )
    return sorted_sums.select(*keys, *[f"cells.{name}" for name in array_cols])


def _composite_key(keys: Sequence[str]) -> Column:
    """Concatenate key columns into one string join key, used within a task to match rows to vectors."""
    return F.concat_ws("\0", *keys)


def _composite_key_name(keys: Sequence[str]) -> str:
    return "__".join(keys)


@dataclass(frozen=True)
class _TileTask:
    """Per-tile task that matches rows to their vectors, applies the kernel and builds the output table."""

    kernel: Kernel
    group_label: str
    vector_labels: Mapping[str, str]
    reads: Sequence[str]
    carried: Sequence[str]
    added: pa.Schema
    n_dates: int

    def run(self, rows: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by(
            [(self.group_label, "ascending"), ("ticker", "ascending")]
        )
        matrices, vector_indices = {}, {}
        for vector_name, join_key in self.vector_labels.items():
            table = tile_vectors.filter(pc.equal(tile_vectors["kind"], vector_name))
            matrices[vector_name] = np.vstack(
                [as_matrix(table["vector"], self.n_dates), np.zeros(self.n_dates)]
            )
            match_indices = pc.index_in(
                rows[join_key].cast(pa.string()), table["label"].combine_chunks()
            )
            vector_indices[vector_name] = match_indices.fill_null(_NO_VECTOR).to_numpy()
        return self._answers(rows, matrices, vector_indices)

    def run_on_sums(
        self, rows: pa.Table, partials: pa.Table, vector_names: Sequence[str]
    ) -> pa.Table:
        rows = sort_tile_rows(rows, self.group_label)
        group_sizes = np.diff(self._ends(rows), prepend=0)
        matrices = assemble_tile(partials, len(group_sizes), len(rows), self.n_dates)
        vector_indices = np.repeat(np.arange(len(group_sizes)), group_sizes), np.arange(
            len(rows)
        )
        return self._answers(
            rows,
            dict(zip(vector_names, matrices)),
            dict(zip(vector_names, vector_indices)),
        )

    def _answers(
        self,
        rows: pa.Table,
        matrices: Mapping[str, np.ndarray],
        vector_indices: Mapping[str, np.ndarray],
    ) -> pa.Table:
        numeric_cols = {
            name: rows[name].cast(pa.float64()).to_numpy() for name in self.reads
        }
        ends = self._ends(rows)
        row_indices, outputs = [np.empty(0, np.int64)], []
        for group in (
            TileGroup(slice(start, end), numeric_cols, matrices, vector_indices)
            for start, end in zip([0, *ends], ends)
        ):
            for offsets, columns in self.kernel(group):
                row_indices.append(group.span.start + np.asarray(offsets))
                outputs.append(columns)
        result = rows.select(self.carried).take(np.concatenate(row_indices))
        for field in self.added:
            values = (
                np.concatenate([columns[field.name] for columns in outputs])
                if outputs
                else []
            )
            column = (
                as_lists(values)
                if np.ndim(values) == 2
                else pa.array(values, field.type, from_pandas=True)
            )
            result = result.append_column(field.name, column)
        return result

    def _ends(self, rows: pa.Table) -> list[int]:
        return pc.run_end_encode(
            rows[self.group_label].combine_chunks()
        ).run_ends.to_pylist()
