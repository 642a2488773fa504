"""Weighted sums by group and date, without replicating a ticker's vector to every tile that references it.

With many tickers, few rows in a tile share a vector, so replication approaches one copy per row. Instead, the vectors
are stored once, split into *slices* of a few dates, and the rows are stored once, packed into *bundles* of tiles. Each
task reads one bundle and one slice, both of bounded size. Only its partial result for each tile (a *piece*) is shuffled.

The number of slices grows with the number of tickers, so slices store only values. Ticker names are stored once, in a
lookup table that each bundle uses to resolve its column indices.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailmark.functions.arrays import as_lists, as_matrix
from tailmark.runtime import checkpoint, run_concurrently, get_parallelism

# Cells (tickers x dates) per slice, equal to 32 MB, and the maximum dates per slice regardless of ticker count.
SLICE_CELLS = 2**22
SLICE_DATES = 64
BUNDLE_ROWS = 2**20

_SLICE = "first_date int, width int, cells binary"
_LEGEND = "tickers array<string>, low binary, high binary"
_PIECE = "tile int, first_date int, sums binary, is_sent binary, cells binary"


class TileBlock(NamedTuple):
    """One tile's data for the dates in one slice.

    ``terms`` holds weight times value by date and row, and ``sums`` holds each row's group total in the same shape.
    ``least`` is each row's minimum term over the full calendar, capped at 0.
    """

    terms: np.ndarray
    sums: np.ndarray
    least: np.ndarray
    numbers: dict[str, np.ndarray]
    groups: np.ndarray

    def summed(self, terms: np.ndarray) -> np.ndarray:
        """Return each row's group total of the given ``terms``, in the same shape as ``sums``."""
        return np.array(
            [np.bincount(self.groups, daily_terms) for daily_terms in terms]
        ).take(self.groups, axis=1)


# Returns a mask, by date and row, of the values a tile needs in addition to its group sums.
BlockMaskFn = Callable[[TileBlock], np.ndarray]


class DateSlices(NamedTuple):
    """Ticker vectors partitioned by date range.

    ``cells`` has one partition per slice, with a column of values per ticker and a trailing column of zeros.
    ``legend`` is a single lookup row: the ``tickers`` in column order, and each column's ``low`` and ``high`` over
    all dates.
    """

    cells: DataFrame
    legend: DataFrame


def build_date_slices(vectors: DataFrame, column: str, n_dates: int) -> DateSlices:
    """Split vectors into date slices. ``vectors`` must be checkpointed so that row ids are stable across passes."""
    width = min(max(SLICE_CELLS // max(vectors.count(), 1), 1), SLICE_DATES)

    def split_by_date(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch[column], n_dates)
            for start in range(0, n_dates, width):
                yield _slice(start, matrix[:, start : start + width].T).append_column(
                    "place", batch["place"][:1]
                )

    def merge_slice_parts(parts: pa.Table) -> pa.Table:
        blocks = [
            _decode_cells(part) for part in parts.sort_by("place").to_struct_array()
        ]
        return pa.table(
            _slice(
                parts["first_date"][0].as_py(),
                np.hstack([*blocks, np.zeros((len(blocks[0]), 1))]),
            )
        )

    def build_ticker_lookup(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        bounds = {
            name: _serialize_array(np.append(rows[name].to_numpy(), 0.0))
            for name in ("low", "high")
        }
        return pa.table(
            {"tickers": _to_list_array(rows["ticker"].combine_chunks()), **bounds}
        )

    indexed = vectors.filter("ticker IS NOT NULL").withColumn(
        "place", F.monotonically_increasing_id()
    )
    parts = indexed.select("place", column).mapInArrow(
        split_by_date, f"{_SLICE}, place long"
    )
    parts = parts.withColumn("_slice", F.expr(f"int(first_date div {width})"))
    partitioned = parts.repartitionById(max(math.ceil(n_dates / width), 1), "_slice")
    low = f"least(array_min({column}), 0) AS low"
    high = f"greatest(array_max({column}), 0) AS high"
    tickers = indexed.selectExpr("place", "string(ticker)", low, high)
    cells, ticker_lookup = run_concurrently(
        vectors.sparkSession,
        lambda: checkpoint(
            partitioned.groupBy("_slice").applyInArrow(merge_slice_parts, _SLICE)
        ),
        lambda: checkpoint(
            tickers.groupBy().applyInArrow(build_ticker_lookup, _LEGEND)
        ),
    )
    return DateSlices(cells, ticker_lookup)


def _slice(first_date: int, cells: np.ndarray) -> pa.RecordBatch:
    date_range = {
        "first_date": pa.array([first_date], pa.int32()),
        "width": pa.array([len(cells)], pa.int32()),
    }
    return pa.record_batch({**date_range, "cells": _serialize_array(cells)})


def _decode_cells(part: pa.StructScalar) -> np.ndarray:
    return _deserialize_array(part["cells"]).reshape(part["width"].as_py(), -1)


def sort_tile_rows(rows: pa.Table, group_col: str) -> pa.Table:
    """Sort rows into the order that partial results use to index them."""
    sort_keys = ["_tile", group_col, "ticker", *({"weight"} & set(rows.column_names))]
    return rows.combine_chunks().sort_by([(name, "ascending") for name in sort_keys])


def build_bundles(
    rows: DataFrame,
    n_rows: int,
    n_tiles: int,
    reads: Sequence[str],
    group_totals: DataFrame | None = None,
) -> DataFrame:
    """Pack rows with ``_tile``, ``_group``, ``ticker`` and the numeric columns ``reads`` into one bundle per partition.

    If groups span tiles, ``group_totals`` can supply the full group's sums (``whole``) for each part of a group, keyed
    by ``tile`` and ``label``.
    """
    n_bundles = min(
        max(
            math.ceil(n_rows / BUNDLE_ROWS),
            math.isqrt(get_parallelism(rows.sparkSession)),
        ),
        n_tiles,
    )

    def pack(bundle: pa.Table) -> pa.Table:
        bundle = sort_tile_rows(bundle, "_group")
        tickers = pc.dictionary_encode(
            bundle["ticker"].combine_chunks(), null_encoding="encode"
        )
        tiles, groups = (
            pc.run_end_encode(bundle[name].combine_chunks())
            for name in ("_tile", "_group")
        )
        arrays = {
            "codes": tickers.indices,
            "tiles": tiles.values,
            "tile_ends": tiles.run_ends,
            "ends": groups.run_ends,
        }
        arrays |= {name: bundle[name] for name in reads}
        return pa.table(
            {"held": _to_list_array(tickers.dictionary)}
            | {k: _serialize_array(v.to_numpy()) for k, v in arrays.items()}
        )

    def pack_with_totals(bundle: pa.Table, bundle_totals: pa.Table) -> pa.Table:
        sums = as_matrix(
            bundle_totals.sort_by([("tile", "ascending"), ("label", "ascending")])[
                "whole"
            ]
        )
        return pack(bundle).append_column("wholes", _to_list_array(as_lists(sums)))

    typed = rows.selectExpr(
        "_tile", "_group", "string(ticker)", *[f"double({name})" for name in reads]
    )
    partitioned = typed.withColumn(
        "_bundle", F.col("_tile") % n_bundles
    ).repartitionById(n_bundles, "_bundle")
    array_fields = ", ".join(
        f"{name} binary" for name in ("codes", "tiles", "tile_ends", "ends", *reads)
    )
    grouped = partitioned.groupBy("_bundle")
    schema = f"held array<string>, {array_fields}"
    if group_totals is None:
        return grouped.applyInArrow(pack, schema)
    totals = group_totals.withColumn(
        "bundle", F.col("tile") % n_bundles
    ).repartitionById(n_bundles, "bundle")
    return grouped.cogroup(totals.groupBy("bundle")).applyInArrow(
        pack_with_totals, f"{schema}, wholes array<array<double>>"
    )


def _resolve_ticker_indices(
    bundles: DataFrame, ticker_lookup: DataFrame, with_least: bool
) -> DataFrame:
    """Remap ``codes`` to slice column indices, optionally add each row's ``least`` term, and checkpoint the bundles."""
    passthrough = bundles.drop("held", "codes")
    passthrough_cols = passthrough.columns
    schema = f"{passthrough.schema.toDDL()}, codes binary, least binary"

    def remap_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, record in enumerate(batch.to_struct_array()):
                tickers = record["tickers"].values
                min_terms = np.empty(0)
                # Rows without a vector map to the column of zeros after the last ticker.
                ticker_indices = (
                    pc.index_in(record["held"].values, tickers)
                    .fill_null(len(tickers))
                    .to_numpy()
                )
                codes = ticker_indices[_deserialize_array(record["codes"], np.int32)]
                if with_least:
                    low, high, weights = (
                        _deserialize_array(record[name])
                        for name in ("low", "high", "weight")
                    )
                    min_terms = np.minimum(low[codes] * weights, high[codes] * weights)
                fields = {name: batch[name][i : i + 1] for name in passthrough_cols}
                yield pa.record_batch(
                    {
                        **fields,
                        "codes": _serialize_array(codes),
                        "least": _serialize_array(min_terms),
                    }
                )

    return checkpoint(
        bundles.hint("shuffle_replicate_nl")
        .crossJoin(ticker_lookup)
        .mapInArrow(remap_codes, schema)
    )


def aggregate_tile_slices(
    bundles: DataFrame,
    slices: DateSlices,
    reads: Sequence[str],
    mask_fn: BlockMaskFn | None,
    tails_only: bool = False,
) -> DataFrame:
    """Compute each group's sums of ``weight`` times value per tile and slice, plus the values ``mask_fn`` selects.

    With ``tails_only``, a sum is set to infinity where none of its group's rows is selected, so that it compresses well
    in the shuffle.
    """

    def compute_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_struct_array():
                yield from _pieces(record, reads, mask_fn, tails_only)

    resolved = _resolve_ticker_indices(
        bundles, slices.legend, with_least=mask_fn is not None
    )
    return (
        resolved.hint("shuffle_replicate_nl")
        .crossJoin(slices.cells)
        .mapInArrow(compute_partials, _PIECE)
    )


def _pieces(
    record: pa.StructScalar,
    reads: Sequence[str],
    mask_fn: BlockMaskFn | None,
    tails_only: bool,
) -> Iterator[pa.RecordBatch]:
    matrix = _decode_cells(record)
    min_terms = _deserialize_array(record["least"])
    start = record["first_date"].as_py()
    group_totals = (
        as_matrix(record["wholes"].values).T[start : start + len(matrix)]
        if "wholes" in record
        else None
    )
    codes, tiles, tile_ends, group_ends = (
        _deserialize_array(record[key], np.int32)
        for key in ("codes", "tiles", "tile_ends", "ends")
    )
    bundle_group_ids = np.repeat(
        np.arange(len(group_ends)), np.diff(group_ends, prepend=0)
    )
    for tile, span in zip(tiles, map(slice, [0, *tile_ends], tile_ends)):
        numeric_cols = {name: _deserialize_array(record[name])[span] for name in reads}
        group_ids, weights = (
            bundle_group_ids[span] - bundle_group_ids[span.start],
            numeric_cols["weight"],
        )
        values = matrix.take(codes[span], axis=1)
        if group_totals is None:
            sums = np.array(
                [
                    np.bincount(group_ids, daily_values * weights)
                    for daily_values in values
                ]
            )
        else:
            sums, group_totals = np.hsplit(group_totals, [group_ids[-1] + 1])
        is_sent, cells = np.empty(0, bool), np.empty(0)
        if mask_fn:
            block = TileBlock(
                values * weights,
                sums.take(group_ids, axis=1),
                min_terms[span],
                numeric_cols,
                group_ids,
            )
            is_selected = mask_fn(block)
            is_sent = is_selected & (values != 0)
            cells = values.T[is_sent.T]
            if tails_only:
                group_starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
                sums = np.where(
                    np.logical_or.reduceat(is_selected, group_starts, axis=1),
                    sums,
                    np.inf,
                )
        keys = {
            "tile": pa.array([tile], pa.int32()),
            "first_date": pa.array([record["first_date"]]),
        }
        payload = {"sums": sums.T, "is_sent": _encode_mask(is_sent), "cells": cells}
        yield pa.record_batch(
            keys | {name: _serialize_array(array) for name, array in payload.items()}
        )


def assemble_tile(
    partials: pa.Table, n_groups: int, n_rows: int, n_dates: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a tile's partial results into sums by group and date, and values by row and date (0 where not selected)."""
    sums = np.zeros((n_groups, n_dates))
    values = np.zeros((n_rows, n_dates))
    for record in partials.to_struct_array() if len(partials) else []:
        slice_sums = _deserialize_array(record["sums"]).reshape(n_groups, -1)
        start = record["first_date"].as_py()
        width = slice_sums.shape[1]
        sums[:, start : start + width] = slice_sums
        if len(cells := _deserialize_array(record["cells"])):
            values[:, start : start + width][
                _decode_mask(record["is_sent"], width, n_rows).T
            ] = cells
    return sums, values


def _encode_mask(mask: np.ndarray) -> np.ndarray:
    """Compress a date-by-row mask. Rows in a group usually match on a given date, so the mask is delta-encoded."""
    deltas = np.packbits(np.diff(mask.ravel(), prepend=False))
    return np.frombuffer(pa.compress(deltas, "zstd"), np.uint8)


def _decode_mask(blob: pa.BinaryScalar, n_dates: int, n_rows: int) -> np.ndarray:
    deltas = np.frombuffer(
        pa.decompress(blob.as_buffer(), math.ceil(n_dates * n_rows / 8), "zstd"),
        np.uint8,
    )
    return (
        np.bitwise_xor.accumulate(np.unpackbits(deltas, count=n_dates * n_rows))
        .view(bool)
        .reshape(n_dates, n_rows)
    )


def _to_list_array(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _serialize_array(array: np.ndarray) -> pa.BinaryArray:
    """Encode an array as a single binary value, which Spark copies in bulk rather than element by element."""
    return pa.array([array.tobytes()], pa.binary())


def _deserialize_array(blob: pa.BinaryScalar, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), kind)
