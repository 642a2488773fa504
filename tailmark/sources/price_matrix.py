"""The wide price matrix: a row per date and a column per ticker, in one file or in blocks of tickers.

All I/O goes through Spark, so any file system it supports will work. Column names are data here, so the driver holds
only those of the files or blocks currently being processed.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField, StructType

from tailmark.functions.dates import compact_text, parse_date
from tailmark.functions.numbers import array_literal, finite
from tailmark.functions.text import case_variants
from tailmark.operators.prices import History
from tailmark.runtime import (
    checkpoint,
    run_concurrently,
    collect_distinct_values,
    run_with_bounded_concurrency,
    resolve_output_dir,
    clone_session,
    get_parallelism,
)
from tailmark.sources import folders
from tailmark.sources.csv_records import CSV_ENDINGS, CsvRecords, cell_text
from tailmark.sources.file_sets import FileSet
from tailmark.sources.files import (
    empty_table,
    is_complete,
    read_table_or_empty,
    write_table,
)

# Approximate number of tickers per block when writing a matrix or reading one from Parquet.
BLOCK_TICKERS = 1000

_ENDINGS = {"csv": CSV_ENDINGS, "parquet": (".parquet",)}
_CELLS = "trade_date date, ticker string, price double"
_NO_DATES = "neither its first nor its last column is named date"

# Tickers may differ only in case, and pandas stores dates as nanoseconds, which Spark can read only as numbers.
_WIDE_OPTIONS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}
_NANOS_PER_DAY = 86_400 * 10**9


def write_price_matrix(
    history: History, path: str, date_last: bool = False, fmt: str = "parquet"
) -> None:
    """Write prices as Snappy Parquet or CSV, with each block of tickers as a separate table in a ``block=`` directory.

    The date column comes first, or last to match how pandas stores an index. Its name is recapitalised if it collides
    with a ticker named date. A rerun overwrites the whole matrix. The ``_tickers`` manifest lists each block's tickers;
    it is written last, so a matrix without it is incomplete.
    """
    _validate_format(fmt)
    spark = history.rows.sparkSession
    rows = history.checkpointed("price").rows
    n_blocks = max(math.ceil(rows.count() / BLOCK_TICKERS), 1)
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(n_blocks)))
    cells = blocks.select(
        "block", "ticker", F.posexplode("price").alias("date_index", "price")
    )
    prices_in_ticker_order = F.sort_array(F.collect_list(F.struct("ticker", "price")))[
        "price"
    ]
    matrix_rows = cells.groupBy("block", "date_index").agg(
        prices_in_ticker_order.alias("prices")
    )
    matrix_rows = matrix_rows.select(
        compact_text(history.calendar.date_at("date_index")).alias("day"),
        "prices",
        "block",
    )
    staging_dir = resolve_output_dir(spark)
    wide_session = clone_session(spark, _WIDE_OPTIONS)
    manifest, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            blocks.groupBy("block").agg(
                F.sort_array(F.collect_list("ticker")).alias("tickers")
            )
        ),
        lambda: write_table(matrix_rows, staging_dir, partition_by=["block"]),
    )

    def write_block(block: int, tickers: list[str]) -> None:
        date_name = next(name for name in case_variants("date") if name not in tickers)
        columns = {ticker: f"prices[{index}]" for index, ticker in enumerate(tickers)}
        columns = (
            {**columns, date_name: "day"}
            if date_last
            else {date_name: "day", **columns}
        )
        block_rows = read_table_or_empty(
            wide_session,
            f"{staging_dir}/block={block}",
            "day string, prices array<double>",
        )
        matrix = (
            block_rows.coalesce(1)
            .sortWithinPartitions("day")
            .selectExpr(*columns.values())
            .toDF(*columns)
        )
        write_table(matrix, f"{path}/block={block}", fmt)

    write_table(
        empty_table(spark, matrix_rows.schema), path, partition_by=["block"], whole=True
    )
    run_with_bounded_concurrency(
        spark, (partial(write_block, *block) for block in manifest.toLocalIterator())
    )
    write_table(manifest, f"{path}/_tickers")


def read_price_matrix(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    tickers: Collection[str] | None = None,
) -> DataFrame:
    """Read a matrix file or directory and unpivot it to trade_date, ticker and price, including empty cells.

    Tickers come from each file's column names. The first or else the last column must be named date (case-insensitive)
    and hold compact or ISO dates or timestamps. Spark splits a CSV file by rows, and a Parquet file by row groups and
    column blocks. The files are read once, however often the result is used. A corrupt or empty file, or a missing
    block, fails the job. If ``tickers`` is given, the read is pruned to their blocks and Parquet columns.
    """
    _validate_format(fmt)
    wanted = None if tickers is None else frozenset(tickers)
    has_manifest = is_complete(spark, f"{path}/_tickers")
    files = (
        _list_block_files(spark, path, fmt, wanted)
        if has_manifest
        else _list_external_files(spark, path, fmt)
    )
    return _READERS[fmt](files, wanted)


def _validate_format(fmt: str) -> None:
    if fmt not in _ENDINGS:
        raise ValueError(f"Unknown format {fmt!r}; choose from {', '.join(_ENDINGS)}.")


def _list_block_files(
    spark: SparkSession, path: str, fmt: str, wanted: Collection[str] | None
) -> FileSet:
    """List the requested tickers' block files. Raise if one is missing, or its tickers would silently appear riskless."""
    blocks = read_table_or_empty(
        spark, f"{path}/_tickers", "block bigint, tickers array<string>"
    )
    filters = {}
    if wanted is not None:
        blocks = blocks.where(
            F.arrays_overlap("tickers", array_literal(sorted(wanted), "string"))
        )
        filters = {"block": collect_distinct_values(blocks, "block", len(wanted))}
    files = FileSet(spark, path, _ENDINGS[fmt], ["block"], filters)
    if (
        missing := blocks.selectExpr("string(block) AS block")
        .join(files.listing(), "block", "left_anti")
        .first()
    ):
        raise FileNotFoundError(
            f"{path} has no {fmt} file for its block {missing.block}."
        )
    return files


def _list_external_files(spark: SparkSession, path: str, fmt: str) -> FileSet:
    """List the files of a matrix written by another tool."""
    if folders.list_partitions(spark, path, "block"):
        raise ValueError(f"The last write of {path} did not finish.")
    files = FileSet(spark, path, _ENDINGS[fmt])
    if not (smallest := files.full_listing().orderBy("n_bytes").first()):
        raise FileNotFoundError(f"{path} holds no {fmt} file.")
    if not smallest.n_bytes:
        raise ValueError(f"{smallest.file} is not a price matrix: it is empty.")
    return files


def _read_csv(matrix: FileSet, wanted: Collection[str] | None) -> DataFrame:
    is_date_first, is_date_last = (
        F.lower(F.try_element_at("header", F.lit(index))).eqNullSafe("date")
        for index in (1, -1)
    )
    records = CsvRecords.of(matrix).rejecting(
        ~(is_date_first | is_date_last), _NO_DATES
    )
    if skipped := records.skipped().first():
        raise ValueError(f"{skipped.file} is not a price matrix: {skipped.reason}.")
    rows = records.rows(
        "header",
        F.when(is_date_first, 0).otherwise(F.size("header") - 1).alias("date_at"),
    )
    dated_rows = rows.withColumn(
        "trade_date", _parse_date(cell_text(F.get("cells", "date_at")))
    )
    cells = dated_rows.select(
        "trade_date", "date_at", F.posexplode(F.arrays_zip("header", "cells"))
    )
    prices = cells.where("pos <> date_at").select(
        "trade_date",
        F.coalesce("col.header", F.lit("")).alias("ticker"),
        finite(cell_text(F.col("col.cells")).try_cast("double")).alias("price"),
    )
    return (
        prices if wanted is None else prices.where(F.col("ticker").isin(sorted(wanted)))
    )


def _read_parquet(matrix: FileSet, wanted: Collection[str] | None) -> DataFrame:
    """Unpivot each block into a shared staging directory in a separate job, to keep query plan size bounded."""
    spark = matrix.spark
    listing = matrix.listing().select("file")
    staging_dir = resolve_output_dir(spark)
    wide_session = clone_session(spark, _WIDE_OPTIONS)

    def write_unpivoted_block(
        block_id: int, files: list[str], fields: Sequence[StructField]
    ) -> None:
        block_df = (
            wide_session.read.schema(StructType(fields))
            .parquet(*files)
            .toDF(*(f"c{n}" for n in range(len(fields))))
        )
        tickers = array_literal([field.name for field in fields[1:]], "string")
        prices = F.expr(
            f"array({', '.join(f'try_cast(c{n} AS double)' for n in range(1, len(fields)))})"
        )
        matrix_rows = block_df.select(_parse_date(F.col("c0")), tickers, prices).toDF(
            "trade_date", "ticker", "price"
        )
        cells = matrix_rows.select(
            "trade_date", F.inline(F.arrays_zip("ticker", "price"))
        )
        write_table(
            cells.withColumn("price", finite("price")), f"{staging_dir}/part={block_id}"
        )

    blocks = _iter_column_blocks(
        wide_session,
        (folders.path_of(file) for (file,) in listing.toLocalIterator()),
        wanted,
    )
    run_with_bounded_concurrency(
        spark,
        (
            partial(write_unpivoted_block, block_id, *block)
            for block_id, block in enumerate(blocks)
        ),
    )
    return read_table_or_empty(spark, staging_dir, _CELLS)


def _iter_column_blocks(
    wide_session: SparkSession, files: Iterator[str], wanted: Collection[str] | None
) -> Iterator[tuple[list[str], list[StructField]]]:
    """Yield groups of files that share a schema, each with its date field and one block of requested ticker fields."""
    for file_batch in batched(files, 16 * get_parallelism(wide_session)):
        files_by_schema = defaultdict(list)
        for file, df in zip(
            file_batch,
            run_with_bounded_concurrency(
                wide_session,
                (partial(wide_session.read.parquet, file) for file in file_batch),
            ),
        ):
            files_by_schema[tuple(df.schema.toNullable())].append(file)
        for fields, paths in files_by_schema.items():
            date_candidates = [
                field
                for field in (fields[0], fields[-1])
                if field.name.lower() == "date"
            ]
            if not date_candidates:
                raise ValueError(f"{paths[0]} is not a price matrix: {_NO_DATES}.")
            date_field = min(
                date_candidates,
                key=lambda field: isinstance(field.dataType, FractionalType),
            )
            ticker_fields = (
                field
                for field in fields
                if field is not date_field and (wanted is None or field.name in wanted)
            )
            for block in batched(ticker_fields, BLOCK_TICKERS):
                yield paths, [date_field, *block]


def _parse_date(raw_date: Column) -> Column:
    """Parse a date from compact or ISO text, a date, a timestamp or epoch nanoseconds. Anything else fails the job."""
    text = F.trim(raw_date.cast("string"))
    nanos = F.when(
        text.rlike(r"\A(?:0|-?[0-9]{14,})\z"), text.try_cast("decimal(19, 0)")
    )
    return F.coalesce(
        F.date_from_unix_date(F.floor(nanos / _NANOS_PER_DAY).cast("int")),
        parse_date(F.left(text, F.lit(10))),
        F.raise_error(
            F.concat_ws(
                " ", F.lit("A row of the price matrix has no valid date:"), text
            )
        ),
    )


_READERS = {"csv": _read_csv, "parquet": _read_parquet}
