"""Read and write tables as CSV with headers, Snappy Parquet or JSON Lines, preserving strings exactly."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tailmark.functions.text import quoted
from tailmark.runtime import (
    run_concurrently,
    bind_to_session,
    clone_session,
    get_parallelism,
)
from tailmark.sources import folders, mounted

TWIN_FORMATS = ("csv", "parquet")

# Maximum number of table partitions that a single batch may affect.
MAX_PARTITIONS = 100_000

_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": False},
}
_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_READ_OPTIONS = {"csv": {"multiLine": True}}

# Writing a directory costs as much as thousands of rows, so stop AQE from coalescing partitions for being small.
_TASK_PER_CORE = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# Disable Hadoop's hidden checksum files on local disks. They make reads fail after another tool edits a file.
_PLAIN_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# Types for which direct writes from tasks match the output of Spark's writer exactly.
_PLAIN_TYPES = {"string", "boolean", "int", "bigint", "double"}

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.RLock()


def _get_format_options(fmt: str) -> dict:
    if fmt not in _OPTIONS:
        raise ValueError(f"Unknown format {fmt!r}; choose from {', '.join(_OPTIONS)}.")
    return _OPTIONS[fmt]


def create_reader(spark: SparkSession, fmt: str, **options):
    """Create a DataFrameReader with format options matching ``write_table``."""
    return spark.read.format(fmt).options(
        **{**_get_format_options(fmt), **_READ_OPTIONS.get(fmt, {}), **options}
    )


def write_table(
    frame: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
    append: bool = False,
    whole: bool = False,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
    exported: bool = False,
    **options,
) -> None:
    """Write a table. Defaults to dynamic partition overwrite, or a full overwrite if ``whole`` or unpartitioned.

    Unless a custom ``arrange`` function is given, rows are rebalanced by the partition columns, letting Spark split
    skewed partitions, and sorted by ``order_by`` within each partition's files. Set ``exported`` for tables of many
    small files shared with external tools: the write uses every core and produces no checksum files.
    On a mounted disk, new exported files become visible one at a time, each atomically.
    """
    spark = frame.sparkSession
    export_session = clone_session(spark, _TASK_PER_CORE) if exported else None

    def prepare_for_write(rows: DataFrame) -> DataFrame:
        if arrange:
            rows = arrange(rows)
        elif partition_by:
            rows = rows.hint("rebalance", *partition_by).sortWithinPartitions(
                *partition_by, *order_by
            )
        return bind_to_session(export_session, rows) if export_session else rows

    dtypes = {
        name: dtype
        for name, dtype in prepare_for_write(frame).dtypes
        if name not in partition_by
    }
    can_write_direct = (
        fmt in TWIN_FORMATS
        and not options
        and dtypes
        and set(dtypes.values()) <= _PLAIN_TYPES
    )
    root = (
        folders.get_mounted_path(spark, path)
        if exported and partition_by and can_write_direct and not whole
        else None
    )
    whole = whole or not partition_by or (not root and _is_new_table(spark, path))
    if whole and not append:
        _validate_overwrite_path(spark, path, partition_by)
    if root:
        skipped_partitions = _write_new_files(
            prepare_for_write(frame), root, fmt, partition_by, list(dtypes), append
        )
        frame = mounted.filter_skipped_partition_rows(
            frame, partition_by, skipped_partitions
        )
    if frame is not None:
        if exported and not spark._jsc.hadoopConfiguration().get("fs.file.impl"):
            options = {**_PLAIN_FILES, **options}
        writer = (
            prepare_for_write(frame)
            .write.format(fmt)
            .options(**{**_get_format_options(fmt), **_WRITE_OPTIONS, **options})
        )
        writer = writer.option(
            "partitionOverwriteMode", "static" if whole else "dynamic"
        ).partitionBy(*partition_by)
        writer.save(path, mode="append" if append else "overwrite")
    if root:
        Path(root).mkdir(parents=True, exist_ok=True)
        Path(root, "_SUCCESS").touch()


def _write_new_files(
    rows: DataFrame,
    root: str,
    fmt: str,
    keys: Sequence[str],
    column_names: Sequence[str],
    append: bool,
) -> DataFrame | None:
    """Write files directly from tasks where no overwrite is needed, and return the skipped partitions."""
    columns = [F.col(quoted(name)) for name in column_names]
    if fmt == "parquet":
        return mounted.write_partition_files(
            rows, root, keys, columns, mounted.write_parquet, ".snappy.parquet", append
        )
    return mounted.write_partition_files(
        rows,
        root,
        keys,
        build_csv_columns(column_names),
        mounted.write_lines,
        ".csv",
        append,
    )


def build_csv_columns(column_names: Sequence[str]) -> list[Column]:
    """Build the ``header`` and ``line`` expressions that serialize the given columns as CSV."""
    options = {name: str(value) for name, value in _get_format_options("csv").items()}
    columns = map(F.col, map(quoted, column_names))
    header, line = (
        F.to_csv(F.struct(*fields), options)
        for fields in (map(F.lit, column_names), columns)
    )
    return [header.alias("header"), line.alias("line")]


def _is_new_table(spark: SparkSession, path: str) -> bool:
    """Return whether the path has no committed data, ignoring leftovers from an interrupted first write."""
    return not is_complete(spark, path) and all(
        name.startswith(("_", ".")) for name in folders.list_dir(spark, path)
    )


def _validate_overwrite_path(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Raise if the path contains non-table files. An overwrite clears the directory, so a typo could destroy data."""
    table_prefixes = (
        "part-",
        "_",
        "spark-staging-",
        *(f"{key}=" for key in partition_by[:1]),
    )
    unexpected = [
        name
        for name in folders.list_dir(spark, path)
        if not name.lstrip(".").startswith(table_prefixes)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which is not part of a table; refusing to replace it."
        )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the last full write was committed, based on the ``_SUCCESS`` marker."""
    return folders.exists(spark, f"{path}/_SUCCESS")


def write_twins(frame: DataFrame, root: str, keys: Sequence[str], **options) -> None:
    """Export a table partitioned by ``keys`` to both ``root/csv`` and ``root/parquet``."""
    write = partial(write_table, frame, partition_by=keys, exported=True, **options)
    run_concurrently(
        frame.sparkSession,
        *[partial(write, f"{root}/{fmt}", fmt) for fmt in TWIN_FORMATS],
    )


def write_tables(root: str, **tables: DataFrame) -> None:
    """Write several Parquet tables concurrently, each to ``root/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *[
            partial(write_table, frame, f"{root}/{name}")
            for name, frame in tables.items()
        ],
    )


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing parallelism. Spark's default of a task per directory costs more than the listing."""
    with _listing_lock:
        original_parallelism = spark.conf.get(_LISTING_TASKS)
        spark.conf.set(
            _LISTING_TASKS, str(min(int(original_parallelism), get_parallelism(spark)))
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_TASKS, original_parallelism)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
        )
        .limit(0)
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet"
) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if the path does not exist."""
    if not folders.exists(spark, path):
        return empty_table(spark, schema)
    column_names = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).names
    with batched_listing(spark):
        return (
            create_reader(spark, fmt)
            .schema(schema)
            .load(path)
            .select(*map(quoted, column_names))
        )


def read_partitions(
    spark: SparkSession, path: str, key: str, values: Iterable, schema: StructType | str
) -> DataFrame:
    """Read the given partitions of a Parquet table, skipping missing ones. Files in other partitions are not listed."""
    dir_names = folders.list_partitions(spark, path, key)
    paths = [
        folders.escape_glob(f"{path}/{dir_names[value]}")
        for value in map(str, values)
        if value in dir_names
    ]
    if not paths:
        return empty_table(spark, schema)
    with batched_listing(spark):
        return create_reader(spark, "parquet", basePath=path).schema(schema).load(paths)


def write_and_read_back(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame backed by the written files."""
    write_table(frame, path)
    return read_table_or_empty(frame.sparkSession, path, frame.schema)


def append_new_keys(frame: DataFrame, path: str, key: str) -> None:
    """Append only the rows whose key is not already in the Parquet table."""
    existing_keys = read_table_or_empty(
        frame.sparkSession, path, frame.select(key).schema
    )
    write_table(frame.join(existing_keys, key, "left_anti"), path, append=True)


def read_with_headers(
    spark: SparkSession, path: str, fmt: str, declared: str = "", **options
) -> DataFrame:
    """Read files with embedded column names, applying types from the ``declared`` schema by name.

    Undeclared CSV columns are read as strings. The read fails if CSV files have mismatched headers.
    """
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(declared)}
        if declared
        else {}
    )
    frame = create_reader(spark, fmt, **options).load(path)
    if fmt != "csv":
        return frame.withColumns(
            {
                name: F.col(quoted(name)).cast(types[name])
                for name in frame.columns
                if name in types
            }
        )
    schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in frame.columns]
    )
    has_unnamed_columns = any(
        name == f"_c{index}" for index, name in enumerate(frame.columns)
    )
    return (
        create_reader(spark, fmt, enforceSchema=has_unnamed_columns, **options)
        .schema(schema)
        .load(path)
    )
