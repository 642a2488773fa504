"""Write, list and read partitioned small files on a mounted disk directly from Spark tasks.

Without its native library, Hadoop spawns a process for every local file and directory it creates, and the driver
then moves or indexes the directories sequentially. For small files, that overhead far exceeds the cost of the data.
"""

import os
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailmark.functions.text import quoted
from tailmark.runtime import checkpoint, get_parallelism
from tailmark.sources.folders import MAX_NAME_BYTES, HIVE_DEFAULT_PARTITION

_FOLDERS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**22

_FILE_LISTING_SCHEMA = (
    "file string, name string, n_bytes bigint, modified bigint, lines array<string>"
)

# Characters that Spark percent-encodes in file URIs.
_URI_UNSAFE_PATTERN = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')

# Writes record batches to a single file at the given path.
FileWriter = Callable[[str, Iterator[pa.RecordBatch]], None]

# Takes a file's path and size and returns its lines, or None to skip reading it.
FileReader = Callable[[str, int], list[str] | None]


def write_lines(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    """Write a text file with the first row's ``header`` followed by each row's ``line``."""
    first_batch = next(batches)
    with open(path, "wb") as file:
        for lines in chain(
            [first_batch["header"][:1], first_batch["line"]],
            (batch["line"] for batch in batches),
        ):
            file.write(
                b"\n".join(
                    [
                        *lines.drop_null()
                        .cast(pa.binary())
                        .to_numpy(zero_copy_only=False),
                        b"",
                    ]
                )
            )


def write_parquet(path: str, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    with open(path, "wb") as file, pq.ParquetWriter(
        file, first_batch.schema, compression="snappy"
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def write_partition_files(
    df: DataFrame,
    root: str,
    keys: Sequence[str],
    columns: Sequence[Column | str],
    file_writer: FileWriter,
    suffix: str,
    append: bool = False,
) -> DataFrame:
    """Write ``columns`` to ``key=value`` partition directories. ``df`` must be sorted by ``keys`` within each task.

    Returns the skipped partitions, which fall back to Spark's writer: those whose names may need escaping and, unless
    ``append`` is set, those with existing files to overwrite. Each file is written atomically, and a retried task
    reuses the same file name.
    """
    write_id = uuid.uuid4().hex

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        skipped_partitions = set()
        file_name = f"part-{task_context.partitionId():05d}-{write_id}{suffix}"
        for partition_dir, slices in groupby(
            _split_by_partition(batches), itemgetter(0)
        ):
            path = f"{root}/{partition_dir}"
            os.makedirs(path, exist_ok=True)
            if partition_dir and (
                append or all(write_id in entry for entry in os.listdir(path))
            ):
                _write_atomically(
                    path, file_name, file_writer, map(itemgetter(1), slices)
                )
            else:
                skipped_partitions.add(partition_dir)
        yield pa.record_batch({"_folder": pa.array(skipped_partitions, pa.string())})

    return checkpoint(
        df.select(_build_partition_path(keys), *columns).mapInArrow(
            write_batches, "_folder string"
        )
    )


def rewrite_files(
    df: DataFrame,
    csv_root: str,
    parquet_root: str,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite each partition's CSV file in place, then its Parquet copy containing ``columns``.

    ``df`` must have ``header`` and ``line`` columns. A partition's rows must be contiguous in one task and fit in
    its memory. Returns the skipped partitions, which fall back to Spark's writer: those whose names may need
    escaping, and those where an extra file or checksum would become stale.
    """
    default_names = {
        suffix: f"part-00000-{uuid.uuid4().hex}{suffix}"
        for suffix in (".csv", ".snappy.parquet")
    }

    def resolve_file_names(path: str, *suffixes: str) -> list[str | None]:
        entries = os.listdir(path) if os.path.isdir(path) else []
        existing = [
            entry
            for entry in entries
            if not _is_hidden(entry) or entry.endswith(".crc")
        ]
        targets = [
            next(
                (entry for entry in existing if entry.endswith(suffix)),
                default_names[suffix],
            )
            for suffix in suffixes
        ]
        return targets if set(existing) <= set(targets) else [None] * len(suffixes)

    def rewrite_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        skipped_partitions = set()
        for partition_dir, slices in groupby(
            _split_by_partition(batches), itemgetter(0)
        ):
            csv_path = f"{csv_root}/{partition_dir}"
            parquet_path = f"{parquet_root}/{partition_dir}"
            if csv_path == parquet_path:
                csv_name, parquet_name = resolve_file_names(
                    csv_path, ".csv", ".snappy.parquet"
                )
            else:
                csv_name, parquet_name = resolve_file_names(
                    csv_path, ".csv"
                ) + resolve_file_names(parquet_path, ".snappy.parquet")
            if partition_dir and csv_name and parquet_name:
                partition_batches = [batch for _, batch in slices]
                for directory in {csv_path, parquet_path}:
                    os.makedirs(directory, exist_ok=True)
                _write_atomically(
                    csv_path, csv_name, write_lines, iter(partition_batches)
                )
                _write_atomically(
                    parquet_path,
                    parquet_name,
                    write_parquet,
                    (batch.select(columns) for batch in partition_batches),
                )
            else:
                skipped_partitions.add(partition_dir)
        yield pa.record_batch({"_folder": pa.array(skipped_partitions, pa.string())})

    return checkpoint(
        df.select(_build_partition_path(keys), "header", "line", *columns).mapInArrow(
            rewrite_partitions, "_folder string"
        )
    )


def _write_atomically(
    directory: str,
    file_name: str,
    file_writer: FileWriter,
    batches: Iterator[pa.RecordBatch],
) -> None:
    """Write to a temporary file and rename it so that readers never see a partial file."""
    temp_path = f"{directory}/.{uuid.uuid4().hex}"
    file_writer(temp_path, batches)
    os.replace(temp_path, f"{directory}/{file_name}")


def filter_skipped_partition_rows(
    df: DataFrame, keys: Sequence[str], skipped_partitions: DataFrame
) -> DataFrame | None:
    """Return the rows in partitions skipped by the direct write, or None if none were skipped."""
    if skipped_partitions.isEmpty():
        return None
    return (
        df.select("*", _build_partition_path(keys))
        .join(skipped_partitions, "_folder", "left_semi")
        .drop("_folder")
    )


def _build_partition_path(keys: Sequence[str]) -> Column:
    """Build a row's relative partition path, or an empty string if any key or value is not path-safe as is."""
    values = {key: F.col(quoted(key)).cast("string") for key in keys}
    path = F.concat_ws(
        "/", *[F.concat(F.lit(f"{key}="), value) for key, value in values.items()]
    )
    for key, value in values.items():
        is_path_safe = F.lit(key).rlike(r"\A\w+\z") & value.rlike(
            rf"\A[\w.-]{{1,{MAX_NAME_BYTES - len(key) - 1}}}\z"
        )
        path = F.when(is_path_safe, path).otherwise("")
    return path.alias("_folder")


def _split_by_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded_dirs = pc.run_end_encode(batch["_folder"])
        data = batch.drop_columns("_folder")
        run_ends = encoded_dirs.run_ends.to_pylist()
        for partition_dir, start, end in zip(
            encoded_dirs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield partition_dir, data.slice(start, end - start)


def get_partition_sizes(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    first_key_values: Sequence[str],
    suffix: str,
) -> DataFrame:
    """Return the keys and total size ``n_bytes`` of each partition whose first key is in ``first_key_values``.

    Only files ending in ``suffix`` count. Files that Spark treats as hidden and zero-byte partitions are excluded.
    """

    def compute_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [_get_dir_size(path, suffix) for path in batch["path"].to_pylist()]
            yield pa.record_batch(
                {"values": batch["values"], "n_bytes": pa.array(sizes, pa.int64())}
            )

    partitions_df = _discover_partitions(spark, root, keys, {keys[0]: first_key_values})
    sizes_df = partitions_df.mapInArrow(
        compute_sizes, "values array<string>, n_bytes bigint"
    ).where("n_bytes > 0")
    return sizes_df.select(
        *[F.col("values")[index].alias(key) for index, key in enumerate(keys)],
        "n_bytes",
    )


def find_files(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    filters: Mapping[str, Collection[str]],
    suffixes: Sequence[str],
    file_reader: FileReader | None = None,
) -> DataFrame:
    """List the files ending in one of ``suffixes``, pruning partitions that do not match ``filters``.

    Returns ``file`` (the URI relative to ``root``), ``name``, ``n_bytes``, ``modified`` and
    ``lines`` (the output of ``file_reader``).
    """
    schema = to_arrow_schema(StructType.fromDDL(_FILE_LISTING_SCHEMA))

    def list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        entries = (
            entry
            for batch in batches
            for path in batch["path"].to_pylist()
            for entry in _walk_files(path)
        )
        for entry in (
            entry for entry in entries if entry.name.endswith(tuple(suffixes))
        ):
            relative_uri = _URI_UNSAFE_PATTERN.sub(
                lambda match: quote(match[0]), entry.path.removeprefix(root)
            )
            stat = entry.stat()
            lines = file_reader(entry.path, stat.st_size) if file_reader else None
            records.append(
                (
                    relative_uri,
                    entry.name,
                    stat.st_size,
                    stat.st_mtime_ns // 10**6,
                    lines,
                )
            )
            buffered_bytes += len(entry.path) + (stat.st_size if lines else 0)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(records, pa.struct(schema))
                )
                records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(schema)))

    files_df = _discover_partitions(spark, root, keys, filters).mapInArrow(
        list_files, _FILE_LISTING_SCHEMA
    )
    return files_df.withColumn("modified", F.timestamp_millis("modified"))


def _discover_partitions(
    spark: SparkSession,
    root: str,
    keys: Sequence[str],
    filters: Mapping[str, Collection[str]],
) -> DataFrame:
    """Return the ``path`` and key ``values`` of each partition matching ``filters``, distributed across tasks."""

    def make_partition_lister(key: str) -> Callable:
        def list_child_partitions(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partitions = (
                {"path": path, "values": [*parent["values"], value]}
                for batch in batches
                for parent in batch.to_pylist()
                for path, value in _iter_partitions(parent["path"], key)
                if key not in filters or value in filters[key]
            )
            return (
                pa.RecordBatch.from_pylist(list(chunk))
                for chunk in batched(partitions, _FOLDERS_PER_BATCH)
            )

        return list_child_partitions

    dirs_df = spark.range(0, 1, 1, 1).select(
        F.lit(root).alias("path"), F.array().cast("array<string>").alias("values")
    )
    for key in keys:
        dirs_df = dirs_df.mapInArrow(
            make_partition_lister(key), "path string, values array<string>"
        )
        dirs_df = dirs_df.repartition(get_parallelism(spark), "path")
    return dirs_df


def _is_hidden(name: str) -> bool:
    """Return whether Spark readers ignore a file or directory with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _walk_files(directory: str) -> Iterator[os.DirEntry]:
    for entry in [
        entry for entry in os.scandir(directory) if not _is_hidden(entry.name)
    ]:
        if entry.is_dir():
            yield from _walk_files(entry.path)
        elif entry.is_file():
            yield entry


def _iter_partitions(directory: str, key: str) -> Iterator[tuple[str, str]]:
    for entry in os.scandir(directory):
        if entry.name.startswith(f"{key}=") and entry.is_dir():
            value = unquote(entry.name.removeprefix(f"{key}="))
            yield entry.path, "" if value == HIVE_DEFAULT_PARTITION else value


def _get_dir_size(directory: str, suffix: str) -> int:
    entries = [
        entry
        for entry in os.scandir(directory)
        if not entry.name.startswith((".", "_"))
    ]
    subdir_size = sum(
        _get_dir_size(entry.path, suffix) for entry in entries if entry.is_dir()
    )
    return subdir_size + sum(
        entry.stat().st_size
        for entry in entries
        if entry.name.endswith(suffix) and entry.is_file()
    )
