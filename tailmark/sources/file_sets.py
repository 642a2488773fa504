"""Scan large file sets with Spark so that corrupt files are reported instead of failing the job."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailmark.runtime import checkpoint, bind_to_session, clone_session
from tailmark.sources import folders, mounted
from tailmark.sources.entities import Filters, allowed_values, apply_filters
from tailmark.sources.files import batched_listing, empty_table

_METADATA_SCHEMA = (
    "_metadata struct<file_path: string, file_name: string, file_size: bigint, file_block_start: bigint, "
    "file_modification_time: timestamp, row_index: bigint>"
)

# Spark's default open cost of 4 MB per file limits each task to about 30 small files.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_OPEN_COST_BYTES = 2**18


@dataclass(frozen=True)
class FileSet:
    """The files under ``root`` whose suffix is in ``endings``.

    With partition ``keys``, only ``key=value`` directories matching ``filters`` are included, and the rest are pruned
    from the listing. A filter on a non-partition key matches nothing. Without ``keys``, ``root`` is a single file or
    a directory to scan recursively. Setting ``only`` to a subset of the files skips directory listing entirely.
    """

    spark: SparkSession
    root: str
    endings: Sequence[str]
    keys: Sequence[str] = ()
    filters: Filters = field(default_factory=dict)
    only: Sequence[str] = ()

    def __post_init__(self):
        if not folders.exists(self.spark, self.root):
            raise FileNotFoundError(self.root)

    def ending_in(self, suffixes: Sequence[str]) -> "FileSet":
        return replace(self, endings=suffixes)

    def listing(self) -> DataFrame:
        """List non-empty files without opening them: ``file``, partition keys, ``name``, ``n_bytes``, ``modified``."""
        metadata_exprs = (
            "file_name AS name",
            "file_size AS n_bytes",
            "file_modification_time AS modified",
        )
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self.scan(
            "binaryFile", schema, [f"_metadata.{expr}" for expr in metadata_exprs]
        )

    def full_listing(self) -> DataFrame:
        """Return a checkpointed ``listing`` that also includes zero-byte files, with a null ``modified``.

        Scans skip zero-byte files, so they are recovered from Spark's file index, but only when the counts differ.
        """
        listing = self.listing()
        indexed_files = listing._jdf.inputFiles()
        listed_df = checkpoint(listing)
        if len(indexed_files) == listed_df.count():
            return listed_df
        jvm = self.spark._jvm
        uri_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(indexed_files)
        uris = self.spark._jsparkSession.createDataset(
            uri_seq, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        indexed_df = DataFrame(uris.toDF(), self.spark).select(
            F.regexp_replace("value", ":///", ":/").alias("file")
        )
        empty_files_df = self._keyed(
            indexed_df.join(listed_df, "file", "left_anti"), F.col("file")
        ).select(
            "*",
            _url_decode(F.substring_index("file", "/", -1)).alias("name"),
            F.lit(0).cast("long").alias("n_bytes"),
        )
        return checkpoint(
            listed_df.unionByName(empty_files_df.fillna(""), allowMissingColumns=True)
        )

    def walk(self, file_reader: mounted.FileReader | None = None) -> DataFrame | None:
        """Build the ``full_listing`` of a partitioned directory on a mounted disk without a driver-side file index.

        Adds a ``lines`` column with the output of ``file_reader``. Returns None for unsupported file sets.
        """
        root = folders.get_mounted_path(self.spark, self.root)
        if (
            not root
            or not self.keys
            or self.only
            or not set(self.filters) <= set(self.keys)
        ):
            return None
        filters = {
            key: frozenset(allowed_values(values))
            for key, values in self.filters.items()
        }
        files_df = mounted.find_files(
            self.spark, root, self.keys, filters, self.endings, file_reader
        )
        files_df = files_df.withColumn(
            "file", F.concat(F.lit(folders.path_to_uri(self.spark, self.root)), "file")
        )
        return checkpoint(
            self._keyed(files_df, F.col("file")).fillna("", list(self.keys))
        )

    def scan(
        self, fmt: str, schema: StructType | str, columns: Sequence[str], **options
    ) -> DataFrame:
        """Select ``file``, partition keys and the given SQL expressions. Corrupt files yield rows up to the error."""
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        name_glob = f"{{{','.join(f'*{suffix}' for suffix in self.endings)}}}"
        df = self._load(
            format=fmt,
            schema=read_schema,
            ignoreCorruptFiles=True,
            pathGlobFilter=name_glob,
            **options,
        )
        if df is None:
            df = empty_table(
                self.spark,
                StructType(
                    read_schema.fields + StructType.fromDDL(_METADATA_SCHEMA).fields
                ),
            )
        key_exprs = [f"coalesce({key}, '') AS {key}" for key in self.keys]
        df = self._keyed(df, F.col("_metadata.file_path"))
        return df.selectExpr("_metadata.file_path AS file", *key_exprs, *columns)

    def _keyed(self, df: DataFrame, file_path: Column) -> DataFrame:
        """Add partition columns and apply the partition filters. Spark opens only the matching files.

        Values are parsed from the path because Spark's partition discovery is quadratic in the number of directories.
        """
        depth = folders.qualify_path(self.spark, self.root).rstrip("/").count("/") + 1
        partition_columns = {}
        for level, key in enumerate(self.keys, depth + 1):
            dir_path = F.substring_index(file_path, "/", level)
            dir_name = F.substring_index(dir_path, "/", -1)
            df = df.filter((dir_path != file_path) & dir_name.startswith(f"{key}="))
            value = _url_decode(_url_decode(F.substr(dir_name, F.lit(len(key) + 2))))
            partition_columns[key] = F.when(
                dir_name != f"{key}={folders.HIVE_DEFAULT_PARTITION}", value
            )
        return apply_filters(
            df.withColumns(partition_columns) if partition_columns else df, self.filters
        )

    def _load(self, **options) -> DataFrame | None:
        root = folders.escape_glob(self.root.rstrip("/"))
        if self.only:
            with batched_listing(self.spark):
                return self.spark.read.load(
                    [*map(folders.path_of, self.only)],
                    recursiveFileLookup=True,
                    **options,
                )
        if not self.keys:
            return self.spark.read.load(root, recursiveFileLookup=True, **options)
        if not all(
            key in self.keys and allowed_values(values)
            for key, values in self.filters.items()
        ):
            return None
        # Globs are expanded on the driver, while the directories below them are listed by tasks.
        glob_keys = self.keys[: max(map(self.keys.index, self.filters), default=0) + 1]
        pattern = "/".join([root, *map(self._folder_pattern, glob_keys)])
        open_cost = min(self.spark._jconf.filesOpenCostInBytes(), _OPEN_COST_BYTES)
        session = clone_session(self.spark, {_OPEN_COST: str(open_cost)})
        try:
            with batched_listing(session):
                return bind_to_session(
                    self.spark,
                    session.read.load(pattern, recursiveFileLookup=True, **options),
                )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        return None

    def _folder_pattern(self, key: str) -> str:
        """Build a directory glob for a key's filter, using wildcards for characters Spark may have escaped."""
        values = allowed_values(self.filters[key]) if key in self.filters else ["*"]
        return f"{key}={{{','.join(sorted({re.sub('[^A-Za-z0-9]+', '*', value or '*') for value in values}))}}}"


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
