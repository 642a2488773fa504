"""Path and directory utilities for any Hadoop-compatible file system."""

import json
import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Name length limit on common file systems, and the characters percent-encoded to three bytes in partition paths.
MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""

# Spark's placeholder for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def is_valid_partition_value(key: str, value: Column) -> Column:
    """Check that a non-empty string round-trips as a partition value. The default partition name is reserved."""
    n_bytes = (
        len(f"{key}=")
        + F.octet_length(value)
        + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    return (
        (n_bytes <= MAX_NAME_BYTES)
        & ~value.contains("\0")
        & (value != HIVE_DEFAULT_PARTITION)
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path must be accessed through Hadoop."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    uri = filesystem.makeQualified(hadoop_path).toUri()
    is_mounted = uri.getScheme() == "file" and not spark._jsc.hadoopConfiguration().get(
        "fs.file.impl"
    )
    return uri.getPath() if is_mounted else None


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def list_partitions(spark: SparkSession, path: str, key: str) -> dict[str, str]:
    """Map each of a table's partition values to its ``key=value`` directory name."""
    dir_names = (name for name in list_dir(spark, path) if name.startswith(f"{key}="))
    return {unquote(name.removeprefix(f"{key}=")): name for name in dir_names}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def path_to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to the URI form reported by Spark file scans."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path(qualify_path(spark, path))
        .toUri()
        .toString()
    )


def is_same_path(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths resolve to the same fully qualified path."""
    return len({qualify_path(spark, path) for path in paths}) == 1


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def path_of(uri: str) -> str:
    """Convert a URI reported by a file scan to a glob-escaped path for Spark readers."""
    return escape_glob(unquote(uri))


def write_metadata(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON metadata value, such as a store's layout."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    stream = filesystem.create(hadoop_path)
    stream.write(bytearray(f"{json.dumps(value)}\n".encode()))
    stream.close()


def read_metadata(spark: SparkSession, path: str) -> Any:
    """Read the value saved by ``write_metadata``, or return None if the file is missing or incomplete."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    content = bytes(stream.readAllBytes())
    stream.close()
    return json.loads(content) if content.endswith(b"\n") else None
