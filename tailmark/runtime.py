"""Utilities for Spark sessions, the shared working directory and running independent actions concurrently."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import batched
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maximum number of small jobs that the driver runs concurrently.
MAX_CONCURRENT_JOBS = 64

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default options. All jobs also accept externally created sessions."""
    builder = SparkSession.builder.appName("tailmark").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, without affecting jobs on the original session."""
    cloned_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - cloned_session.conf.getAll.items():
        # Spark rejects changes to application-level configs, which the clone already shares.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    return cloned_session


def bind_to_session(
    spark: SparkSession, df: DataFrame, shuffle_cleanup: str = "DoNotCleanup"
) -> DataFrame:
    """Bind a DataFrame's logical plan to a session, with a shuffle cleanup mode that applies only to this query."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    cleanup_mode = getattr(getattr(jvm_sql.execution, f"{shuffle_cleanup}$"), "MODULE$")
    return DataFrame(
        jvm_sql.classic.Dataset.ofRows(
            spark._jsparkSession, df._jdf.logicalPlan(), cleanup_mode
        ),
        spark,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or checkpoint_dir
            or _get_local_temp_dir(sc.master)
        )
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tailmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if provided, otherwise a unique path under the shared directory."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism, to avoid idle cores."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by keys with an explicit count, so Spark does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_with_bounded_concurrency(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list:
    """Run small actions concurrently, one batch at a time, and return their results.

    The batch size is the cluster's default parallelism, capped at ``MAX_CONCURRENT_JOBS``.
    """
    batches = batched(actions, min(get_parallelism(spark), MAX_CONCURRENT_JOBS))
    return [result for batch in batches for result in run_concurrently(spark, *batch)]


def collect_distinct_values(df: DataFrame, column: str, at_most: int) -> list:
    """Collect a column's sorted distinct non-null values, raising ``ValueError`` if there are more than ``at_most``."""
    rows = (
        df.select(column)
        .dropna()
        .distinct()
        .orderBy(column)
        .limit(at_most + 1)
        .collect()
    )
    if len(rows) > at_most:
        raise ValueError(f"Column {column} has more than {at_most} distinct values.")
    return [row[0] for row in rows]
