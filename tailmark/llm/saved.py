"""Checkpoint intermediate tables to the shared directory and choose a join strategy based on their size."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tailmark.functions.text import quoted
from tailmark.operators.skew import salted_join
from tailmark.runtime import (
    checkpoint,
    bind_to_session,
    clone_session,
    spread,
    get_parallelism,
)

BROADCAST_BYTES = 32 * 2**20
PARTITION_BYTES = 8 * 2**20
BATCH_BYTES = 2 * 2**20

# Per-row overhead in a join's hash table, excluding column values.
_ROW_OVERHEAD_BYTES = 32


class CheckpointedTable(NamedTuple):
    """A checkpointed table and its measured size."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def attach(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join like ``shuffled_to``, but broadcast this table if it is small and the session allows broadcast joins."""
        if (
            self.n_bytes <= BROADCAST_BYTES
            and df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
        ):
            return df.join(F.broadcast(self.rows), list(on), how)
        return self.shuffled_to(df, on, how, spread_by)

    def shuffled_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        spread_by: str | None = None,
    ) -> DataFrame:
        """Join ``df`` to this table with a shuffle join, for tables whose size scales with the corpus.

        If ``df`` may have hot keys, ``spread_by`` names the column used to salt them. Hot keys are detected from this
        table's ``count`` column (rows of ``df`` per key) if present, and otherwise by counting.
        """
        right_df = self.rows.hint("merge")
        key_counts = self.rows if "count" in self.rows.columns else None
        return (
            salted_join(df, right_df, on, spread_by, how, key_counts)
            if spread_by
            else df.join(right_df, list(on), how)
        )


def save(df: DataFrame) -> CheckpointedTable:
    """Checkpoint a DataFrame, measure its size, and clean up the upstream shuffle files, which are no longer needed."""
    checkpointed_df, n_rows, n_bytes = _checkpoint_with_size(df)
    return CheckpointedTable(
        checkpointed_df.coalesce(
            max(get_parallelism(df.sparkSession), n_bytes // PARTITION_BYTES)
        ),
        n_rows,
        n_bytes,
    )


def checkpoint_by_key(df: DataFrame, keys: Sequence[str]) -> CheckpointedTable:
    """Checkpoint like ``save``, but partition and sort by ``keys`` so a join on them shuffles only the other side.

    A checkpoint preserves partitioning and sort order only if it is planned with adaptive query execution disabled.
    """
    spark = df.sparkSession
    partitioned_df = spread(df, *keys).sortWithinPartitions(*keys)
    table = _checkpoint_with_size(
        bind_to_session(
            clone_session(spark, {"spark.sql.adaptive.enabled": "false"}),
            partitioned_df,
        )
    )
    return table._replace(rows=bind_to_session(spark, table.rows))


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Bind the DataFrame to a cloned session that limits Arrow batches sent to Python to ``BATCH_BYTES``.

    Spark's default 64 MB batches are buffered off-heap several times in both the JVM and Python, with no speedup here.
    """
    options = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    return bind_to_session(clone_session(df.sparkSession, options), df)


def _checkpoint_with_size(df: DataFrame) -> CheckpointedTable:
    observation = Observation()
    row_size_sql = " + ".join(
        _byte_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    metrics = F.expr("count(*) AS n_rows"), F.expr(
        f"coalesce(sum({_ROW_OVERHEAD_BYTES} + {row_size_sql}), 0) AS n_bytes"
    )
    checkpointed_df = checkpoint(
        bind_to_session(
            df.sparkSession, df.observe(observation, *metrics), "RemoveShuffleFiles"
        )
    )
    return CheckpointedTable(checkpointed_df, **observation.get)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | BinaryType():
            size_sql = f"octet_length({expr})"
        case ArrayType(elementType=NumericType()):
            size_sql = f"8L * array_size({expr})"
        case ArrayType(elementType=element):
            size_sql = f"aggregate({expr}, 0L, (total, item) -> total + {_byte_size_sql('item', element)})"
        case StructType():
            size_sql = " + ".join(
                _byte_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            )
        case _:
            return "8L"
    return f"8L + coalesce({size_sql}, 0)"
