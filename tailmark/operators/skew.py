"""Skew-aware joins and rankings that stay parallel when one key has a large share of the rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tailmark.functions.text import quoted
from tailmark.runtime import checkpoint, get_parallelism

MAX_BROADCAST_BYTES = 64 * 2**20

# Maximum number of keys to salt. Any remaining key has less than 0.1% of the rows.
HOT_KEYS = 1000
ROWS_PER_SALT = 5000

# Groups known to have at most this many rows are ranked in a single task.
WINDOW_ROWS = 100_000

_LENGTHS = {
    "string": "octet_length({0})",
    "binary": "octet_length({0})",
    "array<double>": "8L * array_size({0})",
    "array<string>": "16L * array_size({0}) + octet_length(concat_ws('', {0}))",
}


class JoinSide(NamedTuple):
    """A table prepared for a join, and whether it will be broadcast."""

    table: DataFrame
    is_small: bool
    n_bytes: int | None = None

    @classmethod
    def of(cls, table: DataFrame) -> "JoinSide":
        """Broadcast if Spark's size estimate is within the threshold. Otherwise measure, since estimates run high."""
        threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
        if threshold < 0:
            return cls(table, False)
        estimated_bytes = (
            table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return (
            cls(F.broadcast(table), True)
            if estimated_bytes <= threshold
            else cls.measured(table)
        )

    @classmethod
    def measured(cls, table: DataFrame) -> "JoinSide":
        """Checkpoint a table of numbers, strings and arrays of those, and broadcast it if its measured size allows."""
        table = checkpoint(table)
        size_exprs = [
            f"8L + coalesce({_LENGTHS.get(dtype, '0').format(quoted(name))}, 0)"
            for name, dtype in table.dtypes
        ]
        [(n_bytes,)] = table.selectExpr(
            f"coalesce(sum({' + '.join(size_exprs)}), 0)"
        ).collect()
        is_small = (
            n_bytes <= MAX_BROADCAST_BYTES
            and table.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
        )
        return cls(table.hint("broadcast" if is_small else "merge"), is_small, n_bytes)


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame | JoinSide,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table that has few rows per key.

    A small table is broadcast. Otherwise hot keys are salted using ``spread_by``, a column that varies
    within each key, and only the table rows for those keys are replicated. Detecting hot keys takes
    an extra scan, so ``rows`` is checkpointed first if it is ``costly`` to compute.
    """
    keys = list(on)
    table, is_small, _ = table if isinstance(table, JoinSide) else JoinSide.of(table)
    if is_small:
        return rows.join(table, keys, how)
    return salted_join(
        checkpoint(rows) if costly else rows, table, keys, spread_by, how
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join with hot keys salted. ``counts`` optionally supplies the per-key ``count`` of ``rows``."""
    n_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT),
        F.lit(4 * get_parallelism(rows.sparkSession)),
    )
    hot_keys = (rows.groupBy(*keys).count() if counts is None else counts).filter(
        f"count > {ROWS_PER_SALT}"
    )
    hot_keys = hot_keys.orderBy(F.desc("count"), *keys).limit(HOT_KEYS)
    hot_keys = F.broadcast(
        checkpoint(
            hot_keys.select(F.struct(*keys).alias("_hot_key"), n_salts.alias("_salts"))
        )
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        """Add ``_salt``. Keys are compared as structs so that null keys can be salted too."""
        joined = df.withColumn("_hot_key", F.struct(*keys)).join(
            hot_keys, "_hot_key", "left"
        )
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_hot_key", "_salts")

    salted_rows = with_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    replicated_table = with_salt(
        table, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def top_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(f"place <= {n}")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    largest_group: int | None = None,
) -> DataFrame:
    """Add ``place``, a 1-based row number within each group.

    Unless ``largest_group`` shows that all groups are small, the rows are range-partitioned. Each
    partition numbers its own rows, offset by the group's row count in earlier partitions.
    A tiebreaker ID lets tied rows span partitions, and is checkpointed to stay stable across retries.
    """
    if largest_group is not None and largest_group <= WINDOW_ROWS:
        return rows.withColumn(
            "place",
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("long"),
        )
    with_tiebreaker = checkpoint(
        rows.withColumn("_copy", F.monotonically_increasing_id())
    )
    sort_cols = [*keys, *order_by, "_copy"]
    partitioned = checkpoint(
        with_tiebreaker.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
        .drop("_copy")
    )
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last")
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = partition_stats.select(
        *keys, "_range", (cumulative_count - F.col("_last")).alias("_shift")
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *rows.columns, F.expr("_row + _shift AS place")
    )
