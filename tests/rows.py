"""Helpers for building small test DataFrames and collecting results as Python values."""

import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def day(number: int) -> datetime.date:
    return datetime.date(2025, 1, 1) + datetime.timedelta(int(number))


def day_timestamp(number: int) -> datetime.datetime:
    return datetime.datetime.combine(day(number), datetime.time())


def write_files(root: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def list_data_files(directory: Path) -> set[Path]:
    """Return the Spark part files under a directory. Every write generates new file names."""
    return set(directory.rglob("part-*"))


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def bars(spark: SparkSession, **closes) -> DataFrame:
    """Build daily bars from each ticker's close prices on consecutive days."""
    rows = [
        (ticker, day(t), close)
        for ticker, series in closes.items()
        for t, close in enumerate(series)
    ]
    schema = "bar_id bigint, ticker string, trade_date date, close_price double"
    return create_df(spark, schema, [(bar_id, *row) for bar_id, row in enumerate(rows)])


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def collect_as_dict(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its column value, or to a tuple if several columns are given."""
    return {
        row[0]: row[1:] if len(columns) > 1 else row[1]
        for row in df.select(key, *columns).collect()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
