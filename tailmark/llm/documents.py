"""Document keys and key-based filtering for DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tailmark.llm.saved import save

# Non-null composite key that identifies a document and defines the sort order.
KEY = ["doc_order", "doc_digest"]
KEY_SCHEMA = "doc_order long, doc_digest int"

_MAX_LONG = 2**63 - 1


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode: nulls become empty strings, and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Compute the ``KEY`` columns and select them along with the given columns."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG))
    digest = F.hash(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(order.alias("doc_order"), digest.alias("doc_digest"), *columns)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``KEY`` and a ``row`` struct of all input columns, which avoids name collisions with internal columns."""
    return select_with_key(docs, F.struct("*").alias("row"))


def exclude_by_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``KEY``."""
    return (
        save(rejected.select(*KEY))
        .attach(pack_rows(docs), KEY, "left_anti")
        .select("row.*")
    )
