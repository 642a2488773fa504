"""Full value-at-risk results as nested JSON records, one per filer and confidence level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.operators.attribution import attribute
from tailmark.operators.scenarios import Scenarios
from tailmark.operators.var import value_at_risk
from tailmark.sources.files import create_reader

_SCALAR_FIELDS = ("ci", "var", "es", "var_index")

# marginal_var is read as raw JSON because some writers emit it as a nested array.
_RECORD_SCHEMA = (
    "cik string, ci double, var double, es double, var_index int, tail_indexes array<int>, "
    "tickers array<string>, marginal_var string, incremental_var array<double>"
)


def build_var_records(scenarios: Scenarios, levels: Sequence[float]) -> DataFrame:
    """Build VaR records for all portfolios. Tail indexes are ordered worst first, and position arrays by ticker.

    Each record is a single row regardless of portfolio size, so row size is bounded by the number of securities.
    """
    keys = [*scenarios.keys, "ci"]
    summary = value_at_risk(scenarios, levels).selectExpr(
        *keys, "var", "es", "var_index", "tail.date_index AS tail_indexes"
    )
    sorted_positions = F.expr(
        "sort_array(collect_list(struct(ticker, marginal_var, incremental_var))) AS positions"
    )
    return summary.join(
        attribute(scenarios, levels).groupBy(*keys).agg(sorted_positions), keys, "left"
    ).selectExpr(
        *summary.columns,
        "coalesce(positions.ticker, array()) AS tickers",
        "coalesce(positions.marginal_var, array()) AS marginal_var",
        "coalesce(positions.incremental_var, array()) AS incremental_var",
    )


def read_var_records(spark: SparkSession, path: str) -> DataFrame:
    """Read VaR records from JSON Lines, flattening ``marginal_var`` if it was written as a nested array."""
    raw_json = F.col("marginal_var")
    flattened = F.flatten(F.from_json(raw_json, "array<array<double>>"))
    marginal_var = F.when(raw_json.rlike(r"^\[\s*\["), flattened).otherwise(
        F.from_json(raw_json, "array<double>")
    )
    records = (
        create_reader(spark, "json", mode="FAILFAST").schema(_RECORD_SCHEMA).load(path)
    )
    return records.withColumn("marginal_var", marginal_var)


def flatten_var_records(records: DataFrame) -> DataFrame:
    """Explode records to one row per numeric value: cik, ci, field_name, slot (zero-based index) and figure."""
    map_entries = [
        *(f"'{name}', array(double({name}))" for name in _SCALAR_FIELDS),
        "'tail_indexes', CAST(tail_indexes AS array<double>)",
        "'marginal_var', marginal_var",
        "'incremental_var', incremental_var",
    ]
    fields = records.selectExpr(
        "cik", "ci", f"explode(map({', '.join(map_entries)})) AS (field_name, list)"
    )
    return fields.selectExpr(
        "cik", "ci", "field_name", "posexplode(list) AS (slot, figure)"
    )
