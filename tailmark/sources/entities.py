"""Single entry point for loading instruments, portfolios and positions from flat files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailmark.functions.text import blank_as_null, quoted
from tailmark.sources.files import read_with_headers
from tailmark.sources.tables import require_columns

# Column name -> allowed value or values.
Filters = Mapping[str, object]


@dataclass(frozen=True)
class Entity:
    """An entity's schema: field types, optional fields and source header aliases."""

    types: Mapping[str, str]
    optional: Sequence[str] = ()
    headers: Mapping[str, str] = field(default_factory=dict)

    def declared_schema(self) -> str:
        types = {
            **self.types,
            **{header: self.types[name] for header, name in self.headers.items()},
        }
        return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())

    def conform(self, df: DataFrame, source_name: str = "The input") -> DataFrame:
        """Rename and cast columns to match the schema and drop extras. Raise if a required column is missing."""
        df = df.withColumnsRenamed(dict(self.headers))
        require_columns(
            df, [name for name in self.types if name not in self.optional], source_name
        )

        def cast_column(name: str, dtype: str) -> Column:
            column = (F.col(name) if name in df.columns else F.lit(None)).cast(dtype)
            return blank_as_null(column) if dtype == "string" else column

        return df.select(
            [cast_column(name, dtype).alias(name) for name, dtype in self.types.items()]
        )


ENTITIES = {
    "instrument": Entity(
        {"symbol": "string", "security_name": "string"},
        headers={"Symbol": "symbol", "Security Name": "security_name"},
    ),
    "portfolio": Entity(
        {"cik": "string", "name": "string"},
        headers={"company_name": "name", "companyName": "name"},
    ),
    "position": Entity(
        {
            "cik": "string",
            "ticker": "string",
            "shares": "double",
            "price": "double",
            "weight": "double",
        },
        optional=("shares", "price"),
    ),
}


def allowed_values(values: object) -> list[str]:
    """Normalize a filter's values to a list of strings. A scalar becomes a single-element list."""
    return [
        str(value)
        for value in (values if isinstance(values, list | tuple | set) else [values])
    ]


def apply_filters(df: DataFrame, filters: Filters | None) -> DataFrame:
    """Return the rows matching every filter, compared as strings. Filters on missing columns are ignored."""
    for name, values in (filters or {}).items():
        if name in df.columns:
            df = df.filter(
                F.col(quoted(name)).cast("string").isin(allowed_values(values))
            )
    return df


def load_entity(
    spark: SparkSession,
    entity: str,
    fmt: str,
    path: str,
    filters: Filters | None = None,
) -> DataFrame:
    """Load an entity from CSV or Parquet. Filters use the source column names, before renaming."""
    if entity not in ENTITIES:
        raise ValueError(
            f"Unknown entity {entity!r}; choose from {', '.join(ENTITIES)}."
        )
    df = read_with_headers(spark, path, fmt, ENTITIES[entity].declared_schema())
    return ENTITIES[entity].conform(
        apply_filters(df, filters), f"The {entity} file {path}"
    )
