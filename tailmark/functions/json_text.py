"""Extract JSON from free text, validate it strictly and read typed fields."""

import json
import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tailmark.functions.numbers import as_column, finite

_FENCE = "```"
_JSON_FENCE = "```json"


def extract_json_candidate(text: Column | str) -> Column:
    """Extract the substring expected to be JSON, or return null if there is none.

    Use the first fenced code block, preferring one tagged as JSON, and fall back to the outermost braces.
    """
    text = as_column(text)

    def extract_fenced_block(fence: str) -> Column:
        return F.substring_index(
            F.substr(text, F.instr(text, fence) + len(fence)), _FENCE, 1
        )

    candidate = (
        F.when(text.contains(_JSON_FENCE), extract_fenced_block(_JSON_FENCE))
        .when(text.contains(_FENCE), extract_fenced_block(_FENCE))
        .otherwise(F.regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1))
    )
    return F.nullif(F.btrim(candidate, F.lit(" \t\r\n")), F.lit(""))


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON number")


def _parse_finite_float(text: str) -> float | None:
    value = float(text)
    return value if math.isfinite(value) else None


def _parse_object(text: str) -> tuple[dict | None, str | None]:
    try:
        value = json.loads(
            text,
            parse_constant=_reject_constant,
            parse_float=_parse_finite_float,
            parse_int=_parse_finite_float,
        )
    except (ValueError, RecursionError) as error:
        return None, str(error)
    return (
        (value, None)
        if isinstance(value, dict)
        else (None, "the JSON value is not an object")
    )


def _get_parse_error(text: str) -> str | None:
    return _parse_object(text)[1]


def _normalize_json(text: str) -> str | None:
    value, error = _parse_object(text)
    return None if error else json.dumps(value)


def _parse_json_native(text: Column) -> Column:
    """Parse a strict JSON object with unique keys into a variant using Spark. Return null for any other input.

    Spark ignores content after the first value. To detect it, the input is wrapped as ``[text, hash]``: the hash is
    parsed as the second element only if there is no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "long") == sentinel,
    )
    return F.when(
        F.ltrim(text, F.lit(" \t\r\n")).startswith("{"),
        F.variant_get(F.get(validated, 0), "$[0]", "variant"),
    )


def _apply_python_fallback(
    function: Callable[[str], str | None], text: Column
) -> Column:
    """Apply a Python UDF only to text Spark cannot parse, as Spark rejects duplicate keys and gives no error detail."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.array(map(function, texts.drop_null().to_pylist()), pa.string())
        return pc.replace_with_mask(
            pa.nulls(len(texts), pa.string()), texts.is_valid(), results
        )

    return F.arrow_udf(apply, "string")(F.when(_parse_json_native(text).isNull(), text))


def json_error(text: Column | str) -> Column:
    """Return the validation error message, or null if the text is exactly one strict JSON object."""
    return F.when(F.isnull(text), "no JSON found").otherwise(
        _apply_python_fallback(_get_parse_error, as_column(text))
    )


def parse_json_object(text: Column | str) -> Column:
    """Parse a single strict JSON object into a variant, or return null. Duplicate keys keep the last value."""
    return F.coalesce(
        F.try_parse_json(_apply_python_fallback(_normalize_json, as_column(text))),
        _parse_json_native(as_column(text)),
    )


def get_string_field(value: Column | str, path: Column | str) -> Column:
    """Return the variant field at ``path`` if it is a JSON string, otherwise null."""
    field = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def get_number_field(value: Column | str, path: Column | str) -> Column:
    """Return the variant field at ``path`` if it is a JSON number, otherwise null."""
    field = F.try_variant_get(value, path, "variant")
    return F.when(
        F.schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        finite(field.try_cast("double")),
    )


def get_array_field(value: Column | str, path: Column | str) -> Column:
    """Return the variant field at ``path`` as an array of variants if it is a JSON array, otherwise null."""
    return F.try_variant_get(value, path, "array<variant>")
