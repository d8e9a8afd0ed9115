"""Strict parsing and serialization of JSON objects."""

import secrets
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)

from tickerloom.functions.evaluation import prevent_inlining
from tickerloom.schemas import to_ddl

# Randomized per process so that input text cannot forge the sentinel.
_END_SENTINEL = f"#end-{secrets.token_hex(16)}"


def with_json_object(
    df: DataFrame,
    output_col: str,
    text: Column,
    keys: Iterable[str],
    allow_nan: bool = True,
) -> DataFrame:
    """Add a struct with one variant per key, null unless ``text`` is exactly one JSON object.

    A missing key is SQL null and an explicit null is a variant null. Spark stops parsing after the
    first value, so the text is wrapped in an array that ends in a sentinel: any trailing content
    either fails to parse or displaces the sentinel.
    """
    schema = (
        f"array<struct<{to_ddl(dict.fromkeys([*keys, _END_SENTINEL], 'variant'))}>>"
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    wrapped = concat(lit("["), text, lit(f',{{"{_END_SENTINEL}":0}}]'))
    parsed = col(output_col)
    is_fully_parsed = (size(parsed) == 2) & get(parsed, 1)[_END_SENTINEL].isNotNull()
    return df.withColumn(
        output_col, prevent_inlining(from_json(wrapped, schema, options))
    ).withColumn(output_col, when(is_fully_parsed, get(parsed, 0)))


def has_value(value: Column) -> Column:
    """Return whether a JSON value is present and non-null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_list(value: Column) -> Column:
    """Return whether a JSON value is an array."""
    return value.try_cast("array<binary>").isNotNull()


def as_string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return when(_get_json_type(value) == "STRING", value.try_cast("string"))


def as_number(value: Column, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``; return null for non-numbers or on overflow."""
    return when(
        ~_get_json_type(value).isin("STRING", "BOOLEAN"), value.try_cast(data_type)
    )


def as_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer literal to bigint; return null for any other value."""
    return when(_get_json_type(value) == "BIGINT", value.try_cast("bigint"))


def to_json_object(*columns: str) -> Column:
    """Serialize columns as a JSON object, keeping nulls and leaving non-ASCII text unescaped."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def _get_json_type(value: Column) -> Column:
    """Return the SQL type name of a JSON value, or ``NESTED`` for an array or object.

    Inferring the full schema of a deeply nested value overflows the executor's stack.
    """
    is_object = value.try_cast("struct<any binary>").isNotNull()
    return when(is_list(value) | is_object, "NESTED").otherwise(
        schema_of_variant(value)
    )
