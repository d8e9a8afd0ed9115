"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    replace,
    shiftrightunsigned,
    size,
    split,
    transform,
    xxhash64,
)

# Word delimiters. In Spark regular expressions, \s matches exactly these characters.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes converted to the replacement character."""
    return make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    """Return ``text_or_empty`` cast to binary."""
    return text_or_empty().cast("binary")


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, r"\s"), "")


def word_count(text: Column) -> Column:
    """Count the words returned by ``split_on_whitespace``."""
    return size(split_on_whitespace(text)).cast("long")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from ``text``."""
    return reduce(lambda acc, char: replace(acc, lit(char)), ASCII_WHITESPACE, text)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns, replacing any with the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
