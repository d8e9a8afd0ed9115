"""Column expressions for strings and arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def first_word(text: Column) -> Column:
    """Return the first token delimited by Unicode whitespace, including any punctuation."""
    return regexp_extract(text, r"\P{IsWhite_Space}+", 0)


def is_non_blank(text: Column) -> Column:
    """Return whether the text contains anything other than Unicode whitespace."""
    return text.rlike(r"\P{IsWhite_Space}")


def is_alphanumeric(character: Column) -> Column:
    """Return whether a character is a Unicode letter or digit; false for the empty string."""
    return character.rlike(r"[\p{L}\p{N}]")


def distinct_elements(strings: Column) -> Column:
    """Return the distinct non-null elements of a string array, treating a null array as empty."""
    return array_distinct(
        array_compact(coalesce(strings, array().cast("array<string>")))
    )


def lower_each(strings: Column) -> Column:
    """Lowercase each element of a string array."""
    return transform(strings, lambda text: lower(text))


def extract_words(text: Column | str) -> Column:
    """Strip HTML tags and entities, then tokenize the text into lowercase alphabetic words."""
    plain_text = regexp_replace(
        null_to_empty(text), r"</?[a-zA-Z][^<>]*+>|&#?\w++;", " "
    )
    return regexp_extract_all(lower(plain_text), lit(r"\p{L}+"), 0)
