"""A substring join implemented with equi-joins, for when both sides are large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    least,
    left,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
)

from tickerloom.functions.text import is_alphanumeric
from tickerloom.operators.keyed import aggregate_by_key
from tickerloom.session import materialize

_ANCHOR_CHARS = 4
_CHUNK_CHARS = 128
# Broadcast threshold for the anchor index, in total (prefix, pattern length) pairs.
_MAX_BROADCAST_LENGTHS = 500_000


def contains_join(
    texts: DataFrame, text: str, patterns: DataFrame, pattern: str
) -> DataFrame:
    """Join each row of ``texts`` to every distinct non-empty pattern that its text contains.

    ``whole_word`` is true if at least one occurrence has no adjacent alphanumeric character.

    The prefixes (anchors) at each position are joined to an index of pattern lengths, and the
    substrings of those lengths are then semi-joined to the patterns. Cost scales with text length
    rather than pattern count, even if many patterns share a prefix.

    Spark estimates the exploded positions to be no larger than the input texts and would broadcast
    them, so every join here has an explicit strategy hint.
    """
    anchors = _build_anchor_index(patterns, pattern)
    texts = materialize(texts.withColumn("_text_id", monotonically_increasing_id()))
    chunk = col("_piece")
    start = col("_start")
    length = col("_length")
    remaining_chars = F.length(chunk) - start + 1
    is_whole_word = ~is_alphanumeric(
        concat(substring(chunk, start - 1, 1), substring(chunk, start + length, 1))
    )
    matches = (
        _explode_positions(texts, text, patterns.select(F.max(F.length(pattern))))
        .withColumn(
            "_width",
            explode(sequence(lit(1), least(remaining_chars, lit(_ANCHOR_CHARS)))),
        )
        .join(anchors, chunk.substr(start, col("_width")) == col("_anchor"))
        .withColumn("_length", explode("_lengths"))
        .filter(length <= remaining_chars)
        .select(
            "_text_id",
            chunk.substr(start, length).alias(pattern),
            is_whole_word.alias("_whole"),
        )
        .join(patterns.select(pattern).hint("shuffle_hash"), pattern, "left_semi")
        .groupBy("_text_id", pattern)
        .agg(bool_or("_whole").alias("whole_word"))
    )
    return texts.join(matches.hint("merge"), "_text_id").drop("_text_id")


def _build_anchor_index(patterns: DataFrame, pattern: str) -> DataFrame:
    """Index pattern ``_lengths`` by prefix (``_anchor``), with a broadcast hint if small enough."""
    prefixes = patterns.withColumn("_anchor", left(pattern, lit(_ANCHOR_CHARS)))
    anchors = aggregate_by_key(
        prefixes, ["_anchor"], collect_set(F.length(pattern)).alias("_lengths")
    )
    can_broadcast = (
        anchors.select(explode("_lengths")).count() <= _MAX_BROADCAST_LENGTHS
    )
    return anchors.hint("broadcast" if can_broadcast else "shuffle_hash")


def _explode_positions(
    texts: DataFrame, text: str, max_pattern_length: DataFrame
) -> DataFrame:
    """Explode each text into one row per position: a ``_start`` index into a chunk (``_piece``).

    Chunks include one leading character and overlap by the maximum pattern length. This preserves
    every match and its adjacent characters without copying the full text for each position.
    """
    offsets = sequence(lit(1), F.length(text), lit(_CHUNK_CHARS))
    padded = concat(lit(" "), text)
    chunk = padded.substr(
        col("_offset"), max_pattern_length.scalar() + _CHUNK_CHARS + 1
    )
    start_positions = sequence(lit(2), least(F.length("_piece"), lit(_CHUNK_CHARS + 1)))
    return (
        texts.filter(F.length(text) > 0)
        .withColumn("_offset", explode(offsets))
        .select("_text_id", chunk.alias("_piece"))
        .withColumn("_start", explode(start_positions))
    )
