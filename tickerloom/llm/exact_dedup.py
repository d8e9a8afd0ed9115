"""Exact deduplication using content-defined chunking.

After whitespace is removed, a text is split wherever the preceding bytes meet a pseudo-random
condition, so a passage yields the same chunks in every text that contains it. Each task sends its
distinct chunks through a single shuffle, which compares them byte by byte to detect hash collisions
and assigns variant numbers to colliding chunks. Each text is then represented by its recipe, the
ordered list of its chunk ids, and equal recipes imply equal texts.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    decode,
    encode,
    explode,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.columns import temp_column_name, text_or_empty, remove_whitespace
from tickerloom.llm.sieve import split_by_bloom_filter
from tickerloom.llm.staging import materialize

# This encoding maps each byte to one character, so a regex can match raw bytes.
_BYTE_ENCODING = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for chunks of about ``min_bytes + 2 ** anchor_bytes`` bytes, up to ``max_bytes``.

    These settings, including ``hash``, affect performance but never the deduplication result.
    """

    min_bytes: int = 768
    max_bytes: int = 8192
    anchor_bytes: int = 8
    hash: Callable[[Column], Column] = xxhash64

    def split(self, text: Column) -> Column:
        """Split the text's UTF-8 bytes into an ordered array of chunks.

        Each anchor position accepts a random half of all byte values, and a chunk ends where all
        its trailing bytes match. This is a rolling hash with one bit per byte, written as a regex.
        Lead bytes of multi-byte characters always match, since a script may use only one of them.
        """
        positions = range(self.anchor_bytes)
        byte_sets = (
            random.Random(position).sample(range(256), 128) for position in positions
        )
        char_classes = (
            "".join(rf"\x{byte:02x}" for byte in byte_set) for byte_set in byte_sets
        )
        anchor = "".join(rf"[{char_class}\xc0-\xff]" for char_class in char_classes)
        prefix_range = (
            f"{self.min_bytes - self.anchor_bytes},{self.max_bytes - self.anchor_bytes}"
        )
        pattern = f"(?s).{{{prefix_range}}}?{anchor}|.{{1,{self.max_bytes}}}"
        chunks = regexp_extract_all(
            decode(text.cast("binary"), _BYTE_ENCODING), lit(pattern), 0
        )
        return transform(chunks, lambda chunk: encode(chunk, _BYTE_ENCODING))


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are compared and hashed with ASCII whitespace removed, so null, empty and whitespace-only
    texts form one group. Exactly one row per group is kept: the one with the most code points, with
    ties broken by lowest id (nulls last). Repeated rows are counted and returned once per
    occurrence. Other columns are not read.
    """
    annotated = _with_canonical_row(docs, chunking)
    return annotated.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((col("row") == col("keeper")) & (col("copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with only the input columns.

    Most rows without a duplicate are passed through without a shuffle.
    """
    key_col = temp_column_name()
    annotated = _with_canonical_row(docs, chunking).filter(col("group_size") > 1)
    duplicates = materialize(annotated.select("row.doc_id", "row", "keeper"))
    keys_to_drop = duplicates.filter(col("row") != col("keeper")).select(
        col("row").alias(key_col)
    )
    candidates, unique = split_by_bloom_filter(docs, duplicates, "doc_id")
    distinct_candidates = candidates.withColumn(key_col, _row_key()).dropDuplicates(
        [key_col]
    )
    return unique.union(
        distinct_candidates.join(keys_to_drop, key_col, "left_anti").drop(key_col)
    )


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Return ``recipe``, ``text_sha256``, ``length`` and ``copies`` for each distinct ``row``.

    Each chunk id in a recipe consists of the chunk's ``hash`` and a ``variant`` that resolves hash
    collisions. A text with no chunks has an empty recipe.
    """
    texts = docs.select(
        _row_key().alias("row"),
        length(text_or_empty()).alias("length"),
        remove_whitespace(text_or_empty()).alias("content"),
    )
    texts = texts.withColumn("text_sha256", sha2("content", 256))
    chunks = texts.select(
        "row",
        "length",
        "text_sha256",
        posexplode_outer(chunking.split(col("content"))).alias("place", "chunk"),
    ).withColumn("hash", chunking.hash(col("chunk")))
    with_variants = chunks.join(
        materialize(_find_hash_collisions(chunks)), ["hash", "chunk"], "left"
    )
    chunk_id = struct("hash", coalesce("variant", lit(0)).alias("variant"))
    entry = when(
        col("place").isNotNull(), struct("place", chunk_id.alias("identifier"))
    )
    return with_variants.groupBy("row", "length", "text_sha256").agg(
        sort_array(collect_set(entry))["identifier"].alias("recipe"),
        count_if(coalesce("place", lit(0)) == 0).alias("copies"),
    )


def _row_key() -> Column:
    """Build a composite key that distinguishes rows even when ids are null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Assign variants to distinct chunks that share a hash. The result is almost always empty."""
    chunks_by_hash = chunks.groupBy("hash").agg(collect_set("chunk").alias("chunks"))
    collisions = chunks_by_hash.filter(size("chunks") > 1)
    return collisions.select(
        "hash", posexplode(sort_array("chunks")).alias("variant", "chunk")
    )


def _with_canonical_row(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    """Return each recipe with its duplicate group's canonical row (``keeper``) and ``group_size``."""
    recipes = materialize(build_chunk_recipes(docs, chunking))
    sort_key = struct(-col("length"), col("row.doc_id").isNull(), "row")
    groups = recipes.groupBy("recipe").agg(
        F.min(sort_key)["row"].alias("keeper"), F.sum("copies").alias("group_size")
    )
    return recipes.join(materialize(groups), "recipe", "left")
