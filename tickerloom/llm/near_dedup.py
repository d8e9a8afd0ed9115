"""Near-duplicate document detection using HyperMinHash.

1. Compute a 512-byte sketch per text. Texts with an identical band of registers share an LSH
   bucket.
2. Within each bucket, link texts whose collision-corrected Jaccard estimate reaches the threshold
   minus a tolerance. These edges define the candidate groups.
3. Fetch the texts of candidates only. Within each group, verify edges against the full shingle
   sets, and return the connected components of the verified edges.

With the default bands, the false negative rate is a few per million at a similarity of exactly 0.8,
and far lower for more similar pairs. No step enumerates all pairs or caps the bucket size.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tickerloom.llm.columns import with_struct_fields, temp_column_name, text_bytes
from tickerloom.llm.group_links import BlockingSettings, find_spanning_edges
from tickerloom.llm.hyperminhash import (
    NUM_BUCKETS,
    REGISTER_DTYPE,
    estimated_jaccard_at_least,
    build_sketch,
)
from tickerloom.llm.shingles import shingle_set
from tickerloom.llm.sieve import split_by_bloom_filter
from tickerloom.llm.staging import Materializer, materialize, working_tables
from tickerloom.llm.tasks import map_rows
from tickerloom.operators.components import connected_components

# A text adds one extra member's worth of load to its block per this many bytes.
_BYTES_PER_LOAD = 8192

Test = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their ``width``-word shingles have at least ``percent`` Jaccard similarity.

    Each LSH band has ``band_registers`` registers; use fewer for a threshold well below 80. A pair
    stays a candidate if its estimate is at most ``tolerance`` standard errors below the threshold.
    """

    width: int = 5
    percent: int = 80
    band_registers: int = 6
    tolerance: float = 5.0

    def summarise(self, text: bytes) -> tuple[int, bytes | None]:
        """Return a text's shingle count and sketch. The sketch is None if there are no shingles."""
        shingles = shingle_set(text, self.width)
        return len(shingles), (
            build_sketch(shingles).tobytes() if len(shingles) else None
        )

    def by_estimate(self, summaries: Sequence[dict]) -> Test:
        """Build an approximate similarity predicate from sketches, favouring recall."""
        sizes = np.array([summary["n_shingles"] for summary in summaries])
        packed = b"".join(summary["sketch"] for summary in summaries)
        registers = np.frombuffer(packed, REGISTER_DTYPE).reshape(-1, NUM_BUCKETS)
        threshold = self.percent / 100
        min_estimate = threshold - self.tolerance * math.sqrt(
            threshold * (1 - threshold) / NUM_BUCKETS
        )
        return lambda index, other_indices: estimated_jaccard_at_least(
            min_estimate,
            registers[index],
            sizes[index],
            registers[other_indices],
            sizes[other_indices],
        )

    def exactly(self, texts: Sequence[bytes]) -> Test:
        """Build an exact similarity predicate from the full sets of 64-bit shingle hashes."""
        shingle_sets = [shingle_set(text, self.width) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = sizes.cumsum() - sizes
        vocabulary, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )

        def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
            is_present = np.zeros(len(vocabulary), bool)
            is_present[shingle_ids[starts[index] : starts[index] + sizes[index]]] = True
            n_shared = np.add.reduceat(is_present[shingle_ids], starts, dtype=np.int64)[
                other_indices
            ]
            return 100 * n_shared >= self.percent * (
                sizes[index] + sizes[other_indices] - n_shared
            )

        return is_similar


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingSettings = BlockingSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. Each connected component is identified
    by its minimum id, and that document is kept. A null or blank text has no shingles and no
    matches. Rows with the same id count as one document that can match through any of their texts,
    and all of them are returned. A row with a null id has no matches and is kept. Other columns are
    not read.
    """
    with working_tables(docs.sparkSession) as stage:
        sketches = stage(_build_sketches(docs, similarity))
        roots = _find_component_roots(docs, sketches, similarity, blocking, stage)
        with_roots = sketches.join(roots, col("doc_id") == col("node"), "left")
        component_id = coalesce("root", "doc_id")
        exploded = with_roots.withColumn("copy", explode(sequence(lit(1), "copies")))
        is_kept = component_id.eqNullSafe(col("doc_id")).alias("kept")
        return materialize(
            exploded.select(
                "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingSettings = BlockingSettings(),
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving the input schema."""
    join_key = temp_column_name()
    with working_tables(docs.sparkSession) as stage:
        roots = _find_component_roots(
            docs, stage(_build_sketches(docs, similarity)), similarity, blocking, stage
        )
        duplicate_ids = materialize(roots.select(col("node").alias("doc_id")))
    candidates, non_duplicates = split_by_bloom_filter(docs, duplicate_ids, "doc_id")
    is_duplicate = col("doc_id") == col(join_key)
    return non_duplicates.union(
        candidates.join(duplicate_ids.toDF(join_key), is_duplicate, "left_anti")
    )


def _build_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    summary = map_rows(
        lambda: similarity.summarise, "n_shingles long, sketch binary", text_bytes()
    )
    sketches = with_struct_fields(docs.select("doc_id", "text"), summary)
    return sketches.groupBy("doc_id", "n_shingles", "sketch").agg(
        count("*").alias("copies")
    )


def _find_component_roots(
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingSettings,
    stage: Materializer,
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum id in its connected component."""
    nodes = sketches.withColumnRenamed("doc_id", "node").dropna()
    summaries = nodes.select("node", struct("n_shingles", "sketch").alias("payload"))
    buckets = stage(_find_candidate_buckets(nodes, similarity.band_registers, stage))
    candidate_edges = find_spanning_edges(
        buckets, summaries, similarity.by_estimate, blocking, stage
    )

    components = connected_components(candidate_edges)
    groups = components.select(
        components.root.alias("group"), explode(array(*components)).alias("node")
    )
    texts = docs.select(col("doc_id").alias("node"), text_bytes().alias("payload"))
    texts = texts.filter(col("payload").cast("string").rlike(r"\S"))
    groups = stage(groups.distinct())
    candidates, _ = split_by_bloom_filter(texts, groups, "node")
    texts = stage(candidates.join(groups, "node").distinct())
    load = 1 + floor(F.sum(length("payload")) / _BYTES_PER_LOAD)
    members = texts.groupBy("group", "node").agg(load.alias("load"))
    verified_edges = find_spanning_edges(
        members, texts.drop("group"), similarity.exactly, blocking, stage
    )
    return connected_components(verified_edges)


def _find_candidate_buckets(
    nodes: DataFrame, band_registers: int, stage: Materializer
) -> DataFrame:
    """Return the members of non-singleton LSH buckets, deduplicating buckets by membership."""
    band_bytes = band_registers * REGISTER_DTYPE.itemsize
    band_keys = (
        xxhash64(lit(band), substring("sketch", band * band_bytes + 1, band_bytes))
        for band in range(NUM_BUCKETS // band_registers)
    )
    fingerprinted = nodes.withColumn("mark", xxhash64("node", "n_shingles", "sketch"))
    bands = fingerprinted.select(
        "node", "mark", explode(array(*band_keys)).alias("group")
    )
    buckets = bands.groupBy("group").agg(
        count("*").alias("n"), bit_xor("mark").alias("marks")
    )
    shared_buckets = buckets.filter(col("n") > 1)
    distinct_buckets = shared_buckets.groupBy("n", "marks").agg(
        F.min("group").alias("group")
    )
    members = bands.join(stage(distinct_buckets.select("group")), "group", "left_semi")
    return members.select("group", "node", lit(1).alias("load")).distinct()
