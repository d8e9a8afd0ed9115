"""Tiled verification of query texts against all earlier sources that contain their probe shingles.

Queries are clustered by the first document containing their most frequent probe (the ``crowd``
column), as they mostly need the same sources. Each cluster is split into blocks, and each block's
sources into parts. A tile is a (block, part) pair; its task holds the block in memory and streams
the sources. Query-source pairs are never materialized as a table, and a text is shuffled once per
tile instead of once per pair. The clustering never affects which texts are compared.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickerloom.llm.alignment import (
    BLOCK_WORDS,
    PASSAGE_SCHEMA,
    Candidates,
    Passage,
    PassageSettings,
    PassageVerifier,
    find_candidate_spans,
    merge_passages,
)
from tickerloom.llm.columns import text_bytes
from tickerloom.llm.ranges import (
    lengths_to_offsets,
    distinct,
    batch_slices,
    expand_ranges,
)
from tickerloom.llm.shingles import concat_word_hashes
from tickerloom.llm.staging import Materializer, with_hash_joins
from tickerloom.llm.tasks import number_lists, run_bounds
from tickerloom.operators.batches import small_batches
from tickerloom.operators.keyed import aggregate_by_key
from tickerloom.session import get_shuffle_partitions

# Target tile size, in bytes of query text and in number of sources.
_TILE_BYTES = 2**18
_TILE_SOURCES = 128
# Approximate number of windows a task compares per batch.
_WINDOWS_PER_BATCH = 2**15
# Most tiles are tiny, so they are bundled for verification until they reach this many bytes of text.
_BUNDLE_BYTES = 2**18
# Maximum number of passages per output batch.
_PASSAGES_PER_BATCH = 2**12

_BLOCK_KEYS = ["crowd", "block"]
_TILE_KEYS = [*_BLOCK_KEYS, "part"]


class _TileChunk(NamedTuple):
    """All query rows of a tile (``askers``) and one batch of its source rows."""

    tile: list[int]
    askers: pa.RecordBatch
    sources: pa.RecordBatch


def build_text_records(
    texts: DataFrame, windows: DataFrame, held: DataFrame
) -> DataFrame:
    """Join each text to the probes it contains (``held``), ``is_open`` and its ordered windows."""
    doc_features = windows.join(held, "doc_id").dropDuplicates(["doc_id"])
    return texts.join(doc_features, "doc_id").select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        text_bytes().alias("text"),
        length(text_bytes()).alias("size"),
        "held",
        "is_open",
        "windows.first",
        "windows.last",
        "windows.signature",
    )


def verify_in_tiles(
    records: DataFrame,
    query_probes: DataFrame,
    postings: DataFrame,
    settings: PassageSettings,
    stage: Materializer,
) -> DataFrame:
    """Return each ``passage`` verified against an earlier source containing one of a text's probes."""
    stage = with_hash_joins(stage)
    members = stage(
        _build_tile_members(
            _assign_query_blocks(records, query_probes, postings, stage),
            postings,
            stage,
        )
    )
    role_columns = {"is_source": isnull("probes"), "probes": coalesce("probes", "held")}
    rows = (
        records.join(members, "doc_id").withColumns(role_columns).drop("held", "size")
    )
    # Tiles are compute-heavy for their size, so Spark must not coalesce small partitions.
    partitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *_TILE_KEYS
    )
    schema = DataType.fromDDL(f"doc_id long, text_hash long, passage {PASSAGE_SCHEMA}")
    sorted_rows = partitioned.sortWithinPartitions(
        *_TILE_KEYS, "is_source", "doc_id", "text_hash"
    )
    return sorted_rows.mapInArrow(
        partial(_verify_tiles, settings, to_arrow_type(schema)), schema
    )


def _assign_query_blocks(
    records: DataFrame,
    query_probes: DataFrame,
    postings: DataFrame,
    stage: Materializer,
) -> DataFrame:
    """Assign a ``crowd`` and ``block`` to each document with ``probes`` found in an earlier one."""
    shingle_stats = struct(
        count("*").alias("holders"), F.min("source_id").alias("first")
    )
    queries = (
        query_probes.join(
            aggregate_by_key(postings, ["shingle"], shingle_stats.alias("crowd")),
            "shingle",
        )
        .where(col("crowd.first") < col("doc_id"))
        .groupBy("doc_id")
        .agg(
            F.max("crowd")["first"].alias("crowd"),
            collect_set("shingle").alias("probes"),
        )
    )
    sizes = records.groupBy("doc_id").agg(F.sum("size").alias("size"))
    queries = stage(queries.join(sizes, "doc_id"))
    block_counts = aggregate_by_key(
        queries, ["crowd"], ceil(F.sum("size") / _TILE_BYTES).alias("blocks")
    )
    block = pmod(xxhash64("doc_id"), "blocks").alias("block")
    return queries.join(block_counts, "crowd").select(
        "crowd", block, "doc_id", "probes"
    )


def _build_tile_members(
    queries: DataFrame, postings: DataFrame, stage: Materializer
) -> DataFrame:
    """Return the documents in each tile. Source rows have null ``probes``."""
    query_probes = queries.withColumn("shingle", explode("probes"))
    block_probes = aggregate_by_key(
        query_probes, [*_BLOCK_KEYS, "shingle"], F.max("doc_id").alias("latest")
    )
    sources = block_probes.join(postings, "shingle").where(
        col("source_id") < col("latest")
    )
    sources = stage(
        sources.select(*_BLOCK_KEYS, col("source_id").alias("doc_id")).distinct()
    )
    part_counts = aggregate_by_key(
        sources, _BLOCK_KEYS, ceil(count("*") / _TILE_SOURCES).alias("parts")
    )
    source_part = array(pmod(xxhash64("doc_id"), "parts"))
    assigned_parts = when(isnull("probes"), source_part).otherwise(
        sequence(lit(0), col("parts") - 1)
    )
    members = queries.unionByName(sources, allowMissingColumns=True).join(
        part_counts, _BLOCK_KEYS
    )
    return members.withColumn("part", explode(assigned_parts)).drop("parts")


def _verify_tiles(
    settings: PassageSettings, shape: pa.StructType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        result
        for bundle in _bundle_tile_chunks(batches)
        for result in _verify_bundle(settings, bundle)
    )
    rows = _outermost_per_tile(results)
    while batch_rows := list(islice(rows, _PASSAGES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, shape))


def _outermost_per_tile(results: Iterator[tuple]) -> Iterator[tuple]:
    for _, group in groupby(results, itemgetter(0)):
        merged: dict[tuple, list[Passage]] = {}
        for _, key, spans in group:
            merged[key] = (
                merge_passages(merged[key] + spans) if key in merged else spans
            )
        yield from ((*key, span) for key, spans in merged.items() for span in spans)


def _bundle_tile_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[_TileChunk]]:
    bundle, n_bytes = [], 0
    for chunk in _iter_tile_chunks(batches):
        bundle.append(chunk)
        n_bytes += chunk.askers["text"].nbytes + chunk.sources["text"].nbytes
        if n_bytes >= _BUNDLE_BYTES:
            yield bundle
            bundle, n_bytes = [], 0
    if bundle:
        yield bundle


def _iter_tile_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileChunk]:
    for (*tile, is_source), group in groupby(
        _split_by_tile_side(batches), itemgetter(0)
    ):
        slices = (rows for _, rows in group)
        if not is_source:
            queries = _concat_slices(list(slices))
            continue
        for sources in small_batches(slices, "text"):
            yield _TileChunk(tile, queries, sources)


def _concat_slices(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(slices).combine_chunks().to_batches()
    return batch


def _split_by_tile_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield (key, slice) pairs, where each slice holds either queries or sources of one tile."""
    for batch in batches:
        keys = [
            batch[name].to_numpy(zero_copy_only=False)
            for name in (*_TILE_KEYS, "is_source")
        ]
        for start, end in pairwise(run_bounds(*keys).tolist()):
            yield tuple(key[start] for key in keys), batch.slice(start, end - start)


def _verify_bundle(settings: PassageSettings, bundle: list[_TileChunk]) -> list[tuple]:
    """Return (tile, key, passages) for each query with at least one verified passage."""
    sides = [side for chunk in bundle for side in (chunk.askers, chunk.sources)]
    rows = _concat_slices(sides)
    sizes = np.array(list(map(len, sides)))
    (query, source), window_index = _pairs(
        rows, lengths_to_offsets(sizes)
    ), _WindowIndex(settings, rows)
    has_candidates = window_index.agreeing(query, source)
    if not has_candidates.any():
        return []
    query = query[has_candidates]
    source = source[has_candidates]

    is_needed = np.isin(np.arange(len(rows)), [query, source])
    lengths = np.zeros(len(rows), np.int64)
    word_hashes, lengths[is_needed] = concat_word_hashes(rows["text"].filter(is_needed))
    offsets = lengths_to_offsets(lengths)
    verifier = PassageVerifier(
        settings, word_hashes, expand_ranges(np.zeros_like(lengths), lengths)[0]
    )
    for batch in batch_slices(window_index.counts[query], _WINDOWS_PER_BATCH):
        for candidates in window_index.candidates(query[batch], source[batch], offsets):
            verifier.confirm(candidates)
    tiles = [
        bundle[side // 2].tile for side, size in enumerate(sizes) for _ in range(size)
    ]
    keys = list(
        zip(*(rows[name].to_numpy().tolist() for name in ("doc_id", "text_hash")))
    )
    return [
        (tiles[row], keys[row], spans)
        for row, spans in verifier.passages(offsets).items()
    ]


def _pairs(
    rows: pa.RecordBatch, side_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with the earlier sources in its chunk that contain one of its probes.

    ``rows`` alternates between query and source segments, delimited by ``side_offsets``.
    """
    query, counts = expand_ranges(side_offsets[:-1:2], side_offsets[1::2])
    source, counts = expand_ranges(
        side_offsets[1::2].repeat(counts), side_offsets[2::2].repeat(counts)
    )
    query, doc_ids = query.repeat(counts), rows["doc_id"].to_numpy()
    is_later = doc_ids[query] > doc_ids[source]
    query, source = query[is_later], source[is_later]
    probes = [row_probes.tolist() for row_probes in number_lists(rows["probes"])]
    query_probes = {row: set(probes[row]) for row in distinct(query).tolist()}
    shares_probe = [
        not query_probes[q].isdisjoint(probes[s])
        for q, s in zip(query.tolist(), source.tolist())
    ]
    return query[shares_probe], source[shares_probe]


class _WindowIndex:
    """Index of the windows in a batch of texts, by position and by (text, signature)."""

    def __init__(self, settings: PassageSettings, rows: pa.RecordBatch):
        self._settings = settings
        self._doc_ids = rows["doc_id"].to_numpy()
        self._first, self._last, signatures = (
            rows[name].flatten().to_numpy() for name in ("first", "last", "signature")
        )
        self.counts = rows["first"].value_lengths().to_numpy()
        self._bounds = lengths_to_offsets(self.counts)
        self._ids = pd.factorize(signatures)[0]
        keys = np.arange(len(rows)).repeat(self.counts) * len(self._ids) + self._ids
        self._order = keys.argsort()
        self._groups = run_bounds(keys[self._order])
        self._keys = pd.Index(keys[self._order[self._groups[:-1]]])
        self._sizes = np.diff(self._groups)

    def agreeing(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that have at least one candidate span."""
        has_candidates = np.zeros(len(query), bool)
        for batch in batch_slices(self.counts[query], _WINDOWS_PER_BATCH):
            pair, _, first, last = self._matches(query[batch], source[batch])
            has_candidates[batch][
                pair[find_candidate_spans(self._settings, pair, first, last)[0]]
            ] = True
        return has_candidates

    def candidates(
        self, query: np.ndarray, source: np.ndarray, offsets: np.ndarray
    ) -> Iterator[Candidates]:
        """Yield the candidate spans of each pair, for texts whose words start at ``offsets``."""
        pair, group, first, last = self._matches(query, source)
        match_starts, match_ends, last = find_candidate_spans(
            self._settings, pair, first, last
        )
        query = query[pair[match_starts]]
        source = source[pair[match_starts]]
        start = offsets[query] + first[match_starts]
        end = np.minimum(
            offsets[query] + last + self._settings.min_words, offsets[query + 1]
        )
        match_offsets = lengths_to_offsets(self._sizes[group])
        for batch in batch_slices(
            match_offsets[match_ends] - match_offsets[match_starts], _WINDOWS_PER_BATCH
        ):
            members, counts = expand_ranges(match_starts[batch], match_ends[batch])
            span_ids, source_start, source_end = self._pieces(
                np.arange(len(counts)).repeat(counts), group[members]
            )
            source_rows = source[batch][span_ids]
            source_start, source_end = np.minimum(
                offsets[source_rows] + [source_start, source_end],
                offsets[source_rows + 1],
            )
            yield Candidates(
                start[batch],
                end[batch],
                self._doc_ids[source[batch]],
                span_ids,
                source_start,
                source_end,
            )

    def _matches(self, query: np.ndarray, source: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the pair index, source group, and first and last position of matching query windows.

        Each window is repeated once per match, up to ``min_functions`` times.
        """
        window, counts = expand_ranges(self._bounds[query], self._bounds[query + 1])
        pair = np.arange(len(query)).repeat(counts)
        group = self._keys.get_indexer(
            source[pair] * len(self._ids) + self._ids[window]
        )
        match_counts = self._sizes[group] * (group >= 0)
        matched = np.arange(len(pair)).repeat(
            np.minimum(match_counts, self._settings.min_functions)
        )
        return (
            pair[matched],
            group[matched],
            self._first[window[matched]],
            self._last[window[matched]],
        )

    def _pieces(
        self, span_ids: np.ndarray, group: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the span id, start and end of each run of word blocks these window groups cover."""
        span_ids, group = _unpack_keys(distinct(span_ids * 2**32 + group))
        members, counts = expand_ranges(self._groups[group], self._groups[group + 1])
        window = self._order[members]
        key_prefix = span_ids.repeat(counts) * 2**32
        last_block = (self._last[window] + self._settings.min_words - 1) // BLOCK_WORDS
        block_keys = distinct(
            expand_ranges(
                key_prefix + self._first[window] // BLOCK_WORDS,
                key_prefix + last_block + 1,
            )[0]
        )
        run_offsets = run_bounds(block_keys - np.arange(len(block_keys)))
        span_ids, first_block = _unpack_keys(block_keys[run_offsets[:-1]])
        return (
            span_ids,
            first_block * BLOCK_WORDS,
            (first_block + np.diff(run_offsets)) * BLOCK_WORDS,
        )


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32, keys & (2**32 - 1)
