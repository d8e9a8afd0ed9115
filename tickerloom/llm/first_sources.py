"""Verify texts against excerpts from their earliest sources and report what remains unmatched."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tickerloom.llm.alignment import (
    PASSAGE_SCHEMA,
    Candidates,
    PassageSettings,
    PassageVerifier,
    find_candidate_spans,
)
from tickerloom.llm.ranges import lengths_to_offsets, uncovered_mask, expand_ranges
from tickerloom.llm.shingles import concat_word_hashes
from tickerloom.llm.tasks import pack_hashes, packed_row_indices, run_bounds, unpack
from tickerloom.operators.batches import small_batches

_SCHEMA = f"""
    doc_id long,
    text_hash long,
    windows struct<first: array<int>, last: array<int>, signature: array<long>>,
    passages array<{PASSAGE_SCHEMA}>,
    leftovers array<struct<signature: long, asks: boolean, first: int, prints: binary>>,
    parts array<struct<first: int, shingles: binary>>,
    may_lose_more boolean
"""
_WINDOW_DTYPES = {
    "first": np.int32,
    "last": np.int32,
    "signature": np.int64,
    "leads": bool,
    "tiles": bool,
}


def verify_excerpts(df: DataFrame, settings: PassageSettings) -> DataFrame:
    """Compare each ``text`` with its sorted ``excerpts`` in one pass shared by all later steps.

    ``leftovers`` lists the runs within the tiling ``windows`` that match no excerpt. ``asks`` flags
    those needing a lookup for an earlier source: the window is not first in its group and still
    has uncovered words. ``parts`` holds the shingles of spans where enough windows overlap, as they
    do on both sides of a candidate match. ``may_lose_more`` is true unless all the text's windows
    are first in their groups or no uncovered words remain in or between its parts. ``prints`` and
    ``shingles`` are packed hashes for consecutive positions starting at ``first``.
    """
    schema = DataType.fromDDL(_SCHEMA)
    return df.mapInArrow(
        partial(_verify_batches, settings, to_arrow_schema(schema)), schema
    )


def _verify_batches(
    settings: PassageSettings, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        verifier, bounds = _verify_candidates(settings, batch)
        passages_by_text = verifier.passages(bounds)
        passages = [
            passages_by_text.get(text_idx, []) for text_idx in range(len(batch))
        ]
        text_idx = packed_row_indices(batch["signature"])
        fields = [unpack(batch[name], dtype) for name, dtype in _WINDOW_DTYPES.items()]
        order = np.lexsort((*reversed(fields[:3]), text_idx))
        *windows, is_tiling = (field[order] for field in fields)
        tiling_windows = (column[is_tiling] for column in (text_idx, *windows))
        window_arrays = [
            pa.ListArray.from_arrays(run_bounds(text_idx), column)
            for column in windows[:3]
        ]
        columns = [
            batch["doc_id"],
            batch["text_hash"],
            pa.StructArray.from_arrays(window_arrays, ["first", "last", "signature"]),
            pa.array(passages, schema.field("passages").type),
            _find_unmatched_runs(settings, verifier, bounds, tuple(tiling_windows)),
            *_parts(settings, verifier, bounds, (text_idx, *windows)),
        ]
        yield pa.record_batch(columns, names=schema.names)


def _verify_candidates(
    settings: PassageSettings, batch: pa.RecordBatch
) -> tuple[PassageVerifier, np.ndarray]:
    """Verify the batch's candidates and return the verifier and the word offsets of the texts."""
    text_idx = batch["excerpts"].value_parent_indices().to_numpy()
    names = "source_id", "source_hash", "first", "last", "offset"
    source_id, source_hash, first, last, offset = _fields(batch["excerpts"], *names)
    blocks = batch["excerpts"].flatten().field("words")
    word_hashes, lengths = concat_word_hashes(pa.concat_arrays([batch["text"], blocks]))
    start_positions = np.append(np.zeros(len(batch), np.int64), offset)
    verifier = PassageVerifier(
        settings,
        word_hashes,
        expand_ranges(start_positions, start_positions + lengths)[0],
    )
    bounds = lengths_to_offsets(lengths)
    bounds, block_bounds = bounds[: len(batch) + 1], bounds[len(batch) :]

    key = text_idx, source_id, source_hash, first, last
    group_starts = run_bounds(*key)[:-1]
    excerpt_bounds = run_bounds(*key, block_bounds[:-1] - offset)
    text_start = bounds[text_idx[group_starts]]
    text_end = bounds[text_idx[group_starts] + 1]
    extent = text_start + first[group_starts], np.minimum(
        text_start + last[group_starts] + settings.min_words, text_end
    )
    candidate_idx = group_starts.searchsorted(excerpt_bounds[:-1], "right") - 1
    excerpts = (
        candidate_idx,
        block_bounds[excerpt_bounds[:-1]],
        block_bounds[excerpt_bounds[1:]],
    )
    verifier.confirm(Candidates(*extent, source_id[group_starts], *excerpts))
    return verifier, bounds


def _find_unmatched_runs(
    settings: PassageSettings,
    verifier: PassageVerifier,
    bounds: np.ndarray,
    tiling_windows: tuple,
) -> pa.Array:
    distinct_idx = run_bounds(*tiling_windows)[:-1]
    text_idx, first, last, signature, is_first_source = (
        column[distinct_idx] for column in tiling_windows
    )
    text_start = bounds[text_idx]
    max_start = bounds[text_idx + 1] - settings.min_words
    starts, counts = expand_ranges(
        text_start + first, np.minimum(text_start + last, max_start) + 1
    )
    is_unmatched = ~verifier.is_verbatim[starts]
    starts = starts[is_unmatched]
    window_idx = np.arange(len(text_idx)).repeat(counts)[is_unmatched]
    match_starts, match_ends = verifier.extents()
    is_uncovered = uncovered_mask(
        match_starts, match_ends - settings.min_words + 1, bounds[-1]
    )[starts]
    needs_lookup = ~is_first_source & (
        np.bincount(window_idx[is_uncovered], minlength=len(text_idx)) > 0
    )
    runs = run_bounds(window_idx, starts - np.arange(len(starts)))
    run_window_idx = window_idx[runs[:-1]]
    return _group_by_text(
        text_idx[run_window_idx],
        bounds,
        signature=signature[run_window_idx],
        asks=needs_lookup[run_window_idx],
        first=(starts[runs[:-1]] - text_start[run_window_idx]).astype(np.int32),
        prints=pack_hashes(verifier.prints[starts], runs),
    )


def _parts(
    settings: PassageSettings,
    verifier: PassageVerifier,
    bounds: np.ndarray,
    windows: tuple,
) -> tuple[pa.Array, pa.Array]:
    """Compute the ``parts`` and ``may_lose_more`` columns for each text."""
    text_idx, first, last, _, is_first_source = windows
    has_earlier_source = (
        np.bincount(text_idx[~is_first_source], minlength=len(bounds) - 1) > 0
    )
    group_starts, _, last = find_candidate_spans(settings, text_idx, first, last)
    text_idx = text_idx[group_starts]
    first = first[group_starts]
    start = bounds[text_idx] + first
    end = np.minimum(bounds[text_idx] + last + settings.min_words, bounds[text_idx + 1])
    positions, counts = expand_ranges(start, end - settings.width + 1)
    shingles = pack_hashes(verifier.shingles[positions], lengths_to_offsets(counts))

    uncovered = np.flatnonzero(uncovered_mask(*verifier.extents(), bounds[-1]))
    text_runs = run_bounds(text_idx)
    lower, upper = uncovered.searchsorted(
        [start[text_runs[:-1]], end[text_runs[1:] - 1]]
    )
    has_uncovered_words = np.zeros_like(has_earlier_source)
    has_uncovered_words[text_idx[text_runs[:-1]]] = lower < upper
    return _group_by_text(text_idx, bounds, first=first, shingles=shingles), pa.array(
        has_earlier_source & has_uncovered_words
    )


def _fields(list_array: pa.Array, *names: str) -> list[np.ndarray]:
    return [
        list_array.flatten().field(name).to_numpy(zero_copy_only=False)
        for name in names
    ]


def _group_by_text(
    text: np.ndarray, bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group ``fields`` into one list of structs per text. Inputs must be sorted by text index."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(text.searchsorted(np.arange(len(bounds))), structs)
