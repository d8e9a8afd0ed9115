"""Match each compact window to the first window in the corpus with the same signature."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tickerloom.llm.alignment import BLOCK_WORDS, PassageSettings, find_candidate_spans
from tickerloom.llm.ranges import distinct, expand_ranges
from tickerloom.llm.shared_hashes import (
    Holdings,
    find_shared_hashes,
    least_of_first_holder,
)
from tickerloom.llm.staging import Materializer
from tickerloom.llm.tasks import pack_hashes, packed_row_indices, run_bounds, unpack

_SCHEMA = """
    doc_id long,
    first binary,
    last binary,
    signature binary,
    leads binary,
    tiles binary,
    requests array<struct<source_id: long, first: int, last: int, offset: int>>
"""


def find_shared_windows(
    windows: DataFrame, settings: PassageSettings, stage: Materializer
) -> DataFrame:
    """Return each document's windows whose signature occurs in multiple documents, packed as binary.

    ``windows`` should already be materialized. ``leads`` flags windows whose signature occurs in
    no earlier document, and ``tiles`` flags those of the first hash function, which tile the text.
    ``requests`` lists the candidate spans, with one entry per source block they need.
    """
    n_windows = windows.agg(F.sum(length("function"))).first()[0] or 0
    shared = find_shared_hashes(
        windows, n_windows, _extract_signatures, least_of_first_holder, stage
    )
    return shared.look_up(
        windows, _extract_signatures, partial(_build_match_columns, settings), _SCHEMA
    )


def _extract_signatures(windows: pa.RecordBatch) -> Holdings:
    """Extract window signatures, with ``first`` and ``last`` as the value's high and low 32 bits."""
    first, last = (unpack(windows[name], np.int32) for name in ("first", "last"))
    doc_ids = windows["doc_id"].to_numpy()[packed_row_indices(windows["signature"])]
    packed_spans = first.astype(np.int64) * 2**32 + last
    return Holdings(unpack(windows["signature"], np.int64), doc_ids, packed_spans)


def _build_match_columns(
    settings: PassageSettings,
    windows: pa.RecordBatch,
    chosen: np.ndarray,
    doc_id: np.ndarray,
    sources: Holdings,
) -> list[pa.Array]:
    first, last = (
        unpack(windows[name], np.int32)[chosen] for name in ("first", "last")
    )
    is_earliest = doc_id == sources.holder
    is_tile = unpack(windows["function"], np.int8)[chosen] == 0
    bounds = run_bounds(doc_id)
    packed = [
        pack_hashes(column, bounds)
        for column in (first, last, sources.hash, is_earliest, is_tile)
    ]

    repeat_idx = np.flatnonzero(~is_earliest)
    repeat_idx = repeat_idx[
        np.lexsort((first[repeat_idx], sources.holder[repeat_idx], doc_id[repeat_idx]))
    ]
    pair_ids = np.diff(run_bounds(doc_id[repeat_idx], sources.holder[repeat_idx]))
    pair_ids = np.arange(len(pair_ids)).repeat(pair_ids)
    start_idx, requests = _build_block_requests(
        settings,
        pair_ids,
        first[repeat_idx],
        last[repeat_idx],
        sources.take(repeat_idx),
    )
    ids = doc_id[bounds[:-1]]
    offsets = np.append(doc_id[repeat_idx[start_idx]].searchsorted(ids), len(start_idx))
    return [pa.array(ids), *packed, pa.ListArray.from_arrays(offsets, requests)]


def _build_block_requests(
    settings: PassageSettings,
    pair_ids: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    sources: Holdings,
) -> tuple[np.ndarray, pa.Array]:
    """Run an interval join for each document pair in a single sweep over the later text.

    For every block that a candidate span's source windows overlap, return the index of the span's
    first window and a request for that block.
    """
    start_idx, end_idx, last = find_candidate_spans(settings, pair_ids, first, last)
    window_idx, counts = expand_ranges(start_idx, end_idx)
    source_first, source_last = np.divmod(sources.value[window_idx], 2**32)
    span_prefix = np.arange(len(start_idx)).repeat(counts) * 2**32
    last_block = (source_last + settings.min_words - 1) // BLOCK_WORDS
    block_keys = distinct(
        expand_ranges(
            span_prefix + source_first // BLOCK_WORDS, span_prefix + last_block + 1
        )[0]
    )
    span_idx, block_idx = np.divmod(block_keys, 2**32)
    start_idx = start_idx[span_idx]
    positions = np.array(
        [first[start_idx], last[span_idx], block_idx * BLOCK_WORDS], np.int32
    )
    field_names = ["source_id", "first", "last", "offset"]
    return start_idx, pa.StructArray.from_arrays(
        [sources.holder[start_idx], *positions], field_names
    )
