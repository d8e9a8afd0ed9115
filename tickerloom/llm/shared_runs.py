"""Find leftover word runs that may also occur in other documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tickerloom.llm.shared_hashes import Holdings, find_shared_hashes, sum_of_all
from tickerloom.llm.staging import Materializer
from tickerloom.llm.tasks import pack_hashes, packed_row_indices, run_bounds, unpack

_SCHEMA = "doc_id long, text_hash long, signature long, asks boolean, first int, prints binary"


def find_shared_runs(leftovers: DataFrame, stage: Materializer) -> DataFrame:
    """Filter the materialized ``leftovers`` to fingerprints (``prints``) shared with another document."""
    n_fingerprints = (leftovers.agg(F.sum(length("prints"))).first()[0] or 0) // 8
    fingerprints = leftovers.select("doc_id", "prints")
    shared_hashes = find_shared_hashes(
        fingerprints, n_fingerprints, _extract_fingerprints, sum_of_all, stage
    )
    return shared_hashes.look_up(
        leftovers, _extract_fingerprints, _build_shared_run_columns, _SCHEMA
    )


def _extract_fingerprints(leftovers: pa.RecordBatch) -> Holdings:
    fingerprints = unpack(leftovers["prints"], np.int64)
    doc_ids = leftovers["doc_id"].to_numpy()[packed_row_indices(leftovers["prints"])]
    return Holdings(fingerprints, doc_ids, np.ones_like(fingerprints))


def _build_shared_run_columns(
    leftovers: pa.RecordBatch, chosen: np.ndarray, doc_id: np.ndarray, shared: Holdings
) -> list[pa.Array]:
    row_indices = packed_row_indices(leftovers["prints"])
    offsets = run_bounds(row_indices[chosen], chosen - np.arange(len(chosen)))
    run_starts = chosen[offsets[:-1]]
    run_rows = row_indices[run_starts]
    first_positions = (
        leftovers["first"].to_numpy()[run_rows]
        + run_starts
        - row_indices.searchsorted(run_rows)
    )
    passthrough_columns = (
        leftovers[name].take(run_rows)
        for name in ("doc_id", "text_hash", "signature", "asks")
    )
    return [
        *passthrough_columns,
        pa.array(first_positions.astype(np.int32)),
        pack_hashes(shared.hash, offsets),
    ]
