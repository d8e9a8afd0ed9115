"""Find the shingles in each text's ``parts`` that also occur in other documents."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length

from tickerloom.llm.ranges import distinct, expand_ranges
from tickerloom.llm.shared_hashes import (
    Holdings,
    SharedHashes,
    find_shared_hashes,
    sum_of_all,
)
from tickerloom.llm.staging import Materializer
from tickerloom.llm.tasks import packed_row_indices, run_bounds, unpack

_POSITIONS_SCHEMA = "doc_id long, text_hash long, place array<int>, uses array<long>, shingle array<long>"
_SETS_SCHEMA = "doc_id long, held array<long>, frequent array<long>"


def find_shared_shingles(verified_df: DataFrame, stage: Materializer) -> SharedHashes:
    """Find shingles that occur in multiple documents, with their occurrence count as the value."""
    packed_df = verified_df.select(explode("parts.shingles").alias("packed"))
    n_shingles = (packed_df.agg(F.sum(length("packed"))).first()[0] or 0) // 8
    parts_df = verified_df.select("doc_id", "parts")
    return find_shared_hashes(
        parts_df, n_shingles, _extract_shingles, sum_of_all, stage
    )


def find_repeated_shingle_positions(
    verified_df: DataFrame, shared: SharedHashes
) -> DataFrame:
    """List each text's shingles that occur in an earlier document, with positions and counts.

    Only texts flagged ``may_lose_more`` are included.
    """
    pending_df = verified_df.where("may_lose_more").select(
        "doc_id", "text_hash", "parts"
    )
    return shared.look_up(pending_df, _extract_shingles, _places, _POSITIONS_SCHEMA)


def collect_shingle_sets(
    verified_df: DataFrame, shared: SharedHashes, many_uses: int
) -> DataFrame:
    """Collect each document's distinct ``shared`` shingles into the ``held`` column.

    Shingles that occur at least ``many_uses`` times in the corpus are also listed in ``frequent``.
    """
    parts_df = verified_df.select("doc_id", "parts")
    return shared.look_up(
        parts_df,
        _extract_shingles,
        partial(_build_set_columns, many_uses),
        _SETS_SCHEMA,
    )


def _extract_shingles(texts: pa.RecordBatch) -> Holdings:
    packed = texts["parts"].flatten().field("shingles")
    doc_ids = texts["doc_id"].take(texts["parts"].value_parent_indices()).to_numpy()
    shingles = unpack(packed, np.int64)
    return Holdings(
        shingles, doc_ids[packed_row_indices(packed)], np.ones_like(shingles)
    )


def _places(
    texts: pa.RecordBatch, chosen: np.ndarray, doc_id: np.ndarray, shared: Holdings
) -> list[pa.Array]:
    parts = texts["parts"].flatten()
    starts = parts.field("first").to_numpy()
    positions = expand_ranges(
        starts, starts + pc.binary_length(parts.field("shingles")).to_numpy() // 8
    )[0]
    repeat_idx = np.flatnonzero(shared.holder < doc_id)
    columns = (
        positions[chosen[repeat_idx]].astype(np.int32),
        shared.value[repeat_idx],
        shared.hash[repeat_idx],
    )
    bounds = run_bounds(doc_id[repeat_idx])
    ids = doc_id[repeat_idx[bounds[:-1]]]
    keys = np.unique(
        [texts["doc_id"].to_numpy(), texts["text_hash"].to_numpy()], axis=1
    )
    keys = keys[:, np.isin(keys[0], ids)]
    list_arrays = (pa.ListArray.from_arrays(bounds, column) for column in columns)
    return [
        *map(pa.array, keys),
        *(array.take(ids.searchsorted(keys[0])) for array in list_arrays),
    ]


def _build_set_columns(
    many_uses: int,
    texts: pa.RecordBatch,
    chosen: np.ndarray,
    doc_id: np.ndarray,
    shared: Holdings,
) -> list[pa.Array]:
    (doc_codes, ids), (shingle_codes, shingles) = pd.factorize(doc_id), pd.factorize(
        shared.hash
    )
    keys = doc_codes * 2**32 + shingle_codes
    columns = [pa.array(ids)]
    for unique_keys in map(distinct, (keys, keys[shared.value >= many_uses])):
        bounds = unique_keys.searchsorted(np.arange(len(ids) + 1) * 2**32)
        columns.append(
            pa.ListArray.from_arrays(bounds, shingles[unique_keys & (2**32 - 1)])
        )
    return columns
