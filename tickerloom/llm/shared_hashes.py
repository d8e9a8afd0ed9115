"""Find 64-bit hashes that occur in multiple documents, without creating a row per hash.

Documents are partitioned into shards and hashes into the same number of buckets; that number scales
with the hash count. Each shard pre-aggregates its distinct hashes, shuffles one packed row to each
bucket, and receives one row back with the shared hashes. Even a hash that occurs in a million
documents is therefore shuffled to its bucket only once per shard.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tickerloom.llm.staging import Materializer
from tickerloom.llm.tasks import pack_hashes, packed_row_indices, run_bounds, unpack
from tickerloom.session import get_shuffle_partitions

# Approximate maximum number of hashes per shard or bucket.
_HASHES_PER_BATCH = 2**19

_SCHEMA = "shard long, bucket long, hash binary, holder binary, value binary"


class Holdings(NamedTuple):
    """Postings as parallel int64 arrays of hash, document id (``holder``) and value."""

    hash: np.ndarray
    holder: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray) -> "Holdings":
        """Return the postings at ``indices``."""
        return Holdings(*(column[indices] for column in self))


# Aggregates to one value per hash. Takes the values, the group index of each value's hash
# (``numbers``), and a mask of the values that come from the hash's first document (``leads``).
Combine = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def sum_of_all(
    values: np.ndarray, numbers: np.ndarray, leads: np.ndarray
) -> np.ndarray:
    """Sum the values for each hash."""
    return np.bincount(numbers, values).astype(np.int64)


def least_of_first_holder(
    values: np.ndarray, numbers: np.ndarray, leads: np.ndarray
) -> np.ndarray:
    """Return each hash's minimum value in the first document that contains it."""
    return _min_per_group(values[leads], numbers[leads])


@dataclass(frozen=True)
class SharedHashes:
    """Each shard's shared hashes, with the first document id and aggregated value of each."""

    table: DataFrame
    shards: int

    def among(self, hashes: DataFrame) -> "SharedHashes":
        """Filter to the hashes listed in the ``hash`` column of ``hashes``."""

        def filter_bucket(shared: pa.Table, requested: pa.Table) -> pa.Table:
            postings, shard_ids = _unpack_shuffle_blocks(shared)
            matched = np.flatnonzero(
                _lookup_indices(postings.hash, requested["hash"].to_numpy()) >= 0
            )
            return _pack_shuffle_blocks(
                shard_ids[matched], n_shards, **postings.take(matched)._asdict()
            )

        n_shards = self.shards
        requested = (
            hashes.select("hash")
            .distinct()
            .withColumn("bucket", pmod("hash", n_shards))
        )
        cogrouped = self.table.groupBy("bucket").cogroup(requested.groupBy("bucket"))
        return replace(self, table=cogrouped.applyInArrow(filter_bucket, _SCHEMA))

    def look_up(
        self,
        df: DataFrame,
        extract_postings: Callable[[pa.RecordBatch], Holdings],
        build_columns: Callable[
            [pa.RecordBatch, np.ndarray, np.ndarray, Holdings], list[pa.Array]
        ],
        ddl: str,
    ) -> DataFrame:
        """Apply ``build_columns`` to each shard of ``df`` that contains shared hashes.

        The callback receives the shard's rows, the indices of their shared postings sorted by
        document, the corresponding document ids, and the aggregated posting for each of those hashes.
        """
        schema = DataType.fromDDL(ddl)
        arrow_schema = to_arrow_schema(schema)

        def look_up_shard(shard: pa.Table, shared: pa.Table) -> pa.Table:
            if not len(shard) or not len(shared):
                return arrow_schema.empty_table()
            (batch,) = shard.combine_chunks().to_batches()
            postings = extract_postings(batch)
            shared_postings = _unpack_shuffle_blocks(shared)[0]
            positions = _lookup_indices(postings.hash, shared_postings.hash)
            matched = np.flatnonzero(positions >= 0)
            if not len(matched):
                return arrow_schema.empty_table()
            matched = matched[postings.holder[matched].argsort(kind="stable")]
            columns = build_columns(
                batch,
                matched,
                postings.holder[matched],
                shared_postings.take(positions[matched]),
            )
            return pa.table(columns, schema=arrow_schema)

        cogrouped = _group_by_shard(df, self.shards).cogroup(
            self.table.groupBy("shard")
        )
        return cogrouped.applyInArrow(look_up_shard, schema)


def find_shared_hashes(
    df: DataFrame,
    n_postings: int,
    extract_postings: Callable[[pa.RecordBatch], Holdings],
    combine: Combine,
    stage: Materializer,
) -> SharedHashes:
    """Find hashes that occur under multiple ``doc_id`` values among the ``n_postings`` postings of ``df``."""
    n_shards = max(
        get_shuffle_partitions(df.sparkSession), n_postings // _HASHES_PER_BATCH + 1
    )

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        (batch,) = shard.combine_chunks().to_batches()
        merged, _, is_shared = _merged(extract_postings(batch), combine)
        shard_ids = np.full(len(is_shared), batch["shard"][0].as_py())
        return _pack_shuffle_blocks(
            shard_ids, n_shards, **merged._asdict(), several=is_shared
        )

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        postings, shard_ids = _unpack_shuffle_blocks(bucket)
        merged, group_ids, is_shared = _merged(postings, combine)
        is_shared[group_ids[unpack(bucket["several"], bool)]] = True
        shared_indices = np.flatnonzero(is_shared[group_ids])
        return _pack_shuffle_blocks(
            shard_ids[shared_indices],
            n_shards,
            **merged.take(group_ids[shared_indices])._asdict(),
        )

    partial_aggs = _group_by_shard(df, n_shards).applyInArrow(
        aggregate_shard, f"{_SCHEMA}, several binary"
    )
    return SharedHashes(
        stage(partial_aggs.groupBy("bucket").applyInArrow(reduce_bucket, _SCHEMA)),
        n_shards,
    )


def _group_by_shard(df: DataFrame, shards: int) -> GroupedData:
    return df.withColumn("shard", pmod(xxhash64("doc_id"), shards)).groupBy("shard")


def _merged(
    postings: Holdings, combine: Combine
) -> tuple[Holdings, np.ndarray, np.ndarray]:
    """Return one aggregated posting per hash, each input's group index, and a mask of shared hashes."""
    group_ids, hashes = pd.factorize(postings.hash)
    first_doc_ids = _min_per_group(postings.holder, group_ids)
    is_first_doc = postings.holder == first_doc_ids[group_ids]
    is_shared = np.zeros(len(hashes), bool)
    is_shared[group_ids[~is_first_doc]] = True
    return (
        Holdings(
            hashes, first_doc_ids, combine(postings.value, group_ids, is_first_doc)
        ),
        group_ids,
        is_shared,
    )


def _min_per_group(values: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    minimums = np.full(numbers.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, numbers, values)
    return minimums


def _lookup_indices(hashes: np.ndarray, unique_hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``unique_hashes``, or -1 if it is missing."""
    return pd.Index(unique_hashes).get_indexer(hashes)


def _pack_shuffle_blocks(
    shard: np.ndarray, shards: int, **columns: np.ndarray
) -> pa.Table:
    """Pack the ``columns`` of a single shard or bucket into one row per (shard, bucket) pair."""
    bucket = columns["hash"] % shards
    order = bucket.astype(np.min_scalar_type(shards)).argsort(kind="stable")
    offsets = run_bounds(shard[order], bucket[order])
    first_indices = order[offsets[:-1]]
    packed = {
        name: pack_hashes(column[order], offsets) for name, column in columns.items()
    }
    return pa.table(
        {"shard": shard[first_indices], "bucket": bucket[first_indices], **packed}
    )


def _unpack_shuffle_blocks(blocks: pa.Table) -> tuple[Holdings, np.ndarray]:
    """Unpack shuffle blocks into postings and the shard id of each posting."""
    postings = Holdings(*(unpack(blocks[name], np.int64) for name in Holdings._fields))
    return postings, blocks["shard"].to_numpy()[packed_row_indices(blocks["hash"])]
