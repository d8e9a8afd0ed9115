"""Per-key row selection and key lookups against another table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    octet_length,
    when,
    xxhash64,
)

# This many 8-byte hashes make a broadcast of about 100 MB, regardless of key length.
MAX_BROADCAST_DIGESTS = 2_000_000

# Larger IN lists do little for data skipping, and longer values bloat the query plan.
MAX_IN_LIST_VALUES = 1000
_MAX_IN_LIST_BYTES = 2048


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str = "position",
) -> DataFrame:
    """Return the first ``count`` rows for each key, numbered from 1.

    Spark applies a small row-number limit in every task before the shuffle, so a hot key
    shuffles at most ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, row_number).filter(col(name) <= count)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest values in the ``order`` columns."""
    return top_n_per_key(rows, keys, [desc(name) for name in order], 1, "_rank").drop(
        "_rank"
    )


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest values in the ``order`` columns."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def with_membership_flag(rows: DataFrame, name: str, lookup: DataFrame) -> DataFrame:
    """Flag whether each row has a match in ``lookup``, a table of distinct keys."""
    flagged = rows.join(lookup.withColumn(name, lit(True)), lookup.columns, "left")
    return flagged.withColumn(name, isnotnull(name))


def filter_to_batch_groups(
    rows: DataFrame, batch: DataFrame, groups: Sequence[Column | str]
) -> DataFrame:
    """Filter ``rows`` to the groups present in ``batch``, which should be cheap to recompute.

    Groups are matched on a 64-bit hash, so a rare collision can include a whole extra group. If
    there are few enough hashes they are broadcast, and ``rows`` is filtered without a shuffle.
    """
    digest = xxhash64(*groups)
    digests = batch.select(digest.alias("_digest")).distinct()
    if (
        batch.count() <= MAX_BROADCAST_DIGESTS
        or digests.count() <= MAX_BROADCAST_DIGESTS
    ):
        digests = broadcast(digests)
    return rows.join(digests, digest == col("_digest"), "left_semi")


def build_pushdown_filter(batch: DataFrame, name: str) -> Column:
    """Build an IN predicate from a string column of ``batch`` so that a scan can skip files.

    This is only an I/O optimisation: if the values are too many or too long, it matches every row.
    """
    hex_value = when(octet_length(name) <= _MAX_IN_LIST_BYTES, F.hex(name))
    values = [
        value
        for (value,) in batch.select(hex_value).distinct().take(MAX_IN_LIST_VALUES + 1)
    ]
    if len(values) > MAX_IN_LIST_VALUES or None in values:
        return lit(True)
    in_list = ", ".join(f"string(X'{value}')" for value in values)
    return expr(f"`{name}` IN ({in_list})") if values else lit(False)


def aggregate_by_key(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back with skew join optimisation.

    Spark splits skewed join partitions only if both sides come directly from a shuffle. Also
    grouping by a hash of the key stops the join from reusing this aggregation's partitioning.
    """
    return (
        rows.groupBy(*key, F.hash(*key).alias("_key_hash"))
        .agg(*aggregates)
        .drop("_key_hash")
    )
