"""Materialize intermediate tables in the shared scratch directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickerloom.session import overridden, new_scratch_dir
from tickerloom.sources.folders import temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

# A step's shuffle files are never read again once its output is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# AQE picks a shuffled hash join over sort-merge if no build-side partition exceeds this threshold.
# The hash table cannot spill, so small partitions must not be coalesced beyond that size either.
_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` once to a Parquet table that survives executor loss, and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics. Spark
    therefore broadcasts it only if it is small, and otherwise splits skewed join partitions.
    """
    return _write(rows, new_scratch_dir(rows.sparkSession, "corpus"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_ids = count()
    with temporary_folder(spark, "corpus") as temp_dir:
        yield lambda rows: _write(rows, f"{temp_dir}/{next(table_ids)}")


def with_hash_joins(stage: Materializer) -> Materializer:
    """Wrap ``stage`` to prefer hash joins, for joins of many narrow rows where sorting dominates."""

    def write(rows: DataFrame) -> DataFrame:
        with overridden(rows.sparkSession, _HASH_JOIN_CONF):
            return stage(rows)

    return write


def _write(rows: DataFrame, path: str) -> DataFrame:
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
