"""Helpers for running checkpointed streaming queries with ``foreachBatch``."""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tickerloom.schemas import Dataset
from tickerloom.session import cached, overridden, get_shuffle_partitions
from tickerloom.sources.warehouse import Warehouse

REFRESH_SECONDS = 60
STATE_PARTITIONS_SETTING = "spark.tickerloom.statePartitions"


def run_stream(
    warehouse: Warehouse,
    checkpoint: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], Counter],
    every_seconds: int | None = None,
    spark_conf: Mapping[str, str] | None = None,
) -> Counter:
    """Call ``process_batch`` on each micro-batch and sum the counts it returns.

    Without ``every_seconds``, process all available data and return; otherwise block until the
    query is stopped. The checkpoint is stored in the warehouse, so a rerun with the same name reads
    only new data. For a streaming aggregation, each micro-batch contains the groups that changed.
    """
    totals: Counter = Counter()
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: totals.update(process_batch(batch))
    )
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    # A query copies the session config at startup, so the overrides are only needed here.
    with overridden(stream.sparkSession, spark_conf or {}):
        query = writer.start(
            checkpointLocation=warehouse.path("checkpoints", checkpoint)
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return totals


def upsert_stream(
    warehouse: Warehouse,
    dataset: Dataset,
    aggregates: DataFrame,
    every_seconds: int | None = None,
) -> Counter:
    """Keep a table in sync with a streaming aggregation by upserting the groups that changed."""
    table = warehouse.table(dataset)

    def upsert_batch(batch: DataFrame) -> Counter:
        # State is committed only for fully consumed partitions, and count() consumes them all.
        with cached(batch):
            changed_count = batch.count()
            if changed_count:
                table.upsert(batch)
        return Counter(changed=changed_count)

    spark_conf = {
        "spark.sql.shuffle.partitions": _get_state_partitions(warehouse.spark)
    }
    counts = run_stream(
        warehouse, dataset.name, aggregates, upsert_batch, every_seconds, spark_conf
    )
    table.create()
    return counts


def run_two_streams(
    warehouse: Warehouse,
    checkpoint: str,
    left: DataFrame,
    right: DataFrame,
    process_batch: Callable[[DataFrame, DataFrame], Counter],
    every_seconds: int | None = None,
) -> Counter:
    """Run two streams as one query with a shared checkpoint. See :func:`run_stream`."""
    is_left = col("_left")
    combined_stream = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False)), allowMissingColumns=True
    )

    def split_and_process(batch: DataFrame) -> Counter:
        return process_batch(
            batch.filter(is_left).select(*left.columns),
            batch.filter(~is_left).select(*right.columns),
        )

    return run_stream(
        warehouse, checkpoint, combined_stream, split_and_process, every_seconds
    )


def collect_distinct_dates(df: DataFrame, *timestamp_cols: Column) -> list[str]:
    """Collect the distinct dates in the timestamp columns, used to prune a batch's table reads.

    Dates are returned as strings because a message may contain a year outside Python's date range.
    """
    days = explode(array(*timestamp_cols).cast("array<date>")).alias("day")
    return [
        day for (day,) in df.select(days).distinct().selectExpr("string(day)").collect()
    ]


def _get_state_partitions(spark: SparkSession) -> str:
    """Return the state partition count for a new checkpoint, which cannot be changed later.

    Each partition writes a file per micro-batch, so default to one per core if the core count is known.
    """
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    default = (
        get_shuffle_partitions(spark)
        if uses_dynamic_allocation
        else spark.sparkContext.defaultParallelism
    )
    return spark.conf.get(STATE_PARTITIONS_SETTING, str(default))
