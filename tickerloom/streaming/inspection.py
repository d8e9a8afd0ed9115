"""Utilities for inspecting the raw quote stream."""

from pyspark.sql import DataFrame

from tickerloom.market.quotes import decode
from tickerloom.session import new_scratch_dir
from tickerloom.sources.warehouse import Warehouse


def record_decoded_quotes(warehouse: Warehouse, messages: DataFrame) -> DataFrame:
    """Decode the backlog to Parquet exactly once and return all messages decoded so far."""
    decoded = decode(messages)
    path = warehouse.path("decoded_quotes")
    decoded.writeStream.format("parquet").trigger(availableNow=True).start(
        path, checkpointLocation=warehouse.path("checkpoints", "decoded_quotes")
    ).awaitTermination()
    return warehouse.spark.read.schema(decoded.schema).parquet(path)


def print_decoded_quotes(messages: DataFrame, rows_per_batch: int = 20) -> None:
    """Print the first rows of each micro-batch in the backlog without truncating values.

    Spark's console sink would collect each entire batch to the driver just to show a few rows.
    """
    writer = decode(messages).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch, _: batch.show(rows_per_batch, truncate=False)
    ).start(
        checkpointLocation=new_scratch_dir(messages.sparkSession, "inspection")
    ).awaitTermination()
