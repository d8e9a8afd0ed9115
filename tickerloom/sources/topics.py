"""Message topics backed by Kafka or emulated with Parquet directories."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tickerloom.schemas import MESSAGE_ID, QUOTE_MESSAGES
from tickerloom.sources.files import read_files, stream_files
from tickerloom.sources.folders import Folder

# Cap the micro-batch size so that little work is lost if a backlog run is interrupted.
MESSAGES_PER_BATCH = 1_000_000_000

_EPOCH_WALL_CLOCK = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_EPOCH_INSTANT = "TIMESTAMP_LTZ '1970-01-01 00:00:00Z'"


def log_order() -> Column:
    """Return a sort key that orders all messages by arrival and is identical for redeliveries."""
    return struct("logged_at", *MESSAGE_ID)


def publish_order() -> Column:
    """Return the arrival sort key for topics that share a single publisher's offset sequence."""
    return log_order().withField("topic", lit(""))


class Topics(Protocol):
    """A set of topics whose messages follow the ``QUOTE_MESSAGES`` schema."""

    def publish(self, messages: DataFrame) -> None:
        """Append each message to the topic named in its ``topic`` column."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored in one Parquet directory. Publishers assign their own offsets.

    Delivery is at least once: republishing appends duplicates, which consumers ignore.
    """

    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append the messages as new files."""
        casts = [
            col(name).cast(dtype) for name, dtype in QUOTE_MESSAGES.columns.items()
        ]
        messages.select(*casts).write.mode("append").parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the files in the directory."""
        path = self._existing_path(spark)
        return stream_files(
            spark, QUOTE_MESSAGES, path, files_per_batch=self.files_per_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return read_files(spark, QUOTE_MESSAGES, self._existing_path(spark))

    def _existing_path(self, spark: SparkSession) -> str:
        """Return the path, creating an empty directory if nothing has been published yet."""
        folder = Folder(spark, self.path)
        if not folder.exists():
            folder.create()
        return self.path


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Spark's Kafka connector must be on the classpath."""

    servers: str
    names: Iterable[str]

    def publish(self, messages: DataFrame) -> None:
        """Send the messages; the broker assigns partitions and offsets."""
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topics from their earliest offsets."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(self.names),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MESSAGES_PER_BATCH,
            # Lets Spark split the offset range of a skewed partition across several tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, keyed to preserve per-key ordering."""
    return messages.select(
        "topic",
        col("msg_key").cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
        expr(f"{_EPOCH_INSTANT} + (logged_at - {_EPOCH_WALL_CLOCK})").alias(
            "timestamp"
        ),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        expr(
            f"{_EPOCH_WALL_CLOCK} + unix_micros(timestamp) * INTERVAL 1 MICROSECOND"
        ).alias("logged_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )
