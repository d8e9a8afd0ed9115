"""Batch and streaming readers for Parquet, JSON and CSV input files with an explicit schema."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import UNIVERSE, Dataset, to_ddl
from tickerloom.sources.folders import Folder

FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
    },
}

# Process a backlog in micro-batches of this size, so an interruption loses little work.
BYTES_PER_BATCH = 256 * 2**30
BYTES_PER_BATCH_SETTING = "spark.tickerloom.bytesPerBatch"


def read_files(
    spark: SparkSession, dataset: Dataset, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all rows from a file or directory."""
    return spark.read.load(
        path, file_format, to_ddl(dataset.columns), **FORMAT_OPTIONS[file_format]
    )


def stream_files(
    spark: SparkSession,
    dataset: Dataset,
    path: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a file or directory as a stream, including files that arrive later."""
    source_df = read_files(spark, dataset, path, file_format)
    if Folder(spark, path).is_file():
        # The streaming file source only accepts directories and glob patterns.
        parent, separator, file_name = path.rpartition("/")
        path = (
            parent
            + separator
            + "{"
            + re.sub(r"([\\*?\[\]{},])", r"\\\1", file_name)
            + "}"
        )
    reader = spark.readStream.options(**FORMAT_OPTIONS[file_format])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        max_bytes = spark.conf.get(BYTES_PER_BATCH_SETTING, str(BYTES_PER_BATCH))
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return repartition_small_input(
        reader.load(path, file_format, to_ddl(dataset.columns)), dataset, source_df
    )


def repartition_small_input(
    df: DataFrame, dataset: Dataset, source_df: DataFrame
) -> DataFrame:
    """Repartition ``df`` across all cores if its input, ``source_df``, has too few partitions.

    Parsing a row costs far more than shuffling it. Large inputs already have enough partitions and
    are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *dataset.key)
        if source_df.rdd.getNumPartitions() < num_cores
        else df
    )


def universe_from_groups(
    spark: SparkSession,
    groups: Mapping[str, Sequence[str]],
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Flatten a hand-written mapping from group names to symbols into a universe table."""
    rows = [
        (symbol, group, list((aliases or {}).get(symbol, ())), None)
        for group, symbols in groups.items()
        for symbol in symbols
    ]
    return spark.createDataFrame(rows, to_ddl(UNIVERSE.columns))
