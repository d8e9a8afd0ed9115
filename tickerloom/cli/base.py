"""Subcommand declaration helpers, shared options and the command execution context."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame

from tickerloom import schemas
from tickerloom.schemas import Dataset
from tickerloom.sources.databases import DatabaseTable
from tickerloom.sources.topics import FolderTopics, KafkaTopics, Topics
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import REFRESH_SECONDS

TOPIC_NAMES = {
    schemas.QUOTE_MESSAGES.name: (schemas.QUOTE_TOPIC,),
    schemas.NEWS_MESSAGES.name: tuple(schemas.NEWS_CATEGORIES),
}


@dataclass(frozen=True)
class Run:
    """Parsed options, landing zone and warehouse for a single CLI invocation."""

    options: argparse.Namespace
    landing: Warehouse
    warehouse: Warehouse

    def inputs(self, *datasets: Dataset) -> list[DataFrame]:
        """Read the given datasets from the landing zone."""
        return [self.landing.read(dataset) for dataset in datasets]

    def topics(self, dataset: Dataset) -> Topics:
        """Return a message log's topics: Kafka if ``--kafka`` is set, else a landing directory."""
        if self.options.kafka:
            return KafkaTopics(self.options.kafka, TOPIC_NAMES[dataset.name])
        return FolderTopics(self.landing.path(f"{dataset.name}.parquet"))

    def messages(self, dataset: Dataset) -> DataFrame:
        """Stream a message log from Kafka or from landing files in any supported format."""
        if not self.options.kafka and self.landing.has(dataset):
            return self.landing.stream(dataset)
        return self.topics(dataset).subscribe(self.warehouse.spark)

    def database_table(self, name: str) -> DatabaseTable:
        """Return the named table in the database specified by the JDBC options."""
        properties_file = self.options.jdbc_properties
        properties = (
            json.loads(properties_file.read_text("utf-8")) if properties_file else {}
        )
        return DatabaseTable(self.options.jdbc_url, name, properties)

    def report(self, result: object) -> None:
        """Write a DataFrame to ``--output`` or show its first rows; print other results as JSON."""
        if isinstance(result, DataFrame) and self.options.output:
            result.write.parquet(self.options.output)
        elif isinstance(result, DataFrame):
            result.show(truncate=False)
        elif result is not None:
            print(json.dumps(result), flush=True)


Option = Callable[[argparse.ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand that takes its name and help text from ``function`` and reports its result."""

    function: Callable[[Run], object]
    options: Sequence[Option]
    more_help: str


def option(*flags: str, **kwargs: object) -> Option:
    """Declare a subcommand option using the same arguments as ``add_argument``."""
    return lambda parser: parser.add_argument(*flags, **kwargs)


def command(
    *options: Option, more_help: str = ""
) -> Callable[[Callable[[Run], object]], Command]:
    """Return a decorator that turns a function into a subcommand with the given options."""
    return lambda function: Command(function, options, more_help)


KAFKA_OPTION = option(
    "--kafka", metavar="SERVERS", help="use Kafka instead of topic folders"
)
JDBC_PROPERTIES_OPTION = option(
    "--jdbc-properties", type=Path, metavar="FILE", help="JSON with user and password"
)
INTERVAL_OPTION = option(
    "--every",
    type=int,
    nargs="?",
    const=REFRESH_SECONDS,
    metavar="SECONDS",
    help=f"keep running at this period ({REFRESH_SECONDS} if left open) instead of draining once",
)
