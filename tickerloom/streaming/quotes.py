"""Quote consumer that updates a configurable set of tables in a single pass over the stream."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickerloom.market.intraday import quote_date
from tickerloom.market.quotes import (
    to_versioned_rows,
    combine_versions,
    validate_quotes,
)
from tickerloom.schemas import ASSETS, QUOTES, Dataset
from tickerloom.session import materialize
from tickerloom.sources.quarantine import QUOTE_REJECTS, quarantine_and_load
from tickerloom.sources.tables import Table
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import collect_distinct_dates, run_stream


@dataclass
class QuoteBatch:
    """A micro-batch of valid quotes, with helpers to read the warehouse rows it affects."""

    warehouse: Warehouse
    quotes: DataFrame
    _started: set[str] = field(default_factory=set)

    @cached_property
    def days(self) -> list[str]:
        """The distinct UTC dates of the batch's quotes."""
        return collect_distinct_dates(self.quotes, col("ts"))

    @cached_property
    def symbol_days(self) -> DataFrame:
        """The distinct ``(symbol, quote_date)`` pairs in the batch."""
        return materialize(self.quotes.select("symbol", quote_date()).distinct())

    def target(self, dataset: Dataset) -> Table:
        """Return the target table for a write, recording whether this batch creates it.

        A new table holds only rows affected by this batch, so the batch's reads can skip filtering.
        """
        table = self.warehouse.table(dataset)
        if not table.exists():
            self._started.add(dataset.name)
        return table

    def of_touched_symbols(self, dataset: Dataset) -> DataFrame:
        """Read a table's rows for the symbols in the batch."""
        table = self.warehouse.table(dataset)
        if dataset.name in self._started:
            return table.read()
        return table.read_touched(self.symbol_days, ["symbol"])

    def of_touched_periods(self, dataset: Dataset, period: Column) -> DataFrame:
        """Read a table's rows for each symbol and period in the batch, adding the ``period`` column.

        A period must not span more than one date.
        """
        table = self.warehouse.table(dataset)
        if dataset.name in self._started:
            return table.read().select("*", period)
        return table.read_touched(self.quotes, ["symbol", period], self.days).select(
            "*", period
        )


@dataclass(frozen=True)
class QuoteTable:
    """A table derived from the quote stream, with its update function and upstream dependencies.

    ``state`` lists the internal state tables that the update function also writes.
    """

    dataset: Dataset
    update: Callable[[QuoteBatch], None]
    built_from: tuple["QuoteTable", ...] = ()
    state: tuple[Dataset, ...] = ()

    def all_datasets(self) -> list[Dataset]:
        """Return the datasets of this table, its state tables and its direct dependencies."""
        return [
            self.dataset,
            *self.state,
            *(upstream.dataset for upstream in self.built_from),
        ]


def store_quotes(batch: QuoteBatch, dataset: Dataset = QUOTES) -> None:
    """Upsert the batch by symbol and timestamp, keeping the latest version by arrival order."""
    table = batch.target(dataset)
    table.merge(
        to_versioned_rows(batch.quotes),
        combine_versions,
        batch.days if table.exists() else None,
    )


STORED_QUOTES = QuoteTable(QUOTES, store_quotes)


def consume_quotes(
    warehouse: Warehouse,
    messages: DataFrame,
    tables: Sequence[QuoteTable] = (STORED_QUOTES,),
    every_seconds: int | None = None,
    fail_fast: bool = False,
    checkpoint: str = "quotes",
) -> Counter:
    """Update ``tables`` from a stream of quote messages and return the message counts.

    Invalid messages are quarantined, or stop the stream if ``fail_fast`` is set. Assets are
    reloaded for each micro-batch. A ``checkpoint`` is tied to one message source, and a table
    added to an existing checkpoint only receives subsequent messages.
    """
    ordered_tables = {
        step.dataset.name: step
        for table in tables
        for step in (*table.built_from, table)
    }

    def update_tables(quotes: DataFrame) -> None:
        batch = QuoteBatch(warehouse, quotes)
        for table in ordered_tables.values():
            table.update(batch)

    def process_batch(batch: DataFrame) -> Counter:
        validated_quotes = validate_quotes(batch, warehouse.read(ASSETS))
        return quarantine_and_load(
            validated_quotes, warehouse.table(QUOTE_REJECTS), update_tables, fail_fast
        )

    counts = run_stream(warehouse, checkpoint, messages, process_batch, every_seconds)
    for table in tables:
        warehouse.table(table.dataset).create()
    return counts
