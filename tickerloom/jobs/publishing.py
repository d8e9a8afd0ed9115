"""Publish quotes and articles to their topics.

Partitions and offsets are derived from input IDs, so republishing a fetch produces identical
messages, and article messages are numbered in fetch order across both news topics.
"""

import time
from collections import Counter
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tickerloom.functions.times import utc_now
from tickerloom.market.quotes import (
    encode_stored_quotes,
    last_bar_per_fetch,
    last_minute_bars,
)
from tickerloom.news.feeds import (
    ENTRIES_PER_FETCH,
    validate_fetches,
    build_entry_messages,
)
from tickerloom.schemas import (
    FEED_FETCHES,
    FEED_ROUTES,
    QUOTE_TOPIC,
    UNIVERSE,
    VENDOR_BARS,
)
from tickerloom.session import materialize
from tickerloom.sources.quarantine import FETCH_REJECTS, quarantine_and_load
from tickerloom.sources.topics import Topics
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import run_stream


def publish_quotes(
    topics: Topics,
    vendor_bars: DataFrame,
    universe: DataFrame,
    topic: str = QUOTE_TOPIC,
) -> DataFrame:
    """Publish the latest minute bar of each fetch and return the published quotes."""
    quotes = materialize(last_bar_per_fetch(vendor_bars, universe))
    topics.publish(
        _build_quote_messages(quotes, topic, lit(0), col("bar_id"), col("fetched_at"))
    )
    return quotes.drop("bar_id")


def replay_quotes(topics: Topics, quotes: DataFrame) -> DataFrame:
    """Republish all stored quotes to a new topic partition and return the published quotes."""
    encoded = materialize(encode_stored_quotes(quotes))
    partition = lit(time.time_ns())
    offset = monotonically_increasing_id()
    topics.publish(
        _build_quote_messages(encoded, QUOTE_TOPIC, partition, offset, utc_now())
    )
    return encoded


def publish_news(
    warehouse: Warehouse,
    topics: Topics,
    fetches: DataFrame,
    routes: DataFrame,
    per_fetch: int = ENTRIES_PER_FETCH,
) -> Counter:
    """Publish the first entries of each fetch to its feed's topic and quarantine invalid fetches.

    Returns counts of accepted fetches, rejected fetches and messages ``sent``.
    """
    counts = Counter(sent=0)

    def publish_entries(valid_fetches: DataFrame) -> None:
        column_mapping = {
            "fetch_id": "partition_id",
            "entry_no": "msg_offset",
            "fetched_at": "logged_at",
            "link": "msg_key",
        }
        entries = build_entry_messages(valid_fetches, per_fetch)
        topics.publish(entries.withColumnsRenamed(column_mapping))
        counts["sent"] = entries.count()

    counts.update(
        quarantine_and_load(
            validate_fetches(fetches, routes),
            warehouse.table(FETCH_REJECTS),
            publish_entries,
        )
    )
    return counts


def publish_new_quotes(
    landing: Warehouse,
    warehouse: Warehouse,
    topics: Topics,
    checkpoint: str,
    topic: str = QUOTE_TOPIC,
) -> Counter:
    """Publish quotes from bars landed since the last run and return ``read`` and ``sent`` counts.

    A fetch can span micro-batches, so each batch only upserts the latest bar per fetch into a
    staging table. That table is published and truncated once all new files have been read.
    """
    staging_table = warehouse.table(
        replace(VENDOR_BARS, name=f"{checkpoint}_unsent", key=("symbol", "fetched_at"))
    )

    def upsert_latest_bars(bars: DataFrame) -> Counter:
        staging_table.merge(materialize(last_minute_bars(bars)), last_minute_bars)
        return Counter(read=bars.count())

    counts = run_stream(
        warehouse, checkpoint, landing.stream(VENDOR_BARS), upsert_latest_bars
    )
    pending_bars = staging_table.read()
    if not pending_bars.isEmpty():
        counts["sent"] = publish_quotes(
            topics, pending_bars, landing.read(UNIVERSE), topic
        ).count()
        staging_table.replace(pending_bars.limit(0))
    return counts


def publish_new_articles(
    landing: Warehouse,
    warehouse: Warehouse,
    topics: Topics,
    checkpoint: str,
    per_fetch: int = ENTRIES_PER_FETCH,
) -> Counter:
    """Publish the feed fetches landed since the last run and return fetch and message counts."""

    def publish_batch(fetches: DataFrame) -> Counter:
        return publish_news(
            warehouse, topics, fetches, landing.read(FEED_ROUTES), per_fetch
        )

    return run_stream(
        warehouse, checkpoint, landing.stream(FEED_FETCHES), publish_batch
    )


def _build_quote_messages(
    quotes: DataFrame, topic: str, partition: Column, offset: Column, logged_at: Column
) -> DataFrame:
    return quotes.select(
        lit(topic).alias("topic"),
        partition.alias("partition_id"),
        offset.alias("msg_offset"),
        logged_at.alias("logged_at"),
        col("symbol").alias("msg_key"),
        "payload",
    )
