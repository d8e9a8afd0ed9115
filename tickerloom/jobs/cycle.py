"""Recurring ingestion loop that publishes new fetches to topics and consumes them into tables."""

import time
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

from tickerloom.jobs.publishing import publish_new_articles, publish_new_quotes
from tickerloom.schemas import NEWS_CATEGORIES, QUOTE_TOPIC
from tickerloom.session import run_concurrently
from tickerloom.sources.topics import FolderTopics, KafkaTopics, Topics, publish_order
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.news import consume_news
from tickerloom.streaming.quotes import consume_quotes
from tickerloom.streaming.runner import REFRESH_SECONDS


@dataclass(frozen=True)
class Broker:
    """Topics used by the ingestion loop. ``name`` is the prefix of the loop's checkpoints."""

    name: str
    quotes: Topics
    news: Topics
    quote_topic: str = QUOTE_TOPIC

    @classmethod
    def kafka(cls, servers: str, quote_topic: str = QUOTE_TOPIC) -> "Broker":
        """Create a broker backed by a Kafka cluster."""
        quotes, news = (
            KafkaTopics(servers, names) for names in ([quote_topic], NEWS_CATEGORIES)
        )
        return cls("kafka_cycle", quotes, news, quote_topic)

    @classmethod
    def folders(cls, warehouse: Warehouse, quote_topic: str = QUOTE_TOPIC) -> "Broker":
        """Create a broker backed by warehouse folders, which needs no server."""
        quotes, news = (
            FolderTopics(warehouse.path("topics", kind)) for kind in ("quotes", "news")
        )
        return cls("cycle", quotes, news, quote_topic)


def run_cycle(
    landing: Warehouse, warehouse: Warehouse, broker: Broker | None = None
) -> dict[str, Counter]:
    """Publish and consume the fetches landed since the last cycle, and return counts per stage.

    Each of the four stages has its own checkpoint and resumes independently. A fetch may span any
    number of files, but all must have landed before the cycle starts. An interrupted publisher
    resends its in-flight messages; the duplicates do not affect any table.
    """
    spark, broker = warehouse.spark, broker or Broker.folders(warehouse)

    def run_quote_stages() -> dict[str, Counter]:
        topics, name = broker.quotes, broker.name
        published = publish_new_quotes(
            landing, warehouse, topics, f"{name}_bars", broker.quote_topic
        )
        consumed = consume_quotes(
            warehouse, topics.subscribe(spark), checkpoint=f"{name}_quotes"
        )
        return {"bars": published, "quotes": consumed}

    quote_counts, news_counts = run_concurrently(
        spark, run_quote_stages, lambda: run_news_stages(landing, warehouse, broker)
    )
    sent = Counter(
        quotes=quote_counts["bars"].pop("sent", 0),
        news=news_counts["fetches"].pop("sent", 0),
    )
    return {**quote_counts, **news_counts, "sent": sent}


def run_news_stages(
    landing: Warehouse, warehouse: Warehouse, broker: Broker
) -> dict[str, Counter]:
    """Publish new feed fetches and consume them into the article store."""
    topics, name = broker.news, broker.name
    published = publish_new_articles(landing, warehouse, topics, f"{name}_fetches")
    messages = topics.subscribe(warehouse.spark)
    consumed = consume_news(
        warehouse, messages, arrival=publish_order, checkpoint=f"{name}_news"
    )
    return {"fetches": published, "articles": consumed}


def repeat_cycles(
    landing: Warehouse,
    warehouse: Warehouse,
    every_seconds: float = REFRESH_SECONDS,
    broker: Broker | None = None,
) -> Iterator[dict[str, Counter]]:
    """Start a cycle every ``every_seconds`` seconds indefinitely, yielding each cycle's counts."""
    while True:
        next_run_at = time.monotonic() + every_seconds
        yield run_cycle(landing, warehouse, broker)
        time.sleep(max(0.0, next_run_at - time.monotonic()))
