"""Streaming jobs that each run until all available messages have been processed."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import (
    ASSETS,
    DAILY_BARS,
    MODEL_REPLIES,
    NEWS,
    NEWS_MESSAGES,
    QUOTE_MESSAGES,
    QUOTES,
    UNIVERSE,
    Dataset,
)
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming import monitoring, prices, summaries
from tickerloom.streaming.enrichment import STREAMED_ENRICHMENT, enrich_from_streams
from tickerloom.streaming.inspection import record_decoded_quotes
from tickerloom.streaming.news import NEWS_VOLUME, consume_news, track_news_volume
from tickerloom.streaming.quotes import STORED_QUOTES, QuoteTable, consume_quotes
from tickerloom.streaming.reactions import NEWS_REACTIONS, track_news_reactions

logger = logging.getLogger(__name__)


def quote_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every quote message into typed columns, without validation or cleaning.

    This shows what producers actually send: duplicates are kept, and a value of the wrong type
    becomes null without affecting other fields.
    """
    warehouse = Warehouse(spark, data_dir)
    return record_decoded_quotes(warehouse.sandbox(), warehouse.stream(QUOTE_MESSAGES))


def quote_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the quote stream into the stored quotes and return the resulting table.

    The latest message for a symbol and timestamp sets its values, however late it arrives, while
    ``ingested_at`` keeps the first-seen time. Rejected messages are quarantined and never block the
    stream.
    """
    return _drain_quote_stream(spark, data_dir, STORED_QUOTES, QUOTES)


def stream_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest streamed price for each asset.

    A correction to the latest bar updates the price; a late-arriving older bar does not. Stored
    quotes are not used.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(ASSETS)
    summaries.track_overview(sandbox, warehouse.stream(QUOTE_MESSAGES))
    return sandbox.read(summaries.LIVE_OVERVIEW)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quote topic's deliveries, format errors and latest bar per 15-minute window."""
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox()
    summaries.track_topic_health(sandbox, warehouse.stream(QUOTE_MESSAGES))
    return sandbox.read(summaries.TOPIC_HEALTH)


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed quotes into five-minute bars, with all corrections applied.

    A bar is recomputed from its minute bars whenever one of them changes, so a correction never
    leaves a stale high or low.
    """
    return _drain_quote_stream(spark, data_dir, prices.FIVE_MINUTE_BARS)


def stream_intraday_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's current minute-level moving averages and trend.

    The window frames cover the last 20 and 50 quotes by event time, so late-arriving quotes are
    ordered correctly.
    """
    return _drain_quote_stream(spark, data_dir, prices.LIVE_MEASURES)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first quote per asset and day to reach 5% above, or below, the previous close.

    An alert may already have been acted on, so a later correction does not retract it.
    """
    return _drain_quote_stream(spark, data_dir, prices.PRICE_ALERTS, DAILY_BARS)


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each asset's quotes and report the outages between sessions.

    A gap of more than five minutes ends a session. A late-arriving quote can fill such a gap and
    merge two sessions.
    """
    return _drain_quote_stream(spark, data_dir, monitoring.QUOTE_SESSIONS)


def stream_quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, corrected and late bars for each asset.

    A subsequent message for a bar is a duplicate if it matches the previous one, and a correction
    otherwise. A bar is late if it was first logged more than five minutes after its event time.
    """
    return _drain_quote_stream(spark, data_dir, monitoring.QUOTE_CORRECTIONS)


def news_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both news topics into the stored articles and return the resulting table.

    There is one row per link. A message updates only the fields it contains, and existing
    enrichment is preserved to avoid paying for a second model call on the same article.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(NEWS)
    logger.info(
        "News consumer: %s",
        dict(consume_news(sandbox, warehouse.stream(NEWS_MESSAGES))),
    )
    return sandbox.read(NEWS)


def stream_news_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, links and first-seen links per category in sliding windows.

    Windows are one hour long and slide every 15 minutes. A rise in ``new_links`` indicates breaking
    news, while a rise in ``messages`` alone indicates duplicates. Late messages update their
    windows.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox()
    track_news_volume(sandbox, warehouse.stream(NEWS_MESSAGES))
    return sandbox.read(NEWS_VOLUME)


def stream_news_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles enriched from the news and model reply streams.

    An article and its reply may arrive in either order. The valid reply with the lowest ID is used,
    and existing enrichment is never overwritten.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(ASSETS, NEWS)
    streams = warehouse.stream(NEWS_MESSAGES), warehouse.stream(MODEL_REPLIES)
    enrich_from_streams(sandbox, *streams, warehouse.read(UNIVERSE))
    return sandbox.read(STREAMED_ENRICHMENT)


def stream_news_quote_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the streamed closes in the hour after each reply, for each asset it mentions.

    The count and the first, last, minimum and maximum close show the market's reaction to the news.
    Reply-asset pairs with no quotes in that hour are excluded.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(ASSETS)
    streams = warehouse.stream(MODEL_REPLIES), warehouse.stream(QUOTE_MESSAGES)
    track_news_reactions(sandbox, *streams, warehouse.read(UNIVERSE))
    return sandbox.read(NEWS_REACTIONS)


def _drain_quote_stream(
    spark: SparkSession, data_dir: str, table: QuoteTable, *carried: Dataset
) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(ASSETS, *carried)
    consume_quotes(sandbox, warehouse.stream(QUOTE_MESSAGES), [table])
    return sandbox.read(table.dataset)
