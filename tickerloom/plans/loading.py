"""Plans that load landed inputs into tables and publish them to topics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    from_json,
    inline,
    lit,
    pmod,
)

from tickerloom.jobs import loads, publishing
from tickerloom.jobs.cycle import Broker, run_cycle
from tickerloom.jobs.rebuild import rebuild_market_tables
from tickerloom.market import bars
from tickerloom.market.integrity import summarize_asset_data, union_tables
from tickerloom.market.measures import daily_measures
from tickerloom.news.feeds import PAYLOAD_KEYS
from tickerloom.operators.keyed import with_membership_flag
from tickerloom.operators.screening import filter_accepted
from tickerloom.schemas import (
    ASSET_PROFILES,
    ASSETS,
    DAILY_BARS,
    FEED_FETCHES,
    FEED_ROUTES,
    MEASURES,
    MESSAGE_ID,
    NEWS,
    QUOTE_MESSAGES,
    QUOTES,
    UNIVERSE,
    VENDOR_BARS,
    Dataset,
    to_ddl,
    string_columns,
)
from tickerloom.session import run_concurrently
from tickerloom.sources.quarantine import NEWS_REJECTS, QUOTE_REJECTS
from tickerloom.sources.topics import FolderTopics
from tickerloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def asset_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each tracked symbol's latest valid profile and return the asset dimension.

    Every price table references the assets, so this load runs first. It is SCD Type 1: a profile
    overwrites all attributes, and ``updated_at`` advances only if one of them changed.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox(ASSETS)
    counts = loads.load_assets(
        target, source.read(ASSET_PROFILES), source.read(UNIVERSE)
    )
    logger.info("Asset load: %s", dict(counts))
    return target.read(ASSETS)


def daily_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three months of fetched bars and return the daily history.

    Fetches overlap, so the most recently fetched version of each day is kept. Bars keep their
    exchange-local date. Nothing is deleted, so the history grows beyond the range of one fetch.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox(ASSETS, DAILY_BARS)
    loads.backfill_history(
        target, source.read_spread(VENDOR_BARS), source.read(UNIVERSE)
    )
    return target.read(DAILY_BARS)


def backfill_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days a backfill would load and insert, per tracked symbol and in total.

    Symbols with no data are listed with zeros to expose silent vendor failures. The total row is
    flagged with ``is_total``.
    """
    source = Warehouse(spark, data_dir)
    history = bars.get_latest_daily_bars(_read_valid_bars(source, bars.DAILY))
    return bars.build_load_report(
        history, source.read(UNIVERSE), source.read(DAILY_BARS)
    )


def latest_session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked asset's latest trading day of minute bars, in UTC and storage types.

    Trading days are exchange-local, so sessions are not split at UTC midnight. Bars fetched more
    than once are deduplicated to their latest version.
    """
    return bars.get_latest_session(
        _read_valid_bars(Warehouse(spark, data_dir), bars.MINUTE)
    )


def daily_measures_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the measures table from all daily bars and return it.

    Each bar gets its log return, the standard deviation of the last 30 returns, 20- and 50-bar
    moving averages of the close, a 20-bar average volume, and a trend label indicating which of the
    two close averages is higher.
    """
    target = Warehouse(spark, data_dir).sandbox(DAILY_BARS)
    loads.rebuild_measures(target)
    return target.read(MEASURES)


def measures_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the measures after a backfill and return the upserted rows.

    A corrected bar affects only the windows that contain it, so this is much cheaper than a rebuild
    on a long history. Rows whose rounded values are unchanged are neither written nor returned.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox(ASSETS, DAILY_BARS)
    run_concurrently(
        spark,
        lambda: target.table(MEASURES).replace(daily_measures(source.read(DAILY_BARS))),
        lambda: loads.backfill_history(
            target, source.read_spread(VENDOR_BARS), source.read(UNIVERSE)
        ),
    )
    return loads.refresh_measures(target, source.read(VENDOR_BARS))


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the market tables from raw inputs alone and summarize the data per asset.

    This recovers a lost warehouse. Existing tables are ignored, so prices for symbols without a
    valid profile are quarantined.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox()
    inputs = (
        source.read(dataset) for dataset in (UNIVERSE, ASSET_PROFILES, VENDOR_BARS)
    )
    logger.info(
        "Rebuild: %s",
        rebuild_market_tables(target, *inputs, source.stream(QUOTE_MESSAGES)),
    )
    return summarize_asset_data(
        *(target.read(dataset) for dataset in (ASSETS, DAILY_BARS, MEASURES, QUOTES))
    )


def quote_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one quote message per fetch of minute bars and return the messages.

    Only the last bar of a fetch is new to consumers; earlier bars were already published. Numbers
    that JSON cannot represent are serialized as null.
    """
    source = Warehouse(spark, data_dir)
    topic = FolderTopics(source.sandbox().path("topics"))
    return publishing.publish_quotes(
        topic, source.read(VENDOR_BARS), source.read(UNIVERSE)
    )


def quote_table_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored quotes to a quote topic and return the messages.

    Each quote produces one message, and consuming them reproduces the stored prices exactly.
    """
    source = Warehouse(spark, data_dir)
    topic = FolderTopics(source.sandbox().path("topics"))
    return publishing.replay_quotes(topic, source.read_spread(QUOTES))


def news_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the first ten entries of each fetch and return the articles on the news topics.

    Entries are taken in document order, as feeds list their newest first. Duplicates are published
    too; the consumer deduplicates by link.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox()
    topics = FolderTopics(target.path("topics"))
    publishing.publish_news(
        target, topics, source.read_spread(FEED_FETCHES), source.read(FEED_ROUTES)
    )
    return topics.read(spark).select(
        col("partition_id").alias("fetch_id"),
        col("msg_offset").cast("int").alias("entry_no"),
        "topic",
        inline(array(from_json("payload", to_ddl(string_columns(*PAYLOAD_KEYS))))),
        "payload",
    )


def ingestion_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one ingestion cycle and count total and new rows per quoted symbol and news category.

    A cycle publishes the landed fetches and consumes all three topics, so this shows what they add
    to the stored tables end to end.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox(ASSETS, QUOTES, NEWS)
    logger.info("Cycle: %s", run_cycle(source, target))

    def read_with_stored_flag(dataset: Dataset, item_col: str) -> DataFrame:
        existing_keys = source.read(dataset).select(*dataset.key)
        current_df = target.read(dataset).withColumn("item", col(item_col))
        return with_membership_flag(current_df, "stored", existing_keys)

    tables = {
        QUOTES.name: read_with_stored_flag(QUOTES, "symbol"),
        NEWS.name: read_with_stored_flag(NEWS, "categorie"),
    }
    return (
        union_tables(tables, "item", "stored", "ingested_at")
        .groupBy("table_name", "item")
        .agg(
            count("*").alias("total_rows"),
            count_if(~col("stored")).alias("new_rows"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


def broker_ingestion_cycle(
    spark: SparkSession,
    data_dir: str,
    cycles: int = 2,
    quote_topic: str = "topic_cours",
) -> DataFrame:
    """Count sent and accepted messages per topic and symbol or link over several ingestion cycles.

    Landed fetches are hashed into one batch per cycle, without splitting any fetch. Reading the
    topics back shows that each fetch was published once, and how many messages consumers accepted.
    """
    source = Warehouse(spark, data_dir)
    landing = source.sandbox(UNIVERSE, FEED_ROUTES)
    target = source.sandbox(ASSETS, QUOTES, NEWS)
    broker = Broker.folders(target, quote_topic)
    for cycle in range(cycles):
        for dataset in (VENDOR_BARS, FEED_FETCHES):
            batch = source.read(dataset).filter(
                pmod(F.hash("fetched_at"), lit(cycles)) == cycle
            )
            batch.write.parquet(landing.path(f"{dataset.name}.parquet"), mode="append")
        logger.info("Cycle: %s", run_cycle(landing, target, broker))

    def read_with_reject_flag(topics: FolderTopics, rejects: Dataset) -> DataFrame:
        rejected_ids = target.table(rejects).read().select(*MESSAGE_ID)
        return with_membership_flag(topics.read(spark), "refused", rejected_ids)

    messages = read_with_reject_flag(broker.quotes, QUOTE_REJECTS).union(
        read_with_reject_flag(broker.news, NEWS_REJECTS)
    )
    return messages.groupBy("topic", col("msg_key").alias("item")).agg(
        count("*").alias("messages"),
        count_if(~col("refused")).alias("accepted"),
        F.min("logged_at").alias("first_fetched_at"),
        F.max("logged_at").alias("last_fetched_at"),
    )


def _read_valid_bars(source: Warehouse, interval: str) -> DataFrame:
    raw_bars = bars.filter_by_interval(source.read_spread(VENDOR_BARS), interval)
    return filter_accepted(
        bars.screen_bars(raw_bars, source.read(UNIVERSE), source.read(ASSETS))
    )
