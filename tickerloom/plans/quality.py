"""Data quality: rejected records, audits of stored tables, and validated changes to assets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from tickerloom.jobs import maintenance
from tickerloom.jobs.loads import validate_bars
from tickerloom.market import bars, integrity
from tickerloom.market.assets import get_attribute_changes, validate_profiles
from tickerloom.market.quotes import validate_quotes
from tickerloom.news import feeds
from tickerloom.news.articles import explode_symbols, validate_articles
from tickerloom.operators.offsets import audit_offsets
from tickerloom.operators.screening import filter_accepted
from tickerloom.schemas import (
    ASSET_PROFILES,
    ASSETS,
    DAILY_BARS,
    FEED_FETCHES,
    FEED_ROUTES,
    MESSAGE_ID,
    NEWS,
    NEWS_MESSAGES,
    QUOTE_MESSAGES,
    QUOTES,
    UNIVERSE,
    VENDOR_BARS,
)
from tickerloom.sources.quarantine import (
    BAR_REJECTS,
    FETCH_REJECTS,
    NEWS_REJECTS,
    PROFILE_REJECTS,
    QUOTE_REJECTS,
    get_reject_records,
    quarantine_rejects,
)
from tickerloom.sources.warehouse import Warehouse


def quote_rejects(
    spark: SparkSession, data_dir: str, fail_fast: bool = False
) -> DataFrame:
    """Return quarantined quote messages, each with its payload and first failed validation rule.

    With ``fail_fast``, the first rejected message raises an error instead.
    """
    warehouse = Warehouse(spark, data_dir)
    quarantine_table = warehouse.sandbox().table(QUOTE_REJECTS)
    validated_df = validate_quotes(
        warehouse.read_spread(QUOTE_MESSAGES), warehouse.read(ASSETS)
    )
    quarantine_rejects(validated_df, quarantine_table, fail_fast)
    return quarantine_table.read()


def news_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected news messages, each with its payload and failed validation rule.

    A message must come from a news topic, be a single JSON object and have a link. Without the last
    rule, all articles lacking a link would overwrite each other.
    """
    messages_df = Warehouse(spark, data_dir).read_spread(NEWS_MESSAGES)
    return get_reject_records(validate_articles(messages_df), NEWS_REJECTS)


def feed_fetch_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches that are not published because they are malformed, not a feed, or unrouted."""
    warehouse = Warehouse(spark, data_dir)
    validated_df = feeds.validate_fetches(
        warehouse.read_spread(FEED_FETCHES), warehouse.read(FEED_ROUTES)
    )
    return get_reject_records(validated_df, FETCH_REJECTS)


def vendor_bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected vendor bars, each with its first failed validation rule.

    Rules are checked in this order: tracked symbol, known asset, parseable timestamp, storable
    prices, storable volume. Valid bars are also written, so none are lost.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(ASSETS)
    validate_bars(sandbox, warehouse.read_spread(VENDOR_BARS), warehouse.read(UNIVERSE))
    return sandbox.table(BAR_REJECTS).read()


def asset_profile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected asset profiles, each with the failed validation rule and invalid field.

    A profile needs a tracked symbol of at most 16 characters and a JSON object whose attributes are
    strings within their length limits. Missing attributes are allowed.
    """
    warehouse = Warehouse(spark, data_dir)
    validated_df = validate_profiles(
        warehouse.read(ASSET_PROFILES), warehouse.read(UNIVERSE)
    )
    return get_reject_records(validated_df, PROFILE_REJECTS)


def asset_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of profile attribute changes, which an in-place upsert would lose.

    Each valid profile is compared with the previous one for its symbol. The first is compared with
    the stored asset.
    """
    warehouse = Warehouse(spark, data_dir)
    valid_df = filter_accepted(
        validate_profiles(warehouse.read(ASSET_PROFILES), warehouse.read(UNIVERSE))
    )
    return get_attribute_changes(valid_df, warehouse.read(ASSETS))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return any symbols referenced by prices or articles but missing from the assets table.

    Parquet does not enforce foreign keys, so referential integrity is checked here. Rows are
    counted per table and symbol.
    """
    warehouse = Warehouse(spark, data_dir)
    fact_dfs = {
        QUOTES.name: warehouse.read(QUOTES),
        DAILY_BARS.name: warehouse.read(DAILY_BARS),
        VENDOR_BARS.name: warehouse.read(VENDOR_BARS).withColumn(
            "symbol", upper("symbol")
        ),
        NEWS.name: explode_symbols(warehouse.read(NEWS)),
    }
    return integrity.find_orphan_symbols(warehouse.read(ASSETS), fact_dfs)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vendor bars with duplicate keys, and whether their values match.

    Duplicates from multiple ``fetches`` with one version are harmless overlap. Multiple
    ``versions`` mean the provider revised the bar; ``last_bar_id`` identifies the one fetched last.
    """
    return bars.find_duplicate_keys(Warehouse(spark, data_dir).read_spread(VENDOR_BARS))


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols whose fetched closes differ from the stored ones, with the median ratio.

    A day counts if the two closes differ by more than 0.1%. A ``median_ratio`` near a simple
    fraction suggests a split, and one just below 1 suggests a dividend.
    """
    warehouse = Warehouse(spark, data_dir)
    return bars.detect_restatements(
        warehouse.read(VENDOR_BARS), warehouse.read(DAILY_BARS)
    )


def rescaled_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rescaled prices for the stored bars that a backfill would leave unadjusted.

    ``backfill --rescale`` writes these alongside the fetched bars after a split or dividend.
    """
    warehouse = Warehouse(spark, data_dir)
    raw_bars_df = bars.filter_by_interval(
        warehouse.read_spread(VENDOR_BARS), bars.DAILY
    )
    valid_df = filter_accepted(
        bars.screen_bars(raw_bars_df, warehouse.read(UNIVERSE), warehouse.read(ASSETS))
    )
    return bars.rescale_history(valid_df, warehouse.read(DAILY_BARS)).drop("volume")


def bar_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored minute and daily bars with missing or inconsistent values, per symbol and rule.

    Loads accept any value that fits its column type. This audit finds values that fit but are
    impossible, such as a high below the low, and reports the affected date range.
    """
    warehouse = Warehouse(spark, data_dir)
    return integrity.find_implausible_bars(
        warehouse.read(QUOTES), warehouse.read(DAILY_BARS)
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each asset's history relative to its exchange's trading days.

    A trading day is any day on which one of the exchange's assets has a bar, so no holiday calendar
    is needed. A gap that is ``still_open`` suggests a halt or a delisting.
    """
    warehouse = Warehouse(spark, data_dir)
    return integrity.find_missing_days(
        warehouse.read(DAILY_BARS), warehouse.read(ASSETS)
    )


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tracked symbol's groups, stored row counts and quote staleness.

    Quotes are stale if they lag the table's latest quote by more than a day. Comparing against the
    table rather than the current time keeps the result deterministic.
    """
    warehouse = Warehouse(spark, data_dir)
    return integrity.build_coverage_report(
        *map(warehouse.read, (UNIVERSE, ASSETS, DAILY_BARS, QUOTES))
    )


def topic_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered messages and missing offsets per partition of the quote and news logs.

    Gaps may indicate lost messages, and redeliveries may indicate producer retries. Payloads are
    not read.
    """
    warehouse = Warehouse(spark, data_dir)
    log_dfs = {
        dataset.name: warehouse.read(dataset)
        for dataset in (QUOTE_MESSAGES, NEWS_MESSAGES)
    }
    messages_df = integrity.union_tables(log_dfs, *MESSAGE_ID, "logged_at")
    return audit_offsets(
        messages_df.withColumnRenamed("table_name", "log_name"),
        ["log_name", "topic", "partition_id"],
    )


def feed_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, failures and entries for each configured feed.

    Inactive feeds are listed with zero counts. The difference between ``entries`` and ``sent``
    shows how many entries are dropped by the limit of ten per fetch.
    """
    warehouse = Warehouse(spark, data_dir)
    routes_df = warehouse.read(FEED_ROUTES)
    routed_fetches_df = warehouse.read_spread(FEED_FETCHES).join(
        routes_df, "feed_url", "left_semi"
    )
    return feeds.counts_per_feed(
        feeds.validate_fetches(routed_fetches_df, routes_df), routes_df
    )


def feed_article_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every article seen in a fetched feed, including those that were never sent.

    There is one row per link, with its latest title and when and how widely it was seen.
    """
    warehouse = Warehouse(spark, data_dir)
    fetches_df = warehouse.read_spread(FEED_FETCHES)
    return feeds.build_link_archive(
        feeds.validate_fetches(fetches_df, warehouse.read(FEED_ROUTES))
    )


def symbol_rename_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested renames and return each symbol with its former name and row counts.

    A rename is rejected if its new symbol is already in use anywhere or if requests conflict, since
    it would merge two price histories. Articles are left unchanged.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(ASSETS, *filter(warehouse.has, maintenance.FACT_TABLES))
    renames_df = maintenance.rename_symbols(sandbox, warehouse.read(UNIVERSE))
    datasets = {"asset_rows": ASSETS, "quote_rows": QUOTES, "daily_rows": DAILY_BARS}
    counts_df = integrity.count_rows_per_symbol(
        **{name: sandbox.read(dataset) for name, dataset in datasets.items()}
    )
    return counts_df.join(
        renames_df.toDF("former_symbol", "symbol"), "symbol", "left"
    ).select("symbol", "former_symbol", *datasets)


def asset_delete_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each untracked asset was deleted, or retained because prices reference it.

    Prices are never deleted, so an asset that has any must be retained. References from articles do
    not prevent deletion.
    """
    warehouse = Warehouse(spark, data_dir)
    sandbox = warehouse.sandbox(ASSETS, QUOTES, DAILY_BARS)
    return maintenance.delete_untracked_assets(sandbox, warehouse.read(UNIVERSE))
