"""Queries for the market, asset and news pages."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.market import views as market
from tickerloom.market.measures import daily_measures
from tickerloom.news import views as news
from tickerloom.schemas import ASSETS, DAILY_BARS, DOWN, MEASURES, NEWS, QUOTES, UP
from tickerloom.sources.warehouse import Warehouse

SAVED_SELECTIONS = {
    "both": news.FeedFilter(types=("politique", "reglementaire"), impacts=(DOWN,)),
    "types_only": news.FeedFilter(types=("technologique",)),
    "impacts_only": news.FeedFilter(impacts=(UP, "")),
}


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quoted asset with its latest close, in display order.

    The latest bar is chosen by event time, so a late correction to an older bar has no effect.
    Assets are sorted case-insensitively by type and symbol.
    """
    warehouse = Warehouse(spark, data_dir)
    return market.asset_overview(warehouse.read(ASSETS), warehouse.read(QUOTES))


def asset_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable assets with their labels, in display order.

    Assets without prices are included. Indices come first, because ``^`` sorts before letters.
    """
    return market.asset_labels(Warehouse(spark, data_dir).read(ASSETS))


def asset_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for all assets: prices, volumes, moving averages, volatility and trend.

    There is one row per asset and day over its full history. ``current_trend`` is the latest day's
    trend, repeated on every row.
    """
    warehouse = Warehouse(spark, data_dir)
    return market.detail(warehouse.read(ASSETS), warehouse.read(DAILY_BARS))


def asset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest daily close, moving averages, volatility and trend.

    The values match the asset's latest row of measures, but are computed from only the last 50
    bars.
    """
    warehouse = Warehouse(spark, data_dir)
    return market.latest_snapshot(warehouse.read(ASSETS), warehouse.read(DAILY_BARS))


def symbol_price_series(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return daily prices for one symbol, defaulting to the first asset in the list.

    The symbol is bound as a query parameter, so untrusted user input is safe to pass.
    """
    warehouse = Warehouse(spark, data_dir)
    selected_symbol = (
        market.default_symbol(warehouse.read(ASSETS)) if symbol is None else symbol
    )
    return market.price_series(warehouse.read(DAILY_BARS), selected_symbol)


def symbol_measure_series(
    spark: SparkSession, data_dir: str, symbol: str | None = None
) -> DataFrame:
    """Return one symbol's chart indicators from stored measures, falling back to its daily bars."""
    warehouse = Warehouse(spark, data_dir)
    selected_symbol = (
        market.default_symbol(warehouse.read(ASSETS)) if symbol is None else symbol
    )
    measures_df = (
        warehouse.read(MEASURES)
        if warehouse.has(MEASURES)
        else daily_measures(warehouse.read(DAILY_BARS))
    )
    return market.measure_series(measures_df, selected_symbol)


def news_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched articles, flattened for display.

    Labels are shown as the model returned them, and missing labels as empty strings. Articles
    pending enrichment are excluded.
    """
    return news.feed(Warehouse(spark, data_dir).read(NEWS))


def news_feed_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching articles and their count for each saved event type and impact filter.

    Values within a facet are combined with OR, and the two facets with AND. A facet with no
    selected values applies no filter.
    """
    return news.filter_feeds(Warehouse(spark, data_dir).read(NEWS), SAVED_SELECTIONS)


def news_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types and impacts available as filters, with their article counts.

    Values come from the enriched articles rather than the predefined labels, so users can also
    filter by labels the model invented.
    """
    return news.facet_values(Warehouse(spark, data_dir).read(NEWS))
