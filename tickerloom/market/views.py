"""Queries for the market and asset pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, last, lower, max_by, struct

from tickerloom.functions.text import null_to_empty
from tickerloom.market.measures import (
    daily_window,
    latest_measures,
    round_measures,
    with_measures,
)
from tickerloom.operators.ordering import with_position

_CHART_MEASURES = ("sma_20", "sma_50", "volatility_30")

_PRICE_SERIES = """
    SELECT CAST(row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS BIGINT) AS position,
           symbol, trade_date, close, volume
    FROM {daily_bars}
    WHERE symbol = ?
    ORDER BY trade_date
"""


def run_sql(
    spark: SparkSession,
    query: str,
    parameters: Sequence[object],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run a SQL query, binding each ``{name}`` from ``tables`` and each ``?`` from ``parameters``."""
    return spark.sql(query, list(parameters), **tables)


def asset_overview(assets: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each quoted asset with its latest close, numbered by type and symbol."""
    latest_closes = quotes.groupBy("symbol").agg(
        max_by("close", "ts").alias("close"), F.max("ts").alias("ts")
    )
    overview = assets.select("symbol", "name", "type").join(latest_closes, "symbol")
    sort_keys = [lower("type"), lower("symbol"), "symbol"]
    return with_position(overview, sort_keys).select("position", *overview.columns)


def asset_labels(assets: DataFrame) -> DataFrame:
    """Return a display label for each asset, numbered in case-insensitive symbol order."""
    labels = assets.select(
        "symbol", concat_ws(" — ", "symbol", null_to_empty("name")).alias("label")
    )
    return with_position(labels, [lower("symbol"), "symbol"]).select(
        "position", *labels.columns
    )


def default_symbol(assets: DataFrame) -> str | None:
    """Return the first symbol in case-insensitive order, or None if there are no assets."""
    return assets.agg(F.min(struct(lower("symbol"), "symbol"))["symbol"]).first()[0]


def price_series(daily_bars: DataFrame, symbol: str | None) -> DataFrame:
    """Return a symbol's daily closes and volumes in date order."""
    return run_sql(
        daily_bars.sparkSession, _PRICE_SERIES, [symbol], {"daily_bars": daily_bars}
    )


def measure_series(measures: DataFrame, symbol: str | None) -> DataFrame:
    """Return a symbol's stored moving averages, volatility and trend in date order."""
    symbol_measures = measures.filter(col("symbol") == symbol)
    return symbol_measures.select(
        "symbol", "trade_date", *_CHART_MEASURES, "trend"
    ).orderBy("trade_date")


def detail(assets: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Return prices and measures per asset and date, with the asset's latest trend on each row."""
    unbounded_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = with_measures(daily_bars, daily_window())
    return (
        measures.withColumn("current_trend", last("trend").over(unbounded_window))
        .join(assets.select("symbol", "name"), "symbol")
        .select(
            "symbol",
            "name",
            "trade_date",
            "close",
            "volume",
            *round_measures(*_CHART_MEASURES),
            "current_trend",
        )
    )


def latest_snapshot(assets: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Return each asset's latest daily close and the measures for that date."""
    latest = latest_measures(daily_bars, "trade_date").join(assets, "symbol")
    return latest.select(
        "symbol",
        "name",
        "type",
        "trade_date",
        "close",
        *round_measures(*_CHART_MEASURES),
        "trend",
    )
