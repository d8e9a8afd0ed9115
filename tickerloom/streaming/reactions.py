"""Streaming join of classified news with the following hour of quotes."""

from collections import Counter
from dataclasses import replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, struct, when

from tickerloom.functions.times import floor_time, minutes
from tickerloom.market.quotes import validate_quotes
from tickerloom.news.articles import explode_symbols
from tickerloom.news.linking import build_asset_keywords, with_symbols
from tickerloom.news.replies import parse_replies
from tickerloom.operators.screening import filter_accepted
from tickerloom.schemas import ASSETS, PRICE, QUOTES, TIME, Dataset, string_columns
from tickerloom.session import cached, materialize, run_concurrently
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.quotes import QuoteBatch, store_quotes
from tickerloom.streaming.runner import collect_distinct_dates, run_two_streams

_PREDICTION_COLUMNS = {
    "reply_id": "bigint",
    **string_columns("symbol", "link", "impact_attendu"),
}

NEWS_REACTIONS = Dataset(
    "news_reactions",
    {
        **_PREDICTION_COLUMNS,
        "bars": "bigint",
        **dict.fromkeys(
            ("first_close", "last_close", "low_close", "high_close"), PRICE
        ),
    },
    key=("reply_id", "symbol"),
    bookkeeping={"replied_at": TIME},
    day_of="replied_at",
)
_PREDICTIONS = Dataset(
    "news_calls",
    {**_PREDICTION_COLUMNS, "replied_at": TIME},
    NEWS_REACTIONS.key,
    day_of="replied_at",
)
_QUOTES = replace(QUOTES, name="reaction_quotes")
REACTION_TABLES = (NEWS_REACTIONS, _PREDICTIONS, _QUOTES)

_MINUTES_PER_HOUR = 60


def track_news_reactions(
    warehouse: Warehouse,
    replies: DataFrame,
    messages: DataFrame,
    universe: DataFrame,
    every_seconds: int | None = None,
) -> Counter:
    """Maintain a summary of the next hour's quotes for each usable reply and asset it mentions.

    Both sides of the join are stored, so either may arrive first. A corrected quote updates every
    summary whose window contains it.
    """

    @lru_cache(maxsize=1)
    def load_keywords(assets_version: int) -> DataFrame:
        return materialize(build_asset_keywords(warehouse.read(ASSETS), universe))

    def process_batch(reply_batch: DataFrame, message_batch: DataFrame) -> Counter:
        assets = warehouse.read(ASSETS)
        keywords = load_keywords(warehouse.table(ASSETS).version())
        prediction_hours, quote_hours = run_concurrently(
            warehouse.spark,
            lambda: _store_predictions(warehouse, reply_batch, keywords),
            lambda: _store_quotes(
                warehouse, filter_accepted(validate_quotes(message_batch, assets))
            ),
        )
        return Counter(
            calls_revised=_recompute_reactions(
                warehouse, prediction_hours.union(quote_hours)
            )
        )

    counts = run_two_streams(
        warehouse, "reactions", replies, messages, process_batch, every_seconds
    )
    warehouse.table(NEWS_REACTIONS).create()
    return counts


def summarise_next_hour(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate the positive closes in the 60 minutes after each distinct ``(symbol, ts)`` event.

    The window covers the rest of one clock hour and the start of the next. Running aggregates from
    the end and the start of each hour give both parts, avoiding a range join of events to quotes.
    """
    ts = col("ts")
    close = col("close")
    event_ts = col("moment")
    boundaries = events.select(
        "symbol",
        ts.alias("moment"),
        explode(array(ts, ts + minutes(_MINUTES_PER_HOUR))).alias("ts"),
    )
    prices = quotes.filter(close > 0).select(
        "symbol", "ts", "close", _floor_to_hour(ts)
    )
    boundaries = boundaries.withColumn("hour", _floor_to_hour(ts))
    timeline = boundaries.unionByName(
        prices.join(
            boundaries.select("symbol", "hour").distinct(),
            ["symbol", "hour"],
            "left_semi",
        ),
        allowMissingColumns=True,
    )

    def build_running_aggregates(*order_by: Column) -> Column:
        window = Window.partitionBy("symbol", "hour").orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        quote = when(close.isNotNull(), struct(ts, close))
        aggregates = {
            "bars": count(close),
            "first": F.min(quote),
            "last": F.max(quote),
            "low": F.min(close),
            "high": F.max(close),
        }
        return struct(
            *(agg.over(window).alias(name) for name, agg in aggregates.items())
        )

    # Quotes have a null moment, so in ascending order they precede boundary rows with the same timestamp.
    rest_of_hour = build_running_aggregates(ts.desc(), event_ts.desc())
    start_of_hour = build_running_aggregates(ts, event_ts)
    return (
        timeline.withColumn(
            "part", when(ts == event_ts, rest_of_hour).otherwise(start_of_hour)
        )
        .filter(event_ts.isNotNull() & (col("part.bars") > 0))
        .groupBy("symbol", event_ts.alias("ts"))
        .agg(
            F.sum("part.bars").alias("bars"),
            F.min("part.first")["close"].alias("first_close"),
            F.max("part.last")["close"].alias("last_close"),
            F.min("part.low").alias("low_close"),
            F.max("part.high").alias("high_close"),
        )
    )


def _store_predictions(
    warehouse: Warehouse, replies: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Upsert one prediction per usable reply and asset, and return their ``(symbol, hour)`` pairs."""
    usable_replies = materialize(
        parse_replies(replies).filter("usable").drop("reply", "metadata_json")
    )
    predictions = explode_symbols(
        with_symbols(usable_replies, ["reply_id"], keywords)
    ).select("*", "metadata.*")
    predictions = materialize(predictions.select(*_PREDICTIONS.columns).distinct())
    warehouse.table(_PREDICTIONS).upsert(predictions)
    return predictions.select("symbol", _floor_to_hour(col("replied_at"))).distinct()


def _store_quotes(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Upsert the quotes and return the ``(symbol, hour)`` pairs of predictions they may affect."""
    with cached(quotes):
        store_quotes(QuoteBatch(warehouse, quotes), _QUOTES)
        hours = materialize(
            quotes.select("symbol", _floor_to_hour(col("ts"))).distinct()
        )
    return hours.withColumn(
        "hour", explode(array("hour", col("hour") - minutes(_MINUTES_PER_HOUR)))
    )


def _recompute_reactions(warehouse: Warehouse, affected_hours: DataFrame) -> int:
    """Recompute reactions for the affected symbols and hours, and return the prediction count."""
    hour = col("hour")
    days = collect_distinct_dates(
        affected_hours, hour, hour + minutes(_MINUTES_PER_HOUR)
    )
    # Quotes have second precision, so predictions within the same second can share one window.
    reply_second = col("replied_at").cast("string").substr(1, 19).cast(TIME)
    predictions = (
        warehouse.table(_PREDICTIONS)
        .read(days)
        .withColumn("hour", _floor_to_hour(col("replied_at")))
    )
    predictions = predictions.join(
        affected_hours, affected_hours.columns, "left_semi"
    ).withColumn("ts", reply_second)
    with cached(predictions):
        prediction_count = predictions.count()
        if prediction_count:
            quotes = warehouse.table(_QUOTES).read_touched(
                predictions, ["symbol"], days
            )
            summaries = summarise_next_hour(
                predictions.select("symbol", "ts").distinct(), quotes
            )
            warehouse.table(NEWS_REACTIONS).replace_groups(
                predictions.select(*NEWS_REACTIONS.key),
                predictions.join(summaries, ["symbol", "ts"]),
                days,
            )
    return prediction_count


def _floor_to_hour(ts: Column) -> Column:
    return floor_time(ts, _MINUTES_PER_HOUR).alias("hour")
