"""Price tables derived from the quote stream: five-minute bars, live measures and alerts."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tickerloom.functions.times import floor_time
from tickerloom.market.intraday import bar_aggregates, get_previous_closes, quote_date
from tickerloom.market.measures import DEFAULT_WINDOW_LENGTHS, latest_measures
from tickerloom.operators.keyed import earliest_per_key, top_n_per_key
from tickerloom.schemas import (
    ARRIVAL,
    DAILY_BARS,
    DOWN,
    OHLCV,
    PRICE,
    QUOTES,
    TIME,
    UP,
    Dataset,
)
from tickerloom.session import cached, materialize
from tickerloom.sources.topics import log_order
from tickerloom.streaming.days import (
    QUOTED_DAYS,
    SYMBOL_DAY,
    define_daily_summary_dataset,
    update_running_totals,
)
from tickerloom.streaming.quotes import STORED_QUOTES, QuoteBatch, QuoteTable

BAR_MINUTES = 5
ALERT_THRESHOLD = Decimal("0.05")

_FIVE_MINUTE_BARS = Dataset(
    "five_minute_bars",
    {
        "symbol": "string",
        "bar_start": TIME,
        **OHLCV,
        "volume": "decimal(38,0)",
        "bars": "bigint",
    },
    key=("symbol", "bar_start"),
    day_of="bar_start",
)
_DAILY_BAR_COUNTS = define_daily_summary_dataset(
    "live_measure_days", "struct<bars bigint>"
)
_MEASURES = Dataset(
    "live_measures",
    {
        "symbol": "string",
        "bars": "bigint",
        "ts": TIME,
        **dict.fromkeys(("close", "sma_20", "sma_50"), PRICE),
        "trend": "string",
    },
    key=("symbol",),
    bookkeeping={"tail": f"array<struct<ts {TIME}, close {PRICE}>>"},
    sorted_by="symbol",
)
_ALERTS = Dataset(
    "price_alerts",
    {
        "symbol": "string",
        "quote_date": "date",
        "direction": "string",
        "ts": TIME,
        "close": PRICE,
        "prev_close": PRICE,
        "logged_at": TIME,
    },
    key=("symbol", "quote_date", "direction"),
    bookkeeping={"arrival": ARRIVAL},
    day_of="quote_date",
)
_PREVIOUS_CLOSES = Dataset(
    "previous_closes",
    {**SYMBOL_DAY, "prev_close": PRICE, "history_version": "bigint"},
    key=tuple(SYMBOL_DAY),
    day_of="quote_date",
)


def _update_bars(batch: QuoteBatch) -> None:
    """Recompute the affected bars from the latest quote versions, discarding superseded values."""
    bar_start = floor_time(col("ts"), BAR_MINUTES).alias("bar_start")
    quotes_by_bar = batch.of_touched_periods(QUOTES, bar_start).groupBy(
        *_FIVE_MINUTE_BARS.key
    )
    batch.target(_FIVE_MINUTE_BARS).upsert(quotes_by_bar.agg(*bar_aggregates()))


def _update_measures(batch: QuoteBatch) -> None:
    """Update measures from each symbol's recent closes (``tail``), reloading the affected dates.

    Quotes are never deleted, so a close that has dropped out of ``tail`` is not needed again.
    """
    affected_closes = batch.of_touched_periods(QUOTES, quote_date()).select(
        *SYMBOL_DAY, "ts", "close"
    )
    tails = batch.of_touched_symbols(_MEASURES).select("symbol", inline("tail"))
    unchanged_closes = tails.select("*", quote_date()).join(
        batch.symbol_days, list(SYMBOL_DAY), "left_anti"
    )
    with cached(affected_closes):
        daily_counts = affected_closes.groupBy(*SYMBOL_DAY).agg(
            count("*").alias("bars")
        )
        totals = update_running_totals(batch, _DAILY_BAR_COUNTS, daily_counts)
        recent_closes = materialize(
            top_n_per_key(
                affected_closes.unionByName(unchanged_closes),
                ["symbol"],
                [desc("ts")],
                DEFAULT_WINDOW_LENGTHS.span,
            )
        ).select("symbol", "ts", "close")
    tails = recent_closes.groupBy("symbol").agg(
        collect_list(struct("ts", "close")).alias("tail")
    )
    measures = (
        latest_measures(recent_closes, "ts")
        .join(totals, "symbol")
        .join(tails, "symbol")
    )
    batch.target(_MEASURES).upsert(measures)


def _get_previous_closes(batch: QuoteBatch) -> DataFrame:
    """Return the previous close for each symbol and date in the batch.

    Lookups are cached per symbol and date, and invalidated when the daily bars table is written to.
    """
    join_keys = list(SYMBOL_DAY)
    cache_table = batch.warehouse.table(_PREVIOUS_CLOSES)
    history_version = batch.warehouse.table(DAILY_BARS).version()
    cached_closes = cache_table.read(batch.days).filter(
        col("history_version") == history_version
    )
    cache_misses = materialize(
        batch.symbol_days.join(cached_closes, join_keys, "left_anti")
    )
    if not cache_misses.isEmpty():
        daily_bars = batch.warehouse.table(DAILY_BARS).read_touched(
            cache_misses, ["symbol"]
        )
        fetched_closes = get_previous_closes(
            cache_misses.withColumnRenamed("quote_date", "ts"), daily_bars
        )
        cache_table.upsert(
            fetched_closes.withColumn("history_version", lit(history_version))
        )
    return cache_table.read(batch.days).join(batch.symbol_days, join_keys, "left_semi")


def _update_alerts(batch: QuoteBatch) -> None:
    """Record the first message to cross each threshold. Corrections do not retract alerts."""
    close = col("close")
    prev_close = col("prev_close")
    direction = when(close >= prev_close * (1 + ALERT_THRESHOLD), UP).when(
        close <= prev_close * (1 - ALERT_THRESHOLD), DOWN
    )
    priced_quotes = batch.quotes.filter(close > 0).select("*", quote_date())
    keep_earliest = partial(earliest_per_key, keys=_ALERTS.key, order=["arrival"])
    with cached(_get_previous_closes(batch)) as previous_closes:
        # The count also gives Spark size statistics, so it can broadcast and avoid shuffling the quotes.
        if previous_closes.count() == 0:
            return
        breaches = (
            priced_quotes.join(previous_closes, ["symbol", "quote_date"])
            .withColumns({"direction": direction, "arrival": log_order()})
            .filter(isnotnull("direction"))
        )
        with cached(keep_earliest(breaches)) as alerts:
            batch.target(_ALERTS).merge(alerts, keep_earliest, batch.days)


FIVE_MINUTE_BARS = QuoteTable(
    _FIVE_MINUTE_BARS, _update_bars, built_from=(STORED_QUOTES,)
)
LIVE_MEASURES = QuoteTable(
    _MEASURES,
    _update_measures,
    built_from=(STORED_QUOTES, QUOTED_DAYS),
    state=(_DAILY_BAR_COUNTS,),
)
PRICE_ALERTS = QuoteTable(_ALERTS, _update_alerts, state=(_PREVIOUS_CLOSES,))
