"""Intraday metrics from minute quotes, and reconciliation against daily bars."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    struct,
    when,
)

from tickerloom.functions.numbers import log_return, simple_return
from tickerloom.functions.text import null_to_empty
from tickerloom.functions.times import floor_time, minutes, seconds_between
from tickerloom.operators.series import apply_rolling_window
from tickerloom.schemas import PRICE_COLUMNS

# Accuracy for percentile_approx: the rank error is at most the value count divided by this.
QUANTILE_ACCURACY = 5000


def quote_date() -> Column:
    """Return the UTC date of a quote."""
    return col("ts").cast("date").alias("quote_date")


def last_close() -> Column:
    """Return an aggregate expression for the latest non-null close."""
    return max_by("close", when(isnotnull("close"), col("ts")))


def bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll quotes up into an OHLCV bar, ignoring nulls."""
    return [
        min_by("open", when(isnotnull("open"), col("ts"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last_close().alias("close"),
        F.sum(col("volume").cast("decimal(28,0)")).alias("volume"),
        count("*").alias("bars"),
    ]


def daily_rollup(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into one bar per symbol and UTC date, with a VWAP of the traded closes."""
    traded_volume = when(
        (col("close") > 0) & (col("volume") > 0), col("volume").cast("double")
    )
    vwap = F.sum(traded_volume * col("close")) / F.sum(traded_volume)
    return quotes.groupBy("symbol", quote_date()).agg(
        *bar_aggregates(), vwap.alias("vwap")
    )


def reconcile_closes(
    quotes: DataFrame, daily_bars: DataFrame, tolerance: Decimal = Decimal("0.005")
) -> DataFrame:
    """Compare each day's last quoted close with the daily close, for dates present in both tables."""
    quote_closes = quotes.groupBy("symbol", quote_date().alias("trade_date")).agg(
        last_close().alias("quote_close"), lit(True).alias("has_quotes")
    )
    daily_closes = daily_bars.select(
        "symbol",
        "trade_date",
        col("close").alias("daily_close"),
        lit(True).alias("has_bar"),
    )
    common_dates = (
        quote_closes.select("trade_date")
        .distinct()
        .join(daily_closes.select("trade_date").distinct(), "trade_date")
    )
    abs_diff = F.abs(col("quote_close") - col("daily_close"))
    status = (
        when(isnull("has_bar"), "no_bar")
        .when(isnull("has_quotes"), "no_quotes")
        .when(abs_diff.isNull(), "no_price")
        .when(abs_diff <= F.abs("daily_close") * tolerance, "match")
        .otherwise("mismatch")
    )
    # Safe to broadcast: there is at most one row per calendar day.
    quote_closes, daily_closes = (
        df.join(broadcast(common_dates), "trade_date")
        for df in (quote_closes, daily_closes)
    )
    return quote_closes.join(daily_closes, ["symbol", "trade_date"], "full").select(
        "symbol", "trade_date", "quote_close", "daily_close", status.alias("status")
    )


def get_previous_closes(quotes: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Return the last positive daily close before each ``quote_date`` of each quoted symbol.

    The lookback is unbounded, but the window holds at most two rows per symbol and calendar day.
    """
    bar = struct(col("trade_date").alias("prev_date"), col("close").alias("prev_close"))
    closes = daily_bars.filter(col("close") > 0).select(
        "symbol", col("trade_date").alias("quote_date"), bar.alias("bar")
    )
    quote_dates = quotes.select("symbol", quote_date()).distinct()
    # Quote date rows have a null bar, so they sort before the daily bar for the same date.
    lookback_window = (
        Window.partitionBy("symbol")
        .orderBy("quote_date", isnotnull("bar"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        closes.unionByName(quote_dates, allowMissingColumns=True)
        .withColumn("previous", last("bar", ignorenulls=True).over(lookback_window))
        .filter(isnull("bar"))
        .select(*quote_dates.columns, "previous.*")
    )


def change_since_close(quotes: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Compute each quote's relative price change since the previous daily close."""
    change = simple_return(col("close"), col("prev_close")).alias("price_change")
    return (
        quotes.select("symbol", "ts", "close", quote_date())
        .join(get_previous_closes(quotes, daily_bars), ["symbol", "quote_date"], "left")
        .select("symbol", "ts", "close", "prev_date", "prev_close", change)
    )


def find_price_outliers(
    quotes: DataFrame, factor: Decimal = Decimal("1.2")
) -> DataFrame:
    """Find prices more than ``factor`` times above or below both adjacent closes.

    A real price move persists into the next bar, so these are most likely bad ticks. Only quotes
    with a positive close are considered, and each symbol's first and last are never flagged.
    """
    bar = struct("ts", *PRICE_COLUMNS)

    # Check the previous bar on each row so that the window needs no lookahead.
    def with_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {"bar": lag(bar).over(window), "prev_close": lag("close", 2).over(window)}
        )

    def is_outlier(price: Column) -> Column:
        is_above = price > greatest("prev_close", "next_close") * factor
        return is_above | (
            (price > 0) & (price * factor < least("prev_close", "next_close"))
        )

    priced_quotes = quotes.filter(col("close") > 0).select(
        "symbol", "ts", *PRICE_COLUMNS
    )
    return (
        apply_rolling_window(priced_quotes, ["symbol"], ["ts"], 2, with_lag_columns)
        .select("symbol", "bar.*", "prev_close", col("close").alias("next_close"))
        .filter(isnotnull("prev_close"))
        .unpivot(
            ["symbol", "ts", "prev_close", "next_close"],
            list(PRICE_COLUMNS),
            "field",
            "price",
        )
        .filter(is_outlier(col("price")))
        .select("symbol", "ts", "field", "price", "prev_close", "next_close")
    )


def return_quantiles(quotes: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute approximate quantiles of one-minute log returns per asset type and UTC date."""
    priced_quotes = quotes.filter(col("close") > 0).select("symbol", "ts", "close")
    prev_closes = priced_quotes.select(
        "symbol", (col("ts") + minutes(1)).alias("ts"), col("close").alias("prev_close")
    )
    probabilities = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return (
        priced_quotes.join(prev_closes, ["symbol", "ts"])
        .join(assets.select("symbol", null_to_empty("type").alias("type")), "symbol")
        .groupBy("type", quote_date())
        .agg(
            count("*").alias("return_count"),
            *_quantiles(log_return(col("close"), col("prev_close")), probabilities),
        )
    )


def delay_quantiles(quotes: DataFrame, assets: DataFrame) -> DataFrame:
    """Estimate quantiles of ingestion latency (seconds since bar start) per exchange and hour."""
    delay = seconds_between(col("ts"), col("ingested_at")).alias("delay")
    return (
        quotes.select("symbol", floor_time(col("ts"), 60).alias("hour_start"), delay)
        .join(assets.select("symbol", "exchange"), "symbol", "left")
        .groupBy(null_to_empty("exchange").alias("exchange"), "hour_start")
        .agg(
            count("*").alias("quote_count"),
            *_quantiles(col("delay"), {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
            F.max("delay").alias("max_delay"),
        )
    )


def _quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
