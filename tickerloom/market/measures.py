"""Returns, volatility, moving averages and trend over rolling windows of bars.

A symbol has at most one daily bar per calendar day, so a daily series always fits in one task,
regardless of table size. Minute series have no such bound, so long ones are split.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lag,
    lead,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from tickerloom.functions.numbers import (
    log_return,
    mean_price,
    mean_volume,
    to_rate,
    to_ticks,
)
from tickerloom.operators.keyed import top_n_per_key
from tickerloom.operators.series import apply_rolling_window
from tickerloom.schemas import BEARISH, BULLISH, MEASURE_COLUMNS, MEASURES


@dataclass(frozen=True)
class WindowLengths:
    """Rolling window lengths in bars. Output column names always reflect the default lengths."""

    short: int = 20
    long: int = 50
    volatility: int = 30

    def __post_init__(self) -> None:
        if min(self.short, self.long, self.volatility) < 1:
            raise ValueError(f"Every frame needs at least one bar: {self}")

    @property
    def span(self) -> int:
        """Number of bars needed to compute one row of measures, including the current bar."""
        return max(self.short, self.long, self.volatility + 1)


DEFAULT_WINDOW_LENGTHS = WindowLengths()

_RATE_COLUMNS = ("log_return", "volatility_30")


def daily_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_measures(
    bars: DataFrame, window: WindowSpec, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Add ``prev_close`` and the six measures, leaving return and volatility unrounded.

    Nulls are ignored, and the first rows use partial windows. Each rolling sum is the difference
    of two exact cumulative sums, so the cost of a mean is independent of the window length.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    volatility_window = window.rowsBetween(1 - lengths.volatility, Window.currentRow)
    running_totals = bars.withColumns(
        {
            "prev_close": lag("close").over(window),
            "close_sum": zeroifnull(
                F.sum(to_ticks(col("close"))).over(cumulative_window)
            ),
            "close_count": count("close").over(cumulative_window),
            "volume_sum": zeroifnull(
                F.sum(col("volume").cast("decimal(19,0)")).over(cumulative_window)
            ),
            "volume_count": count("volume").over(cumulative_window),
        }
    ).withColumn("log_return", log_return(col("close"), col("prev_close")))

    def rolling_total(cumulative_col: str, length: int) -> Column:
        return col(cumulative_col) - lag(cumulative_col, length, 0).over(window)

    window_totals = running_totals.withColumns(
        {
            "volatility_30": stddev_samp("log_return").over(volatility_window),
            "short_sum": rolling_total("close_sum", lengths.short),
            "short_count": rolling_total("close_count", lengths.short),
            "long_sum": rolling_total("close_sum", lengths.long),
            "long_count": rolling_total("close_count", lengths.long),
            "volume_sum": rolling_total("volume_sum", lengths.short),
            "volume_count": rolling_total("volume_count", lengths.short),
        }
    ).withColumn("volume_ma_20", mean_volume(col("volume_sum"), col("volume_count")))
    return _with_averages(window_totals).select(
        *bars.columns, "prev_close", *MEASURE_COLUMNS
    )


def round_measures(*names: str) -> list[Column]:
    """Return the named measure columns in their storage types."""
    return [
        to_rate(col(name)).alias(name) if name in _RATE_COLUMNS else col(name)
        for name in names
    ]


def daily_measures(
    daily_bars: DataFrame, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Compute one row of the measures table per daily bar."""
    measures = with_measures(daily_bars, daily_window(), lengths)
    return measures.select(*MEASURES.key, *round_measures(*MEASURE_COLUMNS))


def minute_measures(
    quotes: DataFrame, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Compute the measures for each minute quote. Windows span gaps and day boundaries."""
    measures = apply_rolling_window(
        quotes.select("symbol", "ts", "close", "volume"),
        ["symbol"],
        ["ts"],
        lengths.span - 1,
        lambda df, window: with_measures(df, window, lengths),
    )
    return measures.select("symbol", "ts", *round_measures(*MEASURE_COLUMNS))


def latest_measures(
    bars: DataFrame, time_col: str, lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS
) -> DataFrame:
    """Return each symbol's latest bar with its moving averages, trend and unrounded volatility.

    Only the bars within the trailing windows are shuffled.
    """
    recent_bars = top_n_per_key(
        bars.select("symbol", time_col, "close"),
        ["symbol"],
        [desc(time_col)],
        lengths.span,
        "age",
    )
    close = col("close")
    prev_close = lead(close).over(Window.partitionBy("symbol").orderBy(desc(time_col)))

    def last_n(name: str, length: int) -> Column:
        return when(col("age") <= length, col(name))

    window_totals = (
        recent_bars.withColumns(
            {"log_return": log_return(close, prev_close), "ticks": to_ticks(close)}
        )
        .groupBy("symbol")
        .agg(
            F.max(time_col).alias(time_col),
            F.max(last_n("close", 1)).alias("close"),
            F.sum(last_n("ticks", lengths.short)).alias("short_sum"),
            count(last_n("ticks", lengths.short)).alias("short_count"),
            F.sum(last_n("ticks", lengths.long)).alias("long_sum"),
            count(last_n("ticks", lengths.long)).alias("long_count"),
            stddev_samp(last_n("log_return", lengths.volatility)).alias(
                "volatility_30"
            ),
        )
    )
    return _with_averages(window_totals)


def get_measure_changes(
    daily_bars: DataFrame,
    measures: DataFrame,
    start_dates: DataFrame,
    lengths: WindowLengths = DEFAULT_WINDOW_LENGTHS,
) -> DataFrame:
    """Return the rows to upsert into ``measures``: missing ('inserted') or stale ('updated').

    ``start_dates`` holds the earliest date (``since``) that may have changed for each ``symbol``.
    Measures are recomputed only from that date, with just enough lookback to fill their windows.
    """
    is_affected = col("trade_date") >= col("since")
    is_needed = lead(is_affected, lengths.span - 1, True).over(daily_window())
    bars = (
        daily_bars.join(start_dates, "symbol")
        .withColumn("needed", is_needed)
        .filter("needed")
    )
    recomputed = (
        with_measures(bars, daily_window(), lengths)
        .filter(is_affected)
        .select(*MEASURES.key, *round_measures(*MEASURE_COLUMNS))
    )
    stored = measures.join(start_dates, "symbol").filter(is_affected)
    stored = stored.select(*MEASURES.key, struct(*MEASURE_COLUMNS).alias("stored"))
    change_type = when(isnull("stored"), "inserted").otherwise("updated")
    return (
        recomputed.join(stored, list(MEASURES.key), "left")
        .filter(~struct(*MEASURE_COLUMNS).eqNullSafe(col("stored")))
        .select(*MEASURES.key, change_type.alias("change"), *MEASURE_COLUMNS)
    )


def daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Filter to bars with a positive close, then add ``prev_close`` and ``log_return``."""
    return (
        daily_bars.filter(col("close") > 0)
        .withColumn("prev_close", lag("close").over(daily_window()))
        .withColumn("log_return", log_return(col("close"), col("prev_close")))
    )


def _with_averages(window_totals: DataFrame) -> DataFrame:
    """Replace the short and long window sums and counts with moving averages and the trend.

    The trend compares the exact fractions, before rounding. Ties and empty windows are bearish.
    """
    total_cols = ("short_sum", "short_count", "long_sum", "long_count")
    short_sum, short_count, long_sum, long_count = map(col, total_cols)
    is_bullish = short_sum * long_count > long_sum * short_count
    averages = {
        "sma_20": mean_price(short_sum, short_count),
        "sma_50": mean_price(long_sum, long_count),
        "trend": when(is_bullish, BULLISH).otherwise(BEARISH),
    }
    return window_totals.withColumns(averages).drop(*total_cols)
