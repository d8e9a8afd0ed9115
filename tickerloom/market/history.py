"""Per-symbol time series analytics. At one bar per day, a symbol's history fits in one task."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickerloom.functions.numbers import to_ticks
from tickerloom.market.measures import daily_window, with_measures


def _cumulative_window() -> WindowSpec:
    return daily_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _full_history_window() -> WindowSpec:
    return daily_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def find_trend_runs(daily_bars: DataFrame) -> DataFrame:
    """Find each symbol's runs of consecutive bars with the same trend."""
    trend_changed = col("trend") != lag("trend").over(daily_window())
    is_last = lead("trade_date").over(daily_window()).isNull()
    return (
        with_measures(daily_bars, daily_window())
        .withColumns({"turned": trend_changed, "is_last": is_last})
        .withColumn("run", count_if("turned").over(_cumulative_window()))
        .groupBy("symbol", "trend", "run")
        .agg(
            F.min("trade_date").alias("start_date"),
            F.max("trade_date").alias("end_date"),
            min_by("close", "trade_date").alias("start_close"),
            max_by("close", "trade_date").alias("end_close"),
            count("*").alias("bars"),
            bool_or("is_last").alias("is_current"),
        )
        .drop("run")
    )


def max_drawdowns(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close")
    peak = col("peak")
    trade_date = col("trade_date")
    # Divide integer ticks so that equal drawdowns produce identical doubles.
    drawdown = (to_ticks(close) - to_ticks(peak)) / to_ticks(peak)
    candidate = struct(drawdown.alias("depth"), trade_date, peak)
    trough = col("worst")
    return (
        daily_bars.where(close > 0)
        .withColumn("peak", F.max(close).over(_cumulative_window()))
        .withColumn(
            "worst", F.min(when(close < peak, candidate)).over(_full_history_window())
        )
        .groupBy("symbol")
        .agg(
            zeroifnull(-F.min(trough.depth)).alias("max_drawdown"),
            F.min(when(close == trough.peak, trade_date)).alias("peak_date"),
            F.min(trough.trade_date).alias("trough_date"),
            F.min(
                when(
                    (trade_date > trough.trade_date) & (close >= trough.peak),
                    trade_date,
                )
            ).alias("recovery_date"),
        )
    )


def find_volume_spikes(
    daily_bars: DataFrame, window_size: int = 20, factor: int = 3
) -> DataFrame:
    """Find bars with volume above ``factor`` times the mean of the prior ``window_size`` bars."""
    volume = col("volume").cast("decimal(19,0)")
    prior_total = col("before")
    rolling_sum = col("recent")
    baseline = rolling_sum.cast("double") / window_size
    return (
        daily_bars.where(col("volume") >= 0)
        .withColumn("before", F.sum(volume).over(_cumulative_window()) - volume)
        .withColumn(
            "recent", prior_total - lag(prior_total, window_size).over(daily_window())
        )
        .where((rolling_sum > 0) & (volume * window_size > rolling_sum * factor))
        .select(
            "symbol",
            "trade_date",
            "close",
            "volume",
            baseline.alias("baseline"),
            (col("volume") / baseline).alias("ratio"),
        )
    )


def exponential_averages(
    daily_bars: DataFrame,
    short_span: int = 20,
    long_span: int = 50,
    decay: float = 0.94,
) -> DataFrame:
    """Compute exponential moving averages and EWMA volatility over each symbol's full history.

    Window functions cannot reference their own result for the previous row, so the recurrence runs
    in pandas, with many symbols per batch.
    """

    def compute_averages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bars = batch["bars"].flatten()
            group_ids = pc.list_parent_indices(batch["bars"]).to_numpy()
            close = bars.field("close").to_pandas()
            squared_return = np.log(close / close.groupby(group_ids).shift()) ** 2
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"].take(group_ids),
                    "trade_date": bars.field("trade_date"),
                    "ema_20": _ewma(close, group_ids, 2 / (short_span + 1)),
                    "ema_50": _ewma(close, group_ids, 2 / (long_span + 1)),
                    "ewma_volatility": pc.sqrt(
                        _ewma(squared_return, group_ids, 1 - decay)
                    ),
                }
            )

    bar = struct("trade_date", col("close").cast("double").alias("close"))
    schema = "symbol string, trade_date date, ema_20 double, ema_50 double, ewma_volatility double"
    return (
        daily_bars.where(col("close") > 0)
        .groupBy("symbol")
        .agg(sort_array(collect_list(bar)).alias("bars"))
        .mapInArrow(compute_averages, schema)
    )


def _ewma(values: pd.Series, group_ids: np.ndarray, alpha: float) -> pa.Array:
    means = values.groupby(group_ids).ewm(alpha=alpha, adjust=False).mean()
    return pa.array(means.to_numpy(), from_pandas=True)
