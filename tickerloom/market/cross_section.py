"""Cross-sectional analytics by asset type, exchange and sector.

These keys can be heavily skewed, with one group holding most of the market, so they are only used
with partial (map-side) aggregation or with rankings that are limited or split across partitions.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    grouping,
    isnotnull,
    lag,
    lead,
    max_by,
    row_number,
    sqrt,
    trunc,
    var_pop,
    when,
)

from tickerloom.functions.numbers import simple_return
from tickerloom.functions.text import null_to_empty
from tickerloom.market.measures import (
    DEFAULT_WINDOW_LENGTHS,
    daily_returns,
    daily_window,
    latest_measures,
    with_measures,
)
from tickerloom.operators.keyed import top_n_per_key
from tickerloom.operators.series import median_per_key
from tickerloom.schemas import BULLISH
from tickerloom.session import materialize

EQUITY = "EQUITY"

# Differences between log returns up to this size are treated as floating-point noise.
_EPSILON = 1e-15


def _select_asset_attributes(assets: DataFrame, *attributes: str) -> DataFrame:
    return assets.select(
        "symbol", *(null_to_empty(name).alias(name) for name in attributes)
    )


def returns_after_signal(daily_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Aggregate next-bar returns by asset type and trend label."""
    close = col("close")
    next_close = col("next_close")
    return (
        with_measures(daily_bars, daily_window())
        .withColumn("next_close", lead(close).over(daily_window()))
        .filter((close > 0) & (next_close > 0))
        .join(_select_asset_attributes(assets, "type"), "symbol")
        .groupBy("type", "trend")
        .agg(
            count("*").alias("signals"),
            count_if(next_close > close).alias("rises"),
            avg(simple_return(next_close, close)).alias("mean_next_return"),
        )
    )


def volatility_by_type(daily_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute the mean, median and maximum of the latest volatility per asset type."""
    latest_volatility = materialize(
        latest_measures(daily_bars, "trade_date")
        .join(_select_asset_attributes(assets, "type"), "symbol")
        .select("type", col("volatility_30").alias("volatility"))
        .dropna()
    )
    summary = latest_volatility.groupBy("type").agg(
        count("*").alias("asset_count"),
        avg("volatility").alias("mean_volatility"),
        F.max("volatility").alias("max_volatility"),
    )
    medians = median_per_key(
        latest_volatility, ["type"], "volatility", "median_volatility"
    )
    return summary.join(medians, "type").select(
        "type", "asset_count", "mean_volatility", "median_volatility", "max_volatility"
    )


def risk_limit_breaches(
    daily_bars: DataFrame, assets: DataFrame, confidence: float = 0.99
) -> DataFrame:
    """Count daily losses exceeding the prior day's value at risk (VaR), per asset type and month.

    VaR assumes normally distributed returns with the rolling volatility and requires a full window.
    A ``breach_rate`` well above ``1 - confidence`` means that the volatility understates the risk.
    """
    value_at_risk = lag("volatility_30").over(daily_window()) * NormalDist().inv_cdf(
        confidence
    )
    loss_to_limit = -col("log_return") / col("limit")
    breach_count = count_if(loss_to_limit > 1)
    return (
        with_measures(daily_bars, daily_window())
        .withColumns(
            {"limit": value_at_risk, "bar_no": row_number().over(daily_window())}
        )
        .filter(col("bar_no") > DEFAULT_WINDOW_LENGTHS.volatility + 1)
        .filter((col("limit") > _EPSILON) & isnotnull("log_return"))
        .join(_select_asset_attributes(assets, "type"), "symbol")
        .groupBy("type", trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("days"),
            breach_count.alias("breaches"),
            (breach_count / count("*")).alias("breach_rate"),
            F.max(loss_to_limit).alias("worst_loss_to_limit"),
        )
    )


def breadth(daily_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute market breadth counts and the advance-decline line per exchange and day."""
    close = col("close")
    prev_close = col("prev_close")
    price_change = when((close > 0) & (prev_close > 0), close - prev_close)
    exchange_window = Window.partitionBy("exchange").orderBy("trade_date")
    return (
        with_measures(daily_bars, daily_window())
        .join(_select_asset_attributes(assets, "exchange"), "symbol")
        .groupBy("exchange", "trade_date")
        .agg(
            count("*").alias("bars"),
            count_if(price_change > 0).alias("advancing"),
            count_if(price_change < 0).alias("declining"),
            count_if(price_change == 0).alias("unchanged"),
            count_if(col("trend") == BULLISH).alias("bullish"),
        )
        .withColumn(
            "ad_line", F.sum(col("advancing") - col("declining")).over(exchange_window)
        )
    )


def movers(daily_bars: DataFrame, assets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers per day and asset type."""
    # Widening the divisor gives 23 decimal places, so rounding to 8 matches the exact fraction.
    precise_return = (col("close") - col("prev_close")) / col("prev_close").cast(
        "decimal(18,4)"
    )
    daily_return = col("daily_return")
    returns = (
        daily_returns(daily_bars)
        .select(
            "symbol",
            "trade_date",
            precise_return.cast("decimal(24,8)").alias("daily_return"),
        )
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("size", F.abs(daily_return.cast("double")))
        .join(
            assets.select("symbol", "name", null_to_empty("type").alias("type")),
            "symbol",
        )
    )
    partition_keys = ["trade_date", "type", "side"]
    # Doubles sort much faster than wide decimals, so the decimal is only used as a tiebreaker.
    sort_order = [desc("size"), F.abs(daily_return).desc(), "symbol"]
    ranked = top_n_per_key(returns, partition_keys, sort_order, top_n)
    return ranked.select(*partition_keys, "position", "symbol", "name", "daily_return")


def monthly_sector_returns(daily_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Roll up equal-weighted monthly equity returns by industry, sector and the whole market."""
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    is_consecutive = lag("month_start").over(month_window) == add_months(
        "month_start", -1
    )
    monthly_return = when(
        is_consecutive, simple_return(col("close"), lag("close").over(month_window))
    )
    equities = _select_asset_attributes(
        assets.filter(col("type") == EQUITY), "sector", "industry"
    )
    group_keys = ["month_start", "sector", "industry"]
    level = (
        when(grouping("sector") == 1, "all")
        .when(grouping("industry") == 1, "sector")
        .otherwise("industry")
    )
    metrics = {
        "asset_count": count("*"),
        "risers": count_if(col("monthly") > 0),
        "mean_return": avg("monthly"),
    }
    return (
        daily_bars.filter(col("close") > 0)
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(max_by("close", "trade_date").alias("close"))
        .withColumn("monthly", monthly_return)
        .filter(isnotnull("monthly"))
        .join(equities, "symbol")
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            *(value.alias(name) for name, value in metrics.items())
        )
        .fillna("", ["sector", "industry"])
        .select("month_start", "level", "sector", "industry", *metrics)
    )


def exchange_betas(
    daily_bars: DataFrame, assets: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute each equity's beta and correlation against its exchange's mean equity return."""
    listed_equities = assets.filter((col("type") == EQUITY) & (col("exchange") != ""))
    returns = (
        daily_returns(
            daily_bars.join(listed_equities.select("symbol", "exchange"), "symbol")
        )
        .select("symbol", "exchange", "trade_date", col("log_return").alias("own"))
        .filter(isnotnull("own"))
    )
    market_returns = returns.groupBy("exchange", "trade_date").agg(
        avg("own").alias("market")
    )

    def variance(name: str) -> Column:
        return when(F.max(name) - F.min(name) > _EPSILON, var_pop(name))

    covariance = covar_pop("own", "market")
    return (
        returns.join(market_returns, ["exchange", "trade_date"])
        .groupBy("symbol", "exchange")
        .agg(
            count("*").alias("days"),
            (covariance / variance("market")).alias("beta"),
            (covariance / sqrt(variance("market") * variance("own"))).alias(
                "correlation"
            ),
        )
        .filter(col("days") >= min_days)
    )
