"""Plans that analyze the stored minute quotes and daily bars."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.market import cross_section, history, intraday, peers
from tickerloom.market.measures import minute_measures
from tickerloom.schemas import ASSETS, DAILY_BARS, QUOTES
from tickerloom.sources.warehouse import read_datasets


def intraday_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return, volatility, moving averages and trend for every minute quote.

    Windows are row-based and span intraday and overnight gaps. Skewed symbols are split across
    multiple tasks.
    """
    return minute_measures(*read_datasets(spark, data_dir, QUOTES))


def quote_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute quotes into daily bars with a volume-weighted average price.

    Days are UTC dates. Missing values are ignored, and ``vwap`` includes only quotes with a
    positive close and volume.
    """
    return intraday.daily_rollup(*read_datasets(spark, data_dir, QUOTES))


def daily_close_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's last quote against its daily bar, with a tolerance of 0.5%.

    The two are loaded by separate pipelines, so each validates the other. Only dates covered by
    both tables are compared, and ``status`` also indicates which side is missing.
    """
    return intraday.reconcile_closes(
        *read_datasets(spark, data_dir, QUOTES, DAILY_BARS)
    )


def quote_change_since_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's change since its symbol's previous daily close.

    This uses the last positive close before the quote's UTC date, with unbounded lookback, so
    weekends and trading halts need no special handling.
    """
    return intraday.change_since_close(
        *read_datasets(spark, data_dir, QUOTES, DAILY_BARS)
    )


def stray_quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad ticks: prices that differ from both adjacent closes by a factor above 1.2."""
    return intraday.find_price_outliers(*read_datasets(spark, data_dir, QUOTES))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of one-minute returns per asset type and day.

    Intended for risk limits. Returns require quotes exactly one minute apart, so gaps are not
    mistaken for large moves. Quantiles come from a sketch with a rank error within 0.02%.
    """
    return intraday.return_quantiles(*read_datasets(spark, data_dir, QUOTES, ASSETS))


def approx_quote_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize quote ingestion latency per exchange and hour.

    Latency is measured in seconds from the start of the bar. Percentiles come from a sketch; the
    count and maximum are exact.
    """
    return intraday.delay_quantiles(*read_datasets(spark, data_dir, QUOTES, ASSETS))


def trend_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's bullish and bearish runs between moving average crossovers.

    The start and end closes show what following the signal would have earned. ``is_current`` flags
    the ongoing run.
    """
    return history.find_trend_runs(*read_datasets(spark, data_dir, DAILY_BARS))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date.

    Only positive closes are included. A symbol that never fell has a drawdown of 0 and null dates.
    """
    return history.max_drawdowns(*read_datasets(spark, data_dir, DAILY_BARS))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a symbol's volume exceeded three times its trailing 20-day average.

    The average excludes the current day, and each symbol's first 20 days are not evaluated.
    """
    return history.find_volume_spikes(*read_datasets(spark, data_dir, DAILY_BARS))


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted moving averages and volatility per symbol and day.

    These react faster than simple moving averages and do not jump when an old bar leaves the
    window. The spans are 20 and 50 bars, and the variance decay factor is 0.94 per bar.
    """
    return history.exponential_averages(*read_datasets(spark, data_dir, DAILY_BARS))


def trend_signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the trend label predicts the next day's return, per asset type.

    Each bar's label is paired with the return to the following bar to avoid look-ahead bias.
    """
    return cross_section.returns_after_signal(
        *read_datasets(spark, data_dir, DAILY_BARS, ASSETS)
    )


def volatility_by_asset_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize current volatility by asset type.

    Each asset contributes one value: the standard deviation of its last 30 daily returns. Indices
    should be less volatile than stocks and cryptocurrencies.
    """
    return cross_section.volatility_by_type(
        *read_datasets(spark, data_dir, DAILY_BARS, ASSETS)
    )


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report breaches of the 99% VaR derived from rolling volatility, by asset type and month."""
    return cross_section.risk_limit_breaches(
        *read_datasets(spark, data_dir, DAILY_BARS, ASSETS)
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and bullish assets per exchange and day.

    ``ad_line`` is the cumulative sum of advances minus declines, which shows whether a move is
    broad or driven by a few assets.
    """
    return cross_section.breadth(*read_datasets(spark, data_dir, DAILY_BARS, ASSETS))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers per day and asset type.

    Changes are measured from the symbol's previous positive close. Ties are broken by symbol.
    """
    return cross_section.movers(*read_datasets(spark, data_dir, DAILY_BARS, ASSETS))


def sector_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly equity returns by industry, rolled up to sector and market level.

    Returns are measured between consecutive month-end closes. Equities are equally weighted at each
    ``level`` because market capitalizations are unavailable.
    """
    return cross_section.monthly_sector_returns(
        *read_datasets(spark, data_dir, DAILY_BARS, ASSETS)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each equity's beta against the daily returns of its exchange.

    The exchange return is the equal-weighted mean of its equities' returns. Equities with fewer
    than 30 returns are omitted from the result.
    """
    return cross_section.exchange_betas(
        *read_datasets(spark, data_dir, DAILY_BARS, ASSETS)
    )


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's top five industry peers by return correlation.

    Peers share an exchange and an industry. A pair needs at least 30 overlapping days, and the
    correlations are exact.
    """
    return peers.find_closest_peers(*read_datasets(spark, data_dir, DAILY_BARS, ASSETS))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster correlated industry peers to identify concentration risk.

    Clusters are connected components of peers linked by correlations of at least 0.7. Every asset
    is included, and each cluster is identified by its first symbol.
    """
    return peers.cluster_peers(*read_datasets(spark, data_dir, DAILY_BARS, ASSETS))


def approx_similar_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five approximate nearest neighbours across the whole market.

    The metric is cosine similarity of returns over the last 30 calendar days. The index-based
    search has about 90% recall; the reported similarities are exact.
    """
    return peers.find_similar_symbols(*read_datasets(spark, data_dir, DAILY_BARS))
