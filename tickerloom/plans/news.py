"""Plans that analyze news and its relationship to prices."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.news import flow, signals
from tickerloom.news.articles import validate_articles
from tickerloom.operators.screening import filter_accepted
from tickerloom.schemas import DAILY_BARS, NEWS, NEWS_MESSAGES, QUOTES
from tickerloom.sources.warehouse import Warehouse, read_datasets


def asset_news_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per symbol and day by expected impact, with seven-day net sentiment.

    ``net_7d`` is bullish minus bearish articles. Articles count on their latest ingestion date.
    """
    return signals.daily_sentiment(*read_datasets(spark, data_dir, NEWS))


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked symbol's price change in the hour after an article was ingested.

    The starting price is the last known one, however stale. The ending price must fall within the
    hour, so ``reaction`` is null while the market is closed.
    """
    return signals.price_reactions(*read_datasets(spark, data_dir, NEWS, QUOTES))


def impact_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often the expected impact matched the subsequent price move, per event type.

    The move runs from the last close before the article's date to the first close after it, each
    within a week. Neutral articles do not count as predictions.
    """
    return signals.hit_rates(*read_datasets(spark, data_dir, NEWS, DAILY_BARS))


def news_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess returns over the market from three trading days before to three after news."""
    return signals.event_study(*read_datasets(spark, data_dir, NEWS, DAILY_BARS))


def asset_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of symbols that repeatedly co-occur in articles.

    ``overlap`` is the Jaccard similarity of their article sets, so a frequently mentioned symbol
    does not appear related to every other symbol.
    """
    return signals.co_mentions(*read_datasets(spark, data_dir, NEWS))


def co_mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's centrality in the co-mention graph.

    The score is PageRank after 20 iterations, with edges weighted by article count.
    """
    return signals.centrality(*read_datasets(spark, data_dir, NEWS))


def news_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from publication to ingestion per source.

    Feed dates use RFC 822 or ISO 8601 format. Unparseable and future dates are counted separately
    and excluded from the median.
    """
    return flow.publication_delays(Warehouse(spark, data_dir).read_spread(NEWS))


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct article count in the news messages, per day and over three days.

    An article is republished for as long as it stays in its feed, so message counts overstate news
    volume. Estimates are typically within 1%.
    """
    messages = Warehouse(spark, data_dir).read_spread(NEWS_MESSAGES)
    return flow.estimate_distinct_articles(filter_accepted(validate_articles(messages)))


def approx_frequent_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that account for approximately 1% or more of a category's mentions.

    Entities need not be assets, so the result also suggests what to track next.
    """
    return flow.find_frequent_mentions(*read_datasets(spark, data_dir, NEWS))
