"""News metrics: article volume, ingestion latency and frequent mentions."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    unix_date,
    when,
    xxhash64,
)

from tickerloom.functions.text import null_to_empty
from tickerloom.functions.times import parse_feed_time, seconds_between
from tickerloom.news.articles import explode_mentions
from tickerloom.operators.series import median_per_key
from tickerloom.schemas import MESSAGE_ID
from tickerloom.session import materialize

# 2^14 HyperLogLog registers keep the standard error of distinct counts under 1%.
_REGISTER_BITS = 14
# Tracking this many mentions keeps each count's error within 0.1% of the total.
_TRACKED_MENTIONS = 4096


def publication_delays(news: DataFrame) -> DataFrame:
    """Summarize the delay in seconds from publication to latest ingestion, per source."""
    delay_seconds = seconds_between(
        parse_feed_time(col("published")), col("ingested_at")
    )
    delays = materialize(
        news.select(
            null_to_empty("source").alias("source"), delay_seconds.alias("delay")
        )
    )
    delay = col("delay")
    counts = delays.groupBy("source").agg(
        count("*").alias("articles"),
        count_if(delay.isNull()).alias("unreadable"),
        count_if(delay < 0).alias("future_dated"),
        F.max(when(delay >= 0, delay)).alias("max_delay"),
    )
    medians = median_per_key(
        delays.filter(delay >= 0), ["source"], "delay", "median_delay"
    )
    return counts.join(medians, "source", "left").select(
        "source", "articles", "unreadable", "future_dated", "median_delay", "max_delay"
    )


def estimate_distinct_articles(
    accepted_articles: DataFrame, lookback_days: int = 3
) -> DataFrame:
    """Count messages and estimate daily and rolling distinct links per category and day.

    Daily HyperLogLog sketches are merged over the rolling window, so messages are read only once.
    """
    rolling_window = (
        Window.partitionBy("categorie")
        .orderBy(unix_date("log_date"))
        .rangeBetween(1 - lookback_days, Window.currentRow)
    )
    log_date = col("logged_at").cast("date").alias("log_date")
    link_hash = xxhash64("link").alias("link")
    return (
        accepted_articles.select(*MESSAGE_ID, "categorie", log_date, link_hash)
        .distinct()
        .groupBy("categorie", "log_date")
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("link", _REGISTER_BITS).alias("sketch"),
        )
        .select(
            "categorie",
            "log_date",
            "messages",
            hll_sketch_estimate("sketch").alias("links"),
            hll_sketch_estimate(hll_union_agg("sketch").over(rolling_window)).alias(
                "links_3d"
            ),
        )
    )


def find_frequent_mentions(news: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find mentions with at least ``min_share`` of their category's total, using a top-k sketch.

    The threshold is 25% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    k = math.ceil(1 / threshold)
    max_items_tracked = max(_TRACKED_MENTIONS, 20 * k)
    top_k = call_function("approx_top_k", "mention", lit(k), lit(max_items_tracked))
    return (
        explode_mentions(news)
        .filter(col("mention") != "")
        .groupBy("categorie")
        .agg(top_k.alias("top"), count("*").alias("total_mentions"))
        .select(
            "categorie", inline("top").alias("mention", "estimate"), "total_mentions"
        )
        .filter(col("estimate") >= threshold * col("total_mentions"))
    )
