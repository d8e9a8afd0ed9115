"""News signals per symbol and the price moves that follow them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    first,
    isnotnull,
    isnull,
    last,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from tickerloom.functions.numbers import simple_return
from tickerloom.functions.text import null_to_empty
from tickerloom.functions.times import minutes
from tickerloom.market.measures import daily_returns, daily_window
from tickerloom.news.articles import filter_enriched, linked_symbols, explode_symbols
from tickerloom.operators.cooccurrence import (
    build_set_memberships,
    compute_page_rank,
    count_distinct_partners,
    count_frequent_pairs,
)
from tickerloom.operators.series import as_of_join
from tickerloom.schemas import DOWN, IMPACTS, NEUTRAL, UP
from tickerloom.session import materialize

_IMPACT = "metadata.impact_attendu"


def daily_sentiment(news: DataFrame, window_days: int = 7) -> DataFrame:
    """Count articles per symbol and day by expected impact, with a rolling net sentiment."""
    rolling_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("news_date"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    sentiments = {"bullish": UP, "bearish": DOWN, "neutral": NEUTRAL}
    return (
        explode_symbols(filter_enriched(news))
        .groupBy("symbol", col("ingested_at").cast("date").alias("news_date"))
        .agg(
            count("*").alias("articles"),
            *(
                count_if(col(_IMPACT) == label).alias(name)
                for name, label in sentiments.items()
            ),
        )
        .withColumn(
            "net_7d", F.sum(col("bullish") - col("bearish")).over(rolling_window)
        )
    )


def price_reactions(
    news: DataFrame, quotes: DataFrame, within_minutes: int = 60
) -> DataFrame:
    """Compare each linked symbol's price as of article ingestion and ``within_minutes`` later."""
    group_keys = ["link", "symbol", "impact_attendu"]
    ingested_at = col("ingested_at")
    quote = col("quote")
    lookups = explode_symbols(filter_enriched(news)).select(
        "link",
        "symbol",
        _IMPACT,
        ingested_at,
        explode(array(ingested_at, ingested_at + minutes(within_minutes))).alias("ts"),
    )
    prices = quotes.filter(col("close") > 0).select("symbol", "ts", "close")
    conditions = {"before": col("ts") == ingested_at, "after": quote.ts > ingested_at}
    return (
        as_of_join(lookups, prices, ["symbol"], "ts", "quote")
        .groupBy(*group_keys)
        .agg(
            *(
                F.max(when(condition, quote[field])).alias(f"{prefix}_{field}")
                for prefix, condition in conditions.items()
                for field in ("ts", "close")
            )
        )
        .withColumn("reaction", simple_return(col("after_close"), col("before_close")))
    )


def hit_rates(
    news: DataFrame, daily_bars: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compute the directional hit rate across each article's date, per event type and impact.

    Predictions are pre-aggregated by symbol and date, so the previous and next closes are looked
    up once for each, over a window with at most two rows per calendar day.
    """
    label_columns = ["type_evenement", "impact_attendu"]
    predictions = (
        explode_symbols(news.filter(col(_IMPACT).isin(UP, DOWN)))
        .groupBy(
            "symbol",
            unix_date(col("ingested_at").cast("date")).alias("day"),
            null_to_empty("metadata.type_evenement").alias("type_evenement"),
            col(_IMPACT).alias("impact_attendu"),
        )
        .agg(count("*").alias("articles"))
    )
    closes = daily_bars.filter(col("close") > 0).select(
        "symbol", unix_date("trade_date").alias("day"), "close"
    )
    day_window = Window.partitionBy("symbol").orderBy("day")
    prev_close = last("close", ignorenulls=True).over(
        day_window.rangeBetween(-within_days, -1)
    )
    next_close = first("close", ignorenulls=True).over(
        day_window.rangeBetween(1, within_days)
    )
    moves = (
        closes.unionByName(
            predictions.select("symbol", "day").distinct(), allowMissingColumns=True
        )
        .withColumns({"before": prev_close, "after": next_close})
        .filter(isnull("close"))
        .select(
            "symbol", "day", simple_return(col("after"), col("before")).alias("move")
        )
        .dropna()
    )
    move = col("move")
    article_count = col("articles")
    is_hit = when(col("impact_attendu") == UP, move > 0).otherwise(move < 0)
    total = F.sum(article_count)
    hits = F.sum(article_count * is_hit.cast("int"))
    return (
        predictions.join(moves, ["symbol", "day"])
        .groupBy(*label_columns)
        .agg(
            total.alias("calls"),
            hits.alias("hits"),
            (hits / total).alias("hit_rate"),
            (F.sum(article_count * move) / total).alias("mean_move"),
        )
    )


def event_study(
    news: DataFrame, daily_bars: DataFrame, max_offset: int = 3, within_days: int = 7
) -> DataFrame:
    """Compute mean excess returns on the trading days around articles, per expected impact.

    Day 0 is the symbol's first return on or after the article's date, at most ``within_days``
    later. Moves before day 0 indicate that the news was already known. The market return is the
    equal-weighted mean over all symbols.
    """
    returns = materialize(
        daily_returns(daily_bars)
        .select("symbol", "trade_date", "log_return")
        .dropna()
        .withColumn("day_no", row_number().over(daily_window()))
    )
    market_returns = returns.groupBy("trade_date").agg(
        avg("log_return").alias("market_return")
    )
    events = (
        explode_symbols(news.filter(col(_IMPACT).isin(*IMPACTS)))
        .groupBy("symbol", col("ingested_at").cast("date").alias("trade_date"), _IMPACT)
        .agg(count("*").alias("articles"))
    )
    # In descending date order, a date's return sorts just before its events (null day_no).
    backfill_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("trade_date"), isnull("day_no"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    trading_day = when(isnotnull("day_no"), struct("trade_date", "day_no"))
    event_days = (
        returns.unionByName(events, allowMissingColumns=True)
        .withColumn(
            "day_zero", last(trading_day, ignorenulls=True).over(backfill_window)
        )
        .filter(isnull("day_no"))
        .filter(datediff("day_zero.trade_date", "trade_date") <= within_days)
        .withColumn("day_offset", explode(sequence(lit(-max_offset), lit(max_offset))))
        .withColumn("day_no", col("day_zero.day_no") + col("day_offset"))
        .select("symbol", "day_no", "day_offset", "impact_attendu", "articles")
    )
    excess_return = col("log_return") - col("market_return")
    return (
        event_days.join(returns, ["symbol", "day_no"])
        .join(market_returns, "trade_date")
        .groupBy("impact_attendu", "day_offset")
        .agg(
            F.sum("articles").alias("calls"),
            (F.sum(col("articles") * excess_return) / F.sum("articles")).alias(
                "mean_excess_return"
            ),
        )
    )


def co_mentions(news: DataFrame) -> DataFrame:
    """Return symbol pairs that co-occur in at least two articles, with their Jaccard similarity."""
    memberships = build_set_memberships(news, linked_symbols(), "ingested_at")
    totals = memberships.groupBy("item").agg(F.sum("weight"))
    union_size = col("articles_a") + col("articles_b") - col("articles")
    pair_columns = ["symbol_a", "symbol_b", "articles", "last_seen"]
    return (
        count_frequent_pairs(memberships)
        .toDF(*pair_columns)
        .join(totals.toDF("symbol_a", "articles_a"), "symbol_a")
        .join(totals.toDF("symbol_b", "articles_b"), "symbol_b")
        .select(*pair_columns, (col("articles") / union_size).alias("overlap"))
    )


def centrality(
    news: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each symbol's degree and PageRank in the co-mention graph."""
    memberships = build_set_memberships(news, linked_symbols(), "ingested_at")
    metrics = count_distinct_partners(memberships).join(
        compute_page_rank(memberships, iterations, damping), "item"
    )
    return metrics.toDF("symbol", "neighbours", "score")
