"""Entity linking: match model-extracted mentions to assets by keyword substring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    length,
    lit,
    lower,
    sort_array,
    struct,
)

from tickerloom.functions.text import distinct_elements, first_word, is_non_blank
from tickerloom.news.articles import filter_enriched, explode_mentions
from tickerloom.operators.substrings import contains_join
from tickerloom.session import materialize


def build_asset_keywords(assets: DataFrame, universe: DataFrame) -> DataFrame:
    """Build lower-cased keywords from each asset's name, the name's first word, and its aliases."""
    name_keywords = assets.select(
        "symbol",
        explode(array("name", first_word(col("name")))).alias("text"),
        lit(True).alias("named"),
    )
    alias_keywords = universe.join(assets, "symbol", "left_semi").select(
        "symbol", explode("aliases"), lit(False)
    )
    return (
        name_keywords.union(alias_keywords)
        .filter(is_non_blank(col("text")))
        .groupBy("symbol", lower("text").alias("keyword"))
        .agg(
            bool_or("named").alias("from_name"),
            bool_or(~col("named")).alias("from_alias"),
        )
    )


def with_symbols(
    df: DataFrame, key_cols: Sequence[str], keywords: DataFrame
) -> DataFrame:
    """Add ``symboles_associes``, the sorted symbols of assets mentioned in each row's ``metadata``.

    Mentions are deduplicated before matching. Merge hints prevent broadcasting anything that grows
    with the rows or keywords, because Spark underestimates the size of exploded arrays.
    """
    keywords = materialize(keywords.select("symbol", "keyword"))
    mentions = explode_mentions(df).select(*key_cols, "mention")
    matches = _matches(mentions.select("mention").distinct(), keywords)
    mention_symbols = matches.join(keywords.hint("merge"), "keyword")
    symbols = (
        mentions.join(
            mention_symbols.select("mention", "symbol").hint("merge"), "mention"
        )
        .groupBy(*key_cols)
        .agg(sort_array(collect_set("symbol")).alias("symboles_associes"))
    )
    linked = df.join(symbols.hint("merge"), list(key_cols), "left")
    return linked.withColumn(
        "symboles_associes", distinct_elements(col("symboles_associes"))
    )


def find_outdated_links(news: DataFrame, keywords: DataFrame) -> DataFrame:
    """Find enriched articles whose ``stored`` symbols differ from the current keyword matches."""
    articles = filter_enriched(news).select(
        "link", "metadata", col("symboles_associes").alias("stored")
    )
    relinked = with_symbols(articles, ["link"], keywords).drop("metadata")
    return relinked.filter(~col("symboles_associes").eqNullSafe(col("stored")))


def get_link_changes(outdated: DataFrame) -> DataFrame:
    """Return one row per symbol that relinking adds to or removes from an article."""
    recomputed = col("symboles_associes")
    stored = distinct_elements(col("stored"))
    added = array_except(recomputed, stored)
    removed = array_except(stored, recomputed)
    differences = create_map(lit("added"), added, lit("removed"), removed)
    changes = outdated.select("link", explode(differences).alias("change", "symbols"))
    return changes.select("link", explode("symbols").alias("symbol"), "change")


def resolve_mentions(news: DataFrame, keywords: DataFrame) -> DataFrame:
    """Resolve distinct mentions to assets, keeping the longest matching keyword for each pair."""
    keywords = materialize(keywords.select("symbol", "keyword"))
    mentions = (
        explode_mentions(news).groupBy("mention").agg(count("*").alias("articles"))
    )
    longest_keyword = F.min(struct(-length("keyword"), "keyword"))["keyword"]
    return (
        _matches(mentions, keywords)
        .join(keywords, "keyword")
        .groupBy("mention", "symbol")
        .agg(longest_keyword.alias("keyword"), F.max("articles").alias("articles"))
    )


def find_unresolved_mentions(
    news: DataFrame, keywords: DataFrame, assets: DataFrame
) -> DataFrame:
    """Find mentions that match no keyword, setting ``ticker_of`` if the mention is a bare ticker."""
    mentions = materialize(
        explode_mentions(news)
        .filter(col("mention") != "")
        .groupBy("mention")
        .agg(count("*").alias("articles"), F.max("ingested_at").alias("last_seen"))
    )
    matches = _matches(
        mentions.select("mention"), materialize(keywords.select("keyword"))
    )
    tickers = assets.groupBy(lower("symbol").alias("mention")).agg(
        F.min("symbol").alias("ticker_of")
    )
    return mentions.join(matches, "mention", "left_anti").join(
        tickers, "mention", "left"
    )


def find_ambiguous_keywords(news: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count each matched keyword's assets, articles, and articles with only partial-word matches."""
    asset_counts = materialize(
        keywords.groupBy("keyword").agg(count("*").alias("asset_count"))
    )
    mentions = explode_mentions(news).select("link", "mention")
    article_counts = (
        mentions.join(
            _matches(mentions.select("mention").distinct(), asset_counts), "mention"
        )
        .groupBy("keyword", "link")
        .agg(bool_or("whole_word").alias("whole_word"))
        .groupBy("keyword")
        .agg(
            count("*").alias("articles"),
            count_if(~col("whole_word")).alias("partial_articles"),
        )
    )
    return asset_counts.join(article_counts, "keyword")


def _matches(distinct_mentions: DataFrame, keywords: DataFrame) -> DataFrame:
    return contains_join(distinct_mentions, "mention", keywords, "keyword")
