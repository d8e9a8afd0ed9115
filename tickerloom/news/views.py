"""Views for the news page and the enrichment backlog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    row_number,
    size,
    when,
    zeroifnull,
)

from tickerloom.functions.text import null_to_empty
from tickerloom.news.articles import filter_enriched, linked_symbols, filter_pending
from tickerloom.operators.series import with_row_number
from tickerloom.schemas import EVENT_TYPES, IMPACTS

FACETS = ("type_evenement", "impact_attendu")
QUEUE_LENGTH = 20
SHORT_TITLE_CHARS = 50


@dataclass(frozen=True)
class FeedFilter:
    """The event types and impacts selected by a user; an empty selection matches everything."""

    types: Sequence[str] = ()
    impacts: Sequence[str] = ()

    def passes(self) -> Column:
        """Return a predicate for the rows of :func:`feed` that match this filter."""
        matches_type, matches_impact = (
            col(facet).isin(list(selected)) if selected else lit(True)
            for facet, selected in zip(FACETS, (self.types, self.impacts))
        )
        return matches_type & matches_impact


def feed(news: DataFrame) -> DataFrame:
    """Flatten enriched articles into non-null string columns."""
    return filter_enriched(news).select(
        null_to_empty("title").alias("title"),
        null_to_empty("categorie").alias("categorie"),
        *(
            null_to_empty(f"metadata.{name}").alias(name)
            for name in (*FACETS, "localisation")
        ),
        concat_ws(", ", "symboles_associes").alias("symboles"),
        "link",
    )


def filter_feeds(news: DataFrame, filters: Mapping[str, FeedFilter]) -> DataFrame:
    """Return the articles matching each named filter, with its match count as ``shown``."""
    matched_names = array(
        *(when(feed_filter.passes(), name) for name, feed_filter in filters.items())
    )
    matches = (
        feed(news)
        .select(explode(matched_names).alias("selection"), "link", "title", *FACETS)
        .filter(isnotnull("selection"))
    )
    # Small enough to broadcast: one row per filter.
    match_counts = broadcast(
        matches.groupBy("selection").agg(count("*").alias("shown"))
    )
    return matches.join(match_counts, "selection")


def facet_values(news: DataFrame) -> DataFrame:
    """Count articles per facet value, numbering each facet's values in code-point order."""
    counts = (
        feed(news)
        .unpivot([], list(FACETS), "facet", "facet_value")
        .groupBy("facet", "facet_value")
        .agg(count("*").alias("articles"))
    )
    return with_row_number(counts, ["facet"], ["facet_value"], "position")


def next_to_enrich(news: DataFrame, limit: int | None = None) -> DataFrame:
    """Return pending articles; a limit takes those with the fewest failures to avoid starvation."""
    pending = filter_pending(news).withColumn("attempts", zeroifnull("attempts"))
    return (
        pending if limit is None else pending.orderBy("attempts", "link").limit(limit)
    )


def queue(news: DataFrame, limit: int = QUEUE_LENGTH) -> DataFrame:
    """Return the head of the enrichment queue, with the total backlog size."""
    return next_to_enrich(news, limit).select(
        row_number().over(Window.orderBy("attempts", "link")).alias("position"),
        "link",
        "attempts",
        null_to_empty("title").substr(1, SHORT_TITLE_CHARS).alias("short_title"),
        filter_pending(news).select(count("*")).scalar().alias("pending_total"),
    )


def quality_by_source(news: DataFrame) -> DataFrame:
    """Summarise the backlog, invalid labels and unlinked articles per category and source."""
    is_enriched = isnotnull("metadata")

    def count_invalid(facet: str, allowed_values: Sequence[str]) -> Column:
        return count_if(
            is_enriched & ~null_to_empty(f"metadata.{facet}").isin(*allowed_values)
        )

    return news.groupBy("categorie", null_to_empty("source").alias("source")).agg(
        count("*").alias("articles"),
        count_if(~is_enriched).alias("pending"),
        F.min(when(~is_enriched, col("ingested_at"))).alias("oldest_pending"),
        count_invalid("type_evenement", EVENT_TYPES).alias("bad_type"),
        count_invalid("impact_attendu", IMPACTS).alias("bad_impact"),
        count_if(is_enriched & (size(linked_symbols()) == 0)).alias("unlinked"),
    )
