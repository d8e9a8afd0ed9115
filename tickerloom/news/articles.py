"""Article message validation, merge logic and query helpers for the news table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from tickerloom.functions.json import as_string, with_json_object
from tickerloom.functions.text import distinct_elements, lower_each
from tickerloom.operators.screening import with_reject_reason
from tickerloom.schemas import ARTICLE_TEXT_COLUMNS, MESSAGE_ID, NEWS_CATEGORIES

_ENRICHMENT_COLUMNS = (
    "metadata",
    "metadata_json",
    "symboles_associes",
    "enriched_at",
    "attempts",
)


def filter_pending(news: DataFrame) -> DataFrame:
    """Return the articles that have no metadata yet."""
    return news.filter(isnull("metadata"))


def filter_enriched(news: DataFrame) -> DataFrame:
    """Return the articles that have metadata, even if all its fields are null."""
    return news.filter(isnotnull("metadata"))


def linked_symbols() -> Column:
    """Return an article's distinct linked symbols."""
    return distinct_elements(col("symboles_associes"))


def explode_symbols(news: DataFrame) -> DataFrame:
    """Explode each article into one row per distinct linked ``symbol``."""
    return news.withColumn("symbol", explode(linked_symbols()))


def explode_mentions(news: DataFrame) -> DataFrame:
    """Explode each article into one row per distinct lower-cased ``mention`` in its metadata."""
    mentions = distinct_elements(lower_each(col("metadata.actifs_concernes")))
    return news.withColumn("mention", explode(mentions))


def validate_articles(messages: DataFrame) -> DataFrame:
    """Parse messages into articles, setting a reject ``reason`` on invalid ones.

    The ``has_<field>`` flags distinguish a key that is present, even as null, from a missing one.
    Only rejected messages keep their ``payload``.
    """
    keys = ("link", *ARTICLE_TEXT_COLUMNS)
    parsed = col("object")
    categories = (
        when(col("topic") == topic, name) for topic, name in NEWS_CATEGORIES.items()
    )
    df = with_json_object(messages, "object", col("payload"), keys).select(
        *MESSAGE_ID,
        "logged_at",
        "payload",
        parsed.isNull().alias("unparsed"),
        coalesce(*categories).alias("categorie"),
        *(as_string(parsed[name]).alias(name) for name in keys),
        *(
            parsed[name].isNotNull().alias(f"has_{name}")
            for name in ARTICLE_TEXT_COLUMNS
        ),
    )
    df = with_reject_reason(
        df,
        unknown_topic=isnull("categorie"),
        malformed=col("unparsed"),
        missing_link=isnull("link") | (col("link") == ""),
    )
    payload = when(isnotnull("reason"), col("payload"))
    return df.withColumn("payload", payload).drop("unparsed")


def to_versioned_rows(accepted_articles: DataFrame, arrival: Column) -> DataFrame:
    """Convert accepted messages to news rows, versioning each supplied text field by ``arrival``."""
    return accepted_articles.select(
        "link",
        "categorie",
        *ARTICLE_TEXT_COLUMNS,
        col("logged_at").alias("ingested_at"),
        arrival.alias("arrival"),
        *(
            when(col(f"has_{name}"), arrival).alias(f"{name}_arrival")
            for name in ARTICLE_TEXT_COLUMNS
        ),
    )


def combine_versions(versions: DataFrame) -> DataFrame:
    """Merge versions by link, keeping each field's latest supplied value and any stored enrichment.

    Null arrivals sort first, and among those a stored value takes precedence over the null from a
    message that omitted the field. The merge is idempotent and order-independent.
    """
    versioned_fields = {
        "last": struct("arrival", "categorie", "ingested_at"),
        **{
            f"last_{name}": struct(f"{name}_arrival", name)
            for name in ARTICLE_TEXT_COLUMNS
        },
    }
    return (
        versions.groupBy("link")
        .agg(
            *(F.max(value).alias(name) for name, value in versioned_fields.items()),
            *(any_value(name, True).alias(name) for name in _ENRICHMENT_COLUMNS),
        )
        .select(
            "link", *(f"{name}.*" for name in versioned_fields), *_ENRICHMENT_COLUMNS
        )
    )
