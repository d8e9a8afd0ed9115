"""Plans that enrich articles with a language model and link them to assets."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from tickerloom.functions.text import lower_each, null_to_empty
from tickerloom.jobs import enrichment as jobs
from tickerloom.jobs.rebuild import rebuild_news_store
from tickerloom.news import linking, views
from tickerloom.news.articles import filter_pending
from tickerloom.news.models import recorded_model
from tickerloom.news.prompts import build_prompts
from tickerloom.news.replies import parse_replies
from tickerloom.schemas import (
    ARTICLE_TEXT_COLUMNS,
    ASSETS,
    MODEL_REPLIES,
    NEWS,
    NEWS_MESSAGES,
    UNIVERSE,
)
from tickerloom.session import run_concurrently
from tickerloom.sources.warehouse import Warehouse, read_datasets
from tickerloom.streaming.news import consume_news

logger = logging.getLogger(__name__)

_LABELS = ("type_evenement", "impact_attendu", "localisation")


def enrichment_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 20 articles to enrich, ordered by fewest failed attempts.

    Decoding is deterministic, so without that order the same failing articles would fill every run.
    """
    return views.queue(*read_datasets(spark, data_dir, NEWS))


def enrichment_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model request for every pending article.

    Each contains the label definitions, three few-shot examples and the full title and summary,
    ready for an external batch inference service.
    """
    return build_prompts(filter_pending(*read_datasets(spark, data_dir, NEWS)))


def reply_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw reply into normalized labels and mentions, or flag it as unusable.

    The parser tolerates surrounding prose and English labels. Malformed JSON is not repaired,
    because a guess could store an incorrect label.
    """
    return parse_replies(Warehouse(spark, data_dir).read_spread(MODEL_REPLIES)).select(
        "reply_id",
        "link",
        "usable",
        "metadata.type_evenement",
        "metadata.impact_attendu",
        lower_each(col("metadata.actifs_concernes")).alias("mentions"),
        "metadata.localisation",
        "metadata.resume",
    )


def news_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each pending article using its first recorded reply and return the outcomes.

    A usable reply sets the article's labels and the symbols of the assets it mentions. Any other
    outcome counts as a failed attempt and leaves the article pending.
    """
    source = Warehouse(spark, data_dir)
    model = recorded_model(source.read(MODEL_REPLIES))
    return jobs.enrich_news(
        source.sandbox(NEWS), model, asset_keywords(spark, data_dir)
    ).select(
        "link",
        "enriched",
        "attempts",
        "metadata.type_evenement",
        "metadata.impact_attendu",
        "metadata.localisation",
        "metadata.resume",
        "symboles_associes",
        "enriched_at",
    )


def enrichment_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the backlog per round as pending articles are retried with subsequent replies.

    Round n (``round_no``) uses each article's nth reply, which shows how many retries are worth the
    cost. An article is enriched by its first usable reply.
    """
    source = Warehouse(spark, data_dir)
    keywords = asset_keywords(spark, data_dir)
    return jobs.retry_enrichment(
        source.sandbox(NEWS), source.read_spread(MODEL_REPLIES), keywords
    )


def concurrent_news_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run enrichment concurrently with the news consumer, rerun it, and return the article store.

    The jobs write to different tables, so text edits and new labels are both preserved however the
    writes interleave. Each article uses its first recorded reply.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox(NEWS)
    model = recorded_model(source.read(MODEL_REPLIES))
    enrich = partial(jobs.enrich_news, target, model, asset_keywords(spark, data_dir))
    run_concurrently(
        spark, partial(consume_news, target, source.stream(NEWS_MESSAGES)), enrich
    )
    enrich()
    is_enriched = isnotnull("metadata")
    return target.read(NEWS).select(
        "link",
        *ARTICLE_TEXT_COLUMNS,
        "categorie",
        "ingested_at",
        is_enriched.alias("enriched"),
        *(f"metadata.{name}" for name in (*_LABELS, "resume")),
        when(is_enriched, col("symboles_associes")).alias("symboles_associes"),
    )


def news_store_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the news store from the fetched feeds alone and return every article with its labels.

    This recovers a lost or corrupted store. Each article uses its first recorded reply, and
    articles that remain pending have empty labels.
    """
    source = Warehouse(spark, data_dir)
    target = source.sandbox()
    model = recorded_model(source.read(MODEL_REPLIES))
    counts = rebuild_news_store(source, target, model, asset_keywords(spark, data_dir))
    logger.info("News rebuild: %s", counts)
    return target.read(NEWS).select(
        "link",
        "source",
        "title",
        "categorie",
        "ingested_at",
        isnotnull("metadata").alias("enriched"),
        *(null_to_empty(f"metadata.{name}").alias(name) for name in _LABELS),
        concat_ws(", ", "symboles_associes").alias("symboles"),
    )


def enrichment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backlog, out-of-vocabulary labels and unlinked articles per category and source.

    Labels are stored without validation, so this report is what reveals model drift or a source the
    model cannot handle.
    """
    return views.quality_by_source(*read_datasets(spark, data_dir, NEWS))


def asset_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords used to match each asset, with the origin of each keyword.

    Keywords are the lowercased asset name, its first word and any manually curated aliases. The
    symbol is excluded because short tickers would match almost any text.
    """
    return linking.build_asset_keywords(
        *read_datasets(spark, data_dir, ASSETS, UNIVERSE)
    )


def entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct mention with the assets it resolves to and the matching keyword.

    A mention resolves to an asset if it contains one of the asset's keywords. The longest matching
    keyword is reported.
    """
    news = Warehouse(spark, data_dir).read(NEWS)
    return linking.resolve_mentions(news, asset_keywords(spark, data_dir))


def unmatched_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mentions that match no asset, which indicate missing aliases or assets.

    ``ticker_of`` is set when the model returned a bare symbol instead of a name.
    """
    news, assets = read_datasets(spark, data_dir, NEWS, ASSETS)
    return linking.find_unresolved_mentions(
        news, asset_keywords(spark, data_dir), assets
    )


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each keyword in use, count the assets that share it and its partial-word matches.

    Both cause false links: ``eth`` occurs in ``netherlands``, and many banks share a first word.
    """
    news = Warehouse(spark, data_dir).read(NEWS)
    return linking.find_ambiguous_keywords(news, asset_keywords(spark, data_dir))


def news_relink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relink enriched articles using the current keywords and return the added and removed symbols.

    Stored mentions are rematched, so new assets and aliases apply to old articles without calling
    the model.
    """
    target = Warehouse(spark, data_dir).sandbox(NEWS)
    return jobs.relink_news(target, asset_keywords(spark, data_dir))
