"""Streaming enrichment of articles with model replies, which can arrive in either order."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.news.articles import filter_pending, validate_articles
from tickerloom.news.linking import build_asset_keywords, with_symbols
from tickerloom.news.replies import parse_replies, count_attempts_until_success
from tickerloom.operators.screening import filter_accepted
from tickerloom.schemas import ASSETS, NEWS, TIME, Dataset, string_columns
from tickerloom.session import cached, materialize, run_concurrently
from tickerloom.sources.quarantine import NEWS_REJECTS, quarantine_and_load
from tickerloom.sources.topics import log_order
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.news import store_articles
from tickerloom.streaming.runner import run_two_streams

STREAMED_ENRICHMENT = Dataset(
    "streamed_enrichment",
    {
        "link": "string",
        "reply_id": "bigint",
        "failed_before": "bigint",
        **string_columns("type_evenement", "impact_attendu"),
        "symboles_associes": "array<string>",
        "enriched_at": TIME,
    },
    key=("link",),
    sorted_by="link",
)
_PARSED_REPLIES = Dataset(
    "parsed_replies",
    {
        "link": "string",
        "reply_id": "bigint",
        "replied_at": TIME,
        "usable": "boolean",
        "metadata": NEWS.columns["metadata"],
        "metadata_json": "string",
    },
    key=("link", "reply_id"),
    sorted_by="link",
)
ENRICHMENT_TABLES = (STREAMED_ENRICHMENT, _PARSED_REPLIES)


def enrich_from_streams(
    warehouse: Warehouse,
    messages: DataFrame,
    replies: DataFrame,
    universe: DataFrame,
    every_seconds: int | None = None,
) -> Counter:
    """Store incoming articles and enrich each from its usable reply with the lowest ID.

    Run this instead of the standard news consumer. Replies are buffered until their article
    arrives; they never insert an article or overwrite enrichment written by another job.
    """

    def process_batch(message_batch: DataFrame, reply_batch: DataFrame) -> Counter:
        store = partial(store_articles, warehouse, arrival=log_order())
        with cached(validate_articles(message_batch)) as validated:
            counts, _ = run_concurrently(
                warehouse.spark,
                lambda: quarantine_and_load(
                    validated, warehouse.table(NEWS_REJECTS), store
                ),
                lambda: warehouse.table(_PARSED_REPLIES).upsert(
                    parse_replies(reply_batch)
                ),
            )
            links = (
                filter_accepted(validated)
                .select("link")
                .union(reply_batch.select("link"))
            )
            links = materialize(links.distinct())
        _enrich_links(
            warehouse, links, build_asset_keywords(warehouse.read(ASSETS), universe)
        )
        return counts

    counts = run_two_streams(
        warehouse, "enrichment", messages, replies, process_batch, every_seconds
    )
    warehouse.table(STREAMED_ENRICHMENT).create()
    return counts


def _enrich_links(warehouse: Warehouse, links: DataFrame, keywords: DataFrame) -> None:
    """Recompute enrichment for ``links``, since a reply with a lower ID may arrive out of order.

    ``STREAMED_ENRICHMENT`` is written before the articles are patched, because it is the only
    record of which articles were enriched by this job rather than another.
    """
    news = warehouse.table(NEWS)
    enrichment = warehouse.table(STREAMED_ENRICHMENT)
    pending = filter_pending(news.read_touched(links)).select("link")
    candidates = pending.union(enrichment.read_touched(links).select("link"))
    replies = warehouse.table(_PARSED_REPLIES).read_touched(links, ["link"])
    succeeded = count_attempts_until_success(
        replies.join(candidates, "link", "left_semi")
    ).filter("enriched")
    selected_replies = materialize(
        succeeded.withColumnRenamed("last_reply_id", "reply_id").join(
            replies, ["link", "reply_id"]
        )
    )
    if selected_replies.isEmpty():
        return
    timestamped = selected_replies.withColumnRenamed("replied_at", "enriched_at")
    linked = with_symbols(timestamped, ["link"], keywords)
    with cached(linked):
        enrichment.upsert(
            linked.select("*", "metadata.*", (col("tries") - 1).alias("failed_before"))
        )
        news.patch(
            linked.select(
                "link", "metadata", "metadata_json", "symboles_associes", "enriched_at"
            )
        )
