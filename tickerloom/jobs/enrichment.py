"""Run model inference on pending articles and merge the results into the article store."""

import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickerloom.functions.times import utc_now
from tickerloom.news.articles import filter_pending
from tickerloom.news.linking import get_link_changes, find_outdated_links, with_symbols
from tickerloom.news.models import Model
from tickerloom.news.prompts import build_prompts
from tickerloom.news.replies import (
    parse_replies,
    build_retry_report,
    count_attempts_until_success,
)
from tickerloom.news.views import next_to_enrich
from tickerloom.schemas import NEWS, NEWS_ENRICHMENT, Dataset
from tickerloom.session import Result, materialize
from tickerloom.sources.folders import Folder, temporary_folder
from tickerloom.sources.warehouse import Warehouse

# Approximate batch size. Results are saved per batch, so a restart redoes at most one batch.
ARTICLES_PER_BATCH = 50_000

RAW_REPLIES = Dataset(
    "raw_replies",
    {"link": "string", "attempts": "int", "reply": "string"},
    key=("link", "attempts"),
)
RETRY_OUTCOMES = Dataset(
    "retry_outcomes",
    {
        "link": "string",
        "enriched": "boolean",
        "tries": "bigint",
        "last_reply_id": "bigint",
    },
    key=("link",),
)


def fetch_model_replies(
    warehouse: Warehouse,
    model: Model,
    limit: int | None = None,
    per_slice: int = ARTICLES_PER_BATCH,
) -> DataFrame:
    """Store and return a raw reply for each pending article, null if the model returned none.

    Replies are keyed by link and failed attempt count. Each batch is persisted before any further
    processing, so a rerun never repeats inference for a stored reply.
    """
    pending = next_to_enrich(warehouse.read(NEWS), limit)
    _process_in_batches(pending, per_slice, partial(_with_replies, warehouse, model))
    return (
        warehouse.table(RAW_REPLIES)
        .read()
        .join(pending, list(RAW_REPLIES.key), "left_semi")
    )


def enrich_news(
    warehouse: Warehouse,
    model: Model,
    keywords: DataFrame,
    limit: int | None = None,
    max_attempts: int | None = None,
    per_slice: int = ARTICLES_PER_BATCH,
) -> DataFrame:
    """Enrich pending articles, up to an optional ``limit``, and return the outcome for each.

    An article without a usable reply stays pending and its failed attempt count is incremented; it
    is skipped once it reaches ``max_attempts``. Results go only to the enrichment table, so a news
    consumer can run concurrently.
    """
    is_usable = col("usable")
    # Every batch needs all keywords, so materialize them to avoid recomputing them per batch.
    keywords = materialize(keywords)

    def enrich_batch(articles: DataFrame) -> DataFrame:
        replies = _with_replies(warehouse, model, articles).select(
            "link",
            "attempts",
            "reply",
            struct("symboles_associes", "enriched_at").alias("old"),
        )
        parsed = materialize(parse_replies(replies).drop("reply"))
        new_columns = {
            "symboles_associes": col("symboles_associes"),
            "enriched_at": utc_now(),
        }
        outcomes = materialize(
            with_symbols(parsed, ["link"], keywords)
            .withColumn("attempts", col("attempts") + (~is_usable).cast("int"))
            .withColumns(
                {name: when(is_usable, value) for name, value in new_columns.items()}
            )
        )
        merged_columns = {name: coalesce(name, f"old.{name}") for name in new_columns}
        warehouse.table(NEWS_ENRICHMENT).upsert(outcomes.withColumns(merged_columns))
        return outcomes.drop("old").withColumnRenamed("usable", "enriched")

    news = warehouse.read(NEWS)
    if max_attempts is not None:
        news = news.filter(zeroifnull("attempts") < max_attempts)
    return reduce(
        DataFrame.union,
        _process_in_batches(next_to_enrich(news, limit), per_slice, enrich_batch),
    )


def relink_news(warehouse: Warehouse, keywords: DataFrame) -> DataFrame:
    """Update the enriched articles' symbols to match the keywords, and return the changes."""
    outdated = materialize(find_outdated_links(warehouse.read(NEWS), keywords))
    warehouse.table(NEWS).patch(outdated.drop("stored"))
    return get_link_changes(outdated)


def retry_enrichment(
    warehouse: Warehouse, model_replies: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Enrich each pending article from its first usable reply, and report on each retry round.

    Articles are independent, so all rounds are processed in one pass and one write. A later run
    resumes from the stored outcomes and tries only newer replies. The report covers pending
    articles and those enriched by this job.
    """
    outcomes_table = warehouse.table(RETRY_OUTCOMES)
    pending = filter_pending(warehouse.read(NEWS)).select("link", "attempts")
    new_replies = (
        model_replies.join(pending, "link", "left_semi")
        .join(outcomes_table.read(), "link", "left")
        .filter("tries IS NULL OR (NOT enriched AND reply_id > last_reply_id)")
    )
    validated = materialize(
        parse_replies(new_replies).select("link", "reply_id", "usable")
    )
    previous_tries = outcomes_table.read().select("link", col("tries").alias("earlier"))
    outcomes_table.upsert(
        count_attempts_until_success(validated)
        .join(previous_tries, "link", "left")
        .withColumn("tries", col("tries") + zeroifnull("earlier"))
    )

    successes = (
        outcomes_table.read()
        .filter("enriched")
        .selectExpr("link", "last_reply_id AS reply_id")
    )
    usable_replies = model_replies.join(
        successes.join(pending, "link"), ["link", "reply_id"]
    )
    parsed = materialize(
        parse_replies(usable_replies.dropDuplicates(["link"])).drop("reply")
    )
    if not parsed.isEmpty():
        linked = with_symbols(parsed, ["link"], keywords)
        warehouse.table(NEWS_ENRICHMENT).upsert(
            linked.withColumn("enriched_at", utc_now())
        )
    backlog = pending.select("link").union(successes.select("link")).distinct()
    return build_retry_report(
        outcomes_table.read().join(backlog, "link", "left_semi"), backlog.count()
    )


def _process_in_batches(
    articles: DataFrame, per_slice: int, process_batch: Callable[[DataFrame], Result]
) -> list[Result]:
    """Hash-partition articles by link into batches and process them sequentially."""
    spark = articles.sparkSession
    num_batches = math.ceil(articles.count() / per_slice)
    if num_batches <= 1:
        return [process_batch(materialize(articles))]
    with temporary_folder(spark, "slices") as folder:
        batched = articles.withColumn("slice", pmod(xxhash64("link"), lit(num_batches)))
        batched.repartition("slice").write.parquet(
            folder, mode="append", partitionBy="slice"
        )
        partitions = sorted(
            name for name in Folder(spark, folder).names() if name.startswith("slice=")
        )
        return [
            process_batch(spark.read.parquet(f"{folder}/{name}")) for name in partitions
        ]


def _with_replies(warehouse: Warehouse, model: Model, articles: DataFrame) -> DataFrame:
    """Add the ``reply`` for each article's current attempt, calling the model if none is stored."""
    replies_table = warehouse.table(RAW_REPLIES)
    join_keys = list(RAW_REPLIES.key)
    # Spark cannot estimate the size of the replies, so force sort-merge joins. Broadcasting
    # would send every batch of replies through the driver.
    uncached = articles.join(
        replies_table.read_touched(articles).hint("merge"), join_keys, "left_anti"
    )
    new_replies = model(build_prompts(uncached)).hint("merge")
    replies_table.upsert(uncached.select(*join_keys).join(new_replies, "link", "left"))
    return articles.join(replies_table.read_touched(articles).hint("merge"), join_keys)
