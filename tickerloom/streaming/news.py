"""News topic consumers that store articles and track message volume in sliding windows."""

from collections import Counter
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, explode, lit

from tickerloom.functions.times import floor_time, minutes
from tickerloom.news.articles import (
    to_versioned_rows,
    combine_versions,
    validate_articles,
)
from tickerloom.operators.screening import filter_accepted
from tickerloom.schemas import MESSAGE_ID, NEWS, TIME, Dataset, string_columns
from tickerloom.session import cached, materialize
from tickerloom.sources.quarantine import NEWS_REJECTS, quarantine_and_load
from tickerloom.sources.topics import log_order
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import collect_distinct_dates, run_stream

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

NEWS_VOLUME = Dataset(
    "news_volume",
    {
        "categorie": "string",
        "window_start": TIME,
        **dict.fromkeys(("messages", "links", "new_links"), "bigint"),
    },
    key=("categorie", "window_start"),
)
_LINK_KEY = ["categorie", "link"]
_OCCURRENCE_COLUMNS = {**string_columns(*_LINK_KEY), "logged_at": TIME}
_OCCURRENCES = Dataset(
    "news_sightings",
    {**MESSAGE_ID, **_OCCURRENCE_COLUMNS},
    key=tuple(MESSAGE_ID),
    day_of="logged_at",
)
_FIRST_OCCURRENCES = Dataset(
    "news_first_sightings", _OCCURRENCE_COLUMNS, key=tuple(_LINK_KEY), sorted_by="link"
)
VOLUME_TABLES = (NEWS_VOLUME, _OCCURRENCES, _FIRST_OCCURRENCES)


def store_articles(warehouse: Warehouse, articles: DataFrame, arrival: Column) -> None:
    """Upsert accepted article messages by link, preserving existing enrichment."""
    warehouse.table(NEWS).merge(to_versioned_rows(articles, arrival), combine_versions)


def consume_news(
    warehouse: Warehouse,
    messages: DataFrame,
    every_seconds: int | None = None,
    arrival: Callable[[], Column] = log_order,
    checkpoint: str = "news",
) -> Counter:
    """Upsert articles from a stream of both news topics.

    Return the accepted and rejected message counts and the final article count (``stored``).
    Each message source needs its own ``checkpoint``.
    """

    def process_batch(batch: DataFrame) -> Counter:
        store = partial(store_articles, warehouse, arrival=arrival())
        return quarantine_and_load(
            validate_articles(batch), warehouse.table(NEWS_REJECTS), store
        )

    counts = run_stream(warehouse, checkpoint, messages, process_batch, every_seconds)
    warehouse.table(NEWS).create()
    counts["stored"] = warehouse.table(NEWS).count()
    return counts


def track_news_volume(
    warehouse: Warehouse, messages: DataFrame, every_seconds: int | None = None
) -> Counter:
    """Maintain counts of messages, distinct links and first-seen links per category and window."""

    def process_batch(batch: DataFrame) -> Counter:
        occurrences = (
            filter_accepted(validate_articles(batch))
            .select(*_OCCURRENCES.columns)
            .distinct()
        )
        with cached(occurrences):
            count = occurrences.count()
            if count:
                _update_volume(warehouse, occurrences)
        return Counter(accepted=count)

    counts = run_stream(
        warehouse, "news_volume", messages, process_batch, every_seconds
    )
    warehouse.table(NEWS_VOLUME).create()
    return counts


def _update_volume(warehouse: Warehouse, sightings: DataFrame) -> None:
    """Recompute the counts for the affected windows.

    A late message also affects the windows in which its link was previously counted as new. First
    occurrences are written last so that a batch replayed after a failure still finds those windows.
    """
    log_table = warehouse.table(_OCCURRENCES)
    first_seen_table = warehouse.table(_FIRST_OCCURRENCES)
    is_first_batch = not log_table.exists()
    log_table.upsert(sightings)
    batch_first_seen = _get_first_occurrences(sightings)
    if is_first_batch:
        warehouse.table(NEWS_VOLUME).upsert(
            _aggregate_volume(_count_by_sliding_window(sightings), batch_first_seen)
        )
    else:
        stored = first_seen_table.read_touched(sightings).withColumnRenamed(
            "logged_at", "known_first"
        )
        superseded = stored.join(batch_first_seen, _LINK_KEY).filter(
            col("logged_at") < col("known_first")
        )
        events = sightings.select(*_OCCURRENCE_COLUMNS).union(
            superseded.select(*_LINK_KEY, "known_first")
        )
        affected = materialize(
            _count_by_sliding_window(events).select(*NEWS_VOLUME.key).distinct()
        )
        start = col("window_start")
        candidates = log_table.read(
            collect_distinct_dates(affected, start, start + minutes(WINDOW_MINUTES - 1))
        )
        with cached(
            _count_by_sliding_window(candidates).join(
                affected, affected.columns, "left_semi"
            )
        ) as windowed:
            earliest = _get_first_occurrences(
                first_seen_table.read_touched(windowed).unionByName(batch_first_seen)
            )
            warehouse.table(NEWS_VOLUME).upsert(_aggregate_volume(windowed, earliest))
    first_seen_table.merge(sightings, _get_first_occurrences)


def _count_by_sliding_window(sightings: DataFrame) -> DataFrame:
    """Count messages per link and time ``slot``, with one row per window containing the slot."""
    offset_minutes = explode(lit(list(range(0, WINDOW_MINUTES, SLIDE_MINUTES))))
    return (
        sightings.groupBy(*_LINK_KEY, _slot_start().alias("slot"))
        .count()
        .withColumn("back", offset_minutes)
        .withColumn("window_start", col("slot") - minutes(col("back")))
    )


def _aggregate_volume(windowed: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    by_window = windowed.join(first_occurrences, _LINK_KEY).groupBy(*NEWS_VOLUME.key)
    return by_window.agg(
        F.sum("count").alias("messages"),
        count_distinct("link").alias("links"),
        count_if(col("slot") == _slot_start()).alias("new_links"),
    )


def _get_first_occurrences(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_LINK_KEY).agg(F.min("logged_at").alias("logged_at"))


def _slot_start() -> Column:
    return floor_time(col("logged_at"), SLIDE_MINUTES)
