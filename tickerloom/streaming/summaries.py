"""Summary tables for the quote stream: latest prices and topic health."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from tickerloom.market.quotes import FORMAT_ERRORS, validate_format
from tickerloom.operators.keyed import latest_per_key
from tickerloom.operators.screening import filter_accepted
from tickerloom.schemas import ARRIVAL, ASSETS, PRICE, TIME, Dataset, string_columns
from tickerloom.session import cached
from tickerloom.sources.topics import log_order
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.runner import run_stream, upsert_stream

HEALTH_WINDOW = "15 minutes"

LIVE_OVERVIEW = Dataset(
    "live_overview",
    {
        **string_columns("symbol", "name", "type"),
        "ts": TIME,
        "close": PRICE,
        "logged_at": TIME,
    },
    key=("symbol",),
    bookkeeping={"arrival": ARRIVAL},
)
TOPIC_HEALTH = Dataset(
    "topic_health",
    {
        "topic": "string",
        "window_start": TIME,
        **dict.fromkeys(("deliveries", *FORMAT_ERRORS), "bigint"),
        "newest_ts": TIME,
    },
    key=("topic", "window_start"),
)


def track_overview(
    warehouse: Warehouse, messages: DataFrame, every_seconds: int | None = None
) -> Counter:
    """Maintain each asset's latest bar, applying corrections and ignoring late-arriving older bars.

    The table is the only state, so unknown symbols do not accumulate any. Assets are reloaded for
    each micro-batch.
    """
    table = warehouse.table(LIVE_OVERVIEW)
    keep_latest = partial(
        latest_per_key, keys=LIVE_OVERVIEW.key, order=["ts", "arrival"]
    )

    def process_batch(batch: DataFrame) -> Counter:
        assets = warehouse.read(ASSETS)
        bars = filter_accepted(validate_format(batch)).select(
            "symbol", "ts", "close", "logged_at", log_order().alias("arrival")
        )

        def deduplicate_and_enrich(versions: DataFrame) -> DataFrame:
            return keep_latest(versions).select(*bars.columns).join(assets, "symbol")

        with cached(keep_latest(bars).join(assets, "symbol", "left_semi")) as updates:
            if changed_count := updates.count():
                table.merge(updates, deduplicate_and_enrich)
        return Counter(changed=changed_count)

    counts = run_stream(warehouse, "overview", messages, process_batch, every_seconds)
    table.create()
    return counts


def track_topic_health(
    warehouse: Warehouse, messages: DataFrame, every_seconds: int | None = None
) -> Counter:
    """Count deliveries and format errors per topic and window to detect producer failures.

    Redeliveries are counted because they also add consumer load. ``newest_ts`` is the timestamp of
    the latest well-formed bar; if it falls behind the window, the producer is lagging.
    """
    reason = col("reason")
    health_metrics = (
        validate_format(messages)
        .groupBy("topic", window("logged_at", HEALTH_WINDOW))
        .agg(
            count("*").alias("deliveries"),
            *(count_if(reason == error).alias(error) for error in FORMAT_ERRORS),
            F.max(when(reason.isNull(), col("ts"))).alias("newest_ts"),
        )
        .withColumn("window_start", col("window.start"))
    )
    return upsert_stream(
        warehouse, TOPIC_HEALTH, health_metrics, every_seconds=every_seconds
    )
