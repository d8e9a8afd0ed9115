"""Rebuild the market tables or the article store from the landed inputs.

A rebuild writes to a staging warehouse with its own tables and checkpoints, and replaces the target
tables only when staging is complete. An interrupted rebuild resumes in the same staging warehouse.
No other job may write to the target tables while they are being replaced.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from tickerloom.jobs.cycle import Broker, run_news_stages
from tickerloom.jobs.enrichment import enrich_news
from tickerloom.jobs.loads import backfill_history, load_assets, rebuild_measures
from tickerloom.jobs.maintenance import FACT_TABLES, verify_integrity
from tickerloom.news.articles import filter_enriched
from tickerloom.news.models import Model
from tickerloom.schemas import ASSETS, NEWS, Dataset
from tickerloom.session import run_concurrently
from tickerloom.sources import quarantine
from tickerloom.sources.folders import Folder
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming.quotes import consume_quotes

_MARKET_REJECTS = (
    quarantine.PROFILE_REJECTS,
    quarantine.BAR_REJECTS,
    quarantine.QUOTE_REJECTS,
)
_NEWS_REJECTS = (quarantine.FETCH_REJECTS, quarantine.NEWS_REJECTS)
_COMMIT_MARKER = ".adopted"


def rebuild_market_tables(
    warehouse: Warehouse,
    universe: DataFrame,
    profiles: DataFrame,
    vendor_bars: DataFrame,
    quote_stream: DataFrame,
) -> dict[str, Counter]:
    """Load the assets, then the price history, measures and quotes, and run integrity checks."""

    def load_history(staging: Warehouse) -> Counter:
        counts = backfill_history(staging, vendor_bars, universe)
        rebuild_measures(staging)
        return counts

    with _staging_warehouse(
        warehouse, "market", (ASSETS, *FACT_TABLES, *_MARKET_REJECTS)
    ) as staging:
        profile_counts = load_assets(staging, profiles, universe)
        bar_counts, quote_counts = run_concurrently(
            staging.spark,
            partial(load_history, staging),
            partial(consume_quotes, staging, quote_stream),
        )
        verify_integrity(staging)
    return {"profiles": profile_counts, "bars": bar_counts, "quotes": quote_counts}


def rebuild_news_store(
    landing: Warehouse, warehouse: Warehouse, model: Model, keywords: DataFrame
) -> dict[str, Counter]:
    """Publish and consume all landed feed fetches, then attempt to enrich each article once."""
    with _staging_warehouse(warehouse, "news", (NEWS, *_NEWS_REJECTS)) as staging:
        counts = run_news_stages(landing, staging, Broker.folders(staging))
        enrich_news(staging, model, keywords, max_attempts=1)
    counts["articles"]["enriched"] = filter_enriched(warehouse.read(NEWS)).count()
    return counts


@contextmanager
def _staging_warehouse(
    warehouse: Warehouse, name: str, datasets: Sequence[Dataset]
) -> Iterator[Warehouse]:
    """Resume or create a staging warehouse; on success, its tables replace the target tables."""
    spark = warehouse.spark
    staging_root = warehouse.path("rebuilds", name)
    markers = (
        entry
        for entry in Folder(spark, staging_root).names()
        if entry.endswith(_COMMIT_MARKER)
    )
    version = (
        max((int(marker.removesuffix(_COMMIT_MARKER)) for marker in markers), default=0)
        + 1
    )
    staging = Warehouse(spark, f"{staging_root}/{version}")
    yield staging

    def promote_table(dataset: Dataset) -> None:
        warehouse.table(dataset).replace(staging.table(dataset).read_all_columns())

    run_concurrently(spark, *(partial(promote_table, dataset) for dataset in datasets))
    Folder(spark, staging.root + _COMMIT_MARKER).create()
