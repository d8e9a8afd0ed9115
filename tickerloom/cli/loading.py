"""Subcommands that load the market tables and publish to the topics."""

import json
from dataclasses import asdict
from pathlib import Path

from tickerloom import schemas
from tickerloom.cli.base import (
    JDBC_PROPERTIES_OPTION,
    KAFKA_OPTION,
    Run,
    command,
    option,
)
from tickerloom.jobs import loads, publishing
from tickerloom.jobs.rebuild import rebuild_market_tables
from tickerloom.market.bars import LOOKBACK_MONTHS
from tickerloom.market.measures import (
    DEFAULT_WINDOW_LENGTHS,
    WindowLengths,
    daily_measures,
)
from tickerloom.news.feeds import ENTRIES_PER_FETCH
from tickerloom.sources.files import universe_from_groups

FRAME_OPTIONS = [
    option(f"--{name}", type=int, default=length, help=f"bars in the {name} frame")
    for name, length in asdict(DEFAULT_WINDOW_LENGTHS).items()
]


@command(
    option(
        "file", type=Path, help='JSON of the form {"groups": {...}, "aliases": {...}}'
    )
)
def track(run: Run) -> None:
    """Set the tracked symbols from a file of groups and aliases."""
    settings = json.loads(run.options.file.read_text("utf-8"))
    run.landing.table(schemas.UNIVERSE).replace(
        universe_from_groups(run.landing.spark, **settings)
    )


@command()
def load_assets(run: Run) -> object:
    """Upsert the landed profiles into the asset table."""
    return loads.load_assets(
        run.warehouse, *run.inputs(schemas.ASSET_PROFILES, schemas.UNIVERSE)
    )


@command(
    option("--months", type=int, default=LOOKBACK_MONTHS, help="look-back period"),
    option(
        "--rescale",
        action="store_true",
        help="adjust older bars for splits and dividends",
    ),
)
def backfill(run: Run) -> object:
    """Upsert the landed daily bars into the price history."""
    inputs = run.inputs(schemas.VENDOR_BARS, schemas.UNIVERSE)
    return loads.backfill_history(
        run.warehouse, *inputs, run.options.months, run.options.rescale
    )


@command()
def validate_bars(run: Run) -> object:
    """Validate the landed bars and write valid and rejected rows to separate tables."""
    return loads.validate_bars(
        run.warehouse, *run.inputs(schemas.VENDOR_BARS, schemas.UNIVERSE)
    )


@command(
    *FRAME_OPTIONS,
    option(
        "--jdbc-url", help="read the bars from and write the measures to this database"
    ),
    JDBC_PROPERTIES_OPTION,
    option("--bars-table", default=schemas.DAILY_BARS.name),
    option("--measures-table", default=schemas.MEASURES.name),
)
def rebuild_measures(run: Run) -> None:
    """Recompute the measures from all daily bars and overwrite the table."""
    if run.options.jdbc_url:
        source = run.database_table(run.options.bars_table)
        bars = source.read(
            run.warehouse.spark, schemas.DAILY_BARS, split_by="trade_date"
        )
        run.database_table(run.options.measures_table).replace(
            daily_measures(bars, _get_window_frames(run))
        )
    else:
        loads.rebuild_measures(run.warehouse, _get_window_frames(run))


@command(*FRAME_OPTIONS)
def refresh_measures(run: Run) -> object:
    """Upsert only the measures changed by a backfill."""
    inputs = run.inputs(schemas.VENDOR_BARS)
    return loads.refresh_measures(run.warehouse, *inputs, _get_window_frames(run))


@command(KAFKA_OPTION)
def rebuild(run: Run) -> object:
    """Rebuild assets, history, measures and quotes from the inputs, and verify them."""
    inputs = run.inputs(schemas.UNIVERSE, schemas.ASSET_PROFILES, schemas.VENDOR_BARS)
    return rebuild_market_tables(
        run.warehouse, *inputs, run.messages(schemas.QUOTE_MESSAGES)
    )


@command(KAFKA_OPTION)
def publish_quotes(run: Run) -> object:
    """Publish the latest minute bar from each newly landed fetch."""
    return publishing.publish_new_quotes(
        *_get_publisher_args(run, schemas.QUOTE_MESSAGES)
    )


@command(
    KAFKA_OPTION,
    option("--per-fetch", type=int, default=ENTRIES_PER_FETCH, help="entries to send"),
)
def publish_news(run: Run) -> object:
    """Publish the first entries from each newly landed feed fetch."""
    publisher_args = _get_publisher_args(run, schemas.NEWS_MESSAGES)
    return publishing.publish_new_articles(*publisher_args, run.options.per_fetch)


@command(KAFKA_OPTION)
def replay_quotes(run: Run) -> None:
    """Republish all stored quotes to the quote topic."""
    publishing.replay_quotes(
        run.topics(schemas.QUOTE_MESSAGES), run.warehouse.read(schemas.QUOTES)
    )


def _get_publisher_args(run: Run, dataset: schemas.Dataset) -> tuple:
    """Return a publisher's landing zone, warehouse, topics and per-transport checkpoint name."""
    transport = "kafka" if run.options.kafka else "folder"
    return (
        run.landing,
        run.warehouse,
        run.topics(dataset),
        f"{dataset.name}_to_{transport}",
    )


def _get_window_frames(run: Run) -> WindowLengths:
    return WindowLengths(run.options.short, run.options.long, run.options.volatility)
