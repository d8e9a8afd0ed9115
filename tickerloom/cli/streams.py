"""Subcommands that consume the topics."""

from tickerloom import schemas
from tickerloom.cli.base import INTERVAL_OPTION, KAFKA_OPTION, Run, command, option
from tickerloom.jobs import cycle
from tickerloom.streaming import monitoring, prices, summaries
from tickerloom.streaming.enrichment import enrich_from_streams
from tickerloom.streaming.inspection import print_decoded_quotes
from tickerloom.streaming.news import consume_news, track_news_volume
from tickerloom.streaming.quotes import STORED_QUOTES, consume_quotes
from tickerloom.streaming.reactions import track_news_reactions

QUOTE_TABLES = {
    table.dataset.name: table
    for table in (
        STORED_QUOTES,
        prices.FIVE_MINUTE_BARS,
        prices.LIVE_MEASURES,
        prices.PRICE_ALERTS,
        monitoring.QUOTE_SESSIONS,
        monitoring.QUOTE_CORRECTIONS,
    )
}


@command(KAFKA_OPTION, option("--rows-per-batch", type=int, default=20))
def inspect_quotes(run: Run) -> None:
    """Print the decoded quote stream."""
    print_decoded_quotes(
        run.messages(schemas.QUOTE_MESSAGES), run.options.rows_per_batch
    )


@command(
    KAFKA_OPTION,
    INTERVAL_OPTION,
    option("--tables", nargs="+", choices=QUOTE_TABLES, default=[schemas.QUOTES.name]),
    option("--fail-fast", action="store_true", help="stop at a refused message"),
)
def stream_quotes(run: Run) -> object:
    """Update the selected tables from the quote stream."""
    tables = [QUOTE_TABLES[name] for name in run.options.tables]
    messages = run.messages(schemas.QUOTE_MESSAGES)
    return consume_quotes(
        run.warehouse, messages, tables, run.options.every, run.options.fail_fast
    )


@command(KAFKA_OPTION, INTERVAL_OPTION)
def stream_overview(run: Run) -> object:
    """Update each asset's latest price from the quote stream."""
    messages = run.messages(schemas.QUOTE_MESSAGES)
    return summaries.track_overview(run.warehouse, messages, run.options.every)


@command(KAFKA_OPTION, INTERVAL_OPTION)
def stream_topic_health(run: Run) -> object:
    """Track delivery and format error counts for the quote topic."""
    messages = run.messages(schemas.QUOTE_MESSAGES)
    return summaries.track_topic_health(run.warehouse, messages, run.options.every)


@command(KAFKA_OPTION, INTERVAL_OPTION)
def stream_news(run: Run) -> object:
    """Update the article store from the news topics."""
    return consume_news(
        run.warehouse, run.messages(schemas.NEWS_MESSAGES), run.options.every
    )


@command(KAFKA_OPTION, INTERVAL_OPTION)
def stream_news_volume(run: Run) -> object:
    """Track news message counts over sliding windows."""
    return track_news_volume(
        run.warehouse, run.messages(schemas.NEWS_MESSAGES), run.options.every
    )


@command(KAFKA_OPTION, INTERVAL_OPTION)
def stream_enrichment(run: Run) -> object:
    """Store and enrich articles as they and their model replies arrive."""
    streams = run.messages(schemas.NEWS_MESSAGES), run.landing.stream(
        schemas.MODEL_REPLIES
    )
    universe = run.landing.read(schemas.UNIVERSE)
    return enrich_from_streams(run.warehouse, *streams, universe, run.options.every)


@command(KAFKA_OPTION, INTERVAL_OPTION)
def stream_reactions(run: Run) -> object:
    """Join incoming model replies with the next hour of streamed quotes."""
    streams = run.landing.stream(schemas.MODEL_REPLIES), run.messages(
        schemas.QUOTE_MESSAGES
    )
    universe = run.landing.read(schemas.UNIVERSE)
    return track_news_reactions(run.warehouse, *streams, universe, run.options.every)


@command(
    KAFKA_OPTION, INTERVAL_OPTION, option("--quote-topic", default=schemas.QUOTE_TOPIC)
)
def ingest(run: Run) -> None:
    """Publish the newly landed fetches and consume them into the quote and news tables."""
    if run.options.kafka:
        broker = cycle.Broker.kafka(run.options.kafka, run.options.quote_topic)
    else:
        broker = cycle.Broker.folders(run.warehouse, run.options.quote_topic)
    if run.options.every is None:
        run.report(cycle.run_cycle(run.landing, run.warehouse, broker))
        return
    for counts in cycle.repeat_cycles(
        run.landing, run.warehouse, run.options.every, broker
    ):
        run.report(counts)
