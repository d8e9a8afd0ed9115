"""Subcommands that read and maintain the stored tables."""

from string import Formatter

from tickerloom import schemas
from tickerloom.cli.base import JDBC_PROPERTIES_OPTION, Run, command, option
from tickerloom.cli.streams import QUOTE_TABLES
from tickerloom.jobs import enrichment, loads, maintenance
from tickerloom.market.views import run_sql
from tickerloom.news.views import FeedFilter, filter_feeds
from tickerloom.plans.catalog import discover_plans
from tickerloom.plans.views import symbol_measure_series, symbol_price_series
from tickerloom.sources import quarantine
from tickerloom.streaming import summaries
from tickerloom.streaming.enrichment import ENRICHMENT_TABLES
from tickerloom.streaming.news import VOLUME_TABLES
from tickerloom.streaming.reactions import REACTION_TABLES

TABLES = {
    dataset.name: dataset
    for dataset in (
        schemas.ASSETS,
        schemas.DAILY_BARS,
        schemas.MEASURES,
        schemas.NEWS,
        schemas.NEWS_ENRICHMENT,
        *(
            dataset
            for table in QUOTE_TABLES.values()
            for dataset in table.all_datasets()
        ),
        summaries.LIVE_OVERVIEW,
        summaries.TOPIC_HEALTH,
        *VOLUME_TABLES,
        *REACTION_TABLES,
        *ENRICHMENT_TABLES,
        enrichment.RAW_REPLIES,
        enrichment.RETRY_OUTCOMES,
        loads.VALID_BARS,
        maintenance.RENAMES,
        *quarantine.QUARANTINE_DATASETS,
    )
}
QUERY_HELP = "queries:\n" + "\n".join(
    f"  {name}\n      {plan.__doc__.splitlines()[0]}"
    for name, plan in discover_plans().items()
)


@command(option("name", choices=discover_plans(), metavar="NAME"), more_help=QUERY_HELP)
def query(run: Run) -> object:
    """Run a predefined read-only query on the warehouse."""
    return discover_plans()[run.options.name](run.warehouse.spark, run.warehouse.root)


@command(option("symbol"))
def asset(run: Run) -> object:
    """Show one symbol's daily prices with their measures."""
    plan_args = (run.warehouse.spark, run.warehouse.root, run.options.symbol)
    prices = symbol_price_series(*plan_args)
    measures = symbol_measure_series(*plan_args)
    return prices.join(measures, list(schemas.MEASURES.key), "left").orderBy(
        "trade_date"
    )


@command(
    option("--types", nargs="*", default=[]), option("--impacts", nargs="*", default=[])
)
def news(run: Run) -> object:
    """Show enriched articles filtered by event type and impact."""
    feed_filter = FeedFilter(run.options.types, run.options.impacts)
    return filter_feeds(run.warehouse.read(schemas.NEWS), {"chosen": feed_filter}).drop(
        "selection"
    )


@command(option("text"), option("parameters", nargs="*", help="one value per ?"))
def sql(run: Run) -> object:
    """Run a SQL query that references warehouse tables as {name}."""
    table_names = {
        name for _, name, _, _ in Formatter().parse(run.options.text) if name
    }
    if unknown := sorted(table_names - TABLES.keys()):
        raise SystemExit(
            f"No table is named {unknown[0]}; choose from {', '.join(TABLES)}."
        )
    tables = {name: run.warehouse.read(TABLES[name]) for name in table_names}
    return run_sql(
        run.warehouse.spark, run.options.text, run.options.parameters, tables
    )


@command()
def rename_symbols(run: Run) -> object:
    """Apply the symbol renames requested in the universe."""
    return maintenance.rename_symbols(run.warehouse, *run.inputs(schemas.UNIVERSE))


@command()
def prune_assets(run: Run) -> object:
    """Delete the untracked assets that have no prices."""
    return maintenance.delete_untracked_assets(
        run.warehouse, *run.inputs(schemas.UNIVERSE)
    )


@command()
def verify(run: Run) -> None:
    """Fail unless all keys are unique and every price row references an existing asset."""
    maintenance.verify_integrity(run.warehouse)


@command(option("table", choices=TABLES, metavar="TABLE"))
def compact(run: Run) -> object:
    """Compact a table into a single snapshot and list the superseded folders."""
    table = run.warehouse.table(TABLES[run.options.table])
    return {"snapshot": table.compact(), "superseded": table.superseded()}


@command(
    option("table", choices=TABLES, metavar="TABLE"),
    option("--jdbc-url", required=True),
    JDBC_PROPERTIES_OPTION,
    option("--into", help="name of the database table; by default the same"),
)
def export(run: Run) -> None:
    """Overwrite a database table with a warehouse table's rows; nested columns are unsupported."""
    target = run.database_table(run.options.into or run.options.table)
    target.replace(run.warehouse.read(TABLES[run.options.table]))
