"""Command-line interface with one subcommand per job and access to all predefined queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickerloom.cli import loading, models, streams, tables
from tickerloom.cli.base import Command, Run
from tickerloom.session import build_session
from tickerloom.sources.warehouse import Warehouse

COMMANDS = [
    member
    for module in (loading, streams, models, tables)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.function.__name__.replace("_", "-")
        help_text = command.function.__doc__
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            epilog=command.more_help,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=command.function)
        subparser.add_argument(
            "--warehouse", required=True, help="folder of the tables"
        )
        subparser.add_argument(
            "--landing", help="folder of the inputs; by default the warehouse"
        )
        subparser.add_argument(
            "--output", help="write a resulting table to this new folder"
        )
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session("tickerloom")
    landing = Warehouse(spark, options.landing or options.warehouse)
    context = Run(options, landing, Warehouse(spark, options.warehouse))
    context.report(options.function(context))
