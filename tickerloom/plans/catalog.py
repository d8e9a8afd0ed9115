"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tickerloom.plans import (
    enrichment,
    learning,
    loading,
    news,
    prices,
    quality,
    streams,
    views,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in (
            loading,
            views,
            quality,
            enrichment,
            prices,
            news,
            streams,
            learning,
        )
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query for each plan that has one, keyed by plan name."""
    sql_files = (files("tickerloom.plans") / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
