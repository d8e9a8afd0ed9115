"""Asset dimension maintenance that preserves referential integrity with the fact tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tickerloom.market.integrity import (
    validate_deletions,
    validate_renames,
    find_orphan_symbols,
)
from tickerloom.schemas import (
    ASSETS,
    DAILY_BARS,
    MEASURES,
    QUOTES,
    Dataset,
    string_columns,
)
from tickerloom.session import materialize, run_concurrently
from tickerloom.sources.tables import Table
from tickerloom.sources.warehouse import Warehouse

FACT_TABLES = (QUOTES, DAILY_BARS, MEASURES)

RENAMES = Dataset(
    "symbol_renames",
    string_columns("symbol", "rename_to", "status", "reason"),
    key=("symbol", "rename_to"),
)
_STARTED = "started"
_APPLIED = "applied"
_REFUSED = "refused"


class IntegrityError(RuntimeError):
    """Raised when a table has duplicate keys or references a symbol not in the asset table."""


def rename_symbols(warehouse: Warehouse, universe: DataFrame) -> DataFrame:
    """Cascade the requested renames to the asset and fact tables, and return those applied.

    Validation results are journaled first. A run that finds in-progress renames completes only
    those, because revalidating partially renamed tables would give different results. Articles
    keep their symbols until relinked.
    """
    journal = warehouse.table(RENAMES)
    status = col("status")
    if journal.read().filter(status == _STARTED).isEmpty():
        validated = validate_renames(
            universe.join(
                journal.read().filter(status == _APPLIED),
                list(RENAMES.key),
                "left_anti",
            ),
            *(
                warehouse.table(dataset).read()
                for dataset in (ASSETS, QUOTES, DAILY_BARS)
            ),
        )
        initial_status = when(isnull("reason"), _STARTED).otherwise(_REFUSED)
        journal.upsert(validated.withColumn("status", initial_status))
    renames = journal.read().filter(status == _STARTED).select(*RENAMES.key)
    tables = [
        warehouse.table(dataset)
        for dataset in (ASSETS, *FACT_TABLES)
        if warehouse.has(dataset)
    ]
    run_concurrently(
        warehouse.spark, *(partial(_apply_renames, table, renames) for table in tables)
    )
    journal.upsert(renames.withColumn("status", lit(_APPLIED)))
    return renames


def delete_untracked_assets(warehouse: Warehouse, universe: DataFrame) -> DataFrame:
    """Delete untracked assets that no price row references, and return all validation results."""
    tables = (
        warehouse.table(dataset).read() for dataset in (ASSETS, QUOTES, DAILY_BARS)
    )
    validated = materialize(validate_deletions(universe, *tables))
    warehouse.table(ASSETS).delete(validated.filter("deleted"))
    return validated


def verify_integrity(warehouse: Warehouse) -> None:
    """Raise :class:`IntegrityError` on duplicate keys or fact rows with no matching asset."""
    tables = {
        dataset.name: warehouse.table(dataset).read()
        for dataset in (ASSETS, *FACT_TABLES)
    }
    violations = {
        f"repeated key in {dataset.name}": (
            tables[dataset.name].groupBy(*dataset.key).count().filter(col("count") > 1)
        )
        for dataset in (ASSETS, *FACT_TABLES)
    }
    violations["fact without an asset"] = find_orphan_symbols(
        tables.pop(ASSETS.name), tables
    )
    sample_rows = run_concurrently(
        warehouse.spark, *(df.first for df in violations.values())
    )
    errors = [
        f"{check}: {row}"
        for check, row in zip(violations, sample_rows)
        if row is not None
    ]
    if errors:
        raise IntegrityError("; ".join(errors))


def _apply_renames(table: Table, renames: DataFrame) -> None:
    rows_to_rename = table.read_all_columns().join(renames, "symbol")
    table.move(rows_to_rename, rows_to_rename.withColumn("symbol", col("rename_to")))
