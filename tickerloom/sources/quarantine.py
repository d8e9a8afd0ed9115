"""Quarantine rejected rows in keyed tables, so reruns do not create duplicates."""

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tickerloom.operators.screening import filter_accepted, filter_rejected
from tickerloom.schemas import MESSAGE_ID, TIME, Dataset, string_columns
from tickerloom.session import cached, run_concurrently
from tickerloom.sources.tables import Table

PROFILE_REJECTS = Dataset(
    "profile_rejects",
    {"profile_id": "bigint", **string_columns("symbol", "reason", "field")},
    key=("profile_id",),
)
BAR_REJECTS = Dataset(
    "bar_rejects",
    {
        "bar_id": "bigint",
        **string_columns("symbol", "bar_interval", "bar_time", "reason"),
    },
    key=("bar_id",),
)
FETCH_REJECTS = Dataset(
    "fetch_rejects",
    {
        "fetch_id": "bigint",
        "feed_url": "string",
        "fetched_at": TIME,
        "reason": "string",
    },
    key=("fetch_id",),
)
QUOTE_REJECTS = Dataset(
    "quote_rejects",
    {**MESSAGE_ID, **string_columns("reason", "payload")},
    key=tuple(MESSAGE_ID),
)
NEWS_REJECTS = Dataset("news_rejects", QUOTE_REJECTS.columns, QUOTE_REJECTS.key)
QUARANTINE_DATASETS = (
    PROFILE_REJECTS,
    BAR_REJECTS,
    FETCH_REJECTS,
    QUOTE_REJECTS,
    NEWS_REJECTS,
)


class RejectedRowError(ValueError):
    """Raised when a row fails validation in fail-fast mode."""


def get_reject_records(
    validated_df: DataFrame, quarantine_dataset: Dataset
) -> DataFrame:
    """Return the deduplicated rejected rows in the quarantine schema, with their raw values."""
    rejected_df = filter_rejected(validated_df)
    if "raw_symbol" in rejected_df.columns:
        rejected_df = rejected_df.withColumn("symbol", col("raw_symbol"))
    return rejected_df.select(*quarantine_dataset.columns).distinct()


def quarantine_rejects(
    validated_df: DataFrame, quarantine_table: Table, fail_fast: bool = False
) -> None:
    """Upsert rejected rows into the quarantine table or, with ``fail_fast``, raise on the first."""
    rejected_df = get_reject_records(validated_df, quarantine_table.dataset)
    if not fail_fast:
        quarantine_table.upsert(rejected_df)
    elif first_reject := rejected_df.orderBy(*quarantine_table.dataset.key).first():
        raise RejectedRowError(f"A row was refused: {first_reject}")


def quarantine_and_load(
    validated_df: DataFrame,
    quarantine_table: Table,
    load_fn: Callable[[DataFrame], object],
    fail_fast: bool = False,
) -> Counter:
    """Quarantine rejected rows, pass accepted rows to ``load_fn``, and return both counts.

    The input is cached so validation runs only once. ``load_fn`` is not called if no rows are
    accepted. With ``fail_fast``, a rejected row raises an error before anything is written.
    """
    with cached(validated_df) as df:
        total_count, rejected_count = df.agg(count("*"), count("reason")).first()
        if rejected_count and fail_fast:
            quarantine_rejects(df, quarantine_table, fail_fast)
        run_concurrently(
            df.sparkSession,
            lambda: (
                quarantine_rejects(df, quarantine_table) if rejected_count else None
            ),
            lambda: (
                load_fn(filter_accepted(df)) if rejected_count < total_count else None
            ),
        )
    return Counter(accepted=total_count - rejected_count, rejected=rejected_count)
