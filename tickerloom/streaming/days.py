"""Daily summaries per symbol, used to update all-time aggregates incrementally.

Each row holds the daily summary (``own``) and the cumulative summary through that day (``so_far``).
A batch therefore only needs the last day before the affected days and, for late data, the days
after them. Values are recomputed rather than incremented, so replaying a batch is idempotent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    max_by,
    struct,
    when,
)

from tickerloom.functions.evaluation import prevent_inlining
from tickerloom.schemas import Dataset
from tickerloom.session import materialize
from tickerloom.streaming.quotes import QuoteBatch, QuoteTable
from tickerloom.streaming.runner import collect_distinct_dates

SYMBOL_DAY = {"symbol": "string", "quote_date": "date"}

_QUOTED_DAYS = Dataset(
    "quoted_days",
    {"symbol": "string", "days": "array<date>"},
    key=("symbol",),
    sorted_by="symbol",
)


def define_daily_summary_dataset(name: str, summary_type: str) -> Dataset:
    """Define a dataset of daily and cumulative summaries of the given type."""
    columns = {**SYMBOL_DAY, "own": summary_type, "so_far": summary_type}
    return Dataset(name, columns, key=tuple(SYMBOL_DAY), day_of="quote_date")


def get_days_to_recompute(
    batch: QuoteBatch, dataset: Dataset, updates: DataFrame
) -> DataFrame:
    """Return each symbol's daily summaries (``own``) from its earliest day in ``updates`` onward.

    The last stored day before that is included as a seed row, flagged as ``carried``, with its
    cumulative summary in ``own``.
    """
    updates = updates.withColumn("carried", lit(False))
    table = batch.warehouse.table(dataset)
    if not table.exists():
        return updates
    first_day = array_min("new_days")
    start_day = coalesce(
        array_max(F.filter("days", lambda day: day < first_day)), first_day
    )
    other_days = array_except(
        F.filter("days", lambda day: day >= col("since")), "new_days"
    )
    lookup_keys = materialize(
        batch.of_touched_symbols(_QUOTED_DAYS)
        .join(
            _collect_days_per_symbol(batch).withColumnRenamed("days", "new_days"),
            "symbol",
        )
        .withColumn("since", prevent_inlining(start_day))
        .withColumn("quote_date", explode(other_days))
        .select(*SYMBOL_DAY, (col("quote_date") < first_day).alias("carried"))
    )
    stored = table.read_touched(
        lookup_keys, days=collect_distinct_dates(lookup_keys, col("quote_date"))
    )
    summary = when(col("carried"), col("so_far")).otherwise(col("own"))
    return updates.unionByName(
        stored.join(lookup_keys, list(SYMBOL_DAY)).select(
            *SYMBOL_DAY, summary.alias("own"), "carried"
        )
    )


def update_running_totals(
    batch: QuoteBatch, dataset: Dataset, counts: DataFrame
) -> DataFrame:
    """Upsert the ``counts`` for the affected days and return each symbol's all-time totals."""
    count_columns = [name for name in counts.columns if name not in SYMBOL_DAY]
    window = Window.partitionBy("symbol").orderBy("quote_date")
    running_sums = (
        F.sum(f"own.{name}").over(window).alias(name) for name in count_columns
    )
    updates = counts.select(*SYMBOL_DAY, struct(*count_columns).alias("own"))
    days = get_days_to_recompute(batch, dataset, updates)
    days = materialize(
        days.withColumn("so_far", struct(*running_sums)).filter(~col("carried"))
    )
    batch.target(dataset).upsert(days)
    latest = days.groupBy("symbol").agg(max_by("so_far", "quote_date").alias("totals"))
    return latest.select("symbol", "totals.*")


def _collect_days_per_symbol(batch: QuoteBatch) -> DataFrame:
    """Collect each symbol's quote dates. List size is bounded by the number of calendar days."""
    return batch.symbol_days.groupBy("symbol").agg(
        collect_list("quote_date").alias("days")
    )


def _update_quoted_days(batch: QuoteBatch) -> None:
    def merge_day_lists(df: DataFrame) -> DataFrame:
        days = array_distinct(flatten(collect_list("days")))
        return df.groupBy("symbol").agg(days.alias("days"))

    batch.target(_QUOTED_DAYS).merge(_collect_days_per_symbol(batch), merge_day_lists)


QUOTED_DAYS = QuoteTable(_QUOTED_DAYS, _update_quoted_days)
