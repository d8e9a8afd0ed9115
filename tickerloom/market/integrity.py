"""Referential integrity and data quality checks, and validation of asset renames and deletions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    max_by,
    row_number,
    sort_array,
    when,
    zeroifnull,
)

from tickerloom.functions.times import minutes
from tickerloom.market.assets import MAX_SYMBOL_LENGTH
from tickerloom.market.measures import daily_window
from tickerloom.operators.keyed import with_membership_flag
from tickerloom.operators.screening import with_reject_reason
from tickerloom.schemas import OHLCV, PRICE_COLUMNS


def union_tables(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union the given columns of several tables, tagging each row with its ``table_name``."""
    tagged_dfs = (df.withColumn("table_name", lit(name)) for name, df in tables.items())
    return reduce(
        DataFrame.unionByName, (df.select("table_name", *columns) for df in tagged_dfs)
    )


def count_rows_per_symbol(**tables: DataFrame) -> DataFrame:
    """Count rows for each symbol in any of the tables, with one count column per table."""
    counts = (count_if(col("table_name") == name).alias(name) for name in tables)
    return union_tables(tables, "symbol").groupBy("symbol").agg(*counts)


def find_orphan_symbols(
    assets: DataFrame, fact_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each fact table's symbols that are missing from ``assets``, with their row counts."""
    row_counts = (
        union_tables(fact_tables, "symbol").groupBy("table_name", "symbol").count()
    )
    orphans = row_counts.join(assets, "symbol", "left_anti")
    return orphans.select("table_name", "symbol", col("count").alias("orphan_rows"))


def validate_renames(
    universe: DataFrame, assets: DataFrame, *fact_tables: DataFrame
) -> DataFrame:
    """Return each rename request with its reject ``reason``, if any.

    Requests are validated against the current tables, so swaps and chained renames are rejected.
    """
    requests = (
        universe.filter(isnotnull("rename_to")).select("symbol", "rename_to").distinct()
    )
    existing_symbols = (
        table.select(col("symbol").alias("rename_to"))
        for table in (assets, *fact_tables)
    )
    flagged = with_membership_flag(
        requests, "taken", reduce(DataFrame.union, existing_symbols).distinct()
    )
    flagged = with_membership_flag(flagged, "known", assets.select("symbol"))
    for column in ("symbol", "rename_to"):
        duplicates = (
            requests.groupBy(column).count().filter(col("count") > 1).select(column)
        )
        flagged = with_membership_flag(flagged, f"shared_{column}", duplicates)
    return with_reject_reason(
        flagged,
        unknown_symbol=~col("known"),
        bad_length=~length("rename_to").between(1, MAX_SYMBOL_LENGTH),
        target_taken=col("taken"),
        conflicting_requests=col("shared_symbol") | col("shared_rename_to"),
    ).select("symbol", "rename_to", "reason")


def validate_deletions(
    universe: DataFrame, assets: DataFrame, quotes: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Return assets that are no longer tracked, marking those without price rows as ``deleted``."""
    row_counts = count_rows_per_symbol(quote_rows=quotes, daily_rows=daily_bars)
    return (
        assets.select("symbol", "name")
        .join(universe, "symbol", "left_anti")
        .join(row_counts, "symbol", "left")
        .fillna(0, ["quote_rows", "daily_rows"])
        .withColumn("deleted", col("quote_rows") + col("daily_rows") == 0)
    )


def find_implausible_bars(quotes: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Return the violation count and date range per table, symbol and data quality rule."""
    high, low = col("high"), col("low")
    rules = {
        "missing_value": greatest(*(isnull(name) for name in OHLCV)),
        "non_positive_price": least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest("open", "close") > high)
        | (least("open", "close") < low),
        "negative_volume": col("volume") < 0,
    }
    tables = {
        "quotes": quotes.withColumn("trade_date", col("ts").cast("date")),
        "daily_bars": daily_bars,
    }
    violations = array(*(when(condition, name) for name, condition in rules.items()))
    return (
        union_tables(tables, "symbol", "trade_date", *OHLCV)
        .filter(greatest(*rules.values()))
        .withColumn("rule_name", explode(violations))
        .filter(isnotnull("rule_name"))
        .groupBy("table_name", "symbol", "rule_name")
        .agg(
            count("*").alias("bad_rows"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )


def find_missing_days(daily_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Find gaps after each asset's first bar, relative to its exchange's trading calendar.

    Trading days are numbered sequentially, so a gap appears as a jump between consecutive bars.
    This avoids a cross join of assets and days.
    """
    listed_assets = assets.filter(col("exchange") != "").select("symbol", "exchange")
    bars = daily_bars.select("symbol", "trade_date").join(listed_assets, "symbol")
    exchange_window = Window.partitionBy("exchange").orderBy("trade_date")
    unbounded_window = exchange_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = (
        bars.select("exchange", "trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(exchange_window),
                "day_before": lag("trade_date").over(exchange_window),
                "day_after": lead("trade_date").over(exchange_window),
                "day_count": count("*").over(unbounded_window),
                "last_day": F.max("trade_date").over(unbounded_window),
            }
        )
    )
    next_day_no, gap_end = (
        lead(name).over(daily_window()) for name in ("day_no", "day_before")
    )
    return (
        bars.join(calendar, ["exchange", "trade_date"])
        .select(
            "symbol",
            "exchange",
            col("day_after").alias("first_missing"),
            coalesce(gap_end, "last_day").alias("last_missing"),
            (coalesce(next_day_no - 1, "day_count") - col("day_no")).alias(
                "missing_days"
            ),
            next_day_no.isNull().alias("still_open"),
        )
        .filter(col("missing_days") > 0)
    )


def build_coverage_report(
    universe: DataFrame,
    assets: DataFrame,
    daily_bars: DataFrame,
    quotes: DataFrame,
    stale_after_hours: int = 24,
) -> DataFrame:
    """Report coverage per tracked symbol, measuring staleness from the latest quote overall."""
    asset_groups = universe.groupBy("symbol").agg(
        sort_array(collect_set("asset_group")).alias("asset_groups")
    )
    daily_stats = daily_bars.groupBy("symbol").agg(
        count("*").alias("daily_rows"), F.max("trade_date").alias("last_trade_date")
    )
    quote_stats = quotes.groupBy("symbol").agg(
        count("*").alias("quote_rows"), F.max("ts").alias("last_ts")
    )
    stale_cutoff = quotes.select(F.max("ts") - minutes(60 * stale_after_hours)).scalar()
    return (
        with_membership_flag(asset_groups, "in_assets", assets.select("symbol"))
        .join(daily_stats, "symbol", "left")
        .join(quote_stats, "symbol", "left")
        .select(
            "symbol",
            "asset_groups",
            "in_assets",
            zeroifnull("daily_rows").alias("daily_rows"),
            zeroifnull("quote_rows").alias("quote_rows"),
            "last_trade_date",
            "last_ts",
            coalesce(col("last_ts") < stale_cutoff, lit(True)).alias("stale"),
        )
    )


def summarize_asset_data(
    assets: DataFrame, daily_bars: DataFrame, measures: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return each asset's row counts in the three fact tables, with its latest trend and quote."""
    daily_stats = daily_bars.groupBy("symbol").agg(count("*").alias("daily_rows"))
    measure_stats = measures.groupBy("symbol").agg(
        count("*").alias("measure_rows"),
        F.max("trade_date").alias("last_trade_date"),
        max_by("trend", "trade_date").alias("trend"),
    )
    quote_stats = quotes.groupBy("symbol").agg(
        count("*").alias("quote_rows"),
        F.max("ts").alias("last_ts"),
        max_by("close", "ts").alias("last_close"),
    )
    count_columns = ["daily_rows", "measure_rows", "quote_rows"]
    latest_columns = ["last_trade_date", "trend", "last_ts", "last_close"]
    df = assets
    for stats in (daily_stats, measure_stats, quote_stats):
        df = df.join(stats, "symbol", "left")
    return df.fillna(0, count_columns).select(
        "symbol", "name", "type", *count_columns, *latest_columns
    )
