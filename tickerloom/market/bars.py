"""Validation, lookback filtering and deduplication of raw provider price bars."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    median,
    struct,
    upper,
    when,
)

from tickerloom.functions.evaluation import prevent_inlining
from tickerloom.functions.numbers import finite_or_null, to_price, to_volume
from tickerloom.functions.times import parse_iso_time, parse_local_date
from tickerloom.market.assets import tracked_symbols
from tickerloom.operators.keyed import (
    latest_per_key,
    top_n_per_key,
    with_membership_flag,
)
from tickerloom.operators.screening import with_reject_reason
from tickerloom.schemas import DAILY_BARS, OHLCV, PRICE_COLUMNS, RATE, TIME
from tickerloom.session import materialize

DAILY, MINUTE = "1d", "1m"
LOOKBACK_MONTHS = 3
# A fetched close counts as restated if its relative difference from the stored close exceeds this.
RESTATEMENT_TOLERANCE = Decimal("0.001")

_FETCH_ORDER = ["fetched_at", "bar_id"]


def filter_by_interval(vendor_bars: DataFrame, *intervals: str) -> DataFrame:
    """Filter bars to the given intervals."""
    return vendor_bars.filter(col("bar_interval").isin(*intervals))


def screen_bars(
    vendor_bars: DataFrame, universe: DataFrame, assets: DataFrame
) -> DataFrame:
    """Cast bars to their storage types and add a reject ``reason`` to invalid rows.

    ``ts`` is the bar's start time in UTC and ``trade_date`` is its local date. ``symbol`` is
    upper-cased; ``raw_symbol`` preserves the original value.
    """
    price_errors = [
        isnotnull(name) & to_price(col(name)).isNull() for name in PRICE_COLUMNS
    ]
    df = vendor_bars.withColumns(
        {
            "raw_symbol": col("symbol"),
            "symbol": upper("symbol"),
            "ts": parse_iso_time(col("bar_time")),
            "trade_date": parse_local_date(col("bar_time")),
            **{name: to_price(col(name)) for name in PRICE_COLUMNS},
            "volume": to_volume(col("volume")),
            "unfit_price": greatest(*price_errors),
            "unfit_volume": isnotnull("volume") & to_volume(col("volume")).isNull(),
        }
    )
    df = with_membership_flag(df, "tracked", tracked_symbols(universe))
    return with_reject_reason(
        with_membership_flag(df, "known", assets.select("symbol")),
        untracked=~col("tracked"),
        unknown_symbol=~col("known"),
        bad_timestamp=isnull("ts"),
        bad_price=col("unfit_price"),
        bad_volume=col("unfit_volume"),
    ).drop("tracked", "known", "unfit_price", "unfit_volume")


def get_latest_daily_bars(
    valid_daily_bars: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Filter daily bars to their fetch's lookback period and keep the latest version of each."""
    recent_bars = _filter_to_lookback(valid_daily_bars, months)
    return latest_per_key(recent_bars, DAILY_BARS.key, _FETCH_ORDER).select(
        *DAILY_BARS.columns
    )


def earliest_fetched_dates(vendor_bars: DataFrame) -> DataFrame:
    """Return, per symbol, the earliest date (``since``) that the fetched daily bars can affect."""
    by_symbol = filter_by_interval(vendor_bars, DAILY).groupBy(
        upper("symbol").alias("symbol")
    )
    return by_symbol.agg(F.min(parse_local_date(col("bar_time"))).alias("since"))


def build_load_report(
    history: DataFrame, universe: DataFrame, daily_bars: DataFrame
) -> DataFrame:
    """Count the loaded and new days in ``history`` per tracked symbol, with a grand total row."""
    flagged_bars = with_membership_flag(
        history, "stored", daily_bars.select(*DAILY_BARS.key)
    )
    load_counts = flagged_bars.groupBy("symbol").agg(
        count("*").alias("days_loaded"), count_if(~col("stored")).alias("new_days")
    )
    count_columns = ("days_loaded", "new_days")
    per_symbol = (
        tracked_symbols(universe)
        .join(load_counts, "symbol", "left")
        .select(lit(False).alias("is_total"), "symbol", *count_columns)
    )
    total = per_symbol.agg(lit(True), lit(""), *(F.sum(name) for name in count_columns))
    return per_symbol.union(total).fillna(0, count_columns)


def get_latest_session(valid_minute_bars: DataFrame) -> DataFrame:
    """Return the latest version of each minute bar in each symbol's latest local trading day."""
    columns = [
        "symbol",
        col("trade_date").alias("session_date"),
        "ts",
        *OHLCV,
        *_FETCH_ORDER,
    ]
    deduplicated = materialize(
        latest_per_key(
            valid_minute_bars.select(*columns), ["symbol", "ts"], _FETCH_ORDER
        )
    )
    sessions = deduplicated.groupBy("symbol").agg(
        F.max("session_date").alias("session_date")
    )
    return deduplicated.join(sessions, sessions.columns, "left_semi").drop(
        *_FETCH_ORDER
    )


def find_duplicate_keys(vendor_bars: DataFrame) -> DataFrame:
    """Return duplicate bar keys with their row, fetch and distinct version counts."""
    bar_time = col("bar_time")
    bar_start = when(
        col("bar_interval") == DAILY, parse_local_date(bar_time).cast(TIME)
    ).otherwise(parse_iso_time(bar_time))
    return (
        filter_by_interval(vendor_bars, DAILY, MINUTE)
        .withColumn("bar_start", prevent_inlining(bar_start))
        .filter(isnotnull("bar_start"))
        .groupBy("bar_interval", upper("symbol").alias("symbol"), "bar_start")
        .agg(
            count("*").alias("row_count"),
            count_distinct("fetched_at").alias("fetches"),
            count_distinct(struct(*OHLCV)).alias("versions"),
            F.max(struct(*_FETCH_ORDER))["bar_id"].alias("last_bar_id"),
        )
        .filter(col("row_count") > 1)
    )


def detect_restatements(
    vendor_bars: DataFrame,
    daily_bars: DataFrame,
    tolerance: Decimal = RESTATEMENT_TOLERANCE,
) -> DataFrame:
    """Find symbols whose fetched closes differ from the stored ones, for example after a split."""
    fetched_closes = (
        filter_by_interval(vendor_bars, DAILY)
        .filter(finite_or_null(col("close")) > 0)
        .select(
            upper("symbol").alias("symbol"),
            prevent_inlining(parse_local_date(col("bar_time"))).alias("trade_date"),
            col("close").alias("fetched_close"),
            *_FETCH_ORDER,
        )
    )
    ratio = col("fetched_close") / col("close").cast("double")
    # Cap the ratio at 2 to avoid decimal overflow; anything higher is a restatement anyway.
    relative_diff = F.abs(least(ratio, lit(2.0)).cast(RATE) - 1)
    restated_date = when(relative_diff > tolerance, col("trade_date"))
    return (
        latest_per_key(fetched_closes, DAILY_BARS.key, _FETCH_ORDER)
        .join(daily_bars.filter(col("close") > 0), list(DAILY_BARS.key))
        .select("symbol", ratio.alias("ratio"), restated_date.alias("restated_date"))
        .groupBy("symbol")
        .agg(
            count("*").alias("compared_days"),
            count("restated_date").alias("restated_days"),
            F.min("restated_date").alias("first_restated"),
            F.max("restated_date").alias("last_restated"),
            # An exact median is cheap here: each symbol has at most one ratio per calendar day.
            median(when(isnotnull("restated_date"), col("ratio"))).alias(
                "median_ratio"
            ),
        )
        .filter(col("restated_days") > 0)
    )


def rescale_history(
    valid_daily_bars: DataFrame,
    daily_bars: DataFrame,
    months: int = LOOKBACK_MONTHS,
    overlap_days: int = 5,
) -> DataFrame:
    """Back-adjust the bars that a backfill would leave on an outdated price scale.

    After a split or dividend the provider restates only the requested months, so a backfill leaves
    an artificial price jump at the start of that range. The stored history and each older fetch
    are treated as separate versions of a symbol's prices. A version's adjustment ``factor`` is the
    median ratio of the latest fetch's close to its own over the first ``overlap_days`` days present
    in both. It is applied to that version's bars that are not superseded by a later version and
    precede the last day on which the ratio still holds. Volumes are not adjusted.
    """
    bar_keys = list(DAILY_BARS.key)
    version_keys = ["symbol", "version"]
    recent_bars = _filter_to_lookback(valid_daily_bars, months)
    fetched = materialize(
        latest_per_key(recent_bars, [*bar_keys, "fetched_at"], ["bar_id"]).drop(
            "bar_id"
        )
    )
    stored = daily_bars.join(fetched, "symbol", "left_semi")
    # Stored bars have a null fetch time; wrapped in a struct, it sorts first and joins null-safely.
    versions = fetched.unionByName(stored, allowMissingColumns=True)
    versions = versions.withColumn("version", struct("fetched_at"))

    latest_fetch = fetched.groupBy("symbol").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    latest_closes = fetched.join(latest_fetch, latest_fetch.columns).select(
        *bar_keys, col("close").alias("new_close")
    )
    ratio = col("new_close").cast("double") / col("close")
    factor = col("factor")
    overlap = versions.join(latest_closes, bar_keys).filter(
        (col("close") > 0) & (col("new_close") > 0)
    )
    overlap = materialize(
        overlap.select(*version_keys, "trade_date", ratio.alias("ratio"))
    )
    factors = (
        top_n_per_key(overlap, version_keys, ["trade_date"], overlap_days)
        .groupBy(*version_keys)
        .agg(median("ratio").alias("factor"))
        .filter(F.abs(factor - 1) > RESTATEMENT_TOLERANCE)
    )
    matches_factor = F.abs(col("ratio") / factor - 1) <= RESTATEMENT_TOLERANCE
    cutoff_date = coalesce(
        F.max(when(matches_factor, col("trade_date"))), F.min("trade_date")
    )
    adjustments = (
        overlap.join(factors, version_keys)
        .groupBy(*version_keys, "factor")
        .agg(cutoff_date.alias("until"))
    )
    latest_bars = latest_per_key(
        versions.join(adjustments, "symbol", "left_semi"), bar_keys, ["version"]
    )
    adjusted_prices = (
        to_price(col(name) * factor).alias(name) for name in PRICE_COLUMNS
    )
    return (
        latest_bars.join(adjustments, version_keys)
        .filter(col("trade_date") < col("until"))
        .select(*bar_keys, *adjusted_prices, "volume", "factor")
    )


def build_adjusted_history(
    valid_daily_bars: DataFrame, daily_bars: DataFrame, months: int = LOOKBACK_MONTHS
) -> DataFrame:
    """Return the fetched history with the rescaled bars upserted into it."""
    rescaled = rescale_history(valid_daily_bars, daily_bars, months).drop("factor")
    fetched = get_latest_daily_bars(valid_daily_bars, months)
    return fetched.join(rescaled, list(DAILY_BARS.key), "left_anti").unionByName(
        rescaled
    )


def _filter_to_lookback(valid_daily_bars: DataFrame, months: int) -> DataFrame:
    start_date = add_months(col("fetched_at").cast("date"), -months)
    recent_bars = valid_daily_bars.filter(col("trade_date") >= start_date)
    return recent_bars.select(*DAILY_BARS.columns, *_FETCH_ORDER)
