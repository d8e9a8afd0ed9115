"""Monitoring tables for quote stream health: outages, duplicates and corrections.

Both tables keep one summary per symbol and day. Each batch recomputes only the affected days,
resuming from the preceding day's cumulative summary.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnull,
    lag,
    last,
    lit,
    struct,
    when,
)

from tickerloom.functions.times import minutes, seconds_between
from tickerloom.market.intraday import quote_date
from tickerloom.operators.series import apply_rolling_window
from tickerloom.schemas import MESSAGE_ID, OHLCV, QUOTES, TIME, Dataset, to_ddl
from tickerloom.session import materialize
from tickerloom.streaming.days import (
    QUOTED_DAYS,
    SYMBOL_DAY,
    define_daily_summary_dataset,
    get_days_to_recompute,
    update_running_totals,
)
from tickerloom.streaming.quotes import STORED_QUOTES, QuoteBatch, QuoteTable
from tickerloom.streaming.runner import collect_distinct_dates

SESSION_GAP_MINUTES = 5
LATE_AFTER_MINUTES = 5

_SEGMENT_COLUMNS = {
    "first_ts": TIME,
    "last_ts": TIME,
    "bars": "bigint",
    "gap_seconds": "bigint",
}
_COUNT_COLUMNS = dict.fromkeys(
    ("messages", "bars", "repeats", "corrections", "late_bars"), "bigint"
)

# ``own`` holds the day's session segments; ``so_far`` holds the session open at the end of the day.
_DAILY_SEGMENTS = define_daily_summary_dataset(
    "quote_session_days", f"array<struct<{to_ddl(_SEGMENT_COLUMNS)}>>"
)
_SESSIONS = Dataset(
    "quote_sessions",
    {"symbol": "string", **_SEGMENT_COLUMNS},
    key=("symbol", "first_ts"),
    bookkeeping={"quote_date": "date"},
    day_of="quote_date",
)
_ARRIVALS = Dataset(
    "quote_arrivals",
    {"symbol": "string", "ts": TIME, **MESSAGE_ID, "logged_at": TIME, **OHLCV},
    key=("symbol", "ts", *MESSAGE_ID),
    day_of="ts",
)
_DAILY_COUNTS = define_daily_summary_dataset(
    "quote_correction_days", f"struct<{to_ddl(_COUNT_COLUMNS)}>"
)
_CORRECTIONS = Dataset(
    "quote_corrections", {"symbol": "string", **_COUNT_COLUMNS}, key=("symbol",)
)


def _sessionize(segments: DataFrame, *keys: str) -> DataFrame:
    """Sessionize segments by ``keys``, adding a ``session`` struct of running session totals."""
    window = Window.partitionBy(*keys).orderBy("first_ts")
    start = col("first_ts")
    previous_end = lag("last_ts").over(window)
    is_new_session = coalesce(
        start > previous_end + minutes(SESSION_GAP_MINUTES), lit(True)
    )
    session_start = struct(
        start,
        (col("bars_so_far") - col("bars")).alias("bars_before"),
        coalesce(seconds_between(previous_end, start), "gap_seconds").alias(
            "gap_seconds"
        ),
    )
    bars = (col("bars_so_far") - col("opened.bars_before")).alias("bars")
    return (
        segments.withColumn("bars_so_far", F.sum("bars").over(window))
        .withColumn("opening", when(is_new_session, session_start))
        .withColumn("opened", last("opening", ignorenulls=True).over(window))
        .withColumn(
            "session", struct("opened.first_ts", "last_ts", bars, "opened.gap_seconds")
        )
    )


def _finalize_sessions(segments: DataFrame) -> DataFrame:
    """Return each ``session`` as of its last segment, along with its start date."""
    by_start = segments.groupBy("symbol", col("session.first_ts").alias("ts"))
    return by_start.agg(F.max("session").alias("session")).select(
        "symbol", quote_date(), "session"
    )


def _update_sessions(batch: QuoteBatch) -> None:
    """Sessionize each affected day, then merge the segments across day boundaries.

    Timestamps have one-second precision, which bounds the number of quotes per day. A late quote
    can merge two sessions, so obsolete sessions are deleted.
    """
    quotes = batch.of_touched_periods(QUOTES, quote_date()).selectExpr(
        *SYMBOL_DAY,
        "ts AS first_ts",
        "ts AS last_ts",
        "1 AS bars",
        "bigint(NULL) AS gap_seconds",
    )
    by_day = _finalize_sessions(_sessionize(quotes, *SYMBOL_DAY)).groupBy(*SYMBOL_DAY)
    days = get_days_to_recompute(
        batch, _DAILY_SEGMENTS, by_day.agg(collect_list("session").alias("own"))
    )
    segments = days.select(*SYMBOL_DAY, "carried", inline("own"))
    segments = materialize(_sessionize(segments, "symbol"))
    recomputed = segments.filter(~col("carried"))
    batch.target(_DAILY_SEGMENTS).upsert(
        recomputed.groupBy(*SYMBOL_DAY).agg(
            collect_list(struct(*_SEGMENT_COLUMNS)).alias("own"),
            array(F.max("session")).alias("so_far"),
        )
    )
    batch.target(_SESSIONS).replace_groups(
        recomputed.select(*SYMBOL_DAY).distinct(),
        _finalize_sessions(segments).select(*SYMBOL_DAY, "session.*"),
        collect_distinct_dates(recomputed, col("quote_date")),
    )


def _update_corrections(batch: QuoteBatch) -> None:
    """Update correction counts. Keep all versions, as a late one changes the next one's lag."""

    def with_previous(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", lag(struct(*OHLCV)).over(window))

    batch.target(_ARRIVALS).upsert(batch.quotes.select(*_ARRIVALS.columns).distinct())
    arrivals = batch.of_touched_periods(_ARRIVALS, quote_date())
    is_first = isnull("previous")
    is_duplicate = struct(*OHLCV) == col("previous")
    is_late = col("logged_at") > col("ts") + minutes(LATE_AFTER_MINUTES)
    counts = (
        apply_rolling_window(
            arrivals, QUOTES.key, ["logged_at", *MESSAGE_ID], 1, with_previous
        )
        .groupBy(*SYMBOL_DAY)
        .agg(
            count("*").alias("messages"),
            count_if(is_first).alias("bars"),
            count_if(is_duplicate).alias("repeats"),
            count_if(~is_duplicate).alias("corrections"),
            count_if(is_first & is_late).alias("late_bars"),
        )
    )
    batch.target(_CORRECTIONS).upsert(
        update_running_totals(batch, _DAILY_COUNTS, counts)
    )


QUOTE_SESSIONS = QuoteTable(
    _SESSIONS,
    _update_sessions,
    built_from=(STORED_QUOTES, QUOTED_DAYS),
    state=(_DAILY_SEGMENTS,),
)
QUOTE_CORRECTIONS = QuoteTable(
    _CORRECTIONS,
    _update_corrections,
    built_from=(QUOTED_DAYS,),
    state=(_ARRIVALS, _DAILY_COUNTS),
)
