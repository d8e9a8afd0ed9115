"""Serialization, parsing, validation and deduplication of quote messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    upper,
    when,
)

from tickerloom.functions.evaluation import prevent_inlining
from tickerloom.functions.json import (
    as_integer,
    as_number,
    as_string,
    has_value,
    to_json_object,
    with_json_object,
)
from tickerloom.functions.numbers import finite_or_null, to_volume
from tickerloom.functions.times import format_iso_time, parse_iso_time
from tickerloom.market.bars import MINUTE, filter_by_interval
from tickerloom.operators.keyed import latest_per_key, with_membership_flag
from tickerloom.operators.screening import with_reject_reason
from tickerloom.schemas import MESSAGE_ID, OHLCV, PRICE, PRICE_COLUMNS, QUOTES
from tickerloom.sources.topics import log_order

PAYLOAD_KEYS = ("symbol", "timestamp", *OHLCV)
FORMAT_ERRORS = ("malformed", "bad_timestamp", "bad_number")

# Match the standard producer format: fixed key order, strings without escapes, in-range numbers.
_PLAIN_TEXT = r'"([^"\\\x00-\x1f]*+)"'
_PLAIN_PRICE = r"(-?(?:0|[1-9]\d{0,8}+)(?:\.\d{1,20}+)?+)"
_PLAIN_VOLUME = r"(0|[1-9]\d{0,17}+)"
_PLAIN_VALUES = (
    _PLAIN_TEXT,
    _PLAIN_TEXT,
    *[_PLAIN_PRICE] * len(PRICE_COLUMNS),
    _PLAIN_VOLUME,
)
_FAST_PATH_PATTERN = ", ?".join(
    f'"{key}": ?{value}' for key, value in zip(PAYLOAD_KEYS, _PLAIN_VALUES)
)


def last_minute_bars(vendor_bars: DataFrame) -> DataFrame:
    """Return the latest raw minute bar of each fetch, with the symbol upper-cased."""
    bars = (
        filter_by_interval(vendor_bars, MINUTE)
        .withColumn("symbol", upper("symbol"))
        .withColumn("ts", prevent_inlining(parse_iso_time(col("bar_time"))))
        .filter(isnotnull("ts"))
    )
    return latest_per_key(bars, ["symbol", "fetched_at"], ["ts", "bar_id"]).drop("ts")


def last_bar_per_fetch(vendor_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Build a quote and its ``payload`` from each fetch's latest minute bar, for tracked symbols."""
    tracked_bars = last_minute_bars(vendor_bars).join(universe, "symbol", "left_semi")
    quotes = tracked_bars.select(
        "bar_id",
        "symbol",
        "fetched_at",
        col("bar_time").alias("timestamp"),
        *(finite_or_null(col(name)).alias(name) for name in PRICE_COLUMNS),
        to_volume(col("volume")).alias("volume"),
    )
    return quotes.withColumn("payload", to_json_object(*PAYLOAD_KEYS))


def encode_stored_quotes(quotes: DataFrame) -> DataFrame:
    """Cast stored quotes back to the message types and add a JSON ``payload``."""
    return quotes.select(
        "symbol",
        "ts",
        format_iso_time(col("ts")).alias("timestamp"),
        *(col(name).cast("double") for name in PRICE_COLUMNS),
        "volume",
    ).withColumn("payload", to_json_object(*PAYLOAD_KEYS))


def decode(messages: DataFrame) -> DataFrame:
    """Decode message values as sent, for inspection. Unparseable values become null.

    A non-string symbol or timestamp is returned as its JSON text.
    """
    string_fields = from_json("payload", "symbol string, timestamp string")
    display_cols = (
        coalesce(key, when(has_value(_payload_field(key)), string_fields[key])).alias(
            key
        )
        for key in ("symbol", "timestamp")
    )
    return _parse_payload(messages, "double").select(*MESSAGE_ID, *display_cols, *OHLCV)


def validate_format(messages: DataFrame) -> DataFrame:
    """Parse messages into quotes in UTC and storage types, setting ``reason`` on format errors."""
    df = _parse_payload(messages, PRICE).withColumns(
        {"symbol": upper("symbol"), "ts": parse_iso_time(col("timestamp"))}
    )
    df = with_reject_reason(
        df,
        malformed=~col("readable"),
        bad_timestamp=isnull("ts"),
        bad_number=greatest(
            *(isnull(name) & has_value(_payload_field(name)) for name in OHLCV)
        ),
    )
    return df.select(
        *MESSAGE_ID, "logged_at", "symbol", "ts", *OHLCV, "reason", "payload"
    )


def validate_quotes(messages: DataFrame, assets: DataFrame) -> DataFrame:
    """Apply :func:`validate_format` and also reject symbols that are not in ``assets``.

    ``unknown_symbol`` takes precedence over every reason except ``malformed``. Only rejected
    messages keep their ``payload``.
    """
    df = with_membership_flag(
        validate_format(messages), "known", assets.select("symbol")
    )
    format_error = col("reason")
    reason = when(col("known") | (format_error == "malformed"), format_error).otherwise(
        "unknown_symbol"
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("payload", when(isnotnull("reason"), col("payload")))
        .drop("known")
    )


def to_versioned_rows(accepted_quotes: DataFrame) -> DataFrame:
    """Convert accepted messages to rows of the quotes table, versioned by ``arrival`` order."""
    return accepted_quotes.select(
        "symbol",
        "ts",
        *OHLCV,
        col("logged_at").alias("ingested_at"),
        log_order().alias("arrival"),
        lit(True).alias("streamed"),
    )


def combine_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by symbol and time, keeping the latest values and the earliest ``ingested_at``.

    Non-streamed rows have null version columns, which sort first, so messages overwrite their
    values but never their ``ingested_at``. The merge is idempotent and order-independent.
    """
    return (
        versions.groupBy(*QUOTES.key)
        .agg(
            F.max(struct("arrival", *OHLCV)).alias("last"),
            F.min(struct("streamed", "ingested_at")).alias("first"),
        )
        .select(*QUOTES.key, "last.*", "first.*")
    )


def _parse_payload(messages: DataFrame, price_type: str) -> DataFrame:
    """Extract the payload fields (null on a type mismatch) and add a ``readable`` flag.

    Nearly all messages use the standard format, which a single regex parses much faster than a
    strict JSON parser. Only the rest fall back to JSON parsing, into ``object``.
    """
    replacement = '"'.join(
        f"${group_index}" for group_index, _ in enumerate(PAYLOAD_KEYS, 1)
    )
    # Non-standard payloads match the second alternative, which leaves every capture group empty.
    delimited_values = regexp_replace(
        "payload", rf"(?s)\A(?:\{{{_FAST_PATH_PATTERN}\}}\z|.*)", replacement
    )
    df = messages.withColumn("parts", prevent_inlining(split(delimited_values, '"')))
    parts = {key: get("parts", index) for index, key in enumerate(PAYLOAD_KEYS)}
    is_fast_path = length(parts["volume"]) > 0
    df = with_json_object(
        df, "object", when(~is_fast_path, col("payload")), PAYLOAD_KEYS
    )
    field_specs = {
        **{
            key: ("string", as_string(_payload_field(key)))
            for key in ("symbol", "timestamp")
        },
        **{
            key: (price_type, as_number(_payload_field(key), price_type))
            for key in PRICE_COLUMNS
        },
        "volume": ("bigint", as_integer(_payload_field("volume"))),
    }
    values = {
        key: when(is_fast_path, parts[key].try_cast(data_type)).otherwise(fallback)
        for key, (data_type, fallback) in field_specs.items()
    }
    is_readable = when(is_fast_path, True).otherwise(isnotnull("object"))
    return df.withColumns({**values, "readable": is_readable})


def _payload_field(key: str) -> Column:
    return col("object")[key]
