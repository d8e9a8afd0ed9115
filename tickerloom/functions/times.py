"""UTC timestamp parsing and arithmetic, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    expr,
    get,
    hour,
    lit,
    lpad,
    minute,
    overlay,
    split,
    when,
)

from tickerloom.schemas import TIME

_ISO_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)

# Day and month abbreviations used in RFC 2822 dates.
_WEEKDAYS = "Mon Tue Wed Thu Fri Sat Sun".split()
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_RFC_2822_PATTERN = (
    rf"\A({'|'.join(_WEEKDAYS)}), \d\d? ({'|'.join(_MONTHS)}) "
    r"\d{4} \d\d:\d\d:\d\d (GMT|[+-]\d{4})\z"
)


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return expr("INTERVAL 1 MINUTE") * count


def _parse_local_time(text: Column) -> Column:
    return when(text.rlike(_ISO_TIME_PATTERN), text.substr(1, 19).try_cast(TIME))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC; return null if it is invalid.

    Accepts ``yyyy-MM-ddTHH:mm:ss`` with an optional ``Z``, ``+HH:MM`` or ``-HH:MM`` suffix.
    """
    offset_minutes = text.substr(21, 2).try_cast("int") * 60 + text.substr(
        24, 2
    ).try_cast("int")
    sign = text.substr(20, 1)
    signed_offset = (
        when(sign == "+", offset_minutes)
        .when(sign == "-", -offset_minutes)
        .otherwise(0)
    )
    return _parse_local_time(text) - minutes(signed_offset)


def parse_local_date(text: Column) -> Column:
    """Return the local date of a valid ISO timestamp, which may differ from its UTC date."""
    return _parse_local_time(text).cast("date")


def parse_feed_time(text: Column) -> Column:
    """Parse an ISO 8601 or RFC 2822 (``Fri, 28 Mar 2025 09:05:00 +0100``) timestamp to UTC."""
    tokens = split(text, " ")
    day, month, year, time_of_day, zone = (get(tokens, index) for index in range(1, 6))
    month_number = array_position(lit(_MONTHS), month).cast("string")
    iso_text = concat(
        concat_ws("-", year, lpad(month_number, 2, "0"), lpad(day, 2, "0")),
        lit("T"),
        time_of_day,
        when(zone == "GMT", "Z").otherwise(overlay(zone, lit(":"), 4, 0)),
    )
    return parse_iso_time(when(text.rlike(_RFC_2822_PATTERN), iso_text).otherwise(text))


def format_iso_time(timestamp: Column) -> Column:
    """Format a UTC timestamp as ``yyyy-MM-ddTHH:mm:ss+00:00``, dropping fractional seconds."""
    return concat(
        overlay(timestamp.cast("string").substr(1, 19), lit("T"), 11), lit("+00:00")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def floor_time(timestamp: Column, step_minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``step_minutes`` since midnight."""
    minute_of_day = hour(timestamp) * 60 + minute(timestamp)
    return timestamp.cast("date").cast(TIME) + minutes(
        minute_of_day - minute_of_day % step_minutes
    )


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it is stable across task retries."""
    return lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(TIME)
