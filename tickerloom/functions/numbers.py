"""Casts to the storage types, and arithmetic that returns null instead of failing."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    log,
    nullifzero,
    rint,
    signum,
    try_divide,
    when,
)

from tickerloom.schemas import PRICE, RATE

# Smallest increments of the PRICE and RATE decimal types.
_TICK_SIZE = Decimal("0.0001")
_RATE_STEP = Decimal("0.00000001")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite doubles with null."""
    return when(F.abs(number) < float("inf"), number)


def to_price(number: Column) -> Column:
    """Cast a number to ``PRICE``, rounding half away from zero; return null on overflow."""
    return number.try_cast(PRICE)


def to_volume(number: Column) -> Column:
    """Truncate a double to a bigint volume; return null on overflow."""
    # A plain cast would clamp 2^63 to 2^63 - 1.
    return when(number < 2.0**63, number.try_cast("bigint"))


def to_rate(number: Column) -> Column:
    """Convert a return or volatility to ``RATE``, rounding half away from zero."""
    # A direct cast converts each double to a string first, which is several times slower.
    unscaled_value = (number * float(1 / _RATE_STEP) + signum(number) / 2).cast(
        "bigint"
    )
    return (unscaled_value * _RATE_STEP).cast(RATE)


def to_ticks(price: Column) -> Column:
    """Convert a price to integer ticks, which are as exact as decimals and much faster to sum."""
    return rint(price.cast("double") * float(1 / _TICK_SIZE)).cast("bigint")


def mean_price(total_ticks: Column, count: Column) -> Column:
    """Return the mean price, rounded half away from zero, or null if ``count`` is zero."""
    rounding_offset = when(total_ticks < 0, -count).otherwise(count)
    return (
        truncating_divide(2 * total_ticks + rounding_offset, 2 * count) * _TICK_SIZE
    ).cast(PRICE)


def mean_volume(total: Column, count: Column) -> Column:
    """Return the truncated mean volume from a decimal sum, or null if ``count`` is zero."""
    # Decimal division is slow, so use it only for sums that overflow bigint.
    return coalesce(
        truncating_divide(total.try_cast("bigint"), count),
        truncating_divide(total, count),
    )


def log_return(close: Column, previous_close: Column) -> Column:
    """Return ln(close / previous_close), or null if the ratio is undefined or not positive."""
    return log(try_divide(close.cast("double"), previous_close.cast("double")))


def simple_return(close: Column, previous_close: Column) -> Column:
    """Return the fractional change from ``previous_close`` to ``close``."""
    return try_divide(
        (close - previous_close).cast("double"), previous_close.cast("double")
    )


def truncating_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact quotient truncated toward zero, or null if the divisor is zero."""
    return call_function("div", dividend, nullifzero(lit(divisor)))
