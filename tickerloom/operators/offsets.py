"""Detect duplicate and missing offsets in message logs without sorting each partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count_if,
    explode,
    lit,
    shiftleft,
    shiftright,
    when,
)


def audit_offsets(messages: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Summarize messages, redeliveries, offset range, missing offsets and gaps per log partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. A contiguous run starts at each set
    bit whose preceding bit is unset; each bitmap's top bit is carried into the next for this check.
    """
    offset = col("msg_offset")
    is_carry = col("carried")
    bits = col("bits")
    bit_index = offset.bitwiseAND(63).cast("int")
    carry_flags = when(bit_index == 63, lit([False, True])).otherwise(lit([False]))
    mask = when(is_carry, 0).otherwise(
        call_function("shiftleft", lit(1).cast("long"), bit_index)
    )
    bitmaps = (
        messages.withColumn("carried", explode(carry_flags))
        .groupBy(*partition_cols, shiftright(offset, 6) + is_carry.cast("int"))
        .agg(
            bit_or(mask).alias("bits"),
            F.max(is_carry.cast("long")).alias("carry"),
            count_if(~is_carry).alias("rows"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    run_starts = bits.bitwiseAND(
        bitwise_not(shiftleft(bits, 1).bitwiseOR(col("carry")))
    )
    distinct_count = F.sum(bit_count(bits))
    first_offset = F.min("first_offset")
    last_offset = F.max("last_offset")
    return bitmaps.groupBy(*partition_cols).agg(
        distinct_count.alias("messages"),
        (F.sum("rows") - distinct_count).alias("redelivered"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - (distinct_count - 1)).alias("missing_offsets"),
        (F.sum(bit_count(run_starts)) - 1).alias("gaps"),
        F.max("last_logged_at").alias("last_logged_at"),
    )
