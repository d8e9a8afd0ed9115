"""Skew-aware window operations for groups that may be too large for a single task.

Regular keys use a standard window. Rows of the few hot keys are numbered by a distributed sort and
split into blocks of consecutive rows, each with the context it needs from preceding blocks.
Both paths produce exact results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    last,
    max_by,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tickerloom.functions.numbers import truncating_divide
from tickerloom.operators.ordering import with_position
from tickerloom.session import get_shuffle_partitions

BLOCK_ROWS_SETTING = "spark.tickerloom.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# Approximate number of rows sampled per block when estimating group sizes.
_SAMPLES_PER_BLOCK = 200

Order = Sequence[Column | str]


def apply_rolling_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply a window ``transform`` that reads at most ``lookback`` preceding rows in each group."""
    regular_df, hot_df = _split_hot_groups(df, keys, order)
    if hot_df is None:
        return transform(df, Window.partitionBy(*keys).orderBy(*order))
    block_size = max(_get_block_rows(df), lookback)
    block_id = truncating_divide(col("_position"), block_size)
    target_blocks = sequence(
        block_id, truncating_divide(col("_position") + lookback, block_size)
    )
    blocks = regular_df.unionByName(
        hot_df.withColumn("_block", explode(target_blocks)), allowMissingColumns=True
    )
    windowed = transform(blocks, Window.partitionBy(*keys, "_block").orderBy(*order))
    return windowed.filter(block_id.eqNullSafe(col("_block"))).drop(
        "_block", "_position"
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    regular_df, hot_df = _split_hot_groups(df, keys, order)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    numbered = regular_df.withColumn(output_col, row_number.cast("bigint"))
    if hot_df is None:
        return numbered
    offsets = hot_df.groupBy(*keys).agg(F.min("_position").alias("_start"))
    hot_df = hot_df.join(offsets, list(keys)).withColumn(
        output_col, col("_position") - col("_start") + 1
    )
    return numbered.unionByName(hot_df.drop("_position", "_start"))


def median_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of non-null values per key by rank, without buffering the group."""
    values = df.filter(isnotnull(value_col)).select(*keys, value_col)
    sizes = values.groupBy(*keys).agg(count("*").alias("_size"))
    # The tiebreaker lets a long run of equal values be split across range partitions.
    values = values.withColumn("_tie", spark_partition_id())
    ranked = with_row_number(values, keys, [value_col, "_tie"], "_rank").join(
        sizes, list(keys)
    )
    median_rows = ranked.filter(F.abs(2 * col("_rank") - col("_size") - 1) <= 1)
    return median_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))


def forward_fill(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str
) -> DataFrame:
    """Fill nulls in a column with the group's last non-null value, with unbounded lookback."""
    regular_df, hot_df = _split_hot_groups(df, keys, order)
    filled = regular_df.withColumn(value_col, _last_non_null(value_col, keys, order))
    if hot_df is None:
        return filled
    block_keys = [*keys, "_block"]
    hot_df = hot_df.withColumn(
        "_block", truncating_divide(col("_position"), _get_block_rows(df))
    )
    carry_values = (
        hot_df.groupBy(*block_keys)
        .agg(
            max_by(value_col, when(isnotnull(value_col), col("_position"))).alias(
                "_carried"
            )
        )
        .withColumn("_carried", _last_non_null("_carried", keys, ["_block"], end=-1))
    )
    hot_df = hot_df.join(carry_values, block_keys).withColumn(
        value_col,
        coalesce(_last_non_null(value_col, block_keys, ["_position"]), "_carried"),
    )
    return filled.unionByName(hot_df.drop("_position", "_block", "_carried"))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its time.

    The match is added as a struct. Both sides are unioned into one timeline and forward-filled, so
    each left row matches at most one right row.
    """
    right_struct = struct(*(column for column in right.columns if column not in keys))
    # Right rows have a null tiebreaker, so they sort before left rows with the same timestamp.
    timeline = left.withColumn("_tie", xxhash64(*left.columns)).unionByName(
        right.select(*keys, time_col, right_struct.alias(output_col)),
        allowMissingColumns=True,
    )
    filled = forward_fill(timeline, keys, [time_col, "_tie"], output_col)
    return filled.filter(isnotnull("_tie")).drop("_tie")


def _last_non_null(
    value_col: str, keys: Sequence[str], order: Order, end: int = 0
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    return last(value_col, ignorenulls=True).over(window)


def _get_block_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order: Order
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular rows and hot-key rows with a ``_position`` (None if no key is hot).

    The size estimate only selects a group's execution path. Allowing one hot key per shuffle
    partition bounds the broadcast, and any group past that cap is below the average partition size.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_BLOCK / _get_block_rows(df))
    hot_key_counts = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .count()
        .filter(col("count") > fraction * _get_block_rows(df))
        .orderBy(desc("count"))
        .limit(get_shuffle_partitions(spark))
        .toArrow()
    )
    if hot_key_counts.num_rows == 0:
        return df, None
    key_schema = df.select(*keys).schema
    hot_keys = broadcast(
        spark.createDataFrame(hot_key_counts.select(list(keys)), key_schema)
    )
    hot_df = with_position(
        df.join(hot_keys, list(keys), "left_semi"), [*keys, *order], "_position"
    )
    return df.join(hot_keys, list(keys), "left_anti"), hot_df
