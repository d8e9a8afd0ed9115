"""Global row numbering without a single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from tickerloom.session import materialize

# monotonically_increasing_id() puts the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number in the given order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    row counts are collected to the driver, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[partition_id]
    return numbered.withColumn(output_col, offset + col(output_col) % 2**_ROW_BITS)
