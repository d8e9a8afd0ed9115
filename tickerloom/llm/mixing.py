"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. A source that would need more
than ``max_epochs`` repetitions is capped, and its excess is redistributed to the others. Each
document is emitted once per full epoch of its source. For the fractional epoch, documents are
sampled in a seeded order until the target is met, so a source misses it by at most half a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from tickerloom.llm.columns import (
    hash_to_uniform,
    temp_column_name,
    text_or_empty,
    word_count,
)
from tickerloom.llm.staging import materialize

# Number of range buckets over a source's seeded order, so that no task sorts a whole source.
_SLICES = 1024


@dataclass(frozen=True)
class MixConfig:
    """The budget as a multiple of the corpus word count, the per-source epoch cap and the seed."""

    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def position(self) -> Column:
        """Return a document's position in the seeded sampling order, from 0 to 1."""
        return hash_to_uniform(lit(self.seed), "doc_id", text_or_empty())


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources in code-point order, nulls last."""
    order = col("source").asc_nulls_last()
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(partitioned.withColumn("part", spark_partition_id()))
    partition_counts = sources.groupBy("part").count()
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = lit([float(value) for value in pattern])[rank % len(pattern)]
    ranked = sources.join(
        partition_counts.select("part", partition_offset.alias("earlier")), "part"
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes and targets are word counts. ``weights`` has the columns ``source`` and ``weight``;
    weights are summed per source, and sources without a positive weight get no copies. Null is
    treated as a regular source. Null or empty texts have size 0, and sources of size 0 get no
    copies. If all sources are capped, some budget goes unused. Rows with the same id and text tie
    in the seeded order and are sampled together. The result does not depend on the partitioning.
    """
    sizes = materialize(_sizes(docs, config))
    planned = _join_quotas(sizes, _compute_quotas(sizes, weights, config), "quota")
    copies = _copy_count(col("quota"), col("position")).alias("copies")
    return planned.select(
        "doc_id", "source", "size", "quota.source_size", "quota.target", copies
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by its copy count from ``plan_mix``."""
    quota_col = temp_column_name()
    repeat_col = temp_column_name()
    planned = _join_quotas(
        docs,
        _compute_quotas(materialize(_sizes(docs, config)), weights, config),
        quota_col,
    )
    repeats = array_repeat(lit(0), _copy_count(col(quota_col), config.position()))
    return planned.withColumn(repeat_col, explode(repeats)).drop(quota_col, repeat_col)


def allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to rows with a ``source_size`` and a ``weight``.

    The water-filling level, in words per unit of weight, rises until no more sources are capped.
    Each iteration collects one aggregate row to the driver, regardless of the number of sources.
    """
    cap = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    level, num_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        capped_total = F.sum(when(is_capped, cap).otherwise(0))
        totals = sources.agg(
            count_if(is_capped).alias("clamped"),
            (config.budget * F.sum("source_size") - capped_total).alias("rest"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.clamped == num_capped or not totals.open_weight:
            return sources.withColumn("target", least(cap, level * weight))
        level = max(level, totals.rest / totals.open_weight)
        num_capped = totals.clamped


def _source_key() -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return struct(col("source").alias("name"))


def _sizes(docs: DataFrame, config: MixConfig) -> DataFrame:
    size = word_count(text_or_empty()).alias("size")
    return docs.select("doc_id", "source", size, config.position().alias("position"))


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's target, number of full ``epochs`` and fractional-epoch ``cutoff``."""
    sliced = sizes.withColumns(
        {"key": _source_key(), "slice": floor(sizes.position * _SLICES)}
    )
    slice_sizes = materialize(
        sliced.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    )
    source_sizes = slice_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = source_sizes.join(source_weights, "key", "left")
    sources = sources.withColumn("weight", greatest("weight", lit(0.0)))
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = allocate_targets(materialize(sources), config).withColumn(
        "epochs", epochs
    )

    remaining_words = col("target") - col("epochs") * col("source_size")
    preceding_words = F.sum("size").over(
        Window.partitionBy("key").orderBy("slice")
    ) - col("size")
    boundary_slices = (
        slice_sizes.join(targets, "key")
        .withColumn("lacking", remaining_words - preceding_words)
        .filter((col("lacking") > 0) & (col("lacking") <= col("size")))
        .select("key", "slice", "lacking")
    )
    return materialize(
        targets.join(_compute_cutoffs(sliced, boundary_slices), "key", "left")
    )


def _compute_cutoffs(sliced: DataFrame, boundary_slices: DataFrame) -> DataFrame:
    """Find each source's cutoff position within the slice where its fractional epoch ends."""
    positions = sliced.join(boundary_slices, ["key", "slice"]).groupBy(
        "key", "slice", "lacking", "position"
    )
    positions = positions.agg(F.sum("size").alias("size"))
    midpoint = (
        F.sum("size").over(Window.partitionBy("key").orderBy("position"))
        - col("size") / 2
    )
    excluded_position = when(midpoint >= col("lacking"), col("position"))
    cutoffs = positions.select(
        "key", coalesce(excluded_position, (col("slice") + 1) / _SLICES).alias("at")
    )
    return cutoffs.groupBy("key").agg(F.min("at").alias("cutoff"))


def _join_quotas(df: DataFrame, quotas: DataFrame, quota_col: str) -> DataFrame:
    quota_structs = quotas.select(struct("*").alias(quota_col))
    return df.join(quota_structs, _source_key() == col(quota_col)["key"], "left")


def _copy_count(quota: Column, position: Column) -> Column:
    extra_copy = when(position < quota["cutoff"], 1).otherwise(0)
    return (quota["epochs"] + extra_copy).cast("int")
