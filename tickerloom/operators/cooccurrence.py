"""Co-occurrence statistics for item sets, without enumerating every pair in every set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickerloom.operators.keyed import with_membership_flag
from tickerloom.session import materialize

_STEPS_PER_CHECKPOINT = 5


def build_set_memberships(
    df: DataFrame, items: Column, timestamp_column: str
) -> DataFrame:
    """Return one row per ``item`` of each distinct set of ``items``, which must be duplicate-free.

    Identical sets are merged, with their count as ``weight`` and latest timestamp as ``seen``.
    """
    sets = (
        df.groupBy(sort_array(items).alias("items"))
        .agg(count("*").alias("weight"), F.max(timestamp_column).alias("seen"))
        .withColumns({"set_id": monotonically_increasing_id(), "size": size("items")})
    )
    return materialize(sets.withColumn("item", explode("items")).drop("items"))


def count_frequent_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``item < partner`` that co-occur at least twice, with count and last-seen time.

    Such a pair must also occur outside the item's largest set of weight 1. That set is therefore
    only used for lookups and never expanded into pairs, so a single huge set generates none.
    """
    pairs = (
        _get_partners_outside_largest_set(
            memberships, _get_largest_sets(memberships.filter(col("weight") == 1))
        )
        .filter(col("item") < col("partner"))
        .groupBy("item", "partner", "home_id", "home_seen")
        .agg(F.sum("weight").alias("weight"), F.max("seen").alias("seen"))
    )
    in_largest_set = col("at_home")
    return (
        with_membership_flag(pairs, "at_home", _get_set_members(memberships))
        .select(
            "item",
            "partner",
            (col("weight") + in_largest_set.cast("int")).alias("weight"),
            greatest("seen", when(in_largest_set, col("home_seen"))).alias("seen"),
        )
        .filter(col("weight") >= 2)
    )


def count_distinct_partners(memberships: DataFrame) -> DataFrame:
    """Count each item's distinct ``partners``: those in its largest set plus those outside it."""
    largest_sets = _get_largest_sets(memberships)
    outside_counts = (
        _get_partners_outside_largest_set(memberships, largest_sets)
        .select("item", "partner", "home_id")
        .distinct()
        .join(_get_set_members(memberships), ["home_id", "partner"], "left_anti")
        .groupBy("item")
        .count()
    )
    partner_count = col("home_size") - 1 + zeroifnull("count")
    return largest_sets.join(outside_counts, "item", "left").select(
        "item", partner_count.alias("partners")
    )


def compute_page_rank(
    memberships: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each item's PageRank ``score``, weighting edges by the number of shared sets.

    Scores propagate from items to their sets and back, so an iteration scales with memberships
    rather than pairs. Isolated items all have the same score, which is tracked as a scalar.
    """
    weight = col("weight")
    items = materialize(
        memberships.groupBy("item")
        .agg(
            F.sum(weight * (col("size") - 1)).alias("strength"),
            F.sum(when(col("size") > 1, weight)).alias("shared"),
        )
        .withColumn("own_id", -1 - monotonically_increasing_id())
    )
    is_isolated = col("strength") == 0
    num_items, num_isolated = items.agg(
        greatest(count("*"), lit(1)), count_if(is_isolated)
    ).first()
    connected_items = items.filter(~is_isolated)
    # Sets feed an item's contribution back to it; a negative-weight singleton set cancels that.
    edges = materialize(
        memberships.filter(col("size") > 1)
        .join(connected_items, "item")
        .select("item", "set_id", (weight / col("strength")).alias("share"))
        .union(
            connected_items.select("item", "own_id", -col("shared") / col("strength"))
        )
    )
    base_score = 1 / num_items
    scores = connected_items.select("item", lit(base_score).alias("score"))
    for iteration in range(1, iterations + 1):
        base_score = (1 - damping + damping * num_isolated * base_score) / num_items
        set_scores = (
            edges.join(scores, "item")
            .groupBy("set_id")
            .agg(F.sum(col("score") * col("share")).alias("pooled"))
        )
        scores = (
            edges.join(set_scores, "set_id")
            .groupBy("item")
            .agg((base_score + damping * F.sum("pooled")).alias("score"))
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.union(items.filter(is_isolated).select("item", lit(base_score)))


def _get_largest_sets(memberships: DataFrame) -> DataFrame:
    """Return the largest set containing each item."""
    largest = memberships.groupBy("item").agg(
        F.max(struct("size", "set_id", "seen")).alias("home")
    )
    return largest.select("item", "home.*").toDF(
        "item", "home_size", "home_id", "home_seen"
    )


def _get_set_members(memberships: DataFrame) -> DataFrame:
    return memberships.select(
        col("set_id").alias("home_id"), col("item").alias("partner")
    )


def _get_partners_outside_largest_set(
    memberships: DataFrame, largest_sets: DataFrame
) -> DataFrame:
    other_sets = memberships.join(largest_sets, "item", "left").filter(
        ~col("set_id").eqNullSafe(col("home_id"))
    )
    return other_sets.join(
        memberships.select("set_id", col("item").alias("partner")), "set_id"
    )
