"""Peer correlation, clustering and similarity search on daily returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    unix_date,
    zeroifnull,
)

from tickerloom.market.measures import daily_returns
from tickerloom.operators.components import connected_components
from tickerloom.operators.correlation import find_top_correlations, find_spanning_edges
from tickerloom.operators.neighbours import find_nearest_neighbours

PEER_GROUP = ("exchange", "industry")
MIN_COMMON_DAYS = 30


def find_closest_peers(
    daily_bars: DataFrame, assets: DataFrame, top_n: int = 5
) -> DataFrame:
    """Find each asset's most correlated peers within the same exchange and industry."""
    top_peers = find_top_correlations(
        _build_peer_series(daily_bars, assets), PEER_GROUP, top_n, MIN_COMMON_DAYS
    )
    return top_peers.select(
        col("id").alias("symbol"),
        col("partner").alias("peer"),
        "position",
        col("overlap").alias("common_days"),
        "correlation",
    )


def cluster_peers(
    daily_bars: DataFrame, assets: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Cluster assets into connected components of peers with correlation at least ``threshold``."""
    edges = find_spanning_edges(
        _build_peer_series(daily_bars, assets), PEER_GROUP, threshold, MIN_COMMON_DAYS
    )
    components = connected_components(edges).toDF("symbol", "cluster_id")
    non_root_counts = components.groupBy("cluster_id").count()
    return (
        assets.join(components, "symbol", "left")
        .select("symbol", coalesce("cluster_id", "symbol").alias("cluster_id"))
        .join(non_root_counts, "cluster_id", "left")
        .select("symbol", "cluster_id", (zeroifnull("count") + 1).alias("cluster_size"))
    )


def find_similar_symbols(
    daily_bars: DataFrame,
    top_n: int = 5,
    lookback_days: int = 30,
    min_nonzero_returns: int = 10,
) -> DataFrame:
    """Find each symbol's market-wide nearest neighbours by cosine similarity of recent returns."""
    age_days = datediff(daily_bars.select(F.max("trade_date")).scalar(), "trade_date")
    daily_return = col("log_return")
    unit_vector = transform(
        sequence(lit(0), lit(lookback_days - 1)),
        lambda day: zeroifnull(try_element_at("moves", day)) / col("length"),
    )
    return_vectors = (
        daily_returns(daily_bars)
        .withColumn("age", age_days)
        .filter((col("age") < lookback_days) & (daily_return != 0))
        .groupBy(col("symbol").alias("id"))
        .agg(
            map_from_entries(collect_list(struct("age", daily_return))).alias("moves"),
            sqrt(F.sum(daily_return * daily_return)).alias("length"),
        )
        .filter(size("moves") >= min_nonzero_returns)
        .select("id", unit_vector.alias("vector"))
    )
    neighbours = find_nearest_neighbours(return_vectors, top_n)
    return neighbours.select(
        col("id").alias("symbol"), "position", "neighbour", "similarity"
    )


def _build_peer_series(daily_bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Collect returns (at most one per day) for each asset with a peer group and enough history."""
    eligible_assets = assets.filter((col("exchange") != "") & (col("industry") != ""))
    point = struct(
        unix_date("trade_date").alias("step"), col("log_return").alias("value")
    )
    return (
        daily_returns(daily_bars)
        .filter(isnotnull("log_return"))
        .groupBy("symbol")
        .agg(collect_list(point).alias("points"), count("*").alias("days"))
        .filter(col("days") >= MIN_COMMON_DAYS)
        .join(eligible_assets, "symbol")
        .select(*PEER_GROUP, col("symbol").alias("id"), "points")
    )
