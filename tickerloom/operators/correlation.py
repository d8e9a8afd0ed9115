"""Exact pairwise correlations within groups of series, reduced in each task before the shuffle.

Each group is split into tiles of a few hundred series. Each tile pair is one set of matrix
products, so a large group is spread over many tasks and no task holds more than two tiles.

The input has one row per series: the group columns, ``id``, and ``points``, an array of structs
with an integer ``step`` and a double ``value``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickerloom.operators.keyed import top_n_per_key
from tickerloom.session import get_shuffle_partitions

SERIES_PER_TILE = 512

# Correlations are rounded to six decimal places and represented as scaled integers.
_CORRELATION_SCALE = 1_000_000
_UNDEFINED_CORRELATION = -2 * _CORRELATION_SCALE
# Relative tolerance below which differences in values or variances are floating-point noise.
_EPSILON = 1e-12


def find_top_correlations(
    series: DataFrame,
    group_keys: Sequence[str],
    k: int,
    min_overlap: int,
    tile_size: int = SERIES_PER_TILE,
) -> DataFrame:
    """Return each series' ``k`` most correlated partners, with ``overlap`` and ``position``."""

    def find_tile_top_k(table: pa.Table) -> pa.Table:
        ids, overlap, scaled_corr = _compute_correlation_matrix(table, min_overlap)
        top_idx = np.argsort(-scaled_corr, axis=1, kind="stable")[:, :k]
        series_idx, rank = np.nonzero(
            np.take_along_axis(scaled_corr, top_idx, axis=1) != _UNDEFINED_CORRELATION
        )
        partner_idx = top_idx[series_idx, rank]
        return pa.table(
            {
                "id": ids.take(series_idx),
                "partner": ids.take(partner_idx),
                "overlap": overlap[series_idx, partner_idx],
                "millionths": scaled_corr[series_idx, partner_idx],
            }
        )

    schema = "id string, partner string, overlap bigint, millionths bigint"
    candidates = group_by_tile_pair(series, group_keys, tile_size).applyInArrow(
        find_tile_top_k, schema
    )
    ranked = top_n_per_key(candidates, ["id"], [desc("millionths"), "partner"], k)
    correlation = (col("millionths").cast("decimal(7,0)") / _CORRELATION_SCALE).cast(
        "decimal(7,6)"
    )
    return ranked.withColumn("correlation", correlation).drop("millionths")


def find_spanning_edges(
    series: DataFrame,
    group_keys: Sequence[str],
    threshold: float,
    min_overlap: int,
    tile_size: int = SERIES_PER_TILE,
) -> DataFrame:
    """Return sparse edges with the same components as the ``correlation >= threshold`` graph."""

    def find_tile_edges(table: pa.Table) -> pa.Table:
        ids, _, scaled_corr = _compute_correlation_matrix(table, min_overlap)
        roots = _find_component_roots(
            scaled_corr >= round(threshold * _CORRELATION_SCALE)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table(
            {"id": ids.take(non_roots), "partner": ids.take(roots[non_roots])}
        )

    return group_by_tile_pair(series, group_keys, tile_size).applyInArrow(
        find_tile_edges, "id string, partner string"
    )


def group_by_tile_pair(
    series: DataFrame, group_keys: Sequence[str], tile_size: int = SERIES_PER_TILE
) -> GroupedData:
    """Replicate each series to every tile pair ``low <= high`` it belongs to and group by pair."""
    tile_counts = series.groupBy(*group_keys).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    pair_keys = [*group_keys, "low", "high"]
    return (
        series.join(tile_counts, list(group_keys))
        .withColumn("tile", pmod(xxhash64("id"), "tiles"))
        .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .select(*pair_keys, "tile", "id", "points")
        # Without this, Spark reuses the join's partitioning and runs a whole group in one task.
        .repartition(get_shuffle_partitions(series.sparkSession), *pair_keys)
        .groupBy(*pair_keys)
    )


def _compute_correlation_matrix(
    table: pa.Table, min_overlap: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return the sorted ids and symmetric overlap and correlation matrices for a tile pair."""
    table = table.sort_by("id")
    values, mask = _to_dense_matrices(table["points"].combine_chunks())
    low, high = (
        np.flatnonzero(pc.equal(table["tile"], table[side])) for side in ("low", "high")
    )
    x = values[low]
    has_x = mask[low]
    y = values[high].T
    has_y = mask[high].T
    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = n * (x**2 @ has_y)
    squares_y = n * (has_x @ y**2)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    is_defined = (
        (n >= min_overlap)
        & (scaled_var_x > _EPSILON * squares_x)
        & (scaled_var_y > _EPSILON * squares_y)
    )
    if table["low"][0] == table["high"][0]:
        is_defined = np.triu(is_defined, 1)
    pearson = (n * (x @ y) - sum_x * sum_y) / np.sqrt(
        np.where(is_defined, scaled_var_x * scaled_var_y, 1)
    )
    scaled_corr = np.trunc(pearson * _CORRELATION_SCALE + np.copysign(0.5, pearson))

    def to_symmetric(block: np.ndarray, fill_value: int) -> np.ndarray:
        matrix = np.full((len(table), len(table)), fill_value, dtype=np.int64)
        matrix[np.ix_(low, high)] = np.where(is_defined, block, fill_value)
        return np.maximum(matrix, matrix.T)

    return (
        table["id"],
        to_symmetric(n, 0),
        to_symmetric(scaled_corr, _UNDEFINED_CORRELATION),
    )


def _to_dense_matrices(points: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a series-by-step matrix of median-centred values and its validity mask."""
    flat = points.flatten()
    steps, step_idx = np.unique(flat.field("step").to_numpy(), return_inverse=True)
    values = np.full((len(points), len(steps)), np.nan)
    values[pc.list_parent_indices(points).to_numpy(), step_idx] = flat.field(
        "value"
    ).to_numpy()
    centred = values - np.nanmedian(values, axis=1, keepdims=True)
    exceeds_tolerance = np.abs(centred) > _EPSILON * np.abs(values)
    return np.where(exceeds_tolerance, centred, 0.0), np.isfinite(values).astype(float)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for start in np.flatnonzero(unvisited):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = start, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
