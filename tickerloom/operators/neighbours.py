"""Approximate nearest neighbours by cosine similarity, using an inverted file (IVF) index.

Each vector is assigned to the cell of its nearest centroid and compared only with vectors in the
few nearest cells. The number of cells to probe depends on the data, so it is estimated: an exact
search on a small sample shows how many probes are needed to reach the target recall.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from tickerloom.operators.keyed import top_n_per_key
from tickerloom.session import materialize

# Cell count is this factor times sqrt(points), so a billion points broadcast 63,000 centroids.
_CELL_COUNT_FACTOR = 2
_KMEANS_ITERATIONS = 2
_RECALL_SAMPLE_SIZE = 256
# Approximate limits on the candidates and queries that one task compares within a cell.
_CANDIDATES_PER_TILE = 4096
_QUERIES_PER_TILE = 32_768
_MAX_MATRIX_ENTRIES = 2**22


def find_nearest_neighbours(
    points: DataFrame, k: int, recall: float = 0.92
) -> DataFrame:
    """Return the ``k`` nearest other ids as ``neighbour`` for each ``id`` with a unit ``vector``.

    ``similarity`` is the exact cosine similarity and ``position`` is its rank. ``recall`` is the
    approximate fraction of true nearest neighbours found.
    """
    # Duplicate vectors are interchangeable: query once per distinct vector and index only a few.
    search_k = k + 1
    points = materialize(points)
    candidates = materialize(
        top_n_per_key(points, ["vector"], ["id"], search_k, "copy")
    )
    queries = candidates.filter(col("copy") == 1).select("id", "vector")
    num_queries = queries.count()
    if not num_queries:
        output_schema = "id string, neighbour string, similarity double, position int"
        return points.sparkSession.createDataFrame([], output_schema)
    centroids = _train_centroids(queries, _CELL_COUNT_FACTOR * math.isqrt(num_queries))
    tiles = _assign_tiles(candidates, queries, centroids, search_k, recall)

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        query_idx, candidate_idx, similarity = _top_k_dot_products(
            _to_matrix(tile_queries), _to_matrix(tile_candidates), search_k
        )
        ids = {
            "seeker": tile_queries["id"].take(query_idx),
            "neighbour": tile_candidates["id"].take(candidate_idx),
        }
        return pa.table({**ids, "similarity": similarity})

    query_groups, candidate_groups = (
        _realias_columns(df).groupBy("tile") for df in tiles
    )
    schema = "seeker string, neighbour string, similarity double"
    similarity_order = [desc("similarity"), "neighbour"]
    matches = top_n_per_key(
        query_groups.cogroup(candidate_groups).applyInArrow(search_tile, schema),
        ["seeker"],
        similarity_order,
        search_k,
    )
    neighbours = (
        points.join(queries.withColumnRenamed("id", "seeker"), "vector")
        .join(matches, "seeker")
        .filter(col("id") != col("neighbour"))
        .select("id", "neighbour", "similarity")
    )
    return top_n_per_key(neighbours, ["id"], similarity_order, k)


def _train_centroids(points: DataFrame, num_cells: int) -> np.ndarray:
    """Run spherical k-means seeded with sampled points, pre-aggregating before the shuffle."""

    def sum_by_centroid(
        centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for vectors in map(_to_matrix, batches):
            np.add.at(sums, _top_k_dot_products(vectors, centroids, 1)[1], vectors)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"entry": nonzero_idx, "sum": sums.ravel()[nonzero_idx]})

    centroids = _to_matrix(points.orderBy(xxhash64("id")).limit(num_cells).toArrow())
    for _ in range(_KMEANS_ITERATIONS):
        partial_sums = points.mapInArrow(
            partial(sum_by_centroid, centroids), "entry bigint, sum double"
        )
        totals = partial_sums.groupBy("entry").agg(F.sum("sum").alias("sum")).toArrow()
        sums = np.zeros(centroids.shape)
        sums.ravel()[totals["entry"].to_numpy()] = totals["sum"].to_numpy()
        norms = np.linalg.norm(sums, axis=1)
        centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _assign_tiles(
    candidates: DataFrame,
    queries: DataFrame,
    centroids: np.ndarray,
    search_k: int,
    recall: float,
) -> tuple[DataFrame, DataFrame]:
    """Return queries and candidates, each replicated to every ``tile`` where they are compared."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell", _top_k_dot_products(_to_matrix(batch), centroids, 1)[1]
            )

    schema = "id string, vector array<double>, cell bigint"
    candidates = materialize(
        candidates.select("id", "vector").mapInArrow(assign_cells, schema)
    )
    cell_sizes = materialize(candidates.groupBy("cell").count())
    cells, counts = (
        column.to_numpy() for column in cell_sizes.toArrow().sort_by("cell").columns
    )
    sample = _to_matrix(
        queries.orderBy(F.hash("id"), "id").limit(_RECALL_SAMPLE_SIZE).toArrow()
    )
    # With this many probes, even the smallest cells together hold enough candidates.
    min_probes = int(np.sort(counts).cumsum().searchsorted(search_k)) + 1
    num_probes = max(
        min_probes,
        _estimate_probe_count(candidates, sample, centroids, search_k, recall),
    )

    def assign_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = max(1, _QUERIES_PER_TILE // num_probes)
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                query_idx, cell_idx, _ = _top_k_dot_products(
                    _to_matrix(chunk), centroids[cells], num_probes
                )
                yield chunk.take(query_idx).append_column("cell", cells[cell_idx])

    grid = cell_sizes.select(
        "cell",
        ceil(col("count") * num_probes / _QUERIES_PER_TILE).alias("rows"),
        ceil(col("count") / _CANDIDATES_PER_TILE).alias("columns"),
    )

    def replicate_to_tiles(
        points: DataFrame, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        return (
            points.join(broadcast(grid), "cell")
            .withColumn(hash_axis, pmod(xxhash64("id"), hash_axis))
            .withColumn(explode_axis, explode(sequence(lit(0), col(explode_axis) - 1)))
            .withColumn("tile", concat_ws("/", "cell", "rows", "columns"))
        )

    probes = queries.mapInArrow(assign_probes, schema)
    return replicate_to_tiles(probes, "rows", "columns"), replicate_to_tiles(
        candidates, "columns", "rows"
    )


def _estimate_probe_count(
    candidates: DataFrame,
    sample: np.ndarray,
    centroids: np.ndarray,
    search_k: int,
    recall: float,
) -> int:
    """Estimate how many cells the sample vectors must probe to reach the target ``recall``."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ranks = np.argsort(np.argsort(-sample @ centroids.T, axis=1), axis=1) + 1
        for batch in batches:
            query_idx, candidate_idx, similarity = _top_k_dot_products(
                sample, _to_matrix(batch), search_k
            )
            probes_needed = cell_ranks[
                query_idx, batch["cell"].to_numpy()[candidate_idx]
            ]
            yield pa.record_batch(
                {"trial": query_idx, "similarity": similarity, "needed": probes_needed}
            )

    matches = candidates.mapInArrow(
        search_exact, "trial bigint, similarity double, needed bigint"
    )
    nearest = top_n_per_key(matches, ["trial"], [desc("similarity")], search_k)
    non_self_matches = nearest.filter(col("position") > 1)
    return non_self_matches.agg(percentile_approx("needed", recall)).first()[0] or 1


def _realias_columns(points: DataFrame) -> DataFrame:
    """Re-alias columns with new expression IDs so the two sides of a cogroup are unambiguous."""
    return points.select(*(col(name).alias(name) for name in ("tile", "id", "vector")))


def _to_matrix(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = np.asarray(pc.list_flatten(points["vector"]))
    return values.reshape(len(points), -1) if len(points) else np.empty((0, 0))


def _top_k_dot_products(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return left indices, right indices and values of each left row's top ``k`` dot products."""
    k = min(k, len(right))
    top_idx = np.empty((len(left), k), dtype=np.int64)
    products = np.empty((len(left), k))
    chunk_size = max(1, _MAX_MATRIX_ENTRIES // max(1, len(right)))
    for start in range(0, len(left) if k else 0, chunk_size):
        rows = slice(start, start + chunk_size)
        block = left[rows] @ right.T
        top_idx[rows] = np.argpartition(block, -k, axis=1)[:, -k:]
        products[rows] = np.take_along_axis(block, top_idx[rows], axis=1)
    return np.repeat(np.arange(len(left)), k), top_idx.ravel(), products.ravel()
