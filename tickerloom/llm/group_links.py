"""Find connected components of similar members in groups of any size without enumerating pairs.

Members are assigned to bounded-size blocks, where a task compares only those not yet connected and
emits one edge per member. A large group is hashed into many blocks that share a few anchors, so a
cluster of near-duplicates is connected in one linear pass. Members outside a group's largest
component are then compared with all others in tiles (pairs of blocks), so no connection is missed.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    col,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tickerloom.llm.staging import Materializer
from tickerloom.llm.tasks import run_bounds
from tickerloom.operators.keyed import aggregate_by_key
from tickerloom.session import get_shuffle_partitions

# Takes a block's payloads and returns a function that flags the candidates similar to a member.
ComparatorFactory = Callable[[Sequence[Any]], Callable[[int, np.ndarray], np.ndarray]]

# Roles, in sort order within a tile. Guests are compared with other roles but not with each other.
_ANCHOR, _HOST, _GUEST = range(3)


@dataclass(frozen=True)
class BlockingSettings:
    """Target total ``load`` per block in the first and tiled passes; connectivity is unaffected."""

    first_load: int = 128
    tile_load: int = 1024
    anchors: int = 4


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    comparer: ComparatorFactory,
    blocking: BlockingSettings,
    stage: Materializer,
) -> DataFrame:
    """Return edges that give the same connected components as all similar pairs within groups.

    ``members`` has distinct rows of ``group``, ``node`` and ``load``, and ``payloads`` has ``node``
    and ``payload``. Both are read more than once.
    """
    components = stage(
        _compare_within_tiles(
            *_assign_initial_blocks(members, blocking), payloads, comparer
        )
    )
    edges = components.select("known", "label")
    disconnected_groups = stage(_find_disconnected_groups(components, blocking))
    if not disconnected_groups.isEmpty():
        merged = _compare_within_tiles(
            *_assign_tiles(components, disconnected_groups), payloads, comparer
        )
        edges = edges.union(merged.select("known", "label"))
    return edges.filter(col("known") != col("label"))


def _tile_assignment(tile: Column, role: Column) -> Column:
    return struct(tile.alias("tile"), role.alias("role"))


def _assign_initial_blocks(
    members: DataFrame, blocking: BlockingSettings
) -> tuple[DataFrame, Column]:
    """Hash each member to one block of its group and replicate the anchors to every block."""
    anchor_exprs = (
        min_by("node", xxhash64("node", lit(i))) for i in range(blocking.anchors)
    )
    num_blocks = ceil(F.sum("load") / blocking.first_load)
    groups = aggregate_by_key(
        members,
        ["group"],
        num_blocks.alias("blocks"),
        array(*anchor_exprs).alias("anchors"),
    )
    anchor_assignments = transform(
        sequence(lit(0), col("blocks") - 1),
        lambda block: _tile_assignment(block, lit(_ANCHOR)),
    )
    host_assignment = array(
        _tile_assignment(pmod(xxhash64("node"), "blocks"), lit(_HOST))
    )
    is_anchor = col("split") & array_contains("anchors", col("node"))
    nodes = members.join(groups, "group")
    nodes = nodes.withColumns({"known": col("node"), "split": col("blocks") > 1})
    return nodes, when(is_anchor, anchor_assignments).otherwise(host_assignment)


def _find_disconnected_groups(
    components: DataFrame, blocking: BlockingSettings
) -> DataFrame:
    """Return disconnected split groups with their largest component (``main``) and block counts."""
    loads = (
        components.filter("split")
        .groupBy("group", "label")
        .agg(F.sum("load").alias("load"))
    )
    groups = loads.groupBy("group").agg(
        F.max(struct("load", "label"))["label"].alias("main"),
        ceil(F.max("load") / blocking.tile_load).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / blocking.tile_load).alias(
            "loose_blocks"
        ),
    )
    return groups.filter(col("loose_blocks") > 0)


def _assign_tiles(
    components: DataFrame, disconnected_groups: DataFrame
) -> tuple[DataFrame, Column]:
    """Pair each block outside the main component with every block, skipping main-to-main pairs."""
    loose_blocks = col("loose_blocks")
    node_hash = xxhash64("node")
    num_blocks = loose_blocks + col("main_blocks")
    is_outside_main = col("known") != col("main")
    block = when(is_outside_main, pmod(node_hash, loose_blocks))
    block = block.otherwise(loose_blocks + pmod(node_hash, "main_blocks"))
    assignments = transform(
        sequence(lit(0), when(is_outside_main, num_blocks).otherwise(loose_blocks) - 1),
        lambda other_block: _tile_assignment(
            least(block, other_block) * num_blocks + greatest(block, other_block),
            when(block > other_block, _GUEST).otherwise(_HOST),
        ),
    )
    labels = aggregate_by_key(
        components, ["group", "node", "load", "split"], F.min("label").alias("known")
    )
    return labels.filter("split").join(disconnected_groups, "group"), assignments


def _compare_within_tiles(
    nodes: DataFrame,
    assignments: Column,
    payloads: DataFrame,
    comparer: ComparatorFactory,
) -> DataFrame:
    """Compute each node's connected-component ``label`` within every tile it is assigned to."""
    columns = ["group", "node", "load", "split", "known"]
    tiles = (
        nodes.join(payloads, "node")
        .select(*columns, "payload", inline(assignments))
        .repartition(get_shuffle_partitions(nodes.sparkSession), "group", "tile")
        .sortWithinPartitions("group", "tile", "role", "node")
    )
    schema = tiles.select(*columns, col("known").alias("label")).schema
    return tiles.mapInArrow(partial(_label_tiles, comparer, columns), schema)


def _label_tiles(
    comparer: ComparatorFactory, columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table, bounds in _rebatch_by_tile(batches):
        labels = table["known"].to_numpy().copy()
        roles = table["role"].to_numpy()
        payloads = table["payload"]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            is_similar = comparer(payloads.slice(start, end - start).to_pylist())
            num_hosts = int(roles[start:end].searchsorted(_GUEST))
            labels[start:end] = _merge_components(
                labels[start:end], num_hosts, is_similar
            )
        yield from table.select(columns).append_column(
            "label", pa.array(labels)
        ).to_batches()


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches into tables of complete tiles, yielding each with its tile offsets."""
    remainder = None
    for batch in batches:
        table = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else ()), batch]
        )
        bounds = run_bounds(table["group"].to_numpy(), table["tile"].to_numpy())[:-1]
        remainder = table.slice(bounds[-1])
        yield table.slice(0, bounds[-1]), bounds
    if remainder:
        yield remainder, np.array([0, len(remainder)])


def _merge_components(
    labels: np.ndarray,
    num_hosts: int,
    is_similar: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Merge components that contain similar members, keeping the earliest member's label."""
    first_indices: dict[int, int] = {}
    roots = np.array(
        [first_indices.setdefault(label, i) for i, label in enumerate(labels.tolist())]
    )
    for host in range(num_hosts):
        if not roots.any():
            break
        start = num_hosts if num_hosts < len(labels) else host + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[host])
        if len(candidates):
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[roots[candidates[is_similar(host, candidates)]]] = merge_mask[
                roots[host]
            ] = True
            roots[merge_mask[roots]] = merge_mask.argmax()
    return labels[roots]
