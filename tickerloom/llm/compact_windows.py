"""Compact windows: all sufficiently long subsequences of a text, grouped by min-hash.

The Cartesian tree of a text's token hashes has the minimum hash at its root, with subtrees built
from the tokens to its left and right. Every subsequence that lies within a node's subtree and
contains the node's token has that token's hash as its minimum, so one entry represents them all.
Subtrees too short for a passage are pruned, leaving about ``2 n / min_tokens`` windows per hash
function (Peng, Wang and Deng, 2023).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.llm.columns import text_bytes
from tickerloom.llm.ranges import lengths_to_offsets, expand_ranges
from tickerloom.llm.shingles import (
    GOLDEN_RATIO_64,
    concat_word_hashes,
    ngram_hashes,
    mix64,
)
from tickerloom.llm.tasks import pack_hashes, run_bounds
from tickerloom.operators.batches import small_batches

_SCHEMA = "doc_id long, function binary, signature binary, first binary, last binary"

_LOW_BITS_MASK = np.uint64(2**32 - 1)
_PERMUTATION_MULTIPLIER = np.uint64(GOLDEN_RATIO_64 >> 32)
_INVERSE_MULTIPLIER = np.uint64(pow(GOLDEN_RATIO_64 >> 32, -1, 2**32))


def compact_windows(
    docs: DataFrame, width: int, min_tokens: int, num_hashes: int
) -> DataFrame:
    """Compute each text's windows for all hash functions, packed into binary columns.

    Tokens are shingles of ``width`` words. Subsequences of length ``min_tokens`` starting at tokens
    ``first`` to ``last`` (32 bits each) share the min-hash ``signature`` (64 bits) under hash
    ``function`` (8 bits). Each function's intervals tile the text. Rows with a null id are dropped.
    """

    def compute_packed_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            partial(_pack_windows, min_tokens),
            _compute_window_batches(width, min_tokens, num_hashes, batches),
        )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text")).dropna()
    return texts.mapInArrow(compute_packed_windows, _SCHEMA)


def build_cartesian_nodes(
    hashes: np.ndarray, lengths: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return each node's text index, left, centre and right for texts concatenated in ``hashes``.

    All trees are built together, one level at a time. Each key packs a hash's upper 32 bits with
    the token position, so the minimum key also gives the argmin. Positions are permuted to keep
    the trees of repetitive texts shallow.
    """
    return _build_nodes(hashes, _permute_positions(lengths), lengths, min_tokens)


def _permute_positions(lengths: np.ndarray) -> np.ndarray:
    return (
        expand_ranges(np.zeros_like(lengths), lengths)[0].view(np.uint64)
        * _PERMUTATION_MULTIPLIER
        & _LOW_BITS_MASK
    )


def _build_nodes(
    hashes: np.ndarray,
    permuted_positions: np.ndarray,
    lengths: np.ndarray,
    min_tokens: int,
) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    keys = np.zeros(len(hashes) + 1, np.uint64)
    np.bitwise_or(hashes & ~_LOW_BITS_MASK, permuted_positions, out=keys[:-1])
    subtrees = np.array([np.arange(len(lengths)), np.zeros_like(lengths), lengths])
    levels = [np.empty((4, 0), np.int64)]
    while (
        subtrees := subtrees.compress(subtrees[2] - subtrees[1] >= min_tokens, axis=1)
    ).size:
        text_idx, left, right = subtrees
        min_keys = np.minimum.reduceat(
            keys, (offsets[text_idx] + subtrees[1:]).T.ravel()
        )[::2]
        centre = (min_keys * _INVERSE_MULTIPLIER & _LOW_BITS_MASK).astype(np.int64)
        levels.append(np.array([text_idx, left, centre, right]))
        subtrees = subtrees.repeat(2, axis=1)
        subtrees[2, ::2], subtrees[1, 1::2] = centre, centre + 1
    return np.concatenate(levels, axis=1)


def _compute_window_batches(
    width: int, min_tokens: int, num_hashes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        word_hashes, word_counts = concat_word_hashes(batch["text"])
        bounds = lengths_to_offsets(word_counts)
        positions, lengths = expand_ranges(bounds[:-1], bounds[1:] - width + 1)
        tokens = ngram_hashes(word_hashes, width)[positions]
        offsets = lengths_to_offsets(lengths)
        permuted_positions = _permute_positions(lengths)
        nodes_by_function = []
        for function in range(num_hashes):
            hashes = mix64(tokens + np.uint64(function * GOLDEN_RATIO_64 % 2**64))
            text_idx, left, centre, right = _build_nodes(
                hashes, permuted_positions, lengths, min_tokens
            )
            signature = hashes[offsets[text_idx] + centre].view(np.int64)
            nodes_by_function.append(
                [
                    text_idx,
                    np.full(len(text_idx), function),
                    signature,
                    left,
                    centre,
                    right,
                ]
            )
        nodes = np.concatenate(nodes_by_function, axis=1)
        text_idx, *columns = nodes.take(nodes[0].argsort(kind="stable"), axis=1)
        names = ["doc_id", "function", "signature", "left", "centre", "right"]
        yield pa.record_batch([batch["doc_id"].take(text_idx), *columns], names=names)


def _pack_windows(min_tokens: int, windows: pa.RecordBatch) -> pa.RecordBatch:
    doc_id, function, signature, left, centre, right = (
        column.to_numpy() for column in windows.columns
    )
    columns = {
        "function": function.astype(np.int8),
        "signature": signature,
        "first": np.maximum(left, centre - min_tokens + 1).astype(np.int32),
        "last": np.minimum(centre, right - min_tokens).astype(np.int32),
    }
    bounds = run_bounds(doc_id)
    packed = {name: pack_hashes(column, bounds) for name, column in columns.items()}
    return pa.record_batch({"doc_id": doc_id[bounds[:-1]], **packed})
