"""Helpers for applying Python functions to texts in Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from operator import methodcaller
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tickerloom.llm.ranges import lengths_to_offsets, expand_ranges
from tickerloom.operators.batches import small_batches

# Convert results to Arrow after this many rows to limit the number of Python objects in memory.
_ROWS_PER_BATCH = 256


def map_rows(
    func_factory: Callable[[], Callable[..., Any]],
    ddl: str,
    *columns: Column,
    values_of: Callable[[pa.Array], list] = methodcaller("to_pylist"),
) -> Column:
    """Compute a column of type ``ddl`` by applying a Python function to each row's ``columns``.

    ``func_factory`` runs once per task and returns the function to apply, so a model or automaton
    is initialized once for all rows of the task. Spark broadcasts its closure, which must
    therefore be of bounded size. ``values_of`` converts a column to the row function's arguments.
    """
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_func = func_factory()
        for batch in batches:
            chunks = [pa.array([], arrow_type)]
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                fields = batch.slice(start, _ROWS_PER_BATCH).flatten()
                results = map(row_func, *map(values_of, fields))
                chunks.append(pa.array(list(results), arrow_type))
            yield pa.concat_arrays(chunks)

    arguments = struct(
        *(column.alias(f"_{index}") for index, column in enumerate(columns))
    )
    # Mark the UDF nondeterministic, or Spark would duplicate the call in every filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(arguments)


def collect_by_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Group by a non-null integer ``key`` and collect the other columns into an array of structs.

    Like ``collect_list``, but avoids allocating an object per row, which suits many narrow rows.
    """
    sorted_df = (
        df.select(key, *df.drop(key).columns).repartition(key).sortWithinPartitions(key)
    )
    key_type = df.schema[key].dataType.simpleString()
    element_type = df.drop(key).schema.simpleString()

    def group_slices(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
        (batch,) = pa.Table.from_batches(slices).combine_chunks().to_batches()
        bounds = run_bounds(batch[key].to_numpy())
        structs = pa.StructArray.from_arrays(batch.columns[1:], batch.column_names[1:])
        lists = pa.ListArray.from_arrays(bounds, structs)
        return pa.record_batch({key: batch[key].take(bounds[:-1]), output_col: lists})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_slices = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            if last_group_start := int(keys.searchsorted(keys[-1])):
                yield group_slices([*buffered_slices, batch.slice(0, last_group_start)])
                buffered_slices = []
            buffered_slices.append(batch.slice(last_group_start))
        if buffered_slices:
            yield group_slices(buffered_slices)

    return sorted_df.mapInArrow(
        collect, f"{key} {key_type}, {output_col} array<{element_type}>"
    )


def pack_hashes(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the ``hashes`` (or other numbers) between consecutive ``bounds`` into binary values.

    Spark copies a binary value whole, whereas it converts a nested list element by element.
    """
    buffers = [None, pa.py_buffer(bounds * hashes.itemsize), pa.py_buffer(hashes)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode the ``packed`` binary values into one flat array of ``dtype``."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def packed_row_indices(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the row index of each 64-bit hash in the ``packed`` values."""
    return np.arange(len(packed)).repeat(pc.binary_length(packed).to_numpy() // 8)


def explode_hashes(df: DataFrame, packed_col: str, output_col: str) -> DataFrame:
    """Explode ``packed_col`` into one row per hash, with its position ``place`` starting at ``first``."""
    passthrough_cols = df.drop("first", packed_col).columns
    schema = StructType([df.schema[column] for column in passthrough_cols])
    schema = schema.add(output_col, "long").add("place", "integer")

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, packed_col):
            starts = batch["first"].to_numpy()
            positions, counts = expand_ranges(
                starts, starts + pc.binary_length(batch[packed_col]).to_numpy() // 8
            )
            row_idx = np.arange(len(batch)).repeat(counts)
            hashes = unpack(batch[packed_col], np.int64)
            repeated = {
                column: batch[column].take(row_idx) for column in passthrough_cols
            }
            yield pa.record_batch(
                {**repeated, output_col: hashes, "place": positions.astype(np.int32)}
            )

    return df.mapInArrow(explode, schema)


def number_lists(lists: pa.Array) -> list[np.ndarray]:
    """Convert each numeric list to a NumPy array without creating a Python object per element."""
    values = lists.values.to_numpy()
    return [
        values[start:end] for start, end in pairwise(lists.offsets.to_numpy().tolist())
    ]


def plain_values(values: pa.Array) -> list:
    """Convert an Arrow array to Python values, turning struct lists into tuple lists field by field."""
    if not pa.types.is_list(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    structs = list(zip(*map(plain_values, values.flatten().flatten())))
    bounds = lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
    return [structs[start:end] for start, end in pairwise(bounds.tolist())]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)
