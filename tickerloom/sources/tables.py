"""Upserts on plain Parquet, which has no ``MERGE INTO``.

Each write goes to a new numbered directory (a layer) and is committed once Spark writes its
``_SUCCESS`` marker, so writes are atomic and no file is ever overwritten or deleted. Tables are
merge-on-read: an upsert writes only its own rows, and a read takes each key from the latest layer
that contains it.

A table supports one writer at a time. Columns updated by another writer belong in an overlay.
"""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from tickerloom.operators.keyed import (
    filter_to_batch_groups,
    build_pushdown_filter,
    latest_per_key,
)
from tickerloom.schemas import Dataset, to_ddl
from tickerloom.sources.folders import Folder
from tickerloom.sources.layers import Layer, LayerListing, get_layer_path

# Above this many live layers, the most recent ones are compacted into one to keep reads cheap.
MAX_LAYERS = 8

_DELETED_COLUMN = "_deleted"
_DAY_COLUMN = "day"
_ROW_COUNT_PREFIX = "_rows-"

Days = Collection[date | str] | None


class Table:
    """A table with one row per key.

    It can be initialized from ``base`` rows stored elsewhere. These are read in place, with the
    table's own writes taking precedence, until the table is replaced or compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dataset: Dataset,
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.dataset = dataset
        self._base = base
        self._key = list(dataset.key)
        self._columns = {**dataset.columns, **dataset.bookkeeping}
        self._layout = {_DAY_COLUMN: "date"} if dataset.day_of else {}
        self._stored = {**self._columns, _DELETED_COLUMN: "boolean", **self._layout}
        sort_columns = [dataset.sorted_by] if dataset.sorted_by else []
        self._order = list(dict.fromkeys([*self._layout, *sort_columns, *self._key]))

    def exists(self) -> bool:
        """Return whether the table has base rows or a committed write."""
        return self._base is not None or bool(self._layers())

    def version(self) -> int:
        """Return the table version, which increases with every committed write."""
        return max((layer.last for layer in self._layers()), default=0)

    def count(self) -> int:
        """Return the row count, cached on disk and updated by merges. For the writer's use only."""
        count = self._noted_count()
        if count is None:
            count = self.read().count()
            self._note_count(count)
        return count

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self.replace(self.read())

    def read(self, days: Days = None) -> DataFrame:
        """Read the current rows. If partitioned by day, ``days`` selects the partitions to scan."""
        if self._base is not None and days is None and not self._layers():
            return self._base
        return self.read_all_columns(days).select(*self.dataset.columns)

    def read_all_columns(self, days: Days = None) -> DataFrame:
        """Like :meth:`read`, but include the bookkeeping columns."""
        layers = self._layers()
        df, *deltas = self._parts(layers, days)
        if deltas:
            df = self._unchanged(df, layers[-len(deltas) :]).unionByName(
                self._newest(deltas)
            )
        return self._visible(df, days)

    def read_touched(
        self, batch: DataFrame, groups: Sequence[Column | str] = (), days: Days = None
    ) -> DataFrame:
        """Read all columns of the rows that match ``batch`` on the key, or on ``groups`` if given.

        Layers are filtered before deduplication, so a small batch never shuffles the whole table.
        Partition pruning and predicate pushdown on the sort column limit the scan. In rare cases
        the result includes a false positive: a key or group that is not in the batch.
        """
        return self._touched(batch, groups or self._key, days)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        self._write(df, first=0)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        self._write(df, first=None if self.exists() else 0)
        self._fold_small_layers()

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.upsert(self._deletions(keys))

    def move(self, old_keys: DataFrame, df: DataFrame) -> None:
        """Atomically delete ``old_keys`` and upsert ``df``. Their keys must not overlap."""
        self.upsert(self._conform(df).union(self._deletions(old_keys)))

    def patch(self, changes: DataFrame, skip_nulls: bool = False) -> None:
        """Update the columns in ``changes`` on existing rows with matching keys; never insert.

        With ``skip_nulls``, a null in ``changes`` leaves the stored value unchanged.
        """
        self.upsert(self._patched(changes, skip_nulls))

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        days: Days = None,
    ) -> None:
        """Upsert ``updates``, using ``combine`` to merge them with the stored row for each key."""
        versions = self._conform(updates).select(*self._columns)
        if not self.exists():
            self.upsert(combine(versions))
            return
        stored = self._touched(updates, self._key, days)
        count = self._noted_count()
        self.upsert(combine(versions.unionByName(stored)))
        if count is not None:
            new_keys = (
                versions.select(*self._key)
                .distinct()
                .join(stored, self._key, "left_anti")
            )
            self._note_count(count + new_keys.count())

    def replace_groups(
        self, groups: DataFrame, df: DataFrame, days: Days = None
    ) -> None:
        """Replace the rows in the given groups with ``df``, writing only the differences."""
        if self.exists():
            values = struct(*(name for name in self._columns if name not in self._key))
            candidates = self._touched(groups, groups.columns, days)
            stored = candidates.join(groups, groups.columns, "left_semi")
            df = (
                self._conform(df)
                .select(*self._key, values.alias("new"))
                .join(stored.select(*self._key, values.alias("old")), self._key, "full")
                .filter(~col("new").eqNullSafe(col("old")))
                .withColumn("row", coalesce("new", "old"))
                .select(
                    *self._key,
                    "row.*",
                    when(isnull("new"), True).alias(_DELETED_COLUMN),
                )
            )
        self.upsert(df)

    def compact(self) -> str:
        """Rewrite the table as one snapshot readable by any Parquet reader, and return its path."""
        self._write(self._in_key_ranges(self.read_all_columns()), first=0)
        return self._layers()[0].path

    def superseded(self) -> list[str]:
        """List the layer paths that new readers do not need and a retention policy may expire."""
        return [
            layer.path for layer in LayerListing(self.spark, self.path).superseded()
        ]

    def _layers(self) -> list[Layer]:
        return LayerListing(self.spark, self.path).live()

    def _noted_count(self) -> int | None:
        names = (
            x
            for layer in self._layers()[-1:]
            for x in Folder(self.spark, layer.path).names()
        )
        counts = (
            name.removeprefix(_ROW_COUNT_PREFIX)
            for name in names
            if name.startswith(_ROW_COUNT_PREFIX)
        )
        return next(map(int, counts), None)

    def _note_count(self, count: int) -> None:
        """Cache the row count in the latest layer, so that any later write invalidates it."""
        for latest_layer in self._layers()[-1:]:
            Folder(
                self.spark, f"{latest_layer.path}/{_ROW_COUNT_PREFIX}{count}"
            ).create()

    def _touched(
        self, batch: DataFrame, groups: Sequence[Column | str], days: Days
    ) -> DataFrame:
        layers = self._layers()
        parts = self._parts(layers, days)
        if self._base is None and not layers:
            return self._visible(parts[0], days)
        batch = self._conform(batch)
        if self.dataset.sorted_by in [name for name in groups if isinstance(name, str)]:
            pushdown_filter = build_pushdown_filter(batch, self.dataset.sorted_by)
            parts = [part.filter(pushdown_filter) for part in parts]
        latest = self._newest(
            parts, lambda df: filter_to_batch_groups(df, batch, groups)
        )
        return self._visible(latest, days)

    def _patched(self, changes: DataFrame, skip_nulls: bool) -> DataFrame:
        value_columns = [name for name in changes.columns if name not in self._key]
        updates = changes.select(*self._key, struct(*value_columns).alias("_new"))
        values = {name: col("_new")[name] for name in value_columns}
        if skip_nulls:
            values = {name: coalesce(value, name) for name, value in values.items()}
        return self.read_touched(changes).join(updates, self._key).withColumns(values)

    def _scan(self, layer: Layer) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._stored)).parquet(layer.path)

    def _parts(self, layers: Sequence[Layer], days: Days) -> list[DataFrame]:
        """Return the snapshot (or the base, if there is none), followed by each delta layer."""
        parts = [self._scan(layer) for layer in layers]
        if layers and layers[0].first == 0:
            return parts
        base = self._conform(
            self.spark.range(0).limit(0) if self._base is None else self._base
        )
        if days:
            # The base is not partitioned by day, but a time range filter can be pushed down.
            ts = self.dataset.day_of
            dates = expr(f"array({_format_date_literals(days)})")
            start = array_min(dates)
            end = date_add(array_max(dates), 1)
            dtype = self._columns[ts]
            base = base.filter(
                (col(ts) >= start.cast(dtype)) & (col(ts) < end.cast(dtype))
            )
        return [base, *parts]

    def _unchanged(self, df: DataFrame, deltas: Sequence[Layer]) -> DataFrame:
        """Return the rows whose keys are not in ``deltas``. Unchanged partitions skip the join."""
        keys = _union(map(self._scan, deltas)).select(*self._key, *self._layout)
        if not self._layout:
            return df.join(keys, self._key, "left_anti")
        names = {
            name for layer in deltas for name in Folder(self.spark, layer.path).names()
        }
        is_changed_day = _build_day_filter(
            name.split("=")[1] for name in names if name.startswith(_DAY_COLUMN)
        )
        unmatched = df.filter(is_changed_day).join(keys, keys.columns, "left_anti")
        return df.filter(~is_changed_day).unionByName(unmatched)

    def _newest(
        self,
        parts: Sequence[DataFrame],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Apply ``prefilter``, then deduplicate by key, keeping the row from the latest part."""
        df = prefilter(
            _union(part.withColumn("_part", lit(n)) for n, part in enumerate(parts))
        )
        if len(parts) > 1:
            df = latest_per_key(df, [*self._key, *self._layout], ["_part"])
        return df.drop("_part")

    def _visible(self, df: DataFrame, days: Days) -> DataFrame:
        if days is not None:
            df = df.filter(_build_day_filter(days))
        return df.filter(isnull(_DELETED_COLUMN)).select(*self._columns)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Cast and reorder ``df`` to the storage schema, filling missing columns with null."""
        sources = {name: f"`{name}`" for name in df.columns}
        sources[_DAY_COLUMN] = sources.get(self.dataset.day_of, "NULL")
        casts = (
            f"CAST({sources.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in self._stored.items()
        )
        return df.selectExpr(*casts)

    def _deletions(self, keys: DataFrame) -> DataFrame:
        return self._conform(keys.select(*self._key, lit(True).alias(_DELETED_COLUMN)))

    def _in_key_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort rows being rewritten anyway, so key filters skip most files."""
        partitioned = self._conform(df).repartitionByRange(*self._order)
        return partitioned.sortWithinPartitions(*self._order)

    def _write(self, df: DataFrame, first: int | None) -> None:
        version = LayerListing(self.spark, self.path).next_number()
        path = get_layer_path(self.path, version if first is None else first, version)
        df = self._conform(df)
        if first == 0:
            df = df.filter(isnull(_DELETED_COLUMN))
        if self._layout or self.dataset.sorted_by:
            df = df.sortWithinPartitions(*self._order)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(path, partitionBy=list(self._layout))

    def _fold_small_layers(self) -> None:
        """Compact a layer with the later layers only once they total at least half its size.

        This keeps write amplification logarithmic, however large the table is.
        """
        layers = self._layers()
        if len(layers) <= MAX_LAYERS:
            return
        sizes = [Folder(self.spark, layer.path).size() for layer in layers]
        start = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])), None
        )
        if start is not None:
            merged = self._newest([self._scan(layer) for layer in layers[start:]])
            self._write(self._in_key_ranges(merged), layers[start].first)


class OverlaidTable(Table):
    """A table in which a second, concurrent writer updates some of the columns.

    Patches go to the overlay, a table of just those columns, whose values take precedence on
    read. Neither writer rewrites the other's data, which prevents lost updates.
    """

    def __init__(
        self, path: str, dataset: Dataset, base: DataFrame | None, overlay: Table
    ):
        super().__init__(overlay.spark, path, dataset, base)
        self._overlay = overlay

    def read(self, days: Days = None) -> DataFrame:
        """Read the current rows with the overlay applied."""
        if not self._overlay.exists():
            return super().read(days)
        return self.read_all_columns(days).select(*self.dataset.columns)

    def read_all_columns(self, days: Days = None) -> DataFrame:
        """Like :meth:`read`, but include the bookkeeping columns."""
        return self._covered(super().read_all_columns(days), Table.read_all_columns)

    def read_touched(
        self, batch: DataFrame, groups: Sequence[Column | str] = (), days: Days = None
    ) -> DataFrame:
        """Read the rows that match ``batch``, with the overlay applied."""
        df = super().read_touched(batch, groups, days)
        return self._covered(df, lambda overlay: overlay.read_touched(batch, groups))

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents and clear the overlay. Both writers must be idle."""
        super().replace(df)
        if self._overlay.exists():
            self._overlay.replace(df.limit(0))

    def patch(self, changes: DataFrame, skip_nulls: bool = False) -> None:
        """Update overlay columns on the existing rows that match ``changes`` by key."""
        if unknown_columns := set(changes.columns) - self._overlay._columns.keys():
            raise ValueError(
                f"The overlay of {self.dataset.name} lacks {sorted(unknown_columns)}."
            )
        self._overlay.upsert(self._patched(changes, skip_nulls))

    def _covered(self, df: DataFrame, read: Callable[[Table], DataFrame]) -> DataFrame:
        if not self._overlay.exists():
            return df
        names = [name for name in self._overlay._columns if name not in self._key]
        overlay_df = read(self._overlay).select(
            *self._key, struct(*names).alias("_cover")
        )
        no_match = isnull("_cover")
        overrides = col("_cover")
        values = {
            name: when(no_match, col(name)).otherwise(overrides[name]) for name in names
        }
        # Force a sort-merge join; the overlay's compressed size would trigger a broadcast per read.
        joined = df.join(overlay_df.hint("merge"), self._key, "left")
        return joined.withColumns(values).select(*df.columns)


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _format_date_literals(days: Iterable[date | str]) -> str:
    return ", ".join(sorted({f"DATE '{day}'" for day in days}))


def _build_day_filter(days: Iterable[date | str]) -> Column:
    date_literals = _format_date_literals(days)
    return expr(f"{_DAY_COLUMN} IN ({date_literals})") if date_literals else lit(False)
