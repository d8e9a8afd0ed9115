"""A directory of named datasets: tables written by jobs, and raw input files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tickerloom.schemas import Dataset
from tickerloom.session import configure_session, new_scratch_dir
from tickerloom.sources.files import (
    FORMAT_OPTIONS,
    read_files,
    repartition_small_input,
    stream_files,
)
from tickerloom.sources.folders import Folder
from tickerloom.sources.tables import OverlaidTable, Table


class Warehouse:
    """Resolves each dataset under one root to a table ``<name>/``, raw files, or both.

    Raw files are a file or directory named ``<name>.parquet``, ``<name>.json`` or ``<name>.csv``.
    They are never modified; a table with the same name uses them as its base rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bases: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self._bases = bases or {}

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def has(self, dataset: Dataset) -> bool:
        """Return whether the dataset exists in the warehouse in any form."""
        return self.table(dataset).exists()

    def table(self, dataset: Dataset) -> Table:
        """Return the table for a dataset, whether or not it exists yet."""
        base = self._bases.get(dataset.name)
        if base is None and (files := self._plain_files(dataset)):
            base = read_files(self.spark, dataset, *files)
        path = self.path(dataset.name)
        if dataset.overlay:
            return OverlaidTable(path, dataset, base, self.table(dataset.overlay))
        return Table(self.spark, path, dataset, base)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the current rows of a dataset, raising ``FileNotFoundError`` if it is missing."""
        table = self.table(dataset)
        if not table.exists():
            raise FileNotFoundError(
                f"There is no dataset {dataset.name} in {self.root}"
            )
        return table.read()

    def read_spread(self, dataset: Dataset) -> DataFrame:
        """Like :meth:`read`, but repartition small inputs so expensive parsing uses all cores."""
        df = self.read(dataset)
        files = self._plain_files(dataset)
        return (
            repartition_small_input(
                df, dataset, read_files(self.spark, dataset, *files)
            )
            if files
            else df
        )

    def stream(self, dataset: Dataset, files_per_batch: int | None = None) -> DataFrame:
        """Stream a dataset's raw input files, starting from the first."""
        files = self._plain_files(dataset)
        if files is None:
            raise FileNotFoundError(
                f"No files of {dataset.name} have landed in {self.root}"
            )
        return stream_files(
            self.spark, dataset, *files, files_per_batch=files_per_batch
        )

    def sandbox(self, *datasets: Dataset) -> "Warehouse":
        """Create a warehouse in shared scratch storage, seeded with ``datasets`` from this one."""
        bases = {dataset.name: self.read(dataset) for dataset in datasets}
        return Warehouse(self.spark, new_scratch_dir(self.spark, "warehouse"), bases)

    def _plain_files(self, dataset: Dataset) -> tuple[str, str] | None:
        """Return the path and format of the dataset's raw files, or None if there are none."""
        candidates = (
            (self.path(f"{dataset.name}.{suffix}"), suffix) for suffix in FORMAT_OPTIONS
        )
        return next(
            (entry for entry in candidates if Folder(self.spark, entry[0]).exists()),
            None,
        )


def read_datasets(
    spark: SparkSession, root: str, *datasets: Dataset
) -> list[DataFrame]:
    """Read the current rows of several datasets under one root."""
    return list(map(Warehouse(spark, root).read, datasets))
