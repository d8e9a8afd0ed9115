"""Directory layout of a table's numbered layers, and discovery of the live ones.

A layer directory named ``<first>-<last>`` holds the net changes of those writes; one that starts at
0 is a full snapshot. From write 100 onward, layers are nested in group directories with a fan-out
of 100. Searching backwards from the latest write therefore lists only a few small directories,
regardless of the table's age.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from tickerloom.sources.folders import Folder

_LAYER_GROUP_SIZES = (10**6, 10**4, 10**2)
_FOLDER_NAME_PATTERN = re.compile(r"(?P<shelf>writes-)?(?P<first>\d+)-(?P<last>\d+)")


class Layer(NamedTuple):
    """The directory covering writes ``first`` through ``last``."""

    first: int
    last: int
    path: str


def get_layer_path(root: str, first: int, last: int) -> str:
    """Return the path of the layer covering writes ``first`` through ``last``."""
    group_ranges = (
        (last - last % size, size) for size in _LAYER_GROUP_SIZES if last >= size
    )
    group_dirs = [
        f"writes-{start:08d}-{start + size - 1:08d}" for start, size in group_ranges
    ]
    return "/".join([root, *group_dirs, f"{first:08d}-{last:08d}"])


class LayerListing:
    """A cached listing of a table's layers that lists each group directory at most once."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._entries: dict[str, list[re.Match]] = {}

    def next_number(self) -> int:
        """Return the next write number. Numbers of uncommitted writes are not reused."""
        return next((layer.last for layer in self._before(math.inf, self._root)), 0) + 1

    def live(self) -> list[Layer]:
        """Return the committed layers that make up the current table, oldest first."""
        layers: list[Layer] = []
        upper_bound = math.inf
        while layer := next(
            filter(self._is_finished, self._before(upper_bound, self._root)), None
        ):
            layers.insert(0, layer)
            upper_bound = layer.first
        return layers

    def superseded(self) -> list[Layer]:
        """Return the non-live layers that precede the latest committed write, oldest first."""
        live_layers = self.live()
        older_layers = self._before(
            live_layers[-1].last if live_layers else 0, self._root
        )
        return [layer for layer in older_layers if layer not in live_layers][::-1]

    def _before(self, upper_bound: float, directory: str) -> Iterator[Layer]:
        """Yield the layers with write numbers below ``upper_bound``, newest first."""
        if directory not in self._entries:
            matches = filter(
                None,
                map(
                    _FOLDER_NAME_PATTERN.fullmatch,
                    Folder(self._spark, directory).names(),
                ),
            )
            self._entries[directory] = sorted(
                matches, key=lambda entry: -int(entry["last"])
            )
        for entry in self._entries[directory]:
            layer = Layer(
                int(entry["first"]), int(entry["last"]), f"{directory}/{entry[0]}"
            )
            if entry["shelf"] and layer.first < upper_bound:
                yield from self._before(upper_bound, layer.path)
            elif not entry["shelf"] and layer.last < upper_bound:
                yield layer

    def _is_finished(self, layer: Layer) -> bool:
        return Folder(self._spark, f"{layer.path}/_SUCCESS").exists()
