"""Directory operations on any file system accessible to Spark."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tickerloom.session import new_scratch_dir


class Folder:
    """A path accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths into one string in the JVM to avoid several Py4J calls per entry.
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._system.listStatus(self._path))
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    path = new_scratch_dir(spark, label)
    folder = Folder(spark, path)
    folder.create()
    try:
        yield path
    finally:
        folder._system.delete(folder._path, True)
