"""Directory operations on any Hadoop-compatible filesystem."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._as_path(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        entries = (
            self._storage.listStatus(self._path)
            if self._storage.exists(self._path)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._storage.exists(self._as_path(self._path, relative_path))

    def mark(self, relative_path: str, content: str = "") -> None:
        """Write a marker file at ``relative_path``, with optional ``content``."""
        with closing(
            self._storage.create(self._as_path(self._path, relative_path))
        ) as file:
            file.write(content.encode())

    def note(self, relative_path: str) -> str:
        """Read the content of a marker file written by ``mark``."""
        with closing(
            self._storage.open(self._as_path(self._path, relative_path))
        ) as file:
            return file.readAllBytes().decode()

    def move(self, relative_path: str, target: str) -> None:
        """Move the entry at ``relative_path`` to ``target`` on the same filesystem."""
        destination = self._as_path(target)
        self._storage.mkdirs(destination.getParent())
        if not self._storage.rename(
            self._as_path(self._path, relative_path), destination
        ):
            raise OSError(f"Could not move {relative_path} to {target}")
