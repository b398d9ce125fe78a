"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. No operation deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(self._settings)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden direct children, or an empty list if the directory is missing."""
        if not self._system.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def absolute(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._root).toString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with the given name."""
        return self._system.exists(self._hadoop_path(self._root, name))

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._root)

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._hadoop_path(self._root, name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically write a small JSON file. Fails if the file already exists."""
        temp_name = f"_{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._hadoop_path(self._root, temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def can_move_to(self, other: "Folder") -> bool:
        """Return whether both directories share a file system. ViewFs is excluded because it may span several."""
        fs_uri = self._system.getUri()
        return fs_uri.equals(other._system.getUri()) and fs_uri.getScheme() != "viewfs"

    def move(self, name: str, target: str) -> None:
        """Rename a file or subdirectory to a path on the same file system. Fails if the target exists."""
        destination = self._hadoop_path(target)
        if self._system.exists(destination):
            raise FileExistsError(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._hadoop_path(self._root, name), destination):
            raise OSError(f"could not move {self.path}/{name} to {target}")


class Journal:
    """An append-only log of small JSON states. Each update atomically adds the next consecutively numbered file."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.length = 0

    def exists(self) -> bool:
        """Return whether the journal has any entries."""
        return self._has(0)

    def latest(self) -> Any:
        """Return the latest entry, or None if empty. Uses binary search to avoid listing the directory."""
        upper_bound = self.length
        while self._has(upper_bound):
            upper_bound = 2 * upper_bound + 1
        self.length = bisect_left(
            range(upper_bound),
            True,
            lo=self.length,
            key=lambda index: not self._has(index),
        )
        return self.entry(self.length - 1) if self.length else None

    def entry(self, index: int) -> Any:
        """Return the entry at the given zero-based index."""
        return self._folder.read_json(_entry_name(index))

    def save(self, state: Any) -> None:
        """Append an entry after the last one seen. Fails if another writer has already done so."""
        self._folder.create_json(_entry_name(self.length), state)
        self.length += 1

    def _has(self, index: int) -> bool:
        return self._folder.has(_entry_name(index))


def _entry_name(index: int) -> str:
    return f"{index:010d}.json"
