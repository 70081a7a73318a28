"""Folder operations using the Hadoop FileSystem API, to support any URI that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._as_hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains ``name``, including hidden entries."""
        return self._files.exists(self._child(name))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._root)

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, column: str) -> list[int]:
        """Return the sorted integer partition values from entries named ``column=value``."""
        parts = (name.partition("=") for name in self.names())
        return sorted(int(value) for name, _, value in parts if name == column)

    def move_to(self, path: str) -> None:
        """Move the folder with a single rename; the target path must not exist."""
        target = self._as_hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._root, target):
            raise FileExistsError(f"cannot publish {path}: is another writer active?")

    def _child(self, name: str):
        return self._as_hadoop_path(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A temporary folder with a random name; the only kind of folder this package deletes.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._root, True)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *_) -> None:
        self.discard()
