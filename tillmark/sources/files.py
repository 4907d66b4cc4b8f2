"""File listing and small text file I/O on any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._system.makeQualified(self._root).toUri().toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(self._root, pattern)) or []
        ]

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(self._root, name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self._root, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new text file. Fail if it already exists."""
        stream = self._system.create(self._path(self._root, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Fail if the target already exists."""
        target = self._path(self._root, new_name)
        if self._system.exists(target) or not self._system.rename(
            self._path(self._root, name), target
        ):
            raise OSError(
                f"cannot rename {name} to {new_name} in {self._root.toString()}"
            )


class ScratchFolder(Folder):
    """A uniquely named temporary folder, created on construction and deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()
        self._system.deleteOnExit(self._root)

    def remove(self) -> None:
        self._system.delete(self._root, True)
        self._system.cancelDeleteOnExit(self._root)
