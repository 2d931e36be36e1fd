"""Small-file operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI of the directory."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, source: str, target: str) -> None:
        """Rename a path within the directory. Raise ``FileExistsError`` rather than overwrite."""
        self._files.mkdirs(self._child(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._child(source), self._child(target)
        ):
            raise FileExistsError(f"Cannot create {target} in {self._root.toString()}")

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on a directory the caller created."""
        self._files.delete(self._root, True)

    def _child(self, name: str):
        return self._path_class(self._root, name)
