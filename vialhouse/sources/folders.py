"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, matching the prefix of the paths that Spark reports."""
        return self._files.makeQualified(self._root).toString()

    @property
    def mounted_path(self) -> Path | None:
        """The local file system path, or None if the folder is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._root).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self._root, name))

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path(self._root, f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._path(self._root, name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def remove(self) -> None:
        self._files.delete(self._root, True)
