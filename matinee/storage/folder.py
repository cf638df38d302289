"""File system operations not provided by DataFrame readers and writers."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (entry.getPath().getName() for entry in self._fs.listStatus(self._path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def last_name(self, pattern: str) -> str | None:
        """Return the alphabetically last name matching a glob pattern, if any, without fetching the other names."""
        entries = self._fs.globStatus(self._new_path(self._path, pattern))
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())

    def child_until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        subdir = self._new_child(prefix)
        self._fs.deleteOnExit(subdir)
        return subdir.toString()

    @contextmanager
    def child_for_block(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory that is deleted when the ``with`` block exits."""
        subdir = self._new_child(prefix)
        try:
            yield subdir.toString()
        finally:
            self._fs.delete(subdir, True)

    def _new_child(self, prefix: str):
        subdir = self._new_path(self._path, f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(subdir)
        return subdir
