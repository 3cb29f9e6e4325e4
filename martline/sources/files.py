"""I/O for small metadata files, such as commit markers and run records, on any Hadoop-compatible file system."""

from __future__ import annotations

from threading import Lock
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# A local file system rename overwrites its target, so the existence check and rename must be atomic across threads.
_RENAME_LOCK = Lock()


class FileEntry(NamedTuple):
    """File metadata: path relative to a root, modification time in epoch milliseconds, and size in bytes."""

    name: str
    modified: int
    size: int


class Files:
    """File system operations under ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._path(self.root, name))

    def is_single_file(self) -> bool:
        """Return whether ``root`` itself is a file."""
        return self._system.isFile(self._path(self.root))

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        matches = self._system.globStatus(self._path(self.root, pattern)) or []
        return [status.getPath().toString() for status in matches]

    def describe(self, uri: str) -> FileEntry:
        """Return the metadata of a file under ``root``."""
        return self._entry(
            self._system.getFileStatus(self._path(self._jvm.java.net.URI(uri)))
        )

    def in_names(self, pattern: str) -> set[FileEntry]:
        """Recursively find files where any path component below ``root`` matches a glob pattern."""
        matches, prefix = [], ""
        while self._system.globStatus(self._path(self.root, f"{prefix}*")):
            matches += self._system.globStatus(self._path(self.root, prefix + pattern))
            prefix += "*/"
        for status in matches:
            if status.isDirectory():
                matches += self._system.listStatus(status.getPath())
        return {self._entry(status) for status in matches if status.isFile()}

    def _entry(self, status: JavaObject) -> FileEntry:
        relative_path = status.getPath().toString().removeprefix(self.root).lstrip("/")
        return FileEntry(relative_path, status.getModificationTime(), status.getLen())

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._system.open(self._path(self.root, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Never overwrites an existing file."""
        target_path = self._path(self.root, name)
        temp_path = self._path(target_path.getParent(), f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(temp_path.toString(), name)

    def rename(self, source_path: str, name: str) -> None:
        """Atomically rename a fully written file or directory. Never overwrites an existing target."""
        target_path = self._path(self.root, name)
        with _RENAME_LOCK:
            if self._system.exists(target_path) or not self._system.rename(
                self._path(source_path), target_path
            ):
                raise FileExistsError(target_path.toString())
