"""Directory operations and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed with the Spark session's Hadoop configuration and credentials.

    An instance only deletes paths that it owns, meaning those it created. Pass `own=True` to treat
    the whole directory as owned when the caller has just created it.
    """

    def __init__(self, spark: SparkSession, path: str, own: bool = False) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made = {""} if own else set()
        self.path: str = self._files.makeQualified(root).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}")) or []
        )
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory exists."""
        return self._files.exists(self._child(name))

    def create(self, name: str) -> str:
        """Create a subdirectory and return its path. Raise if it already exists."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._child(name))
        self._made.add(name)
        return f"{self.path}/{name}"

    def owns(self, name: str) -> bool:
        """Return whether this instance owns the path or one of its parent directories."""
        parts = name.split("/")
        return any(
            "/".join(parts[:depth]) in self._made for depth in range(len(parts) + 1)
        )

    def discard_if_own(self, name: str) -> None:
        """Delete a file or subdirectory if this instance owns it; otherwise do nothing."""
        if self.owns(name):
            self._made.discard(name)
            self._files.delete(self._child(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. Raise if the target already exists."""
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        target = self._child(new_name)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")
        if self.owns(name):
            self._made.discard(name)
            self._made.add(new_name)

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield the path of a hidden staging directory, then rename it to `name` on success."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield self.create(staging_name)
            self.rename(staging_name, name)
        finally:
            self.discard_if_own(staging_name)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Raise if it already exists.

        The text goes to a temporary file that is then renamed, so `name` is never incomplete.
        """
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not write {self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of a file, a subdirectory or (default) this directory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
