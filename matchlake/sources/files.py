"""Directory listing, renaming and small text file I/O on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape ``path`` for Spark readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``, with storage options applied."""

    def __init__(self, spark: SparkSession, path: str, options: Mapping[str, str]):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in options.items():
            hadoop_conf.set(key, str(value))
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, directory: str) -> list[str]:
        """List a directory's entry names, or return ``[]`` if it is missing. Other errors propagate."""
        path = self._path(directory)
        if not self._system.exists(path):
            return []
        return [entry.getPath().getName() for entry in self._system.listStatus(path)]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def rename(self, old_path: str, new_path: str) -> None:
        """Rename a directory. ``new_path`` must not already exist."""
        target = self._path(new_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._path(old_path), target
        ):
            raise OSError(f"Could not rename {old_path} to {new_path}")

    @contextmanager
    def scratch(self, parent: str) -> Iterator[str]:
        """Yield a temporary directory path under ``parent`` and delete it recursively on exit."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
