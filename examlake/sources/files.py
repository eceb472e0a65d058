"""Access any file system that Spark supports, using the session's Hadoop configuration."""

from __future__ import annotations

import copy
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Supports listing, reading and creating, but not deleting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(str(path))
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = input_path.getFileSystem(hadoop_conf)
        self.path: str = (
            self._file_system.makeQualified(input_path).toString().rstrip("/")
        )

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path(self.path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch all paths as one string, since each JVM call costs more than listing a file.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def find(self, predicate: Callable[[str], object]) -> Iterator[Location]:
        """Recursively yield the files and directories whose name matches `predicate`, in path order.

        Matching and hidden directories are not traversed, to avoid listing their many part files.
        """
        for name in self.names():
            entry = self / name
            if name.startswith((".", "_")):
                continue
            if predicate(name):
                yield entry
            elif self._file_system.isDirectory(self._hadoop_path(entry.path)):
                yield from entry.find(predicate)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path(self.path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(f"{self.path}.pending-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        renamed = self._file_system.rename(temp_path, self._hadoop_path(self.path))
        if not renamed and not (self.exists() and self.read_text() == text):
            raise OSError(f"Could not create {self.path}.")

    def claim(self, text: str) -> str:
        """Write `text` to this directory's claim file unless one exists, and return the stored text.

        The first writer wins, so concurrent jobs all get the same value. This renames a directory
        because a file rename can overwrite its target, but a non-empty directory is never replaced.
        """
        temp_dir = copy.copy(self)
        temp_dir.path += f".pending-{uuid.uuid4().hex}"
        (temp_dir / "claim").write_text(text)
        self._file_system.rename(
            self._hadoop_path(temp_dir.path), self._hadoop_path(self.path)
        )
        return (self / "claim").read_text()


def escape_glob(path: str) -> str:
    """Escape brackets, braces and wildcards so that Spark doesn't read the path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def compute_listing_digest(spark: SparkSession, locations: Iterable[Location]) -> tuple:
    """Use Spark to count all files at or under `locations` and checksum path, size and mtime."""
    paths = [escape_glob(location.path) for location in locations if location.exists()]
    if not paths:
        return ()
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return tuple(
        files_df.selectExpr(
            "count(*)", "sum(hash(path, length, modificationTime))"
        ).first()
    )


def fingerprint(*parts: object) -> str:
    """Return a SHA-256 digest of file listings and settings, for change detection."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()
