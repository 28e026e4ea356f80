"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import copy
import uuid
from datetime import datetime

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# Safe as a delimiter because it cannot occur in a normalised path.
_PATH_DELIMITER = "\n//\n"


class HadoopPath:
    """A file or directory path backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        raw_path = self._hadoop("Path")(path)
        self._files = raw_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._files.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return self._at(self._path.suffix(f"/{name}"))

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def draft(self) -> HadoopPath:
        """Return a unique hidden sibling path for staging a write before renaming it."""
        return self._at(self._path.getParent()) / f"_{uuid.uuid4().hex}"

    def children(self, modified_before: datetime | None = None) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        # Fetch all names at once, since a Py4J call costs far more than listing an entry.
        paths = self._hadoop("FileUtil").stat2Paths(entries)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        joined_paths = path_seq.mkString(_PATH_DELIMITER)
        names = [
            path.rpartition("/")[2]
            for path in joined_paths.split(_PATH_DELIMITER)
            if path
        ]
        if modified_before:
            cutoff_ms = modified_before.timestamp() * 1e3
            names = [
                n
                for n, entry in zip(names, entries)
                if entry.getModificationTime() < cutoff_ms
            ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        staging_path = self.draft()
        stream = self._files.create(staging_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path._rename(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this non-empty directory. Raises ``FileExistsError`` if ``target`` exists.

        If two processes race, only one succeeds: the file system nests the second directory
        inside the first instead of overwriting it.
        """
        if target.exists():
            raise FileExistsError(str(target))
        self._rename(target)
        if (target / self._path.getName()).exists():
            raise FileExistsError(str(target))

    def discard(self) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._files.delete(self._path, True)

    def _rename(self, target: HadoopPath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.fs.{name}")

    def _at(self, path: object) -> HadoopPath:
        clone = copy.copy(self)
        clone._path = path
        return clone
