"""Atomic directory commits on any Hadoop file system."""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Sentinel for the latest directory number.
LATEST_NUMBER = sys.maxsize


class HadoopPath:
    """A path whose file system is resolved from Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def segments(self) -> list[str]:
        """Return the segments of the fully qualified path, starting with the scheme."""
        return [
            part
            for part in self._fs.makeQualified(self._path).toString().split("/")
            if part
        ]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        if not len(statuses):
            return []
        # Fetch the listing as a single "{path,path}" string to avoid several JVM calls per name.
        children = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(children)
        parent = children[0].getParent().toString()
        return [name[:-1] for name in listing.split(f"{parent}/")[1:]]

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def rename(self, target: HadoopPath) -> None:
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot commit {target.path}; is another run writing there?")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a new file containing ``text``."""
        temp_file = HadoopPath(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def _java(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, class_name)


class NumberedFolders:
    """Immutable, write-once directories named ``<path>/<label>=<number>``.

    Each directory is written under ``_staging``, which Spark's readers skip, and then renamed into
    place. Commits are idempotent: committing an existing number is a no-op, so a write can safely
    be retried after a crash.
    """

    def __init__(self, spark: SparkSession, path: str, label: str = "batch"):
        self.spark = spark
        self.path = path
        self.label = label
        self._made_here: dict[int, HadoopPath] = {}

    def numbers(self, max_number: int = LATEST_NUMBER) -> list[int]:
        names = HadoopPath(self.spark, self.path).child_names()
        matches = (re.fullmatch(rf"{self.label}=(-?[0-9]+)", name) for name in names)
        return sorted(
            int(match[1]) for match in matches if match and int(match[1]) <= max_number
        )

    def last(self) -> int:
        """Return the highest committed number, or -1 if there is none."""
        return max(self.numbers(), default=-1)

    def folder(self, number: int) -> str:
        return f"{self.path}/{self.label}={number:09d}"

    def commit(self, number: int, write_fn: Callable[[str], object]) -> str:
        """Stage a directory with ``write_fn``, commit it as ``number``, and return its path."""
        target = HadoopPath(self.spark, self.folder(number))
        if not target.exists():
            staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
            write_fn(staging_dir)
            HadoopPath(self.spark, staging_dir).rename(target)
            self._made_here[number] = target
        return target.path

    def commit_next(self, write_fn: Callable[[str], object]) -> str:
        return self.commit(self.last() + 1, write_fn)

    def remove_own(self, number: int) -> None:
        """Delete directory ``number`` if this instance created it; keep those of earlier runs."""
        if number in self._made_here:
            self._made_here.pop(number).remove()
