"""File and folder operations on any Hadoop file system that Spark is configured to use.

Output is committed by renaming a completed staging folder into place. This requires a file
system with atomic renames and a single writer per target.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from procure_spark.session import unique_name

# The rename commits the write, so Spark's _SUCCESS marker is not needed.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
CONCURRENT_RENAMES = 32


class FileStore:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._system.makeQualified(self._path(root)).toString()

    def uri(self, path: str) -> str:
        return self._path(path).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or ()
        return sorted(status.getPath().toString() for status in statuses)

    def find(self, folder: str, name_pattern: str) -> list[str]:
        """Recursively find files and folders under ``folder`` whose names match the glob."""
        matches = []
        while self._system.globStatus(self._path(f"{folder}/*")):
            matches += self.glob(f"{folder}/{name_pattern}")
            folder += "/*"
        return matches

    def usage(self, folder: str) -> tuple[int, int]:
        """Return the number of files under ``folder`` and their total size in bytes."""
        summary = self._system.getContentSummary(self._path(folder))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file, which must not exist yet."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def make_folder(self, folder: str) -> None:
        if not self.exists(folder):
            self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        self._rename(source, target)

    def merge_folders(self, targets: Mapping[str, str]) -> None:
        """Rename each folder to its target, or move its files in if the target already exists.

        Renames run concurrently, with one file system call per file.
        """

        def plan_moves(source: str, target: str) -> list[tuple[str, str]]:
            if not self.exists(target):
                self.make_folder(posixpath.dirname(target))
                return [(source, target)]
            return [
                (path, target + path.removeprefix(source))
                for path in self.glob(f"{source}/*")
            ]

        with ThreadPoolExecutor(CONCURRENT_RENAMES) as pool:
            plans = pool.map(plan_moves, targets, targets.values())
            futures = [
                pool.submit(self._rename, *move) for moves in plans for move in moves
            ]
        for future in futures:
            future.result()

    def _rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a new staging path, which is deleted on exit unless it was moved into place."""
        folder = f"{self.root}/_staging/{unique_name('write')}"
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)
