"""A stored view that is published anew while it is being read.

Every version is a folder of its own and counts from the moment its
``_SUCCESS`` file appears, so readers see it whole or not at all. A reader
leaves a small file, its lease, beside the version it reads. A clean-up removes
superseded versions without a lease.

Opening and cleaning up may happen at once, on different machines. The
clean-up marks a version before it looks for leases, and a reader looks for the
mark after it has left its lease, so at least one of the two sees the other
and steps back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from threatscope.streaming.jobs import committed_versions


class _Folder:
    """The files of a versioned view, on whatever file system Spark writes to."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def version(self, n: int | str) -> str:
        return f"{self.root}/version={n}"

    def mark(self, n: int) -> str:
        return f"{self.root}/_removing/{n}"

    def leases(self, n: int) -> str:
        return f"{self.root}/_readers/{n}"

    def create(self, path: str) -> None:
        self._files.create(self._path(path), False).close()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def delete(self, path: str) -> None:
        self._files.delete(self._path(path), True)

    def last_version(self) -> int:
        """The highest number taken, by versions whose writing failed too."""
        found = self._files.globStatus(self._path(self.version("*")))
        return max((int(f.getPath().getName().split("=")[1]) for f in found or ()), default=0)

    def is_leased(self, n: int) -> bool:
        return bool(self._files.globStatus(self._path(f"{self.leases(n)}/*")))


class OpenVersion:
    """One version held by a reader; it stays unchanged until the reader closes it.

    A reader that is lost without closing keeps its version from being removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        folder = _Folder(spark, root)
        while True:
            versions = committed_versions(spark, root)
            if not versions:
                raise FileNotFoundError(f"no version under {root}")
            self.version = versions[-1]
            self._lease = f"{folder.leases(self.version)}/{uuid.uuid4().hex}"
            folder.create(self._lease)
            # In this order: a mark goes only after the version has gone.
            marked = folder.exists(folder.mark(self.version))
            if not marked and folder.exists(f"{folder.version(self.version)}/_SUCCESS"):
                break
            folder.delete(self._lease)
        self._folder = folder
        self.rows: DataFrame = spark.read.parquet(folder.version(self.version))

    def close(self) -> None:
        """Let the version go; its rows must have been read by now."""
        self._folder.delete(self._lease)

    def __enter__(self) -> OpenVersion:
        return self

    def __exit__(self, *_) -> None:
        self.close()


class ViewPublisher:
    """Publishes a view under ``root`` and cleans up the versions that it published itself."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = _Folder(spark, root)
        self._published: list[int] = []

    def publish(self, view: DataFrame) -> int:
        """Store the next version; only one publisher may write to a view at a time."""
        version = self._folder.last_version() + 1
        view.write.parquet(self._folder.version(version))
        self._published.append(version)
        return version

    def clean_up(self) -> list[int]:
        """Remove superseded versions that nobody reads; their numbers."""
        newest = max(committed_versions(self._spark, self._folder.root), default=0)
        return [v for v in list(self._published) if v < newest and self._remove(v)]

    def _remove(self, version: int) -> bool:
        folder = self._folder
        folder.create(folder.mark(version))
        unread = not folder.is_leased(version)
        if unread:
            folder.delete(folder.version(version))
            self._published.remove(version)
        folder.delete(folder.mark(version))
        return unread
