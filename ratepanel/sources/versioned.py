"""A table published as whole, immutable versions.

A new version is written to a folder of its own and becomes current with its commit
(see :mod:`ratepanel.sources.commits`). A reader never sees a partial version, a failed
write leaves the previous one current, a stopped job can simply run again, and of two
writers neither touches the other's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from ratepanel.sources.commits import CommitLog, unused_folders


@dataclass(frozen=True)
class Head:
    """The current version and the tag it was published with."""
    version: int
    tag: str


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 writer=None, reader=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.commits = CommitLog(spark, root)
        self._writer = writer
        self._reader = reader
        self._own: dict[str, int | None] = {}  # folders that this object wrote and has not removed, with their version

    def head(self) -> Head | None:
        """The current version and its tag, or None before the first commit."""
        version = self.commits.last()
        return Head(version, self.commits.entry(version)["tag"]) if version else None

    def current_version(self) -> int | None:
        return self.commits.last() or None

    def read(self, version: int | None = None) -> DataFrame | None:
        """A published version, by default the current one; None before the first commit."""
        version = self.current_version() if version is None else version
        return None if version is None else self.read_folder(self.commits.entry(version)["folder"])

    def read_folder(self, folder: str) -> DataFrame:
        path = f"{self.root}/{folder}"
        if self._reader is not None:
            return self._reader(self.spark, path)
        return self.spark.read.format(self.fmt).load(path)

    def write(self, df: DataFrame) -> str:
        """Write ``df`` to a new folder, without publishing it, and return the folder's name."""
        folder = f"data-{uuid.uuid4().hex}"
        self._own[folder] = None
        if self._writer is not None:
            self._writer(df, f"{self.root}/{folder}")
        else:
            df.write.format(self.fmt).save(f"{self.root}/{folder}")
        return folder

    def publish(self, folder: str, tag: str = "", after: int | None = None) -> int | None:
        """Make a written folder the next version and return its number.

        With ``after``, only if that version (0: none) is still the current one; else None.
        """
        entry = {"folder": folder, "tag": tag, "at": datetime.now(timezone.utc).isoformat()}
        while True:
            last = self.commits.last()
            if after is not None and last != after:
                return None
            if self.commits.add(last + 1, entry):
                self._own[folder] = last + 1
                return last + 1

    def commit(self, df: DataFrame, tag: str = "") -> int:
        """Write ``df`` and make it current, whatever was current before. Returns the new version."""
        return self.publish(self.write(df), tag)

    def update(self, change: Callable[[DataFrame | None], DataFrame], tag: str = "") -> int:
        """Publish ``change(current table)``; if another writer was faster, work from its version again."""
        while True:
            base = self.commits.last()
            version = self.publish(self.write(change(self.read(base) if base else None)), tag, after=base)
            if version is not None:
                return version

    def prune(self, keep: int) -> None:
        """Remove outdated versions and unfinished writes of this object, but for the newest ``keep`` versions.

        Folders of other writers, which may still be writing or reading, stay.
        """
        if keep < 1:
            raise ValueError("the current version must stay: keep at least 1")
        for folder in sorted(self._own.keys() - self._newest(keep)):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            del self._own[folder]

    def stored_versions(self) -> set[int]:
        """The published versions that this object wrote and that are still stored."""
        return {version for version in self._own.values() if version is not None}

    def leftovers(self, keep: int, older_than: timedelta) -> list[str]:
        """Old folders that belong to none of the newest ``keep`` versions; see :func:`unused_folders`."""
        return unused_folders(self.spark, self.root, self._newest(keep), older_than)

    def _newest(self, keep: int) -> set[str]:
        last = self.commits.last()
        return {self.commits.entry(n)["folder"] for n in range(max(1, last - keep + 1), last + 1)}
