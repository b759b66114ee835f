"""Consistent sets of tables: numbered manifests that each name one version of every table.

A build writes new versions of several tables, tests them, and publishes them
together as the next manifest. Readers take the latest manifest, so they see all
tables of one build, never a mix. A manifest never changes. The next one appears in one
step, and only if no other build has published since this one began:
its number would be taken. Whatever fails before that leaves everything as it was.

The manifest needs a file system that renames in one step and never onto an existing file, as
HDFS does.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from kontora.sources.versions import read_version, write_version


class SnapshotMoved(RuntimeError):
    """Another build has published since this one began."""


@dataclass(frozen=True)
class Snapshot:
    """The version of each table, and whatever builds note about them; number 0 is the empty set before the first build."""

    number: int = 0
    versions: dict[str, str] = field(default_factory=dict)
    notes: dict[str, str] = field(default_factory=dict)


class TableSet:
    """The tables below ``root`` and their snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._path().getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())

    def _path(self, *parts: str):
        return self._hadoop.Path("/".join((self.root, *parts)))

    def names(self, *folder: str) -> list[str]:
        """The names of what lies in a folder below the root; none if it doesn't exist."""
        path = self._path(*folder)
        return [f.getPath().getName() for f in self._files.listStatus(path)] if self._files.exists(path) else []

    def size(self, *parts: str) -> int:
        """The bytes below a path."""
        return self._files.getContentSummary(self._path(*parts)).getLength()

    def put(self, *parts: str) -> None:
        """Create an empty file."""
        self._files.create(self._path(*parts), False).close()

    def remove(self, *parts: str) -> None:
        """Remove a file or folder; for callers that have written it themselves."""
        self._files.delete(self._path(*parts), True)

    def numbers(self) -> list[int]:
        """The numbers of all snapshots, ascending."""
        return sorted(int(n.removesuffix(".json")) for n in self.names("snapshots") if n.endswith(".json") and not n.startswith("."))

    def hide(self, number: int) -> None:
        """Take a snapshot off the list, without removing anything."""
        self._files.rename(self._path("snapshots", f"{number:012d}.json"), self._path("snapshots", f".hidden-{number:012d}"))

    def unhide(self, number: int) -> None:
        self._files.rename(self._path("snapshots", f".hidden-{number:012d}"), self._path("snapshots", f"{number:012d}.json"))

    def remove_hidden(self, number: int) -> None:
        self.remove("snapshots", f".hidden-{number:012d}")

    def current(self) -> Snapshot:
        """The latest snapshot."""
        numbers = self.numbers()
        return self.snapshot(numbers[-1]) if numbers else Snapshot()

    def snapshot(self, number: int) -> Snapshot:
        """The snapshot of this number."""
        text = self.spark.read.text(f"{self.root}/snapshots/{number:012d}.json", wholetext=True).first()[0]
        return Snapshot(number, **json.loads(text))

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as a new version of ``table`` that no snapshot names yet; returns the version."""
        return write_version(df, f"{self.root}/{table}", partition_by)

    def read(self, table: str, version: str) -> DataFrame:
        return read_version(self.spark, f"{self.root}/{table}", version)

    def read_from(self, snapshot: Snapshot, table: str) -> DataFrame | None:
        """The table as the snapshot has it, or None if it has none."""
        return self.read(table, snapshot.versions[table]) if table in snapshot.versions else None

    def publish(self, base: Snapshot, versions: dict[str, str], notes: dict[str, str] | None = None) -> Snapshot:
        """The snapshot after ``base``: its versions and notes with these in their place.

        Raises ``SnapshotMoved`` if ``base`` is no longer the latest.
        """
        following = Snapshot(base.number + 1, {**base.versions, **versions}, {**base.notes, **(notes or {})})
        place = self._path("snapshots", f"{following.number:012d}.json")
        draft = self._path("snapshots", f".{following.number:012d}-{uuid.uuid4().hex[:12]}")
        out = self._files.create(draft, False)
        try:
            out.write(bytearray(json.dumps({"versions": following.versions, "notes": following.notes}, sort_keys=True), "utf-8"))
        finally:
            out.close()
        if self._files.exists(place) or not self._files.rename(draft, place):
            self._files.delete(draft, False)
            raise SnapshotMoved(f"snapshot {following.number} of {self.root} exists")
        return following
