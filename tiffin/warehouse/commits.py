"""Commit log: versioned files that record the warehouse's Parquet folders and cursors."""

from __future__ import annotations

import json
from bisect import bisect_left
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field
from threading import Lock

from pyspark.sql import SparkSession

from tiffin import filesystem

SINGLE_WRITER_SETTING = "spark.tiffin.singleWriter"

# Serializes commits from the single writer's concurrent jobs on file systems without atomic publish.
_PUBLISH_LOCK = Lock()


@dataclass(frozen=True)
class Part:
    """Metadata for one Parquet folder. `superseding` counts its updates and deletes of rows in earlier parts."""

    folder: str
    revision: int
    rows: int
    superseding: int


@dataclass(frozen=True)
class TableState:
    """Table metadata. `revision` counts writes; tombstones up to revision `rewritten_at` have been purged."""

    definition: str
    revision: int = 0
    rewritten_at: int = 0
    last_id: int = 0
    parts: tuple[Part, ...] = ()

    @property
    def written_rows(self) -> int:
        return sum(part.rows for part in self.parts)


@dataclass(frozen=True)
class Commit:
    """The state of every table and the JSON settings of every workflow. Version 0 is the empty warehouse."""

    version: int = 0
    tables: dict[str, TableState] = field(default_factory=dict)
    workflows: dict[str, str] = field(default_factory=dict)


class CommitLog:
    """A folder of consecutively numbered commit files. Each file is immutable and becomes visible atomically."""

    def __init__(self, spark: SparkSession, folder: str, single_writer: bool):
        self.single_writer = single_writer
        self._spark = spark
        self._folder = folder
        self._last_seen = Commit()

    def latest(self) -> Commit:
        """Find the latest commit by exponential search from the last one seen; the log grows too large to list."""
        cached, step = self._last_seen, 1
        while not self._is_free(cached.version + step):
            step *= 2
        lower_bound = cached.version + step // 2 + 1
        next_version = bisect_left(
            range(cached.version + step), True, lo=lower_bound, key=self._is_free
        )
        self._last_seen = latest = (
            cached
            if next_version == cached.version + 1
            else self.read(next_version - 1)
        )
        return latest

    def read(self, version: int) -> Commit:
        if version == 0:
            return Commit()
        record = json.loads(filesystem.read_text(self._spark, self._path(version)))
        tables = {
            name: TableState(
                **{**state, "parts": tuple(Part(**part) for part in state["parts"])}
            )
            for name, state in record["tables"].items()
        }
        return Commit(version, tables, record["workflows"])

    def publish(self, commit: Commit) -> bool:
        """Write the commit file. Return False if another run has already committed this version."""
        path = self._path(commit.version)
        payload = json.dumps(asdict(commit))
        is_atomic = filesystem.supports_atomic_publish(self._spark, path)
        if not is_atomic and not self.single_writer:
            raise OSError(
                f"on the file system of {self._folder}, two applications could overwrite each other's commits; "
                f"let only one write at a time, and say so by setting {SINGLE_WRITER_SETTING} to true"
            )
        with nullcontext() if is_atomic else _PUBLISH_LOCK:
            published = self._is_free(commit.version) and filesystem.publish_text(
                self._spark, path, payload
            )
        if published:
            self._last_seen = commit
        return published

    def _is_free(self, version: int) -> bool:
        return not filesystem.exists(self._spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"
