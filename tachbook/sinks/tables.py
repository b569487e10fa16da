"""Parquet tables with atomic commits, safe against failed or retried writes.

Spark's overwrite mode deletes the target before writing, so a failure loses the table. Here each
write is a regular Parquet write to a new directory, and is committed only once an empty commit
marker with the same name exists under ``_commits``::

    <table>/commit=0000000000_full_-1_<token>/part-*.parquet
    <table>/_commits/0000000/0000000000_full_-1_<token>

This protocol needs no atomic rename, so it also works on object stores. Nothing is deleted:
``superseded`` lists the directories that a retention job may remove. A table supports one writer at
a time, and a write fails if it detects a concurrent commit just before creating its own marker.
"""

import math
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tachbook import storage
from tachbook.scaling.skew import skew_join
from tachbook.session import default_settings

NO_BATCH = -1
DEFAULT_MAX_CHANGES = 32

_FULL, _PART, _SINCE = "full", "part", "since"
# Compaction stops at a commit more than this many times the size of all newer commits combined.
_SIZE_RATIO = 2
# Commit markers are grouped into directories of this size, so a long-running stream lists only the latest.
_FLAGS_PER_FOLDER = 250
# Keeping one file writer open per date partition lets a task skip the sort before writing.
_WRITE_WITHOUT_SORTING = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class Commit(NamedTuple):
    """A committed write: a snapshot (``full``), a delta (``part``) or compacted deltas (``since<n>``)."""

    sequence: int
    kind: str
    batch: int
    token: str

    @property
    def name(self) -> str:
        return f"{self.sequence:010d}_{self.kind}_{self.batch}_{self.token}"

    @property
    def first(self) -> int:
        """The sequence number of the earliest commit this one supersedes, or its own if there is none."""
        if self.kind == _PART:
            return self.sequence
        return 0 if self.kind == _FULL else int(self.kind.removeprefix(_SINCE))

    @classmethod
    def parse(cls, name: str) -> "Commit":
        sequence, kind, batch, token = name.split("_")
        return cls(int(sequence), kind, int(batch), token)


class StoredTable:
    """A table that supports full overwrites and appends.

    Passing a batch ID makes a write idempotent: it is skipped if that batch or a later one is already
    committed. Above ``max_changes`` active commits, the most recent small ones are compacted, so each
    row is rewritten a logarithmic number of times and large commits are left untouched.

    ``fold`` defines how rows from multiple commits are combined, for example by summing. It is applied
    on read, so writers need not read existing data. Each individual write must be pre-aggregated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        max_changes: int | None = DEFAULT_MAX_CHANGES,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rsplit("/", 1)[-1]
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.max_changes = max_changes
        self._fold = fold

    def replace(self, rows: DataFrame, batch: int = NO_BATCH) -> None:
        self._store(rows, _FULL, batch)

    def append(self, rows: DataFrame, batch: int = NO_BATCH) -> None:
        self._store(rows, _PART, batch)
        if self.max_changes and len(commits := self._current()) > self.max_changes:
            self._merge_newest(commits)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._folded(self.folders(), is_whole=True)

    def read_last_write(self) -> DataFrame:
        return self._scan(self.schema, map(self._folder, islice(self._history(), 1)))

    def last_write(self) -> list[str]:
        """Return the latest commit's data directory and marker path, relative to the table root."""
        latest = next(self._history())
        return [
            path.removeprefix(f"{self.path}/")
            for path in (self._folder(latest), self._flag(latest))
        ]

    def writes(self) -> int:
        """Return the number of committed writes."""
        return next((commit.sequence + 1 for commit in self._history()), 0)

    def exists(self) -> bool:
        return self.writes() > 0

    def last_batch(self) -> int:
        return next(
            (commit.batch for commit in self._history() if commit.batch != NO_BATCH),
            NO_BATCH,
        )

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot, oldest first."""
        return [self._folder(commit) for commit in self._current()]

    def superseded(self) -> list[str]:
        """Return the data directories of superseded commits, oldest first."""
        committed_paths = [self._folder(commit) for commit in sorted(self._history())]
        active_paths = {
            path
            for data_dir in self.folders()
            for path in (data_dir, posixpath.dirname(data_dir))
        }
        return [path for path in committed_paths if path not in active_paths]

    def _flag_folders(self) -> list[int]:
        return sorted(
            map(int, storage.child_names(self.spark, f"{self.path}/_commits")),
            reverse=True,
        )

    def _flags_in(self, dir_index: int) -> list[Commit]:
        marker_names = storage.child_names(
            self.spark, f"{self.path}/_commits/{dir_index:07d}"
        )
        return sorted(map(Commit.parse, marker_names), reverse=True)

    def _history(self) -> Iterator[Commit]:
        """Yield all commits, newest first."""
        for dir_index in self._flag_folders():
            yield from self._flags_in(dir_index)

    def _current(self) -> list[Commit]:
        """Return the active commits, oldest first, without listing fully superseded marker directories."""
        commits, covered_from = [], math.inf
        for dir_index in self._flag_folders():
            if dir_index * _FLAGS_PER_FOLDER < covered_from:
                for commit in self._flags_in(dir_index):
                    if commit.sequence < covered_from:
                        commits.append(commit)
                        covered_from = commit.first
        return commits[::-1]

    def _merge_newest(self, commits: Sequence[Commit]) -> None:
        to_compact, total_bytes = [], 0
        for commit in reversed(commits):
            commit_bytes = storage.total_bytes(self.spark, self._folder(commit))
            if len(to_compact) > 1 and commit_bytes > _SIZE_RATIO * total_bytes:
                break
            to_compact.append(commit)
            total_bytes += commit_bytes
        first_seq = to_compact[-1].first
        rows = self._folded(list(map(self._folder, to_compact)), is_whole=not first_seq)
        self._commit(
            rows,
            f"{_SINCE}{first_seq}" if first_seq else _FULL,
            NO_BATCH,
            commits[-1].sequence + 1,
        )

    def _folded(self, paths: Sequence[str], is_whole: bool) -> DataFrame:
        rows = self._scan(self.schema, paths)
        return self._fold(rows) if self._fold and len(paths) > 1 else rows

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={commit.name}"

    def _flag(self, commit: Commit) -> str:
        return f"{self.path}/_commits/{commit.sequence // _FLAGS_PER_FOLDER:07d}/{commit.name}"

    def _scan(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def _store(
        self, rows: DataFrame, kind: str, batch: int, placeholders: Iterable[str] = ()
    ) -> None:
        sequence = self.writes()
        if batch == NO_BATCH or self.last_batch() < batch:
            self._commit(rows, kind, batch, sequence, placeholders)

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        batch: int,
        sequence: int,
        placeholders: Iterable[str] = (),
    ) -> None:
        commit = Commit(sequence, kind, batch, uuid.uuid4().hex)
        self._write(rows, commit)
        for name in placeholders:
            storage.touch(self.spark, f"{self._folder(commit)}/{name}")
        if self.writes() != sequence:
            raise RuntimeError(
                f"Another writer changed the table at {self.path}; this write does not count"
            )
        storage.touch(self.spark, self._flag(commit))

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        rows.select(*self.schema.names).write.parquet(self._folder(commit))


class PartitionedTable(StoredTable):
    """A table partitioned by a date column, with dynamic partition overwrite semantics.

    Rows are not shuffled: each task writes one file per date in its input.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, by: str
    ):
        super().__init__(spark, path, schema, max_changes=None)
        self.by = by

    def replace_partitions(self, rows: DataFrame, also: Iterable[date] = ()) -> None:
        """Overwrite the partitions in ``rows``, plus those in ``also`` even if that leaves them empty."""
        self._store(
            rows, _PART, NO_BATCH, (f"{self.by}={day}/_replaced" for day in also)
        )

    def folders(self) -> list[str]:
        latest_by_partition = {
            name: f"{commit_dir}/{name}"
            for commit_dir in super().folders()
            for name in storage.child_names(self.spark, commit_dir)
            if name.startswith(f"{self.by}=")
        }
        return list(latest_by_partition.values())

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        with default_settings(rows.sparkSession, _WRITE_WITHOUT_SORTING):
            rows.select(*self.schema.names).write.partitionBy(self.by).parquet(
                self._folder(commit)
            )


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, whose write cost scales with the rows changed.

    Reads return the latest change for each key. If ``version`` is set, the row with the highest value
    in that column takes precedence, regardless of arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: str | None = None,
        max_changes: int = DEFAULT_MAX_CHANGES,
    ):
        super().__init__(spark, path, schema, max_changes)
        self.keys = list(keys)
        self.version = version

    def merge(self, changes: DataFrame, batch: int = NO_BATCH) -> None:
        """Upsert one row per key, or delete the key if its ``removed`` column is true."""
        self.append(changes, batch)

    def read(
        self, keys_df: DataFrame | None = None, lasting: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``keys_df`` on its (key) columns.

        ``lasting`` is an additional predicate that is pushed down to the scan. No update or delete
        of a row may change it from true to false.
        """
        latest_df = self._latest(self.folders(), keys_df, lasting)
        return latest_df.filter(~col("removed")).select(*self.schema.names)

    def _latest(
        self,
        paths: Sequence[str],
        keys_df: DataFrame | None = None,
        lasting: Column | None = None,
    ) -> DataFrame:
        stored_schema = (
            StructType(list(self.schema))
            .add("removed", "boolean")
            .add("sequence", "long")
        )
        rows = self._scan(stored_schema, paths)
        if lasting is not None:
            rows = rows.filter(lasting)
        if keys_df is not None:
            rows = skew_join(rows, keys_df, keys_df.columns, "left_semi")
        if len(paths) <= 1:
            return rows
        sort_key = struct(self.version, "sequence") if self.version else col("sequence")
        values = struct(
            *(name for name in stored_schema.names if name not in self.keys)
        )
        latest_df = rows.groupBy(*self.keys).agg(
            max_by(values, sort_key).alias("latest")
        )
        return latest_df.select(*self.keys, "latest.*")

    def _folded(self, paths: Sequence[str], is_whole: bool) -> DataFrame:
        # Retain tombstones as long as an older row or version could otherwise reappear.
        latest_df = self._latest(paths)
        return (
            latest_df.filter(~col("removed"))
            if is_whole and not self.version
            else latest_df
        )

    def _write(self, rows: DataFrame, commit: Commit) -> None:
        removed = (
            col("removed") if "removed" in rows.columns else lit(False).alias("removed")
        )
        sequence = lit(commit.sequence).cast("bigint").alias("sequence")
        rows.select(*self.schema.names, removed, sequence).write.parquet(
            self._folder(commit)
        )
