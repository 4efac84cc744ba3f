"""Versioned Parquet tables stored as immutable commit directories.

Each write goes to a new numbered subdirectory and is committed only once its success marker exists,
so an interrupted write leaves the previous version readable. Only one writer at a time is
supported. A writer deletes its own superseded commits after retaining them for one more write.
Commits from earlier runs are never deleted; ``superseded`` lists them for cleanup.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxweave.operators.skew import lookup
from rxweave.sources import filesystem

# At this many change sets, a keyed table is compacted into a snapshot. An unkeyed table compacts
# every group of this many equal-span change sets into one, so rows are rewritten O(log n) times.
MAX_CHANGE_SETS = 16

_SNAPSHOT = "snapshot"
_CHANGES_DIR = "changes"
_COMPACTED_DIR = "merged"


class _Commit(NamedTuple):
    number: str
    kind: str
    tag: str
    attempt: str

    @property
    def folder(self) -> str:
        return "_".join(self)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        to_arrow_schema(struct_type).empty_table(), struct_type
    )


class VersionedTable:
    """A merge-on-read table made up of its latest snapshot and subsequent change sets.

    Args:
        path: The table's root directory.
        initial: The base data until the first snapshot is written. Also defines the schema.
        key: Primary key columns. If empty, changes are appended.
        merge: For a keyed table, aggregate functions such as ``F.sum`` that merge a column's
            versions. Other columns take their latest value.

    Writes accept a ``tag`` without underscores, such as a micro-batch id. A write with the same tag
    as the latest commit is skipped, which makes replaying that batch idempotent.
    """

    def __init__(
        self,
        path: str,
        initial: DataFrame,
        key: Sequence[str] = (),
        merge: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        self.path = path
        self._initial = initial
        self.spark = initial.sparkSession
        self._key = list(key)
        self._merge = merge or {}
        self._written: set[_Commit] = set()

    def read(self) -> DataFrame:
        """Read the current version. The result stays readable during and after the next write."""
        return self._content(self._live_commits())

    def versions(self) -> DataFrame:
        """Read the stored row versions without merging them by key, which avoids a shuffle."""
        return self._versions(self._live_commits()).drop("_version")

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the table, semi-joined to ``lookup_keys`` on all of that DataFrame's columns.

        Rows are filtered before their versions are merged, so for a small batch the table is
        scanned but not shuffled. The join columns should therefore be key columns, or columns on
        which a superseded version cannot match.
        """
        return self._content(self._live_commits(), lookup_keys)

    def change_sets(self) -> int:
        """Count the change sets that must be read in addition to the snapshot."""
        return sum(commit.kind != _SNAPSHOT for commit in self._live_commits())

    def superseded(self) -> list[str]:
        """List the committed directories that the current version no longer needs."""
        live_dirs = {commit.folder for commit in self._live_commits()}
        committed_dirs = filesystem.list_committed_dirs(self.spark, self.path)
        return [
            f"{self.path}/{name}" for name in committed_dirs if name not in live_dirs
        ]

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Replace the table's contents with ``df``, selecting only the table's columns."""
        commits = self._live_commits()
        if not self._is_repeat(commits, tag):
            self._write(df.select(*self._initial.columns), commits, _SNAPSHOT, tag)
            self._expire(commits)

    def add(self, df: DataFrame, tag: str = "") -> None:
        """Upsert ``df``, which must have unique keys, or append it if the table has no key."""
        commits = self._live_commits()
        if self._is_repeat(commits, tag):
            return
        number = self._next_number(commits)
        kind = _CHANGES_DIR
        df = df.select(
            *self._initial.columns, F.lit(number).cast("bigint").alias("_version")
        )
        to_compact = [
            c for c in commits if int(c.number) > number - _compaction_span(number)
        ]
        if to_compact and not self._key:
            df = self._with_changes(df, to_compact)
            kind = _COMPACTED_DIR
        current_commits = [self._write(df, commits, kind, tag), *commits]
        if self._key and len(current_commits) > MAX_CHANGE_SETS:
            self._write(self._content(current_commits), current_commits, _SNAPSHOT, tag)
        self._expire(commits)

    def _live_commits(self) -> list[_Commit]:
        """Return the commits that make up the current version, newest first."""
        commits, max_needed = [], math.inf
        for name in filesystem.list_committed_dirs(self.spark, self.path):
            commit = _Commit(*name.split("_"))
            if commit.kind == _SNAPSHOT:
                return [*commits, commit]
            if (number := int(commit.number)) <= max_needed:
                commits.append(commit)
                max_needed = number - (
                    _compaction_span(number) if commit.kind == _COMPACTED_DIR else 1
                )
        return commits

    def _expire(self, prev_commits: list[_Commit]) -> None:
        """Delete this writer's commits that were already superseded before its latest write."""
        cutoff = self._next_number(prev_commits)
        for commit in [
            c for c in self._written.difference(prev_commits) if int(c.number) < cutoff
        ]:
            filesystem.remove(self.spark, self._folder(commit))
            self._written.remove(commit)

    def _versions(self, commits: list[_Commit]) -> DataFrame:
        df = self._initial
        if commits and commits[-1].kind == _SNAPSHOT:
            df = self.spark.read.schema(df.schema).parquet(self._folder(commits[-1]))
        return self._with_changes(
            df.withColumn("_version", F.lit(-1).cast("bigint")), commits
        )

    def _with_changes(self, df: DataFrame, commits: list[_Commit]) -> DataFrame:
        change_dirs = [
            self._folder(commit) for commit in commits if commit.kind != _SNAPSHOT
        ]
        if change_dirs:
            df = df.union(self.spark.read.schema(df.schema).parquet(*change_dirs))
        return df

    def _content(
        self, commits: list[_Commit], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._versions(commits)
        if lookup_keys is not None:
            df = lookup(df, lookup_keys.distinct(), lookup_keys.columns, "left_semi")
        if self._key and any(commit.kind == _CHANGES_DIR for commit in commits):
            value_columns = [
                name for name in self._initial.columns if name not in self._key
            ]
            df = df.groupBy(*self._key).agg(*map(self._combined, value_columns))
        return df.select(*self._initial.columns)

    def _combined(self, column: str) -> Column:
        if column in self._merge:
            return self._merge[column](column).alias(column)
        return F.max_by(column, "_version").alias(column)

    def _write(
        self, df: DataFrame, commits: list[_Commit], kind: str, tag: str
    ) -> _Commit:
        commit = _Commit(
            f"{self._next_number(commits):012d}", kind, tag, uuid.uuid4().hex[:12]
        )
        df.write.option(filesystem.MARK_SUCCESS_OPTION, True).parquet(
            self._folder(commit)
        )
        self._written.add(commit)
        return commit

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.folder}"

    @staticmethod
    def _next_number(commits: list[_Commit]) -> int:
        return int(commits[0].number) + 1 if commits else 0

    @staticmethod
    def _is_repeat(commits: list[_Commit], tag: str) -> bool:
        if "_" in tag:
            raise ValueError(f"A tag may not contain an underscore: {tag}")
        return bool(tag and commits) and commits[0].tag == tag


def _compaction_span(number: int) -> int:
    """Return how many writes a compacted commit with this number covers, including itself."""
    span = 1
    while (number + 1) % (span * MAX_CHANGE_SETS) == 0:
        span *= MAX_CHANGE_SETS
    return span
