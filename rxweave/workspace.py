"""Scratch tables in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet and reading it back. The data survives executor loss, and
the optimizer sees its actual size instead of an estimate whose error compounds every iteration.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.sources import filesystem
from rxweave.sources.parquet import write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark chooses broadcast joins by file size. Dictionary encoding could compress a table of repeated
# values by an arbitrary factor, making it look small enough to broadcast.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    filesystem.MARK_SUCCESS_OPTION: False,
}

# The scratch directory used outside any scratch scope. It is deleted when the application exits.
_APPLICATION_FOLDER = f"rxweave-{uuid.uuid4().hex}"

_scratch_folder = ContextVar("scratch_folder", default=_APPLICATION_FOLDER)
_prepared_roots: set[str] = set()


def get_shared_root(spark: SparkSession) -> str:
    """Return a root directory that every executor can access.

    Uses the session's checkpoint directory, falling back to the user's scratch directory on the
    default file system. Raises ``RuntimeError`` on a cluster if that fallback is on local disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    root = filesystem.qualify(spark, f"/tmp/rxweave-{sc.sparkUser()}")
    if root.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the current scratch directory."""
    root = get_shared_root(spark)
    folder = _scratch_folder.get()
    if folder == _APPLICATION_FOLDER and root not in _prepared_roots:
        filesystem.make_temp_dir(spark, f"{root}/{folder}")
        _prepared_roots.add(root)
    return f"{root}/{folder}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return the given query output directory, or a new scratch path if none is given."""
    return output_folder or new_scratch_path(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads them back."""
    return write_parquet(
        rows, new_scratch_path(rows.sparkSession, "table"), **_WRITE_OPTIONS
    )


def materialize_for_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and read them back in ``session``, so that its configuration applies."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return session.read.schema(rows.schema).parquet(path)


def materialize_concurrently(*tables: DataFrame) -> list[DataFrame]:
    """Materialize independent tables concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *[partial(materialize, df) for df in tables]
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    DataFrames created inside the scope may read from it, so save results before exiting.
    """
    root = get_shared_root(spark)
    folder = f"rxweave-{uuid.uuid4().hex}"
    token = _scratch_folder.set(folder)
    try:
        yield
    finally:
        _scratch_folder.reset(token)
        filesystem.remove(spark, f"{root}/{folder}")


class IterationStateTable:
    """Stores the state of an iterative algorithm, keeping only the latest iteration."""

    def __init__(self, **write_options: object) -> None:
        self._options = {**_WRITE_OPTIONS, **write_options}
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then delete the previous state."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, "state")
        new_state = write_parquet(rows, path, **self._options)
        if self._path:
            filesystem.remove(spark, self._path)
        self._path = path
        return new_state


class AppendOnlyTable:
    """Accumulates per-iteration results in indexed parts that can be read as one table."""

    def __init__(self) -> None:
        self._paths: list[str] = []
        self._like: DataFrame | None = None

    def append(
        self, rows: DataFrame, counted: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Append a part and return it with the number of rows matching ``counted`` (default: all).

        Rows are counted during the write, so a loop needs no second job to check for termination.
        """
        observation = Observation()
        path = new_scratch_path(rows.sparkSession, "part")
        row_count = F.count_if(F.lit(True) if counted is None else counted).alias(
            "rows"
        )
        self._like = write_parquet(
            rows.observe(observation, row_count), path, **_WRITE_OPTIONS
        )
        self._paths.append(path)
        return self._like, observation.get["rows"]

    def read(self, start: int = 0, end: int | None = None) -> DataFrame:
        """Read parts ``[start, end)`` in a single scan. Reads all parts by default."""
        reader = self._like.sparkSession.read.schema(self._like.schema)
        return reader.parquet(*self._paths[start:end])

    def replace(self, start: int, end: int, rows: DataFrame) -> int:
        """Replace parts ``[start, end)`` with ``rows`` and delete their files.

        Returns the number of rows written.
        """
        _, row_count = self.append(rows)
        replaced_paths, self._paths[start:end] = self._paths[start:end], [
            self._paths.pop()
        ]
        for path in replaced_paths:
            filesystem.remove(rows.sparkSession, path)
        return row_count


class BucketedTable:
    """A bucketed table for repeated joins or aggregations on the same keys without a shuffle.

    Spark stores bucketing metadata in the session catalog, so the table stays there until dropped.
    """

    def __init__(self, template: DataFrame, keys: Sequence[str], buckets: int) -> None:
        self._spark = template.sparkSession
        self._name = f"rxweave_{uuid.uuid4().hex}"
        self._path = filesystem.qualify(
            self._spark, new_scratch_path(self._spark, "buckets")
        )
        filesystem.make_dir(self._spark, self._path)
        location = self._path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {self._name} ({', '.join(map(' '.join, template.dtypes))}) USING parquet "
            f"OPTIONS (compression 'zstd', '{filesystem.MARK_SUCCESS_OPTION}' 'false') "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def append(self, rows: DataFrame) -> int:
        """Append ``rows`` and return their count. Their partitioning should match the bucketing."""
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.insertInto(
            self._name
        )
        return observation.get["rows"]

    def read(self) -> DataFrame:
        """Read all rows, with one partition per bucket."""
        return self._spark.table(self._name)

    def drop(self) -> None:
        """Drop the table from the catalog and delete its files."""
        self._spark.sql(f"DROP TABLE {self._name}")
        filesystem.remove(self._spark, self._path)
