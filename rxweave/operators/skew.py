"""Joins that keep partitions balanced when the join key is skewed.

* :func:`lookup` is for many-to-one joins, where a hot key makes one task's *input* too large.
  :func:`salted_lookup` does the same without relying on any session setting.
* :func:`skew_join` is for many-to-many joins, where a hot key makes one task's *output* too large.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rxweave.functions.columns import get_unique_column_name

# Maximum number of keys to salt. Any other key accounts for less than 0.1% of the work.
MAX_HOT_KEYS = 1000

# Session config key and default for the minimum row count that justifies a separate task.
MIN_TASK_ROWS_SETTING = "spark.rxweave.minTaskRows"
DEFAULT_MIN_TASK_ROWS = 20_000

# A task that exceeds this multiple of the minimum row count is split even if no core is idle.
_MAX_TASK_FACTOR = 50

# Hot key splits are smaller than a partition so that hash partitioning balances the load.
_PIECES_PER_PARTITION = 4

# Split further when each extra shard only costs one replicated row.
_SHARDS_PER_PIECE = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def min_task_rows(spark: SparkSession) -> int:
    """Return the minimum row count per task; keys with fewer rows are never split."""
    return int(spark.conf.get(MIN_TASK_ROWS_SETTING, str(DEFAULT_MIN_TASK_ROWS)))


def get_hub_threshold(spark: SparkSession) -> int:
    """Return the group size above which one group's self-join would fill an entire task."""
    return math.isqrt(min_task_rows(spark) * _MAX_TASK_FACTOR)


def estimate_partition_count(spark: SparkSession, rows: float) -> int:
    """Estimate the partitions needed to keep all cores busy, capped at the shuffle partition count."""
    max_tasks = rows / min_task_rows(spark)
    parallelism = min(spark.sparkContext.defaultParallelism, max_tasks)
    return min(
        math.ceil(max(parallelism, max_tasks / _MAX_TASK_FACTOR, 1)),
        get_shuffle_partitions(spark),
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per key. Null keys never match.

    Adaptive query execution (AQE) splits a hot key only when both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join loses this
    optimization if the table was just grouped by the key, or the result is about to be. Null-safe
    equality uses different partitioning expressions, so this join stays eligible, unless an input
    is an unmaterialized lookup on the same key. Broadcasting is left to Spark's size check.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: get_unique_column_name(rows, f"_lookup_{key}") for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    aliased_table = table.dropna(subset=keys).withColumnsRenamed(aliases)
    return rows.join(aliased_table, join_conditions, how).drop(*aliases.values())


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, counted: DataFrame
) -> DataFrame:
    """Run a :func:`lookup`, detecting and salting the hot values of the last join key.

    Key frequencies come from ``counted``, which must include all keys in ``rows`` and should be
    cheap to read. Counting is skipped if Spark will broadcast the table, as there is no shuffle.
    """
    if not _will_broadcast(table):
        key = on[-1]
        workload = Workload.measure(
            counted.dropna(subset=key).groupBy(key).count(), F.col("count")
        )
        if workload.pieces:
            salting = Salting.of(key, workload)
            rows = salting.split(rows, "_salt")
            table = salting.replicate(table, "_salt")
            return lookup(rows, table, [*on, "_salt"], how).drop("_salt")
    return lookup(rows, table, on, how)


def join_endpoint_attributes(
    edges: DataFrame, vertices: DataFrame, how: str = "inner", salted: bool = False
) -> DataFrame:
    """Add each column ``c`` of ``vertices``, keyed by ``id``, as ``src_c`` and ``dst_c``."""
    join = partial(salted_lookup, counted=edges) if salted else lookup
    for endpoint in ("src", "dst"):
        columns = [
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in vertices.columns
        ]
        edges = join(edges, vertices.toDF(*columns), [endpoint], how)
    return edges


def with_group_size(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count for each row's key without shuffling a whole group to one task."""
    return lookup(rows, rows.groupBy(key).agg(F.count("*").alias(output_col)), key)


def repeat_rows(rows: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row ``count`` times, indexed from 0, distributing large counts across tasks."""
    last_index = F.greatest(count.cast("bigint") - 1, F.lit(0))
    block_size = F.lit(min_task_rows(rows.sparkSession)).cast("bigint")
    block_starts = F.sequence(F.lit(0), last_index, block_size)
    blocks = rows.filter(count > 0).withColumn("_block", F.explode(block_starts))
    repartitioned = blocks.repartition(
        get_shuffle_partitions(rows.sparkSession), *blocks.columns
    )
    indices = F.sequence(
        "_block", F.least(F.col("_block") + block_size - 1, last_index)
    )
    return repartitioned.withColumn(index_col, F.explode(indices)).drop("_block")


@dataclass(frozen=True)
class Workload:
    """The total work, required partition count and number of splits for each hot key."""

    total: float
    partitions: int
    pieces: Mapping[Row, int]

    @classmethod
    def measure(cls, key_stats: DataFrame, work: Column) -> Workload:
        """Measure work from one row per key, collecting only the top keys and a sum for the rest."""
        min_rows = min_task_rows(key_stats.sparkSession)
        heavy_key = F.when(work > min_rows, F.struct(*key_stats.columns)).alias("heavy")
        work_totals = (
            key_stats.groupBy(heavy_key)
            .agg(F.sum(work).alias("work"))
            .orderBy(F.isnotnull("heavy"), F.desc("work"))
            .take(MAX_HOT_KEYS + 1)
        )
        is_complete = len(work_totals) <= MAX_HOT_KEYS
        total = (
            sum(row.work for row in work_totals)
            if is_complete
            else key_stats.agg(F.sum(work)).first()[0]
        )
        partitions = estimate_partition_count(key_stats.sparkSession, total)
        split_size = max(total / (partitions * _PIECES_PER_PARTITION), min_rows)
        hot_keys = [row for row in work_totals if row.heavy and row.work > split_size]
        return cls(
            total,
            partitions,
            {row.heavy: math.ceil(row.work / split_size) for row in hot_keys},
        )


@dataclass(frozen=True)
class Salting:
    """The number of shards for each hot value of a key column; other values have one shard."""

    key: str
    shards: Mapping[Hashable, int]

    @classmethod
    def of(cls, key: str, workload: Workload) -> Salting:
        """Derive the shard counts for a many-to-one join from its measured workload."""
        return cls(
            key, {row[key]: n * _SHARDS_PER_PIECE for row, n in workload.pieces.items()}
        )

    def split(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Salt each row by its position, so that duplicate rows also spread across shards.

        Each partition is sorted first to keep the salts deterministic across task retries.
        """
        salt = F.pmod(F.hash("_place"), self._shard_count())
        sorted_rows = rows.sortWithinPartitions(
            F.xxhash64(*rows.columns), *rows.columns
        )
        indexed_rows = sorted_rows.withColumn("_place", F.monotonically_increasing_id())
        return indexed_rows.withColumn(salt_col, salt).drop("_place")

    def shard_by(self, column: str) -> Column:
        """Return a shard index that is the same for all rows with equal key and ``column`` values."""
        return F.pmod(F.hash(column), self._shard_count())

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to every shard of its key."""
        return rows.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), self._shard_count() - 1))
        )

    def _shard_count(self) -> Column:
        key = F.col(self.key)
        counts = F.map_from_arrays(
            F.lit(list(self.shards)), F.lit(list(self.shards.values()))
        )
        return F.when(key.isin(list(self.shards)), counts[key]).otherwise(1)


def skew_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Run a many-to-many inner join with its output distributed evenly across tasks.

    Hot keys are salted on both sides, forming a grid of near-square blocks, one per pair of left
    and right shards. The partition count is based on output size, whereas AQE would use input
    size. Both inputs are read twice, first to count their keys, so they should be cheap to compute
    or materialized.
    """
    key_counts = (
        left.select(on, F.lit(True).alias("is_left"))
        .union(right.select(on, F.lit(False)))
        .filter(F.isnotnull(on))
        .groupBy(F.col(on).alias("key"))
        .agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
    )
    input_output_rows = (F.col("lefts") + 1.0) * (F.col("rights") + 1.0)
    workload = Workload.measure(key_counts, input_output_rows)
    salt_cols = []
    if workload.pieces:
        shard_counts = {
            row.key: _choose_shard_counts(row.lefts, row.rights, n)
            for row, n in workload.pieces.items()
        }
        left_salting = Salting(
            on, {key: counts[0] for key, counts in shard_counts.items()}
        )
        right_salting = Salting(
            on, {key: counts[1] for key, counts in shard_counts.items()}
        )
        salt_cols = ["_row", "_column"]
        left = right_salting.replicate(left_salting.split(left, "_row"), "_column")
        right = left_salting.replicate(right_salting.split(right, "_column"), "_row")
    if workload.partitions > 1:
        left, right = (
            side.repartition(workload.partitions, on, *salt_cols)
            for side in (left, right)
        )
    return left.join(right, [on, *salt_cols]).drop(*salt_cols)


def _will_broadcast(table: DataFrame) -> bool:
    """Check whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _choose_shard_counts(
    left_count: int, right_count: int, num_splits: int
) -> tuple[int, int]:
    """Choose left and right shard counts that cover ``num_splits`` with minimal replication."""
    left_shards = min(
        max(round(math.sqrt(num_splits * (left_count + 1) / (right_count + 1))), 1),
        num_splits,
    )
    return left_shards, math.ceil(num_splits / left_shards)
