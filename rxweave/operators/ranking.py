"""Row numbering and ranking without shuffling a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxweave.operators.skew import lookup
from rxweave.workspace import materialize

Ordering = Sequence[str | Column]

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_dense_index(
    df: DataFrame, order_by: Ordering, output_col: str, start: int = 0
) -> DataFrame:
    """Add a consecutive row index beginning at ``start``. ``order_by`` must have no ties.

    Rows are range-partitioned, numbered within each partition and materialized, which freezes the
    sampled range bounds. Only one count per partition is collected, to compute the offsets.
    """
    numbered = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_BITS).cast("int")
    local_index = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    offset = _partition_offset(numbered, partition_id, F.lit(1))
    return numbered.withColumn(output_col, offset + local_index + start).drop("_place")


def with_running_total(
    df: DataFrame, order_by: Ordering, value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of an integer ``value``; ties are ordered arbitrarily.

    Each range partition is summed independently, and one total per partition is collected.
    """
    window = Window.partitionBy("_range").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    partial_sums = materialize(
        df.repartitionByRange(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(output_col, F.zeroifnull(F.sum(value).over(window)))
    )
    offset = _partition_offset(partial_sums, F.col("_range"), value)
    return partial_sums.withColumn(output_col, offset + F.col(output_col)).drop(
        "_range"
    )


def rank_within(
    df: DataFrame, group_col: str, order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to arbitrarily large groups."""
    indexed = with_dense_index(df, [group_col, *order_by], "_index")
    group_offsets = indexed.groupBy(group_col).agg(F.min("_index").alias("_first"))
    rank = F.col("_index") - F.col("_first") + 1
    return (
        lookup(indexed, group_offsets, group_col)
        .withColumn(output_col, rank)
        .drop("_index", "_first")
    )


def top_k(
    df: DataFrame,
    group_cols: str | Sequence[str],
    order_by: Ordering,
    k: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark applies the limit map-side before the shuffle, so a skewed group sends at most ``k`` rows
    per map task. This only applies up to a configured threshold; a larger ``k`` raises ``ValueError``.
    """
    conf_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if k > int(df.sparkSession.conf.get(conf_key)):
        raise ValueError(
            f"k = {k} exceeds {conf_key}; raise that setting or use rank_within"
        )
    window = Window.partitionBy(
        group_cols if isinstance(group_cols, str) else list(group_cols)
    ).orderBy(*order_by)
    return df.withColumn(output_col, F.row_number().over(window)).filter(
        F.col(output_col) <= k
    )


def collect_in_rank_order(value: str | Column, rank_col: str = "rank_no") -> Column:
    """Aggregate a :func:`top_k` group into an array of at most ``k`` values, sorted by rank."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct(rank_col, value.alias("value"))))[
        "value"
    ]


def _partition_offset(
    materialized: DataFrame, partition_id: Column, value: Column
) -> Column:
    partition_sums = dict(
        materialized.groupBy(partition_id).agg(F.sum(value)).collect()
    )
    ordered_sums = (
        partition_sums.get(index) or 0
        for index in range(max(partition_sums, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(ordered_sums, initial=0))
    return F.expr(f"array({offsets})")[partition_id]
