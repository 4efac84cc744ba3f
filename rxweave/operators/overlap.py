"""Intersection of group memberships for vertex pairs.

Each pair is expanded from the endpoint with fewer memberships and checked against the other one.
The cost is the sum of these smaller counts, which is near-linear on sparse graphs even if they have
hubs (Chiba and Nishizeki, "Arboricity and subgraph listing algorithms", 1985).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.operators.skew import skew_join, lookup, join_endpoint_attributes
from rxweave.workspace import materialize


def expand_smaller_endpoint(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Join each ``(src, dst)`` pair with the ``memberships`` of the endpoint that has fewer.

    ``memberships`` has an ``id`` column and should be materialized. In the result, ``id`` is the
    expanded endpoint and ``other`` is the opposite one.
    """
    pairs_with_counts = join_endpoint_attributes(
        pairs, memberships.groupBy("id").count()
    )
    src_is_smaller = F.col("src_count") <= F.col("dst_count")
    oriented = pairs_with_counts.select(
        *pairs.columns,
        F.when(src_is_smaller, F.col("src")).otherwise(F.col("dst")).alias("id"),
        F.when(src_is_smaller, F.col("dst")).otherwise(F.col("src")).alias("other"),
    )
    return skew_join(materialize(oriented), memberships, "id")


def find_shared_groups(
    pairs: DataFrame, memberships: DataFrame, group_col: str
) -> DataFrame:
    """Return one row per pair and group that contains both of its endpoints.

    ``memberships`` has one row per ``id`` and ``group_col``; its other columns are passed through.
    """
    other_memberships = memberships.select(F.col("id").alias("other"), group_col)
    shared = lookup(
        expand_smaller_endpoint(pairs, memberships),
        other_memberships,
        ["other", group_col],
        "left_semi",
    )
    return shared.drop("id", "other")
