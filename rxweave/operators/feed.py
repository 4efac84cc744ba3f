"""The triplet feed: one edge per row, with the id, type name and code of both endpoints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.functions.vertices import is_type_name, type_name, type_ordinal
from rxweave.graph import Graph
from rxweave.model import DRUG, INTERACTS, TREATS


def to_feed(graph: Graph) -> DataFrame:
    """Convert the edges with two known endpoints to the feed schema, plus a ``kind`` column."""
    return graph.triplets().select(
        F.col("src").alias("src_id"),
        type_name("src_type").alias("src_type"),
        "src_code",
        F.col("dst").alias("dest_id"),
        type_name("dst_type").alias("dest_type"),
        F.col("dst_code").alias("dest_code"),
        "kind",
    )


def from_feed(feed: DataFrame) -> Graph:
    """Build a graph from the valid feed rows, inferring each edge's kind from its source type."""
    valid_rows = get_valid_rows(feed)
    vertices = get_latest_nodes(valid_rows).select(
        "node_id", type_ordinal("node_type"), "code"
    )
    kind = F.when(type_ordinal("src_type") == DRUG, INTERACTS).otherwise(TREATS)
    edges = valid_rows.select("src_id", "dest_id", kind)
    return Graph(vertices.toDF("id", "type", "code"), edges.toDF("src", "dst", "kind"))


def recency_key() -> Column:
    """Return a sort key that orders a node's records by recency, independent of arrival order."""
    return F.struct("last_sent_at", "node_type", "code")


def get_latest_nodes(feed: DataFrame) -> DataFrame:
    """Return the latest ``(node_id, last_sent_at, node_type, code)`` record for each node."""
    mentions = extract_node_mentions(feed, "sent_at").withColumnRenamed(
        "sent_at", "last_sent_at"
    )
    latest = mentions.groupBy("node_id").agg(F.max(recency_key()).alias("latest"))
    return latest.select("node_id", "latest.*")


def extract_node_mentions(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``(node_id, node_type, code)`` and ``extra_cols`` for both endpoints of every row."""
    endpoints = [
        F.struct(
            F.col(f"{end}_id").alias("node_id"),
            F.col(f"{end}_type").alias("node_type"),
            F.col(f"{end}_code").alias("code"),
        )
        for end in ("src", "dest")
    ]
    return feed.select(F.inline(F.array(*endpoints)), *extra_cols)


def extract_feed_edges(feed: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` for the rows where both ids are non-null."""
    return feed.select("src_id", "dest_id").toDF("src", "dst").dropna()


def get_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows where both endpoints have a non-null id and a known type."""
    return feed.filter(_rejection_reason().isNull())


def get_invalid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with all their columns plus a ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def _rejection_reason() -> Column:
    missing_id = F.isnull("src_id") | F.isnull("dest_id")
    has_known_types = is_type_name("src_type") & is_type_name("dest_type")
    return F.when(missing_id, "missing_id").when(~has_known_types, "unknown_type")
