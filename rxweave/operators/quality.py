"""Data quality checks and repairs to apply to input before running graph algorithms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.functions.codes import has_codes, normalize_code
from rxweave.functions.vertices import is_type_name, kind_matches_endpoints
from rxweave.graph import Graph
from rxweave.operators.feed import extract_node_mentions
from rxweave.operators.skew import lookup, join_endpoint_attributes


def find_graph_problems(graph: Graph) -> DataFrame:
    """Return one ``(id, problem, occurrences)`` row per problem, or no rows for a valid graph.

    * ``dangling``: edges reference the id, but it has no vertex row.
    * ``wrong_kind``: outgoing edges have a kind that does not match their endpoint types.
    * ``duplicate_id``: other vertex rows have the same id.
    * ``duplicate_code``: other vertices have the same type and code.
    * ``missing_code``: the code is null or empty.
    * ``isolated``: the vertex has no incident edges.
    """
    vertices = (
        graph.vertices.groupBy("id")
        .agg(F.count("*").alias("rows"), F.min(F.struct("type", "code")).alias("first"))
        .select("id", "rows", "first.*")
    )
    triplets = Graph(vertices, graph.edges).triplets("left")
    is_resolved = F.col("src_type").isNotNull() & F.col("dst_type").isNotNull()
    edge_counts = (
        triplets.withColumn("id", F.explode(F.array_distinct(F.array("src", "dst"))))
        .groupBy("id")
        .agg(
            F.count("*").alias("touches"),
            F.count_if(
                (F.col("id") == F.col("src")) & is_resolved & ~kind_matches_endpoints()
            ).alias("unfit"),
        )
    )
    duplicate_codes = (
        vertices.filter(has_codes("code"))
        .groupBy("type", "code")
        .agg((F.count("*") - 1).alias("namesakes"))
        .filter(F.col("namesakes") > 0)
    )
    vertex_stats = lookup(vertices, duplicate_codes, ["type", "code"], "left")
    vertex_exists = F.col("rows").isNotNull()
    problem_counts = {
        "dangling": F.when(~vertex_exists, F.col("touches")),
        "wrong_kind": F.col("unfit"),
        "duplicate_id": F.col("rows") - 1,
        "duplicate_code": F.col("namesakes"),
        "missing_code": F.when(vertex_exists & ~has_codes("code"), 1),
        "isolated": F.when(F.isnull("touches"), 1),
    }
    return _count_problems(
        vertex_stats.join(edge_counts, "id", "full"), "id", problem_counts
    )


def find_feed_problems(feed: DataFrame) -> DataFrame:
    """Return one ``(node_id, problem, occurrences)`` row per problem in a triplet feed.

    ``unknown_type`` and ``missing_code`` count mentions; ``conflicting_type`` and
    ``conflicting_code`` count the distinct values for an id.
    """
    valid_type = F.when(is_type_name("node_type"), F.col("node_type"))
    node_stats = (
        extract_node_mentions(feed)
        .filter(F.col("node_id").isNotNull())
        .groupBy("node_id")
        .agg(
            F.count_if(valid_type.isNull()).alias("untyped"),
            F.count_if(~has_codes("code")).alias("uncoded"),
            (F.min(valid_type) != F.max(valid_type)).alias("both_types"),
            F.count_distinct(F.when(has_codes("code"), F.col("code"))).alias("codes"),
        )
    )
    problem_counts = {
        "unknown_type": F.col("untyped"),
        "missing_code": F.col("uncoded"),
        "conflicting_type": F.when(F.col("both_types"), 2),
        "conflicting_code": F.when(F.col("codes") > 1, F.col("codes")),
    }
    return _count_problems(node_stats, "node_id", problem_counts)


def find_duplicate_groups(vertices: DataFrame) -> DataFrame:
    """Group duplicate vertices and return ``(id, kept_id, group_size)`` for every vertex.

    Vertices are duplicates if they have the same type and their codes differ only in padding or
    ASCII case. The lowest id in a group is canonical. Vertices without a code are never grouped.
    """
    normalized = vertices.select("id", "type", normalize_code("code").alias("plain"))
    duplicate_groups = (
        normalized.filter(has_codes("plain"))
        .groupBy("type", "plain")
        .agg(F.min("id").alias("kept_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return lookup(normalized, duplicate_groups, ["type", "plain"], "left").select(
        "id",
        F.coalesce("kept_id", "id").alias("kept_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def merge_vertices(graph: Graph, duplicate_groups: DataFrame) -> Graph:
    """Deduplicate vertices using :func:`find_duplicate_groups` output and remap their edges."""
    id_mapping = duplicate_groups.filter(F.col("id") != F.col("kept_id")).select(
        "id", "kept_id"
    )
    edges = join_endpoint_attributes(graph.edges, id_mapping, "left").select(
        F.coalesce("src_kept_id", "src").alias("src"),
        F.coalesce("dst_kept_id", "dst").alias("dst"),
        "kind",
    )
    return Graph(graph.vertices.join(id_mapping, "id", "left_anti"), edges)


def build_pair_catalog(interactions: DataFrame) -> DataFrame:
    """Summarize each unordered drug pair: reports per direction, origin count and time range."""
    is_forward = F.col("drug1") <= F.col("drug2")
    forward_rows = F.count_if(is_forward)
    backward_rows = F.count_if(~is_forward)
    direction = (
        F.when(F.col("drug_a") == F.col("drug_b"), "self")
        .when((forward_rows > 0) & (backward_rows > 0), "both")
        .otherwise("one_way")
    )
    return (
        interactions.filter(has_codes("drug1", "drug2"))
        .withColumns(
            {
                "drug_a": F.least("drug1", "drug2"),
                "drug_b": F.greatest("drug1", "drug2"),
            }
        )
        .groupBy("drug_a", "drug_b")
        .agg(
            forward_rows.alias("forward_rows"),
            backward_rows.alias("backward_rows"),
            direction.alias("direction"),
            F.count_distinct("origin").alias("origins"),
            F.min("reported_at").alias("first_reported_at"),
            F.max("reported_at").alias("last_reported_at"),
        )
    )


def _count_problems(
    df: DataFrame, key_col: str, problem_counts: Mapping[str, Column]
) -> DataFrame:
    wide = df.select(
        key_col,
        *[count.cast("bigint").alias(name) for name, count in problem_counts.items()],
    )
    return wide.unpivot(key_col, list(problem_counts), "problem", "occurrences").filter(
        "occurrences > 0"
    )
