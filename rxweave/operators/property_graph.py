"""Operators on the node and relationship tables of a property graph store.

Nodes are ``(node_id, node_type, code, node_labels)``. Relationships are ``(src_id, dest_id)``,
one per ordered pair and without a kind. Upserts return the full resulting table with an
``outcome`` column, and never delete rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.functions.vertices import is_type_name, source_type, type_name
from rxweave.graph import Graph
from rxweave.model import DISEASE, DRUG, TYPE_NAMES
from rxweave.operators.edges import get_endpoints
from rxweave.operators.releases import match_or_assign_ids
from rxweave.operators.skew import lookup
from rxweave.workspace import materialize

# The label assigned to every node on insert.
BASE_LABEL = "Vertex"

# Target number of diseases packed into one row, and the size limit for broadcasting all blocks.
GRID_BLOCK_SIZE = 256
MAX_BROADCAST_BYTES = 8 << 20

_RELATIONSHIP_KEY = ["src_id", "dest_id"]


def node_labels_or_default() -> Column:
    """Return the node's labels, defaulting to the base label for new nodes."""
    return F.coalesce("node_labels", F.array(F.lit(BASE_LABEL)))


def export_tables(graph: Graph) -> tuple[DataFrame, DataFrame]:
    """Return the node and relationship tables, excluding dangling edges and isolated vertices."""
    pairs = materialize(graph.resolved_edges().select("src", "dst").distinct())
    nodes = graph.among(get_endpoints(pairs)).select(
        F.col("id").alias("node_id"), type_name("type").alias("node_type"), "code"
    )
    return nodes, pairs.toDF(*_RELATIONSHIP_KEY)


def upsert_nodes(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert nodes by id, overwriting type and code and preserving labels.

    The outcome is ``inserted``, ``updated``, ``unchanged``, or ``untouched`` if not exported.
    """
    is_exported = F.col("new_type").isNotNull()
    outcome = (
        F.when(~is_exported, "untouched")
        .when(F.isnull("is_stored"), "inserted")
        .when(
            _is_distinct_from("node_type", "new_type")
            | _is_distinct_from("code", "new_code"),
            "updated",
        )
        .otherwise("unchanged")
    )
    updates = {
        "outcome": outcome,
        "node_type": F.coalesce("new_type", "node_type"),
        "code": F.when(is_exported, F.col("new_code")).otherwise(F.col("code")),
        "node_labels": node_labels_or_default(),
    }
    return (
        _full_join_nodes(stored, exported)
        .withColumns(updates)
        .select(*stored.columns, "outcome")
    )


def upsert_relationships(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Upsert and deduplicate pairs; the outcome is ``inserted``, ``matched`` or ``untouched``."""
    outcome = (
        F.when(F.bool_and("is_stored"), "untouched")
        .when(F.bool_or("is_stored"), "matched")
        .otherwise("inserted")
    )
    return (
        stored.select(*_RELATIONSHIP_KEY, F.lit(True).alias("is_stored"))
        .union(exported.select(*_RELATIONSHIP_KEY, F.lit(False)))
        .groupBy(*_RELATIONSHIP_KEY)
        .agg(outcome.alias("outcome"))
    )


def match_by_code(
    edges: DataFrame, nodes: DataFrame, relationships: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve distinct ``(kind, src_code, dst_code)`` edges against a store with its own ids.

    Returns the nodes to insert, with newly assigned ids, and the edges with ``src_id`` and
    ``dest_id``. ``src_match`` and ``dest_match`` hold the same ids if the node already existed.
    """
    typed_edges = edges.withColumn("src_type", source_type("kind")).select(
        type_name("src_type").alias("src_type"),
        "src_code",
        F.lit(TYPE_NAMES[DRUG]).alias("dest_type"),
        F.col("dst_code").alias("dest_code"),
    )
    endpoints = typed_edges.select("src_type", "src_code").union(
        typed_edges.select("dest_type", "dest_code")
    )
    id_mapping = match_or_assign_ids(
        endpoints.toDF("type", "code").distinct(),
        Graph(
            nodes.select("node_id", "node_type", "code").toDF("id", "type", "code"),
            relationships.select(*_RELATIONSHIP_KEY).toDF("src", "dst"),
        ),
    )
    for prefix in ("src", "dest"):
        col_names = [f"{prefix}_{suffix}" for suffix in ("type", "code", "match", "id")]
        typed_edges = lookup(typed_edges, id_mapping.toDF(*col_names), col_names[:2])
    new_nodes = id_mapping.filter(F.isnull("matched_id")).select("id", "type", "code")
    return new_nodes.toDF("node_id", "node_type", "code"), typed_edges


def label_by_type(nodes: DataFrame) -> DataFrame:
    """Append each node's type to its labels if missing, and record it in ``added_label``."""
    has_label = F.array_contains("node_labels", F.col("node_type")).eqNullSafe(True)
    added_label = F.when(is_type_name("node_type") & ~has_label, F.col("node_type"))
    labels = F.concat("node_labels", F.array_compact(F.array(added_label)))
    return nodes.withColumns({"node_labels": labels, "added_label": added_label})


def build_drug_label_graph(nodes: DataFrame, relationships: DataFrame) -> Graph:
    """Build a graph for path search, treating every node labelled ``Drug`` as a drug."""
    vertex_type = F.coalesce(
        *[
            F.when(F.array_contains("node_labels", TYPE_NAMES[ordinal]), ordinal)
            for ordinal in (DRUG, DISEASE)
        ]
    )
    return Graph(
        nodes.select("node_id", vertex_type, "code").toDF("id", "type", "code"),
        relationships.select(*_RELATIONSHIP_KEY, F.lit(None).cast("int")).toDF(
            "src", "dst", "kind"
        ),
    )


def build_graph_from_labels(
    nodes: DataFrame, relationships: DataFrame, labels: Sequence[str]
) -> Graph:
    """Build a graph in which each node's type is its first match in ``labels``."""
    matching_labels = F.array_intersect(
        F.lit(list(labels)).cast("array<string>"), "node_labels"
    )
    vertices = nodes.select("node_id", F.get(matching_labels, 0), "code").toDF(
        "id", "type", "code"
    )
    return Graph(vertices, build_drug_label_graph(nodes, relationships).edges)


def filter_nodes_by_type(nodes: DataFrame, vertex_type: int) -> DataFrame:
    """Return ``(node_id, code)`` for nodes whose ``node_type`` matches, regardless of labels."""
    return nodes.filter(F.col("node_type") == TYPE_NAMES[vertex_type]).select(
        "node_id", "code"
    )


def build_screening_grid(
    diseases: DataFrame, drugs: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Cross join diseases and drugs, both given as ``(node_id, code)``, and flag linked pairs.

    Diseases are packed into blocks, which are broadcast if their measured size is small. Each drug
    is joined with every block and with its links to that block. The blocks are exploded only in
    the last step, so the full grid is never shuffled.
    """
    disease_count, code_bytes = diseases.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("code")))
    ).first()
    num_blocks = max(math.ceil(disease_count / GRID_BLOCK_SIZE), 1)
    assignments = diseases.toDF("disease_id", "disease_code")
    assignments = assignments.withColumn(
        "block", F.pmod(F.hash("disease_id"), F.lit(num_blocks))
    )
    disease_list = F.collect_list(F.struct("disease_id", "disease_code")).alias(
        "diseases"
    )
    blocks = assignments.groupBy("block").agg(disease_list)
    can_broadcast = code_bytes + 32 * disease_count <= MAX_BROADCAST_BYTES

    links = lookup(
        relationships.select(*_RELATIONSHIP_KEY).toDF("disease_id", "drug_id"),
        assignments,
        "disease_id",
    )
    links = links.groupBy("drug_id", "block").agg(
        F.collect_set("disease_id").alias("linked")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    drug_blocks = drugs.toDF("drug_id", "drug_code").withColumn("block", block_ids)
    drug_blocks = drug_blocks.join(links, ["drug_id", "block"], "left")
    drug_blocks = lookup(
        drug_blocks, F.broadcast(blocks) if can_broadcast else blocks, "block"
    )
    is_linked = (
        F.array_contains("linked", F.col("disease_id")).eqNullSafe(True).alias("linked")
    )
    return drug_blocks.select(
        "drug_id", "drug_code", "linked", F.inline("diseases")
    ).select("disease_id", "drug_id", "disease_code", "drug_code", is_linked)


def find_drift(graph: Graph, nodes: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return ``(problem, first_id, second_id)`` per mismatch between the store and graph export."""
    expected_nodes, expected_relationships = export_tables(graph)
    in_both = F.col("is_stored") & F.col("new_type").isNotNull()
    node_problems = F.array(
        F.when(F.isnull("is_stored"), "node_missing"),
        F.when(F.isnull("new_type"), "node_surplus"),
        F.when(in_both & _is_distinct_from("node_type", "new_type"), "type_differs"),
        F.when(in_both & _is_distinct_from("code", "new_code"), "code_differs"),
    )
    node_drift = _full_join_nodes(nodes, expected_nodes).select(
        F.explode(F.array_compact(node_problems)).alias("problem"),
        F.col("node_id").alias("first_id"),
        F.col("node_id").alias("second_id"),
    )
    is_missing = F.col("outcome") == "inserted"
    relationship_drift = (
        upsert_relationships(relationships, expected_relationships)
        .filter(F.col("outcome") != "matched")
        .select(
            F.when(is_missing, "relationship_missing").otherwise(
                "relationship_surplus"
            ),
            *_RELATIONSHIP_KEY,
        )
    )
    return node_drift.union(relationship_drift)


def _full_join_nodes(stored: DataFrame, exported: DataFrame) -> DataFrame:
    incoming = exported.withColumnsRenamed(
        {"node_type": "new_type", "code": "new_code"}
    )
    return stored.withColumn("is_stored", F.lit(True)).join(incoming, "node_id", "full")


def _is_distinct_from(left_col: str, right_col: str) -> Column:
    return ~F.col(left_col).eqNullSafe(F.col(right_col))
