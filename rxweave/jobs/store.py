"""Idempotent jobs that update and query the graph store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxweave.graph import Graph, Seeds
from rxweave.model import DRUG, TYPE_NAMES
from rxweave.operators import property_graph
from rxweave.operators.build import build_edges_by_code
from rxweave.operators.paths import Direction, Hop, count_positions
from rxweave.operators.skew import repeat_rows
from rxweave.sources.store import GraphStore
from rxweave.workspace import materialize


@dataclass(frozen=True)
class PathSearch:
    """Path search criteria: direction, hop range, and the labels allowed after the start node."""

    direction: Direction = Direction.BOTH
    min_hops: int = 2
    max_hops: int = 2
    labels: tuple[str, ...] = (TYPE_NAMES[DRUG],)


TWO_DRUG_HOPS = PathSearch()


def upsert_nodes(store: GraphStore, nodes: DataFrame) -> DataFrame:
    """Upsert nodes by id and return the resulting table with each node's outcome."""
    upserted = materialize(property_graph.upsert_nodes(store.nodes.read(), nodes))
    store.nodes.replace(upserted)
    return upserted


def upsert_relationships(store: GraphStore, pairs: DataFrame) -> DataFrame:
    """Upsert distinct pairs and return the resulting table with each relationship's outcome."""
    upserted = materialize(
        property_graph.upsert_relationships(store.relationships.read(), pairs)
    )
    store.relationships.replace(upserted)
    return upserted


def export_graph(store: GraphStore, graph: Graph) -> None:
    """Upsert a graph's edges and their endpoints, preserving the graph's ids."""
    nodes, pairs = property_graph.export_tables(graph)
    store.nodes.replace(property_graph.upsert_nodes(store.nodes.read(), nodes))
    existing = store.relationships.read()
    store.relationships.replace(property_graph.upsert_relationships(existing, pairs))


def export_lists(
    store: GraphStore, treatments: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Upsert edges from the raw lists by type and code, and return each edge with its outcome."""
    edges = materialize(build_edges_by_code(treatments, interactions).distinct())
    new_nodes, resolved_edges = property_graph.match_by_code(
        edges, store.nodes.read(), store.relationships.read()
    )
    resolved_edges = materialize(resolved_edges)
    upsert_nodes(store, new_nodes)
    upserted = upsert_relationships(store, resolved_edges.select("src_id", "dest_id"))
    return resolved_edges.join(upserted, ["src_id", "dest_id"]).select(
        "src_type", "src_code", "dest_code", "src_match", "dest_match", "outcome"
    )


def label_nodes(store: GraphStore) -> DataFrame:
    """Label every node with its type.

    Returns the nodes with their ``added_label``. The result is only readable until the next write
    to the node table.
    """
    labelled = property_graph.label_by_type(store.nodes.read())
    store.nodes.replace(labelled)
    return labelled


def count_path_drugs(
    store: GraphStore, starts: Seeds, search: PathSearch = TWO_DRUG_HOPS
) -> DataFrame:
    """Count each drug's occurrences on the matching paths, as ``(node_id, code, occurrences)``.

    Traversal filters on node labels, while the result is filtered on the type property.
    """
    nodes = store.nodes.read()
    graph = property_graph.build_graph_from_labels(
        nodes, store.relationships.read(), search.labels
    )
    hop = Hop(search.direction, types=search.labels)
    counts = count_positions(graph, starts, hop, search.min_hops, search.max_hops)
    drugs = property_graph.filter_nodes_by_type(nodes, DRUG)
    return drugs.join(counts.toDF("node_id", "occurrences"), "node_id")


def label_and_count_path_drugs(
    store: GraphStore, starts: Seeds, search: PathSearch = TWO_DRUG_HOPS
) -> DataFrame:
    """Label the store's nodes, then count each drug's ``occurrences`` on the matching paths."""
    label_nodes(store)
    return count_path_drugs(store, starts, search)


def label_and_list_path_drugs(
    store: GraphStore, starts: Seeds, search: PathSearch = TWO_DRUG_HOPS
) -> DataFrame:
    """Label the store's nodes, then return ``(node_id, code)`` for each drug on each path.

    The counts are expanded into rows in the last step, so paths are never joined or shuffled.
    """
    counts = label_and_count_path_drugs(store, starts, search)
    return repeat_rows(counts, F.col("occurrences"), "copy").select("node_id", "code")
