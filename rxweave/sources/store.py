"""The property-graph store: a node table and a relationship table in one directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxweave.sources.tables import SCHEMAS
from rxweave.sources.versioned import VersionedTable, empty_table

# last_sent_at is the export time of the node's latest feed row, or null if there is none.
NODE_SCHEMA = f"{SCHEMAS['store_nodes']}, last_sent_at timestamp_ntz"
RELATIONSHIP_SCHEMA = SCHEMAS["store_relationships"]


@dataclass(frozen=True)
class GraphStore:
    """Node and relationship tables. Writers update nodes first to keep referential integrity."""

    nodes: VersionedTable
    relationships: VersionedTable

    @property
    def spark(self) -> SparkSession:
        """The session used to read and write the store."""
        return self.nodes.spark

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        initial: tuple[DataFrame, DataFrame] | None = None,
    ) -> GraphStore:
        """Open the store at ``path``, optionally seeded with ``initial`` nodes and relationships.

        The initial tables are not copied, so pass them every time the store is opened.
        """
        nodes = empty_table(spark, NODE_SCHEMA)
        relationships = empty_table(spark, RELATIONSHIP_SCHEMA)
        if initial:
            nodes = nodes.unionByName(initial[0], allowMissingColumns=True)
            relationships = relationships.unionByName(initial[1])
        return cls(
            VersionedTable(f"{path}/nodes", nodes, key=["node_id"]),
            VersionedTable(f"{path}/relationships", relationships),
        )
