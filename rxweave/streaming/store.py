"""Streaming upserts from a triplet feed into the graph store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.operators.feed import (
    get_invalid_rows,
    get_latest_nodes,
    recency_key,
    get_valid_rows,
)
from rxweave.operators.property_graph import node_labels_or_default
from rxweave.sources.store import GraphStore
from rxweave.sources.tables import SCHEMAS
from rxweave.streaming.job import StreamJob


class StoreUpserts(StreamJob):
    """Upserts nodes and relationships from valid feed rows and quarantines invalid rows.

    A node's type and code come from its record with the greatest ``(sent_at, type, code)``, so the
    result does not depend on arrival order. Only new or changed rows are written.
    """

    def __init__(self, spark: SparkSession, folder: str, store: GraphStore) -> None:
        super().__init__(spark, folder)
        self.store = store
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['triplet_feed']}, reason string"
        )

    def apply(self, batch: DataFrame, tag: str) -> None:
        self.quarantine.add(get_invalid_rows(batch), tag)
        valid_rows = get_valid_rows(batch)

        latest_nodes = get_latest_nodes(valid_rows).select(
            "node_id", recency_key().alias("latest")
        )
        node_upserts = (
            latest_nodes.join(
                self.store.nodes.matching(latest_nodes.select("node_id")),
                "node_id",
                "left",
            )
            .filter(F.isnull("last_sent_at") | (F.col("latest") > recency_key()))
            .select(
                "node_id", "latest.*", node_labels_or_default().alias("node_labels")
            )
        )
        self.store.nodes.add(node_upserts, tag)

        pairs = valid_rows.select("src_id", "dest_id").distinct()
        existing_pairs = self.store.relationships.matching(pairs)
        self.store.relationships.add(
            pairs.join(existing_pairs, pairs.columns, "left_anti"), tag
        )

    def result(self) -> DataFrame:
        """Return every node in the store with its number of outgoing relationships."""
        out_degrees = (
            self.store.relationships.read().distinct().groupBy("src_id").count()
        )
        nodes = self.store.nodes.read().drop("node_labels")
        nodes_with_degree = nodes.join(
            out_degrees.toDF("node_id", "out_relationships"), "node_id", "left"
        )
        return nodes_with_degree.fillna(0, "out_relationships")
