"""Queries that update and validate the property-graph store.

Store tables in the data directory are read-only; updates go to a store in the output directory.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxweave.concurrency import run_concurrently
from rxweave.jobs import exchange
from rxweave.jobs import store as store_jobs
from rxweave.jobs.analysis import export_and_score
from rxweave.jobs.build import QUARANTINE_NAME
from rxweave.jobs.store import PathSearch
from rxweave.model import DISEASE, DRUG, TYPE_NAMES
from rxweave.operators import property_graph
from rxweave.operators.components import describe_vertices
from rxweave.operators.feed import get_invalid_rows
from rxweave.operators.paths import Direction
from rxweave.operators.quality import find_feed_problems
from rxweave.sources.store import GraphStore
from rxweave.sources.tables import Tables
from rxweave.workspace import resolve_output_folder

_ANY_TYPE = tuple(TYPE_NAMES.values())

# Predefined searches: name -> (whether to start from the panel instead of the focus, search spec).
PATH_SEARCHES = {
    "downstream": (False, PathSearch(Direction.OUT, 1, 2)),
    "upstream": (False, PathSearch(Direction.IN, 1, 2, _ANY_TYPE)),
    "around": (True, PathSearch(Direction.BOTH, 2, 3, _ANY_TYPE)),
}


def open_working_store(tables: Tables, output_dir: str | None) -> GraphStore:
    """Open the store in the query's output directory, seeded from the data directory's store."""
    path = f"{resolve_output_folder(tables.spark, output_dir)}/store"
    return GraphStore.open(tables.spark, path, tables.store())


def export_and_score_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the release to the store and to GraphML, then report its size and flagged drugs."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    store = open_working_store(tables, output_path)
    return export_and_score(tables.saved_graph(), tables.focus(), store, output_path)


def label_and_expand_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label store nodes by type and list the drugs on every two-hop path from the focus nodes."""
    tables = Tables(spark, data_dir)
    return store_jobs.label_and_list_path_drugs(
        open_working_store(tables, output_dir), tables.focus()
    )


def export_then_expand_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the release to the store, label its nodes, and count the drugs on two-hop paths."""
    tables = Tables(spark, data_dir)
    store = open_working_store(tables, output_dir)
    store_jobs.export_graph(store, tables.saved_graph())
    return store_jobs.label_and_count_path_drugs(store, tables.focus())


def store_path_search_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label store nodes and count the drugs on the paths found by each predefined search."""
    tables = Tables(spark, data_dir)
    store = open_working_store(tables, output_dir)
    store_jobs.label_nodes(store)

    def run_search(name: str, from_panel: bool, search: PathSearch) -> DataFrame:
        start_ids = tables.panel() if from_panel else tables.focus()
        counts = store_jobs.count_path_drugs(store, start_ids, search)
        return counts.select(F.lit(name).alias("search_name"), "*")

    searches = [
        partial(run_search, name, *options) for name, options in PATH_SEARCHES.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *searches))


def store_handover_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and label the store, export node and relationship tables, and return their union."""
    tables = Tables(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    store = open_working_store(tables, output_path)
    store_jobs.export_graph(store, tables.saved_graph())
    store_jobs.label_nodes(store)
    nodes, relationships = exchange.export_store_tables(store, output_path)

    def to_elements(
        df: DataFrame, element_type: str, first_col: str, second_col: str
    ) -> DataFrame:
        ids = F.col(first_col).alias("first_id"), F.col(second_col).alias("second_id")
        return df.select(F.lit(element_type).alias("element"), *ids, "*").drop(
            first_col, second_col
        )

    return to_elements(nodes, "node", "node_id", "node_id").unionByName(
        to_elements(relationships, "relationship", "src_id", "dest_id"),
        allowMissingColumns=True,
    )


def restore_graph_from_store_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a saved graph from the store and describe each vertex using only the saved files."""
    store = open_working_store(Tables(spark, data_dir), output_dir)
    summary = describe_vertices(
        exchange.restore_graph(store, resolve_output_folder(spark, output_dir))
    )
    column_mapping = {
        "id": "vertex_id",
        "type": "vertex_type",
        "component": "component_id",
    }
    return summary.withColumnsRenamed(column_mapping)


def store_node_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the release's edge endpoints and return the node table with each row's outcome."""
    tables = Tables(spark, data_dir)
    nodes, _ = property_graph.export_tables(tables.saved_graph())
    upserted = store_jobs.upsert_nodes(open_working_store(tables, output_dir), nodes)
    return upserted.select("node_id", "node_type", "code", "outcome")


def store_relationship_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the release's edges and return the relationship table with each row's outcome."""
    tables = Tables(spark, data_dir)
    _, relationships = property_graph.export_tables(tables.saved_graph())
    return store_jobs.upsert_relationships(
        open_working_store(tables, output_dir), relationships
    )


def store_upsert_by_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the current raw lists, keyed by type and code, and return each edge's matches."""
    tables = Tables(spark, data_dir)
    return store_jobs.export_lists(
        open_working_store(tables, output_dir), *tables.raw_lists()
    )


def label_store_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label store nodes by type and return each node's labels, flagging newly added ones."""
    labelled = store_jobs.label_nodes(
        open_working_store(Tables(spark, data_dir), output_dir)
    )
    labels = F.explode(F.array_distinct(F.array_compact("node_labels")))
    is_added = F.col("node_label").eqNullSafe(F.col("added_label")).alias("added")
    return labelled.withColumn("node_label", labels).select(
        "node_id", "node_label", is_added
    )


def panel_drug_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a screening matrix of the panel diseases against all drugs, flagging linked pairs."""
    tables = Tables(spark, data_dir)
    nodes, relationships = tables.store()
    diseases = property_graph.filter_nodes_by_type(nodes, DISEASE)
    panel = diseases.join(tables.panel().toDF("node_id"), "node_id", "left_semi")
    drugs = property_graph.filter_nodes_by_type(nodes, DRUG)
    return property_graph.build_screening_grid(panel, drugs, relationships)


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the store with the release and return its missing, surplus and stale records."""
    tables = Tables(spark, data_dir)
    return property_graph.find_drift(tables.saved_graph(), *tables.store())


def validate_triplet_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid feed rows and return the nodes with data quality problems."""
    feed = Tables(spark, data_dir).read("triplet_feed")
    get_invalid_rows(feed).write.parquet(
        f"{resolve_output_folder(spark, output_dir)}/{QUARANTINE_NAME}"
    )
    return find_feed_problems(feed)
