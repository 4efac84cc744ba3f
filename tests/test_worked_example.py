"""Test queries on a small synthetic dataset against hand-computed results.

All queries run through the CLI, so their output files are checked as well.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from rxweave.cli import main
from rxweave.operators.sketches import compute_cumulative_totals
from rxweave.sources.graph_csv import get_csv_dirs, load_graph
from rxweave.sources.tables import SCHEMAS
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    read_document_text,
    collect_rows,
)

JAN, FEB, MAR = (datetime(2024, month, 1) for month in (1, 2, 3))

DISEASES = {0: "Dis1", 1: "Dis2", 7: "Dis3", 8: "Dis4"}
DRUGS = {2: "Dr1", 3: "Dr2", 4: "Dr3", 5: "Dr4", 6: "Dr5", 9: " dr5"}
CODES = DISEASES | DRUGS
EDGES = [(0, 2, 1), (0, 4, 1), (0, 5, 1), (1, 3, 1), (1, 4, 1), (1, 6, 1), (7, 6, 1)]
EDGES += [(2, 3, 2), (3, 2, 2), (2, 4, 2), (3, 4, 2)]
NODES = [
    (0, "Disease", "Dis1"),
    (1, "Disease", "Dis2"),
    (2, "Drug", "Dr1"),
    (3, "Drug", "Dr2"),
]
NODES += [
    (4, "Drug", "Dr3"),
    (6, "Drug", "old"),
    (7, "Drug", "Dis3"),
    (20, "Gene", "g"),
]


def report(left, right, timestamp, origin=None):
    return left, right, origin, None, timestamp, timestamp


TABLES = {
    "saved_vertices": [
        (vertex, int(vertex in DRUGS), code) for vertex, code in CODES.items()
    ],
    "saved_edges": EDGES,
    "focus_ids": [(0,), (1,), (8,)],
    "panel_ids": [(1,), (7,)],
    "case_diseases": [(1, 0), (2, 0), (2, 1), (2, 7), (3, 7)],
    "treatments": [
        report("Dis1", "Dr1", JAN),
        report("Dis1", "Dr4", JAN),
        report("Dis2", "Dr2", JAN),
        report(None, "Dr3", JAN),
        report("Dis2", "New", MAR),
    ],
    "interactions": [
        report("Dr2", "Dr1", JAN, "ward"),
        report("Dr1", "Dr2", JAN, "trial"),
        report("Dr1", "Dr2", FEB, "trial"),
        report("Dr1", "Stranger", JAN),
        report("Dr3", "Dr3", FEB),
        report("New", "Dr4", FEB),
    ],
    "store_nodes": [(*node, ["Vertex"]) for node in NODES],
    "store_relationships": [edge[:2] for edge in EDGES if edge[1] != 5] + [(2, 20)],
    "triplet_feed": [
        (0, "Disease", "Dis1", 2, "Drug", "Dr1", JAN, JAN),
        (2, "Disease", "Other", 3, "Drug", None, JAN, JAN),
        (None, "Drug", "x", 4, "Gene", "g", JAN, JAN),
    ],
    "edge_list_lines": [("a.tsv", 1, "Disease\tDrug"), ("b.tsv", 1, "Illness\tDrug")],
    "pair_assays": [(1, "Dr1", "Dr1", 1, JAN), (2, "Dr1", "New", 0, JAN)],
}

EXPECTED = {
    "interaction_pair_catalog": [
        ("Dr1", "Dr2", 2, 1, "both", 2, JAN, FEB),
        ("Dr1", "Stranger", 1, 0, "one_way", 0, JAN, JAN),
        ("Dr3", "Dr3", 1, 0, "self", 0, FEB, FEB),
        ("Dr4", "New", 0, 1, "one_way", 0, FEB, FEB),
    ],
    "release_diff": [
        (1, "Dis2", "New", "added"),
        (2, "New", "Dr4", "added"),
        (2, "Dr3", "Dr3", "added"),
        (1, "Dis1", "Dr3", "withdrawn"),
        (1, "Dis2", "Dr3", "withdrawn"),
        (1, "Dis2", "Dr5", "withdrawn"),
        (1, "Dis3", "Dr5", "withdrawn"),
        (2, "Dr1", "Dr3", "withdrawn"),
        (2, "Dr2", "Dr3", "withdrawn"),
    ],
    "monthly_graph_growth": [
        (JAN.date(), "diseases", 2, 2),
        (JAN.date(), "drugs", 4, 4),
        (JAN.date(), "treatments", 3, 3),
        (JAN.date(), "interactions", 2, 2),
        (FEB.date(), "interactions", 1, 3),
        (MAR.date(), "drugs", 1, 5),
        (MAR.date(), "treatments", 1, 4),
        (MAR.date(), "interactions", 1, 4),
    ],
    "focus_subgraph_export": [
        (src, dst, kind, CODES[src], CODES[dst], 1)
        for src, dst, kind in EDGES
        if src != 7
    ],
    "store_reconciliation": [
        ("node_missing", 5, 5),
        ("code_differs", 6, 6),
        ("type_differs", 7, 7),
        ("node_surplus", 20, 20),
        ("relationship_missing", 0, 5),
        ("relationship_surplus", 2, 20),
    ],
    "validate_triplet_feed": [
        (2, "conflicting_type", 2),
        (2, "conflicting_code", 2),
        (3, "missing_code", 1),
        (4, "unknown_type", 1),
    ],
    "panel_drug_matrix": [
        (1, 2, "Dis2", "Dr1", False),
        (1, 3, "Dis2", "Dr2", True),
        (1, 4, "Dis2", "Dr3", True),
        (1, 6, "Dis2", "old", True),
        (1, 7, "Dis2", "Dis3", False),
    ],
    "flag_changes": [("Dr2", 3, 5, "cleared"), ("Dr4", 1, 3, "raised")],
    "flag_evidence": [
        (2, 0, 0, "Dis1", 1),
        (2, 3, 1, "Dr2", 2),
        (3, 1, 0, "Dis2", 1),
        (3, 2, 1, "Dr1", 2),
    ],
    "score_path_agreement": [
        (2, 3, True, True),
        (3, 3, True, True),
        (4, 6, False, True),
    ],
    "case_flagged_drugs": [(1, 2, 1, 1), (2, 2, 1, 1), (2, 3, 1, 1)],
    "same_disease_conflicts": [
        (0, 3, 1, 1, 1 / 3),
        (1, 3, 1, 1, 1 / 3),
        (7, 1, 0, 1, None),
    ],
    "drug_substitutes": [
        (0, 2, 2, 5, 0),
        (0, 4, 2, 5, 0),
        (1, 3, 2, 6, 0),
        (1, 4, 2, 6, 0),
    ],
    "vertex_degrees": [
        (0, 0, 3, 0, 3, 1),
        (1, 0, 3, 0, 3, 1),
        (7, 0, 1, 0, 1, 3),
        (8, 0, 0, 0, 0, 4),
        (4, 1, 0, 4, 4, 1),
        (2, 1, 2, 2, 3, 2),
        (3, 1, 2, 2, 3, 2),
        (6, 1, 0, 2, 2, 4),
        (5, 1, 0, 1, 1, 5),
        (9, 1, 0, 0, 0, 6),
    ],
    "drug_triangles": [(2, 2, 1, 1.0), (3, 2, 1, 1.0), (4, 2, 1, 1.0)],
    "largest_component_export": [
        (vertex, int(vertex in DRUGS), CODES[vertex], out_edges)
        for vertex, out_edges in enumerate([3, 3, 2, 2, 0, 0, 0, 1])
    ],
    "read_edge_list_files": [],
    "approx_graph_size": [(JAN.date(), 3, 3, 3), (FEB.date(), 6, 6, 5)],
}

# These queries run here only to check their output files; their rows are tested elsewhere.
WRITER_QUERIES = [
    "merge_duplicate_vertices",
    "incremental_graph_merge",
    "drug_embeddings",
    "store_node_upsert",
    "restore_graph_from_store_job",
    "stream_distinct_interactions",
]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("example")
    output_dir = tmp_path_factory.mktemp("outputs")
    for name, rows in TABLES.items():
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    commands = [
        ["query", n, str(data_dir), "--output", str(output_dir / n)]
        for n in [*WRITER_QUERIES, *EXPECTED]
    ]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda command: main(command, spark), commands))
    return output_dir


def read_parquet_rows(path):
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(outputs, name):
    assert_same_rows(read_parquet_rows(outputs / name / "result"), EXPECTED[name])


def test_focus_graphml_includes_isolated_disease(outputs):
    document = read_document_text(outputs / "focus_subgraph_export/graph.graphml")
    nodes = ElementTree.fromstring(document).findall(".//{*}node")
    assert sorted(node.get("id") for node in nodes) == [
        f"n{n}" for n in (0, 1, 2, 3, 4, 5, 6, 8)
    ]


def test_largest_component_export_can_be_loaded(spark, outputs):
    graph = load_graph(spark, *get_csv_dirs(outputs / "largest_component_export"))
    assert_same_rows(collect_rows(graph.edges), EDGES)


def test_vertex_merge_removes_only_the_duplicate(outputs):
    release_dir = outputs / "merge_duplicate_vertices"
    assert_same_rows(
        read_parquet_rows(release_dir / "saved_vertices.parquet"),
        TABLES["saved_vertices"][:-1],
    )
    assert_same_rows(read_parquet_rows(release_dir / "saved_edges.parquet"), EDGES)


def test_incremental_merge_adds_new_rows_and_keeps_existing_rows(outputs):
    release_dir = outputs / "incremental_graph_merge"
    vertices = [*TABLES["saved_vertices"], (10, 1, "New")]
    assert_same_rows(
        read_parquet_rows(release_dir / "saved_vertices.parquet"), vertices
    )
    edges = [*EDGES, (1, 10, 1), (10, 5, 2), (4, 4, 2)]
    assert_same_rows(read_parquet_rows(release_dir / "saved_edges.parquet"), edges)


def test_rejected_records_are_quarantined(outputs):
    [row] = read_parquet_rows(outputs / "validate_triplet_feed/quarantine")
    assert row[:-1] == TABLES["triplet_feed"][2]
    assert read_parquet_rows(outputs / "read_edge_list_files/rejected_files") == [
        ("b.tsv", "Illness\tDrug")
    ]
    quarantine_dir = outputs / "restore_graph_from_store_job/quarantine"
    assert [node[:3] for node in read_parquet_rows(quarantine_dir / "nodes")] == [
        (20, "Gene", "g")
    ]
    assert read_parquet_rows(quarantine_dir / "relationships") == [(2, 20)]


def test_saved_monthly_summaries_reproduce_cumulative_totals(spark, outputs):
    summaries = spark.read.parquet(str(outputs / "approx_graph_size/monthly_summaries"))
    assert_same_rows(
        collect_rows(compute_cumulative_totals(summaries)),
        EXPECTED["approx_graph_size"],
    )


def test_embedding_metrics_report_roc_auc(outputs):
    metrics = json.loads((outputs / "drug_embeddings/metrics.json").read_text())
    assert metrics == {"area_under_roc": 1.0}


def test_store_columns_and_log_row_count_match_expected(outputs):
    [nodes_path] = (outputs / "store_node_upsert/store/nodes").iterdir()
    columns = ["node_id", "node_type", "code", "node_labels", "last_sent_at"]
    assert pq.read_table(nodes_path).column_names == columns
    log_parts = (outputs / "stream_distinct_interactions/job/log").iterdir()
    assert sum(len(read_parquet_rows(part)) for part in log_parts) == 5
