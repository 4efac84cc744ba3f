"""Check file I/O queries that have no reference SQL against pure Python implementations."""

import re
from collections import Counter

import pytest

from rxweave.plans import ingest, release, scoring_sql, store
from rxweave.plans.shared_sql import RAW_GRAPH
from tests import brute_force
from tests.support import assert_same_rows

query = pytest.mark.query.with_args

SUMMARY_SCHEMA = "edges bigint, vertices bigint, components bigint"
HEADERS = {"treatments": ("disease", "drug"), "interactions": ("drug1", "drug2")}


def summarize_edge_lists(treatments, interactions):
    vertices = {(side, row[side]) for row in treatments for side in (0, 1) if row[side]}
    edges = [((0, disease), (1, drug)) for disease, drug in treatments]
    edges += [((1, drug1), (1, drug2)) for drug1, drug2 in interactions]
    return brute_force.summary(
        [edge for edge in edges if vertices.issuperset(edge)], vertices
    )


def summarize_saved_graph(dataset):
    edges = dataset.sql("SELECT src_id, dst_id FROM saved_edges")
    return brute_force.summary(
        edges, dataset.column("SELECT vertex_id FROM saved_vertices")
    )


def parse_edge_list_files(dataset):
    """Parse the edge list files and return their edge rows and per-file audit rows."""
    lines = dataset.sql("SELECT file_name, line_no, line_text FROM edge_list_lines")
    edge_rows, audit_rows = [], []
    for name, file_lines in brute_force.group_by_key(
        (row[0], row[1:]) for row in lines
    ).items():
        cleaned = [
            (n, s.removeprefix("\ufeff").removesuffix("\r"))
            for n, s in sorted(file_lines)
        ]
        records = [
            (n, brute_force.split_fields(text))
            for n, text in cleaned
            if text.strip(" \t")
        ]
        header = [field.lower() for field in records[0][1]] if records else []
        kind = next(
            (k for k, names in HEADERS.items() if set(names) <= set(header)), "rejected"
        )
        width_diffs = [len(fields) - len(header) for _, fields in records[1:]]
        counts = (
            len(width_diffs),
            sum(d < 0 for d in width_diffs),
            sum(d > 0 for d in width_diffs),
        )
        audit_rows.append(
            (name, kind, len(header), len(cleaned) - len(records), *counts)
        )
        for line_no, fields in records[1:] if kind in HEADERS else ():
            padded = fields + [""] * len(header)
            codes = [padded[header.index(column)] or None for column in HEADERS[kind]]
            edge_rows.append((name, line_no, kind, *codes))
    return edge_rows, audit_rows


@query(ingest.build_graph_job)
def test_build_summary_matches_raw_edge_lists(result, dataset):
    edge_lists = [
        dataset.sql(f"SELECT {a}, {b} FROM {kind}") for kind, (a, b) in HEADERS.items()
    ]
    assert result.rows(SUMMARY_SCHEMA) == [summarize_edge_lists(*edge_lists)]


@query(ingest.delivery_build_job)
def test_delivery_build_summary_matches_valid_rows(result, dataset):
    edge_rows, _ = parse_edge_list_files(dataset)
    edge_lists = [[row[3:] for row in edge_rows if row[2] == kind] for kind in HEADERS]
    assert result.rows(SUMMARY_SCHEMA) == [summarize_edge_lists(*edge_lists)]


@query(release.load_graph_job)
def test_load_summary_matches_saved_graph(result, dataset):
    assert result.rows(SUMMARY_SCHEMA) == [summarize_saved_graph(dataset)]


@query(ingest.read_edge_list_files)
def test_each_file_is_parsed_with_its_own_header(result, dataset):
    schema = "file_name string, line_no bigint, list_kind string, left_code string, right_code string"
    assert_same_rows(result.rows(schema), parse_edge_list_files(dataset)[0])


@query(ingest.edge_list_file_audit)
def test_audit_reports_field_count_mismatches(result, dataset):
    schema = (
        "file_name string, list_kind string, header_fields int, blank_lines bigint, "
        "data_lines bigint, short_lines bigint, long_lines bigint"
    )
    assert_same_rows(result.rows(schema), parse_edge_list_files(dataset)[1])


@query(store.export_and_score_job)
def test_report_contains_summary_and_flagged_drugs(result, dataset):
    scores_sql = scoring_sql.INTERACTION_SCORES
    flagged = dataset.sql(f"SELECT vertex_id, code FROM ({scores_sql}) WHERE flagged")
    num_edges, num_vertices, num_components = summarize_saved_graph(dataset)
    expected_lines = [
        f"Edges: {num_edges}",
        f"Vertices: {num_vertices}",
        f"Connected components: {num_components}",
        f"Arr size is: {len(flagged)}",
        *(
            f"{drug}, Drug {'null' if code is None else code}, 3"
            for drug, code in flagged
        ),
    ]
    assert_same_rows(
        result.rows("report_line string"), [(line,) for line in expected_lines]
    )


@query(release.graphml_export)
def test_graphml_round_trip_matches_saved_graph(result, dataset):
    rows = result.rows(
        "element string, node_ref string, target_ref string, edge_ref string, "
        "node_label string, r int, g int, b int, weight int"
    )
    expected = [
        ("edge", f"n{src}", f"n{dst}", None, None, None, None, kind)
        for src, dst, kind in dataset.sql("FROM saved_edges")
    ]
    for vertex, is_drug, code in dataset.sql("FROM saved_vertices"):
        text = (
            "null"
            if code is None
            else re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f]", "\ufffd", code)
        )
        node_attrs = (
            (f"Drug {text}", 255, 0, 0) if is_drug else (f"Disease {text}", 0, 0, 255)
        )
        expected.append(("node", f"n{vertex}", None, *node_attrs, None))
    assert_same_rows([row[:3] + row[4:] for row in rows], expected)
    edge_refs = [row[3] for row in rows if row[0] == "edge"]
    assert len(set(edge_refs)) == len(edge_refs)
    assert all(re.fullmatch(r"e\d+", ref) for ref in edge_refs)


@query(release.largest_component_export)
def test_largest_component_export_preserves_vertices_and_edges(result, dataset):
    vertices = {row[0]: row for row in dataset.sql("FROM saved_vertices")}
    edges = dataset.sql("SELECT src_id, dst_id FROM saved_edges")
    edges = [(src, dst) for src, dst in edges if src in vertices and dst in vertices]
    labels = brute_force.components(edges, vertices)
    sizes = Counter(labels.values())
    out_degrees = Counter(src for src, _ in edges)
    largest = min(sizes, key=lambda label: (-sizes[label], label), default=None)
    assert_same_rows(
        result.rows("vertex_id bigint, vertex_type int, code string, out_edges bigint"),
        [(*row, out_degrees[v]) for v, row in vertices.items() if labels[v] == largest],
    )


@query(release.incremental_graph_merge)
def test_merge_preserves_saved_ids_and_counts_new_edges(result, dataset):
    rows = result.rows(
        "vertex_type int, code string, saved_id bigint, vertex_id bigint, added_edges bigint"
    )
    saved = dataset.sql(
        "SELECT vertex_type, code, min(vertex_id) FROM saved_vertices GROUP BY ALL"
    )
    saved_ids = {row[:2]: row[2] for row in saved}
    raw_keys = dataset.sql(f"WITH {RAW_GRAPH} FROM raw_vertices")
    assert_same_rows(
        [row[:3] for row in rows], [(*key, saved_ids.get(key)) for key in raw_keys]
    )

    saved_edges = set(dataset.sql("FROM saved_edges"))
    used_ids = {endpoint for edge in saved_edges for endpoint in edge[:2]}
    used_ids.update(dataset.column("SELECT vertex_id FROM saved_vertices"))
    ids = {row[:2]: row[3] for row in rows}
    assert len(set(ids.values()) - {None}) == len(rows)
    assert all(
        new not in used_ids if old is None else new == old for _, _, old, new, _ in rows
    )

    raw_edges = dataset.sql(f"WITH {RAW_GRAPH} FROM raw_edges")
    resolved_edges = {
        (ids[kind - 1, src], ids[1, dst], kind) for kind, src, dst in raw_edges
    }
    added_edges = resolved_edges - saved_edges
    assert {row[3]: row[4] for row in rows if row[4]} == Counter(
        edge[0] for edge in added_edges
    )


def with_type_label(node_type, labels):
    return sorted({*labels, *({node_type} & {"Disease", "Drug"})} - {None})


@query(store.store_handover_job)
def test_handover_exports_upserted_and_labelled_store(result, dataset):
    vertices = {row[0]: row for row in dataset.sql("FROM saved_vertices")}
    saved_edges = dataset.sql("SELECT src_id, dst_id FROM saved_edges")
    exported_edges = {edge for edge in saved_edges if vertices.keys() >= set(edge)}
    nodes = {row[0]: row[1:] for row in dataset.sql("FROM store_nodes")}
    for node in {endpoint for edge in exported_edges for endpoint in edge}:
        labels = nodes[node][2] if node in nodes else ["Vertex"]
        nodes[node] = ("Disease", "Drug")[vertices[node][1]], vertices[node][2], labels
    edges = exported_edges | set(dataset.sql("FROM store_relationships"))
    expected = [("relationship", *edge, None, None, None) for edge in edges]
    for node, (node_type, code, labels) in nodes.items():
        expected.append(
            ("node", node, node, node_type, code, with_type_label(node_type, labels))
        )
    schema = (
        "element string, first_id bigint, second_id bigint, node_type string, code string, "
        "node_labels array<string>"
    )
    assert_same_rows(result.rows(schema), expected)


@query(store.store_path_search_job)
def test_path_search_counts_match_brute_force_enumeration(result, dataset):
    nodes = {row[0]: row[1:] for row in dataset.sql("FROM store_nodes")}
    edges = dataset.sql("FROM store_relationships")
    expected = []
    for name, start_table, labels, *options in (
        ("downstream", "focus_ids", {"Drug"}, "out", 1, 2),
        ("upstream", "focus_ids", {"Disease", "Drug"}, "in", 1, 2),
        ("around", "panel_ids", {"Disease", "Drug"}, "both", 2, 3),
    ):
        allowed = {
            n for n, row in nodes.items() if labels & {*with_type_label(row[0], row[2])}
        }
        start_ids = nodes.keys() & dataset.column(f"FROM {start_table}")
        counts = brute_force.count_path_occurrences(edges, allowed, start_ids, *options)
        expected += [
            (name, n, nodes[n][1], counts[n]) for n in counts if nodes[n][0] == "Drug"
        ]
    schema = "search_name string, node_id bigint, code string, occurrences bigint"
    assert_same_rows(result.rows(schema), expected)


@query(store.restore_graph_from_store_job)
def test_restore_infers_edge_kinds_from_node_types(result, dataset):
    vertices = dataset.sql(
        "SELECT node_id, (node_type = 'Drug')::INT, code FROM store_nodes "
        "WHERE node_type IN ('Disease', 'Drug')"
    )
    types = {row[0]: row[1] for row in vertices}
    stored_edges = set(dataset.sql("FROM store_relationships"))
    edges = [(src, dst) for src, dst in stored_edges if src in types and types.get(dst)]
    degree = Counter(
        (edge[side], types[edge[0]], side) for edge in edges for side in (0, 1)
    )
    labels = brute_force.components(edges, types)
    expected = [
        (
            v,
            *attrs,
            degree[v, 0, 0] + degree[v, 0, 1],
            degree[v, 1, 0],
            degree[v, 1, 1],
            labels[v],
        )
        for v, *attrs in vertices
    ]
    schema = (
        "vertex_id bigint, vertex_type int, code string, treatment_edges bigint, "
        "out_interactions bigint, in_interactions bigint, component_id bigint"
    )
    assert_same_rows(result.rows(schema), expected)
