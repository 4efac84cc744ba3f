"""Check that each query with reference SQL returns the same rows, columns and types."""

import pytest

from rxweave.plans import (
    conflicts,
    conflicts_sql,
    ingest,
    ingest_sql,
    network,
    network_sql,
    paths,
    paths_sql,
    release,
    release_sql,
    scoring,
    scoring_sql,
    similarity,
    similarity_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows

REFERENCE_SQL = {
    ingest.build_save_restart_job: ingest_sql.PARALLEL_EDGE_COUNTS,
    ingest.vertex_dictionary: ingest_sql.VERTEX_DICTIONARY,
    ingest.graph_edges: ingest_sql.GRAPH_EDGES,
    ingest.rejected_edge_rows: ingest_sql.REJECTED_EDGE_ROWS,
    ingest.interaction_pair_catalog: ingest_sql.INTERACTION_PAIR_CATALOG,
    release.graph_csv_roundtrip: release_sql.VERTICES_WITH_EDGE_COUNTS,
    release.focus_subgraph_export: release_sql.FOCUS_SUBGRAPH_EDGES,
    release.edge_triplets: release_sql.EDGE_TRIPLETS,
    release.validate_saved_graph: release_sql.SAVED_GRAPH_PROBLEMS,
    release.merge_duplicate_vertices: release_sql.MERGED_DUPLICATE_VERTICES,
    release.release_diff: release_sql.RELEASE_DIFF,
    release.monthly_graph_growth: release_sql.MONTHLY_GRAPH_GROWTH,
    store.label_and_expand_job: store_sql.PATH_DRUGS,
    store.export_then_expand_job: store_sql.PATH_DRUG_COUNTS_AFTER_EXPORT,
    store.store_node_upsert: store_sql.UPSERTED_NODES,
    store.store_relationship_upsert: store_sql.UPSERTED_RELATIONSHIPS,
    store.store_upsert_by_code: store_sql.EDGES_MATCHED_BY_CODE,
    store.label_store_nodes: store_sql.NODE_LABELS,
    store.panel_drug_matrix: store_sql.PANEL_DRUG_MATRIX,
    store.store_reconciliation: store_sql.STORE_RECONCILIATION,
    store.validate_triplet_feed: store_sql.FEED_PROBLEMS,
    scoring.interaction_scores: scoring_sql.INTERACTION_SCORES,
    scoring.raw_lists_to_flagged_drugs: scoring_sql.FLAGGED_DRUGS_OF_RAW_LISTS,
    scoring.flag_evidence: scoring_sql.FLAG_EVIDENCE,
    scoring.flag_changes: scoring_sql.FLAG_CHANGES,
    scoring.seed_marks: scoring_sql.SEED_MARKS,
    scoring.treated_diseases: scoring_sql.TREATED_DISEASES,
    scoring.exposure_levels: scoring_sql.EXPOSURE_LEVELS,
    scoring.score_path_agreement: scoring_sql.SCORE_PATH_AGREEMENT,
    paths.two_hop_paths: paths_sql.TWO_HOP_PATHS,
    paths.path_counts_by_depth: paths_sql.PATH_COUNTS_BY_DEPTH,
    paths.directed_paths: paths_sql.DIRECTED_PATHS,
    network.vertex_degrees: network_sql.VERTEX_DEGREES,
    network.drug_triangles: network_sql.DRUG_TRIANGLES,
    conflicts.case_flagged_drugs: conflicts_sql.CASE_FLAGGED_DRUGS,
    conflicts.case_drug_conflicts: conflicts_sql.CASE_DRUG_CONFLICTS,
    conflicts.case_safe_options: conflicts_sql.CASE_SAFE_OPTIONS,
    conflicts.same_disease_conflicts: conflicts_sql.SAME_DISEASE_CONFLICTS,
    conflicts.disease_conflict_partners: conflicts_sql.DISEASE_CONFLICT_PARTNERS,
    conflicts.drug_substitutes: conflicts_sql.DRUG_SUBSTITUTES,
    similarity.similar_diseases: similarity_sql.SIMILAR_DISEASES,
    similarity.similar_drugs: similarity_sql.SIMILAR_DRUGS,
    similarity.repurposing_candidates: similarity_sql.REPURPOSING_CANDIDATES,
    streams.stream_distinct_interactions: streams_sql.DISTINCT_INTERACTIONS,
    streams.stream_held_interactions: streams_sql.HELD_INTERACTIONS,
    streams.stream_weekly_drug_reports: streams_sql.WEEKLY_DRUG_REPORTS,
    streams.stream_reciprocal_reports: streams_sql.RECIPROCAL_REPORTS,
    streams.stream_interaction_scores: streams_sql.POSITIVE_SCORES,
    streams.stream_store_upsert: streams_sql.NODES_AFTER_FEED,
    streams.stream_case_alerts: streams_sql.CASE_ALERTS,
}


@pytest.mark.parametrize(
    "sql",
    [
        pytest.param(sql, id=query.__name__, marks=pytest.mark.query.with_args(query))
        for query, sql in REFERENCE_SQL.items()
    ],
)
def test_query_matches_reference_sql(result, dataset, sql):
    expected_types = dataset.column_types(sql)
    assert result.types == expected_types
    assert_same_rows(result.select(*expected_types), dataset.sql(sql))
