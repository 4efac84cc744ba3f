"""Check approximate, sampling and ML queries against exact results and held-out data."""

import math
from collections import Counter

import pytest

from rxweave.plans import (
    estimates,
    learning,
    network_sql,
    release,
    similarity,
    similarity_sql,
)
from tests import brute_force
from tests.support import assert_same_rows

query = pytest.mark.query.with_args

EDGES_SQL = "SELECT src_id, dst_id FROM saved_edges"
REPORTS_SQL = "FROM interactions WHERE drug1 <> '' AND drug2 <> ''"
TREATMENTS_SQL = (
    "SELECT DISTINCT disease, drug FROM treatments WHERE disease <> '' AND drug <> ''"
)

# Skip model quality checks when there are fewer held-out examples than this.
MIN_EXAMPLES = 100


def is_within_tolerance(estimate, exact, rel_tol, abs_tol=0):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


@query(estimates.approx_graph_size)
def test_cumulative_graph_size(result, dataset):
    rows = result.rows("month_start date, reports bigint, drugs bigint, pairs bigint")
    reports = dataset.sql(
        f"SELECT date_trunc('month', received_at)::DATE, drug1, drug2 {REPORTS_SQL}"
    )
    assert sorted(row[0] for row in rows) == sorted({report[0] for report in reports})
    for month, num_reports, num_drugs, num_pairs in rows:
        pairs_to_date = [report[1:] for report in reports if report[0] <= month]
        assert num_reports == len(pairs_to_date)
        assert is_within_tolerance(
            num_drugs, len({drug for pair in pairs_to_date for drug in pair}), 0.05, 2
        )
        assert is_within_tolerance(num_pairs, len(set(pairs_to_date)), 0.05, 2)


@query(estimates.approx_heavy_drugs)
def test_drug_heavy_hitters(result, dataset):
    rows = result.rows("drug string, mentions bigint, total_mentions bigint")
    drug_mentions = dataset.column("SELECT unnest([drug1, drug2]) FROM interactions")
    counts = Counter(filter(None, drug_mentions))
    total = counts.total()
    assert {row[0] for row in rows} >= {
        drug for drug in counts if counts[drug] >= total / 500
    }
    for drug, mentions, reported_total in rows:
        assert counts[drug] >= total / 1000 >= abs(mentions - counts[drug])
        assert reported_total == total


@query(estimates.approx_two_hop_reach)
def test_two_hop_reach(result, dataset):
    rows = result.rows("drug_id bigint, partners bigint, reach bigint")
    adj = brute_force.neighbours(dataset.sql(f"{EDGES_SQL} WHERE attr = 2"))
    assert_same_rows(
        [row[:2] for row in rows], [(drug, len(adj[drug])) for drug in adj]
    )
    exact = {
        d: len(adj[d].union(*(adj[neighbour] for neighbour in adj[d]))) - 1 for d in adj
    }
    assert all(
        is_within_tolerance(reach, exact[drug], 0.3, 5) for drug, _, reach in rows
    )
    assert sum(
        is_within_tolerance(reach, exact[drug], 0.1, 2) for drug, _, reach in rows
    ) >= 0.95 * len(rows)


@query(estimates.approx_distance_profile)
def test_distance_profile(result, dataset):
    rows = sorted(result.rows("hops int, pairs bigint"))
    assert [hops for hops, _ in rows] == list(range(1, 9))
    assert rows == sorted(rows, key=lambda row: row[1])
    adj = brute_force.neighbours(dataset.sql(EDGES_SQL))
    reach_masks = {vertex: 1 << position for position, vertex in enumerate(adj)}
    for _, num_pairs in rows:
        next_masks = dict(reach_masks)
        for vertex, neighbours in adj.items():
            for neighbour in neighbours:
                next_masks[vertex] |= reach_masks[neighbour]
        reach_masks = next_masks
        assert is_within_tolerance(
            num_pairs, sum(mask.bit_count() - 1 for mask in reach_masks.values()), 0.1
        )


@query(estimates.approx_triangle_count)
def test_triangle_count(result, dataset):
    [(links, wedges, triangles, transitivity)] = result.rows(
        "links bigint, wedges bigint, triangles bigint, transitivity double"
    )
    exact = dataset.sql(
        f"SELECT partners, triangles FROM ({network_sql.DRUG_TRIANGLES})"
    )
    assert 2 * links == sum(degree for degree, _ in exact)
    assert wedges == sum(math.comb(degree, 2) for degree, _ in exact)
    assert is_within_tolerance(triangles, sum(count for _, count in exact) / 3, 0.1, 10)
    assert transitivity == (pytest.approx(3 * triangles / wedges) if wedges else None)


@query(similarity.approx_similar_drugs)
def test_similar_drugs_have_high_recall_and_no_false_positives(result, dataset):
    rows = result.rows("drug_a string, drug_b string, shared bigint, jaccard double")
    exact_pairs = set(dataset.sql(similarity_sql.MODERATELY_SIMILAR_DRUGS))
    assert (
        len(rows) == len(exact_pairs.intersection(rows)) >= int(0.9 * len(exact_pairs))
    )


@query(release.sample_edges_for_drawing)
def test_edge_sample_has_expected_size_and_is_unbiased(result, dataset):
    rows = result.rows("src_id bigint, dst_id bigint, out_pairs bigint")
    targets = brute_force.group_by_key(dataset.sql(EDGES_SQL))
    assert len(set(rows)) == len(rows)
    assert all(
        dst in targets[src] and degree == len(targets[src]) for src, dst, degree in rows
    )
    assert Counter(row[0] for row in rows) == {
        src: min(5, len(targets[src])) for src in targets
    }
    probs = [5 / len(dst_ids) for dst_ids in targets.values() if len(dst_ids) > 5]
    min_dst_hits = sum(
        degree > 5 and dst == min(targets[src]) for src, dst, degree in rows
    )
    assert abs(min_dst_hits - sum(probs)) <= 4 * math.sqrt(
        sum(p * (1 - p) for p in probs)
    )


@query(learning.drug_embeddings)
def test_embeddings_are_unit_vectors_and_meet_auc_threshold(result, dataset):
    rows = result.rows("drug string, partners bigint, embedding array<double>")
    adj = brute_force.neighbours(dataset.sql(f"SELECT drug1, drug2 {REPORTS_SQL}"))
    assert_same_rows(
        [row[:2] for row in rows], [(drug, len(adj[drug])) for drug in adj]
    )
    vectors = {drug: vector for drug, _, vector in rows}
    assert all(
        len(v) == 32 and math.hypot(*v) == pytest.approx(1) for v in vectors.values()
    )
    assays = dataset.sql(
        "SELECT drug1, drug2, interacts FROM pair_assays WHERE interacts NOTNULL"
    )
    score_labels = [
        (sum(x * y for x, y in zip(vectors[drug1], vectors[drug2], strict=True)), label)
        for drug1, drug2, label in assays
        if drug1 in vectors and drug2 in vectors
    ]
    assert (
        len(score_labels) < MIN_EXAMPLES
        or brute_force.area_under_roc(score_labels) >= 0.7
    )


@query(learning.predict_interactions)
def test_predictions_cover_held_out_assays_and_meet_auc_threshold(result, dataset):
    rows = result.rows("assay_id bigint, probability double")
    held_out_sql = (
        "SELECT assay_id, interacts FROM pair_assays WHERE tested_at >= '2024-07-01'"
    )
    labels = dict(dataset.sql(held_out_sql))
    assert sorted(assay for assay, _ in rows) == sorted(labels)
    assert all(0 <= probability <= 1 for _, probability in rows)
    score_labels = [
        (score, labels[assay]) for assay, score in rows if labels[assay] in (0, 1)
    ]
    assert (
        len(score_labels) < MIN_EXAMPLES
        or brute_force.area_under_roc(score_labels) >= 0.7
    )


@query(learning.recommend_treatments)
def test_recommendations_exclude_training_pairs_and_meet_recall_threshold(
    result, dataset
):
    rows = result.rows("disease string, rank_no int, drug string, score double")
    train_pairs = set(dataset.sql(f"{TREATMENTS_SQL} AND received_at < '2024-07-01'"))
    diseases = {pair[0] for pair in train_pairs}
    drugs = {pair[1] for pair in train_pairs}
    recommended = {(disease, drug) for disease, _, drug, _ in rows}
    assert len(recommended - train_pairs) == len(rows)
    assert all(disease in diseases and drug in drugs for disease, drug in recommended)
    for ranking in brute_force.group_by_key(
        (row[0], (row[1], row[3])) for row in rows
    ).values():
        ranks, scores = zip(*sorted(ranking), strict=True)
        assert ranks == tuple(range(1, 11))[: len(ranks)]
        assert list(scores) == sorted(scores, reverse=True)
    test_pairs = set(dataset.sql(TREATMENTS_SQL)) - train_pairs
    held_out = {
        (disease, drug)
        for disease, drug in test_pairs
        if disease in diseases and drug in drugs
    }
    assert len(held_out) < MIN_EXAMPLES or len(held_out & recommended) >= 0.2 * len(
        held_out
    )


@query(learning.disease_clusters)
def test_clusters_list_top_drugs_and_meet_modularity_baseline(result, dataset):
    rows = result.rows(
        "disease string, cluster_id bigint, cluster_size bigint, typical_drugs array<string>"
    )
    pairs = dataset.sql(TREATMENTS_SQL)
    clusters = {row[0]: row[1] for row in rows}
    assert clusters.keys() == {disease for disease, _ in pairs}
    assert_same_rows([row[:3] for row in rows], brute_force.with_group_sizes(clusters))
    drug_counts = Counter((clusters[disease], drug) for disease, drug in pairs)
    by_cluster = brute_force.group_by_key(
        (cluster, (-n, drug)) for (cluster, drug), n in drug_counts.items()
    )
    top_drugs = {
        c: [drug for _, drug in sorted(entries)[:5]]
        for c, entries in by_cluster.items()
    }
    assert all(row[3] == top_drugs[row[1]] for row in rows)

    # Greedily assign each drug to the cluster with the highest modularity gain, so the clusters
    # can be evaluated as communities of the disease-drug graph.
    labels = {("disease", disease): cluster for disease, cluster in clusters.items()}
    labels.update(
        {
            ("drug", drug): cluster
            for (cluster, drug), _ in reversed(drug_counts.most_common())
        }
    )
    adj = brute_force.neighbours(
        (("disease", disease), ("drug", drug)) for disease, drug in pairs
    )
    volumes = Counter(labels[vertex] for vertex in adj for _ in adj[vertex])
    for drug in sorted(vertex for vertex in adj if vertex[0] == "drug") * 2:
        edge_counts, degree = Counter(labels[disease] for disease in adj[drug]), len(
            adj[drug]
        )
        volumes[labels[drug]] -= degree
        _, labels[drug] = max(
            (2 * len(pairs) * edge_counts[c] - degree * volumes[c], c)
            for c in edge_counts
        )
        volumes[labels[drug]] += degree
    assert brute_force.modularity(adj, labels) >= brute_force.louvain(adj)[-1] - 0.02
