"""Check iterative graph queries against pure Python implementations."""

from collections import Counter

import pytest

from rxweave.plans import (
    conflicts,
    network,
    paths,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests import brute_force
from tests.support import assert_same_rows

query = pytest.mark.query.with_args

EDGES_SQL = "SELECT src_id, dst_id FROM saved_edges"
INTERACTIONS_SQL = f"{EDGES_SQL} WHERE attr = 2"
FEED_EDGES_SQL = (
    "SELECT src_id, dest_id FROM triplet_feed WHERE src_id NOTNULL AND dest_id NOTNULL"
)
VERTEX_TYPES_SQL = "SELECT vertex_id, vertex_type FROM saved_vertices"
FOCUS_SQL = (
    f"{VERTEX_TYPES_SQL} WHERE vertex_type = 0 AND vertex_id IN (FROM focus_ids)"
)


def compute_saved_graph_components(dataset):
    return brute_force.components(
        dataset.sql(EDGES_SQL), dataset.column(VERTEX_TYPES_SQL)
    )


@query(network.graph_summary)
def test_graph_summary(result, dataset):
    expected = brute_force.summary(
        dataset.sql(EDGES_SQL), dataset.column(VERTEX_TYPES_SQL)
    )
    assert result.rows("edges bigint, vertices bigint, components bigint") == [expected]


@query(network.feed_graph_summary)
def test_feed_graph_summary(result, dataset):
    types = "('Disease', 'Drug')"
    edges = dataset.sql(
        f"{FEED_EDGES_SQL} AND src_type IN {types} AND dest_type IN {types}"
    )
    expected = brute_force.summary(edges, ())
    assert result.rows("edges bigint, vertices bigint, components bigint") == [expected]


@query(network.connected_components)
def test_connected_components(result, dataset):
    rows = result.rows("vertex_id bigint, component_id bigint")
    assert_same_rows(rows, compute_saved_graph_components(dataset).items())


@query(network.component_profile)
def test_component_profile(result, dataset):
    labels = compute_saved_graph_components(dataset)
    types = dict(dataset.sql(VERTEX_TYPES_SQL))
    vertex_counts = Counter(
        (label, types.get(vertex)) for vertex, label in labels.items()
    )
    edge_counts = Counter(
        (labels[src], kind) for src, _, kind in dataset.sql("FROM saved_edges")
    )
    expected = [
        (
            label,
            *(vertex_counts[label, t] for t in (0, 1, None)),
            edge_counts[label, 1],
            edge_counts[label, 2],
        )
        for label in set(labels.values())
    ]
    rows = result.rows(
        "component_id bigint, diseases bigint, drugs bigint, untyped bigint, "
        "treatment_edges bigint, interaction_edges bigint"
    )
    assert_same_rows(rows, expected)


@query(network.component_merges)
def test_component_merges(result, dataset):
    edges = dataset.sql("FROM store_relationships")
    nodes = dataset.column("FROM store_nodes")
    old_labels = brute_force.components(edges, nodes)
    new_labels = brute_force.components(edges + dataset.sql(FEED_EDGES_SQL), nodes)
    component_stats = [
        (
            label,
            len(members),
            len(members - old_labels.keys()),
            len({old_labels[m] for m in members if m in old_labels}),
        )
        for label, members in brute_force.group_by_key(
            (label, v) for v, label in new_labels.items()
        ).items()
    ]
    rows = result.rows(
        "component_id bigint, nodes bigint, new_nodes bigint, old_components bigint"
    )
    assert_same_rows(rows, [row for row in component_stats if row[2] > 0 or row[3] > 1])


@query(streams.stream_components)
def test_streaming_components(result, dataset):
    expected = brute_force.with_group_sizes(
        brute_force.components(dataset.sql(FEED_EDGES_SQL))
    )
    rows = result.rows("node_id bigint, component_id bigint, component_size bigint")
    assert_same_rows(rows, expected)


@query(streams.stream_vertex_registry)
def test_streaming_vertex_registry(result, dataset):
    rows = result.rows(
        "type_name string, code string, vertex_id bigint, "
        "first_received_at timestamp_ntz, mentions bigint"
    )
    assert_same_rows(
        [row[:2] + row[3:] for row in rows], dataset.sql(streams_sql.VERTEX_MENTIONS)
    )
    assert len({row[2] for row in rows} - {None}) == len(rows)


@query(network.strongly_connected_drugs)
def test_strongly_connected_components(result, dataset):
    labels = brute_force.strong_components(dataset.sql(INTERACTIONS_SQL))
    expected = brute_force.with_group_sizes(labels)
    assert_same_rows(
        result.rows("drug_id bigint, group_id bigint, group_size bigint"), expected
    )


@query(network.drug_core_numbers)
def test_core_numbers(result, dataset):
    adj = brute_force.neighbours(dataset.sql(INTERACTIONS_SQL))
    expected = [
        (v, len(adj[v]), core) for v, core in brute_force.core_numbers(adj).items()
    ]
    assert_same_rows(
        result.rows("drug_id bigint, partners bigint, core_number int"), expected
    )


@query(network.drug_pagerank)
def test_pagerank(result, dataset):
    successors = brute_force.build_adjacency(dataset.sql(INTERACTIONS_SQL))
    expected = brute_force.random_walk(successors, successors.keys())
    assert_same_rows(result.rows("drug_id bigint, pagerank double"), expected.items())


@query(network.panel_proximity)
def test_proximity_matches_personalized_pagerank(result, dataset):
    adj = brute_force.neighbours(dataset.sql(EDGES_SQL))
    expected = brute_force.random_walk(
        adj, adj.keys() & dataset.column("FROM panel_ids")
    )
    assert_same_rows(
        result.rows("vertex_id bigint, proximity double"), expected.items()
    )


@query(network.drug_label_communities)
def test_label_propagation(result, dataset):
    labels = brute_force.propagate_labels(
        brute_force.neighbours(dataset.sql(INTERACTIONS_SQL))
    )
    rows = result.rows("drug_id bigint, community_id bigint, community_size bigint")
    assert_same_rows(rows, brute_force.with_group_sizes(labels))


@query(network.drug_modularity_communities)
def test_louvain_levels_are_nested_and_increase_modularity(result, dataset):
    rows = result.rows(
        "drug_id bigint, level int, community_id bigint, community_size bigint, modularity double"
    )
    adj = brute_force.neighbours(dataset.sql(INTERACTIONS_SQL))
    prev_labels = {vertex: vertex for vertex in adj}
    levels = sorted({row[1] for row in rows})
    assert levels == list(range(1, len(levels) + 1)) and bool(levels) == bool(adj)
    for level in levels:
        labels = {row[0]: row[2] for row in rows if row[1] == level}
        modularity = brute_force.modularity(adj, labels)
        members = brute_force.with_group_sizes(labels)
        expected = [
            (vertex, level, label, size, modularity) for vertex, label, size in members
        ]
        assert_same_rows([row for row in rows if row[1] == level], expected)
        assert all(label == labels[label] <= vertex for vertex, label in labels.items())
        assert all(labels[vertex] == labels[prev_labels[vertex]] for vertex in adj)
        assert modularity > brute_force.modularity(adj, prev_labels)
        prev_labels = labels
    if adj:
        baseline = brute_force.louvain(adj)
        actual = sorted({row[4] for row in rows})
        assert actual[0] >= 0.9 * baseline[0] and actual[-1] >= baseline[-1] - 0.01


@query(network.compatible_drug_groups)
def test_groups_are_a_greedy_colouring(result, dataset):
    rows = result.rows("drug_id bigint, partners bigint, group_no int")
    adj = brute_force.neighbours(dataset.sql(INTERACTIONS_SQL))
    assert_same_rows(
        [row[:2] for row in rows], [(drug, len(adj[drug])) for drug in adj]
    )
    groups = {drug: group for drug, _, group in rows}
    for drug, group in groups.items():
        neighbour_groups = {groups[neighbour] for neighbour in adj[drug]}
        assert group == min(set(range(1, len(neighbour_groups) + 2)) - neighbour_groups)


@query(paths.hops_from_focus)
def test_hops_from_focus(result, dataset):
    adj = brute_force.neighbours(dataset.sql(EDGES_SQL))
    unvisited = {
        vertex
        for vertex, vertex_type in dataset.sql(VERTEX_TYPES_SQL)
        if vertex_type == 1
    }
    frontier, hops, expected = (
        {source: source for source in dataset.column(FOCUS_SQL)},
        0,
        [],
    )
    while frontier:
        sources_by_drug = brute_force.group_by_key(
            (drug, frontier[v])
            for v in frontier
            for drug in adj.get(v, set()) & unvisited
        )
        frontier, hops = {
            drug: min(sources) for drug, sources in sources_by_drug.items()
        }, hops + 1
        unvisited -= frontier.keys()
        expected += [(drug, hops, source) for drug, source in frontier.items()]
    expected += [(drug, None, None) for drug in unvisited]
    assert_same_rows(
        result.rows("drug_id bigint, hops int, nearest_id bigint"), expected
    )


@query(paths.panel_shortest_paths)
def test_shortest_paths(result, dataset):
    adj = brute_force.neighbours(dataset.sql(EDGES_SQL))
    expected = []
    for source in dataset.column("FROM panel_ids"):
        distances = brute_force.distances(adj, source)
        expected += [
            (
                source,
                vertex,
                distance,
                min(v for v in adj[vertex] if distances[v] == distance - 1),
            )
            for vertex, distance in distances.items()
            if distance > 0
        ]
    rows = result.rows(
        "panel_id bigint, vertex_id bigint, hops int, previous_id bigint"
    )
    assert_same_rows(rows, expected)


@query(paths.panel_betweenness)
def test_betweenness(result, dataset):
    adj = brute_force.neighbours(dataset.sql(EDGES_SQL))
    expected = brute_force.betweenness(adj, dataset.column("FROM panel_ids"))
    assert_same_rows(
        result.rows("vertex_id bigint, betweenness double"), expected.items()
    )


@query(scoring.propagate_sum)
def test_sum_propagation(result, dataset):
    types = dict(dataset.sql(VERTEX_TYPES_SQL))
    focus_ids = set(dataset.column(FOCUS_SQL))
    amounts = {vertex: int(vertex in focus_ids) for vertex in types}
    for _ in range(4):
        message_sums = Counter()
        for src, dst in dataset.sql(EDGES_SQL):
            message_sums[dst] += amounts.get(src, 0)
        amounts = {v: message_sums[v] if types[v] == 1 else amounts[v] for v in types}
    assert_same_rows(result.rows("vertex_id bigint, amount bigint"), amounts.items())


@query(scoring.propagate_max)
def test_max_propagation(result, dataset):
    scores_sql = scoring_sql.INTERACTION_SCORES
    focus_counts = dict(
        dataset.sql(f"SELECT vertex_id, focus_edges FROM ({scores_sql})")
    )
    successors = brute_force.build_adjacency(dataset.sql(EDGES_SQL))
    unvisited, expected = set(focus_counts), []
    for peak in sorted(set(focus_counts.values()), reverse=True):
        frontier, hops = {drug for drug in unvisited if focus_counts[drug] == peak}, 0
        while frontier:
            expected += [(drug, focus_counts[drug], peak, hops) for drug in frontier]
            unvisited -= frontier
            frontier = {
                v for drug in frontier for v in successors.get(drug, ())
            } & unvisited
            hops += 1
    rows = result.rows("vertex_id bigint, focus_edges bigint, peak bigint, hops int")
    assert_same_rows(rows, expected)


@query(conflicts.case_greedy_regimen)
def test_regimens_match_sequential_greedy_algorithm(result, dataset):
    treatments = brute_force.group_by_key(dataset.sql(f"{EDGES_SQL} WHERE attr = 1"))
    adj = brute_force.neighbours(dataset.sql(INTERACTIONS_SQL))
    expected = [
        (case_id, pick_no, *pick)
        for case_id, diseases in brute_force.group_by_key(
            dataset.sql("FROM case_diseases")
        ).items()
        for pick_no, pick in enumerate(
            brute_force.greedy_regimen(diseases, treatments, adj), 1
        )
    ]
    rows = result.rows(
        "case_id bigint, pick_no int, drug_id bigint, newly_covered bigint"
    )
    assert_same_rows(rows, expected)
