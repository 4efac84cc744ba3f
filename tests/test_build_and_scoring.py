"""Tests for graph building, scoring and path search on graphs small enough to verify by hand."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxweave import DISEASE, DRUG, INTERACTS, TREATS, Graph
from rxweave.errors import NotConvergedError
from rxweave.operators.build import build_graph, assign_vertex_ids, get_rejected_rows
from rxweave.operators.components import summarize_graph
from rxweave.operators.feed import from_feed, to_feed
from rxweave.operators.messaging import MessageRules, propagate_messages
from rxweave.operators.paths import (
    Direction,
    Hop,
    count_drug_paths,
    expand_paths,
    explode_path_vertices,
)
from rxweave.operators.quality import (
    find_duplicate_groups,
    find_graph_problems,
    merge_vertices,
)
from rxweave.operators.releases import merge_edge_lists
from rxweave.operators.scoring import (
    get_flagged_drugs,
    compute_exposure_levels,
    score_drugs,
)
from tests.support import assert_same_rows, create_df, collect_rows

FOCUS_IDS = [0, 1, 7]
CLINIC_SCORES = {2: 3, 3: 3, 4: 2, 5: 1, 6: 2}
CLINIC_EXPOSURE = {0: 1, 1: 1, 7: 1, 2: 2, 3: 2, 4: 1, 5: 1, 6: 1}


@pytest.fixture(scope="module")
def odd_lists(spark):
    treatments = [
        ("A", "x"),
        ("A", "x"),
        ("B", "x"),
        ("B", "y"),
        ("C", "z"),
        ("y", "w"),
    ]
    treatments += [(None, "n"), ("D", None), ("E", "007"), ("E", "7"), ("F", "a&b<c>")]
    interactions = [("z", "y"), ("w", "w"), ("x", "q")]
    return (
        create_df(spark, treatments, "disease string, drug string"),
        create_df(spark, interactions, "drug1 string, drug2 string"),
    )


@pytest.fixture(scope="module")
def odd_graph(odd_lists):
    return build_graph(*odd_lists).materialized()


def make_scoring_rules(merge, interaction_condition):
    """Build rules that set each drug's value to the aggregate of its incoming messages.

    Seed diseases send 1, and drugs send 2 where ``interaction_condition`` holds.
    """
    from_seed = (F.col("source.type") == DISEASE) & (F.col("source.value") == 1)
    from_drug = (F.col("source.type") == DRUG) & interaction_condition
    return MessageRules(
        send=F.when(
            F.col("target.type") == DRUG, F.when(from_seed, 1).when(from_drug, 2)
        ),
        merge=merge,
        update={
            "value": F.when(F.col("type") == DRUG, F.col("message")).otherwise(
                F.col("value")
            )
        },
        initial_message=F.lit(0),
    )


def test_graph_summary(clinic):
    assert collect_rows(summarize_graph(clinic)) == [(9, 8, 1)]


def test_scores_and_flags(clinic):
    assert (
        dict(collect_rows(score_drugs(clinic, FOCUS_IDS), "id", "score"))
        == CLINIC_SCORES
    )
    assert sorted(collect_rows(get_flagged_drugs(clinic, FOCUS_IDS), "code")) == [
        ("Dr1",),
        ("Dr2",),
    ]
    assert collect_rows(get_flagged_drugs(clinic, FOCUS_IDS, flag_score=1), "code") == [
        ("Dr4",)
    ]


@pytest.mark.parametrize("seeds", [[], [2, 3, 99, None]])
def test_scoring_ignores_non_disease_seeds(clinic, seeds):
    scores = dict(collect_rows(score_drugs(clinic, seeds), "id", "score"))
    assert scores == {2: 2, 3: 2, 4: 0, 5: 0, 6: 0}


def test_exposure_with_default_and_explicit_seeds(clinic):
    assert (
        dict(collect_rows(compute_exposure_levels(clinic), "id", "exposure"))
        == CLINIC_EXPOSURE
    )
    exposed = compute_exposure_levels(clinic, [7]).filter("exposure > 0")
    assert dict(collect_rows(exposed, "id", "exposure")) == {7: 1, 6: 1}


def test_mark_seeds_preserves_existing_values(clinic):
    marked = clinic.mark_seeds([0, 0]).mark_seeds([7]).vertices.filter("value = 1")
    assert sorted(collect_rows(marked, "id")) == [(0,), (7,)]


@pytest.mark.parametrize("steps", [1, 3])
def test_sum_aggregation_matches_scores_after_any_step(clinic, steps):
    rules = make_scoring_rules(F.sum, F.lit(True))
    state = propagate_messages(
        clinic.mark_seeds(FOCUS_IDS), rules, steps, must_converge=False
    )
    assert (
        dict(collect_rows(state.filter(F.col("type") == DRUG), "id", "value"))
        == CLINIC_SCORES
    )


def test_max_aggregation_matches_exposure_after_two_steps_but_does_not_converge(clinic):
    rules = make_scoring_rules(F.max, F.col("target.value") == 1)
    marked = clinic.mark_seeds(clinic.sources(DISEASE, DRUG))
    state = propagate_messages(marked, rules, max_steps=2, must_converge=False)
    assert dict(collect_rows(state, "id", "value")) == CLINIC_EXPOSURE
    with pytest.raises(NotConvergedError):
        propagate_messages(marked, rules, max_steps=3)


def test_each_interaction_direction_yields_a_path(clinic):
    paths = expand_paths(clinic, FOCUS_IDS)
    assert (
        sorted(collect_rows(paths, "nodes")) == [([0, 2, 3],)] * 2 + [([1, 3, 2],)] * 2
    )
    assert Counter(collect_rows(explode_path_vertices(paths))) == {
        (0,): 2,
        (1,): 2,
        (2,): 4,
        (3,): 4,
    }


def test_hops_support_incoming_edges_and_any_vertex_type(clinic):
    hops = [Hop(Direction.IN, kinds=(INTERACTS,)), Hop(Direction.IN, types=None)]
    paths = expand_paths(clinic, [2], hops, min_hops=1)
    assert sorted(collect_rows(paths)) == [(1, [2, 3]), (2, [2, 3, 1]), (2, [2, 3, 2])]
    with pytest.raises(ValueError, match="min_hops"):
        expand_paths(clinic, [2], hops, min_hops=3)


def test_path_counts_match_expanded_paths_with_self_loops_and_reciprocal_edges(spark):
    pairs = [(0, 1), (1, 0), (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (1, 2)]
    vertices = [(0, DISEASE, "a"), *((drug, DRUG, "d") for drug in (1, 2, 3))]
    graph = Graph.from_rows(
        spark, vertices, [(*pair, INTERACTS) for pair in pairs]
    ).materialized()
    paths = expand_paths(graph, graph.vertices, [Hop()] * 3, min_hops=1)
    expected = Counter((nodes[0], hops) for hops, nodes in collect_rows(paths))
    path_counts = collect_rows(count_drug_paths(graph, graph.vertices))
    assert {(start, hops): count for start, hops, count in path_counts} == expected


def test_build_graph_handles_edge_case_and_missing_codes(odd_lists, odd_graph):
    assert collect_rows(summarize_graph(odd_graph)) == [(11, 15, 6)]
    seeds = odd_graph.of_type(DISEASE).filter(F.col("code").isin("A", "B"))
    scores = score_drugs(odd_graph, seeds).filter("score > 0")
    assert dict(collect_rows(scores, "code", "score")) == {"x": 3, "y": 3, "w": 2}
    n_rejected = sum(df.count() for df in get_rejected_rows(*odd_lists).values())
    assert n_rejected + odd_graph.edges.count() == sum(df.count() for df in odd_lists)


def test_graph_round_trips_through_triplet_feed(clinic):
    restored = from_feed(to_feed(clinic).withColumn("sent_at", F.localtimestamp()))
    assert_same_rows(collect_rows(restored.vertices), collect_rows(clinic.vertices))
    assert_same_rows(collect_rows(restored.edges), collect_rows(clinic.edges))


def test_ids_do_not_depend_on_partitioning(odd_lists, odd_graph):
    vertices = assign_vertex_ids(odd_lists[0].repartition(5))
    assert_same_rows(collect_rows(vertices), collect_rows(odd_graph.vertices))


def test_merge_edge_lists_is_idempotent(clinic, odd_lists):
    merged = merge_edge_lists(clinic, *odd_lists)[0].materialized()
    assert set(collect_rows(merged.vertices)) > set(collect_rows(clinic.vertices))
    assert merged.edges.count() == 9 + 10
    merged_twice, _ = merge_edge_lists(merged, *odd_lists)
    assert_same_rows(collect_rows(merged_twice.vertices), collect_rows(merged.vertices))
    assert_same_rows(collect_rows(merged_twice.edges), collect_rows(merged.edges))


def test_merge_vertices_remaps_edges_and_leaves_no_duplicates(spark):
    drugs = {5: "ab", 3: " AB", 6: " ", 7: ""}
    vertices = [
        (4, DISEASE, "ab"),
        *((drug, DRUG, code) for drug, code in drugs.items()),
    ]
    edges = [(4, 5, TREATS), (3, 5, INTERACTS), (5, 99, INTERACTS)]
    graph = Graph.from_rows(spark, vertices, edges)
    merged = merge_vertices(graph, find_duplicate_groups(graph.vertices)).materialized()
    assert sorted(collect_rows(merged.edges)) == [
        (3, 3, INTERACTS),
        (3, 99, INTERACTS),
        (4, 3, TREATS),
    ]
    assert sorted(collect_rows(find_duplicate_groups(merged.vertices))) == [
        (v, v, 1) for v in (3, 4, 6, 7)
    ]


def test_validation_accepts_valid_graph_and_reports_duplicate_ids(clinic):
    assert find_graph_problems(clinic).isEmpty()
    invalid_graph = Graph(
        clinic.vertices.union(clinic.vertices.filter("id = 2")), clinic.edges
    )
    assert collect_rows(find_graph_problems(invalid_graph)) == [(2, "duplicate_id", 1)]
