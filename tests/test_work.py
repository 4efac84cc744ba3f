"""Test operator cost and task skew on graphs with hubs, duplicate edges and long chains."""

import random
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxweave import DRUG, INTERACTS, Graph
from rxweave.learning.recommendation import rank_candidates_by_path_count
from rxweave.operators import traversal
from rxweave.operators.build import resolve_edges
from rxweave.operators.colouring import compute_greedy_colouring
from rxweave.operators.cores import compute_core_numbers
from rxweave.operators.messaging import (
    MessageRules,
    ActiveDirection,
    propagate_messages,
)
from rxweave.operators.paths import Direction, Hop, count_positions
from rxweave.operators.similarity import (
    SimilarityThreshold,
    likely_similar_pairs,
    find_nearest_sets,
    similar_pairs,
)
from rxweave.operators.skew import MIN_TASK_ROWS_SETTING
from rxweave.operators.strong_components import strongly_connected_components
from rxweave.plans import release, store
from rxweave.session import SKEW_SETTINGS
from rxweave.sources.tables import Tables, write_release
from tests import brute_force
from tests.event_log import measure
from tests.support import assert_same_rows, create_edges_df, create_df, collect_rows

EDGE_ROWS = 900_000

# A chain and a cycle of 140 vertices each.
CHAINS = [*pairwise(range(140)), *pairwise([*range(200, 340), 200])]


def force_evaluation(df):
    df.write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def plain(spark):
    """Return a session with automatic broadcast joins and AQE skew join handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def small_hubs(spark):
    """Return a session that treats items appearing in more than 50 sets as hubs."""
    session = spark.newSession()
    session.conf.set(MIN_TASK_ROWS_SETTING, "50")
    return session


@pytest.mark.parametrize(
    "one_edge", [False, True], ids=["one vertex", "one repeated edge"]
)
def test_skewed_edges_are_balanced_across_tasks(plain, tmp_path, one_edge):
    is_hot, id_col = F.col("id") % 3 == 0, F.col("id")
    src = F.when(is_hot, 0).otherwise(F.pmod(F.xxhash64(id_col), F.lit(5000)))
    dst = F.when(is_hot & F.lit(one_edge), 1).otherwise(
        F.pmod(F.xxhash64(-id_col), F.lit(5000))
    )
    edges_df = (
        plain.range(EDGE_ROWS)
        .select(src, dst, F.lit(INTERACTS))
        .toDF("src", "dst", "kind")
    )
    vertices_df = plain.range(5000).withColumns(
        {"type": F.lit(DRUG), "code": id_col.cast("string")}
    )
    graph = write_release(Graph(vertices_df, edges_df), str(tmp_path))
    interactions_df = graph.edges.selectExpr(
        "string(src) AS drug1", "string(dst) AS drug2"
    )
    rules = MessageRules(
        F.col("source.type") + F.col("target.type"), F.sum, {"type": F.col("message")}
    )
    with measure(plain, tmp_path) as metrics:
        force_evaluation(release.edge_triplets(plain, str(tmp_path)))
        force_evaluation(
            resolve_edges(
                interactions_df.toDF("disease", "drug").limit(0),
                interactions_df,
                graph.vertices,
            )
        )
        aggregated_df = propagate_messages(
            graph, rules, max_steps=1, must_converge=False
        )
        exported_df = release.largest_component_export(plain, str(tmp_path))
    assert metrics.largest_share(min_rows=EDGE_ROWS) < 0.15
    assert aggregated_df.agg(F.sum("type")).first()[0] == 2 * EDGE_ROWS
    assert exported_df.agg(F.sum("out_edges")).first()[0] == EDGE_ROWS


def test_tables_applies_skew_defaults_only_to_unset_configs(spark):
    session, (overridden_key, *unset_keys) = spark.newSession(), reversed(SKEW_SETTINGS)
    for key in unset_keys:
        session.conf.unset(key)
    session.conf.set(overridden_key, "1g")
    Tables(session, "anywhere")
    settings = {key: session.conf.get(key) for key in SKEW_SETTINGS}
    assert settings == SKEW_SETTINGS | {overridden_key: "1g"}


@pytest.mark.parametrize("query", [store.label_and_expand_job, store.panel_drug_matrix])
def test_plan_has_no_join_or_shuffle_after_explode(spark, datasets, capsys, query):
    query(spark, str(next(iter(datasets.values())).folder)).explain()
    downstream_plan, generate_node, _ = capsys.readouterr().out.partition("Generate")
    assert (
        generate_node
        and "Join" not in downstream_plan
        and "Exchange" not in downstream_plan
    )


@pytest.mark.parametrize(
    ("search", "jaccard", "rare"),
    [
        (similar_pairs, "0.5", 5),
        (similar_pairs, "0.3", 10),
        (likely_similar_pairs, "0.3", 10),
    ],
)
def test_similarity_search_prunes_pairs_sharing_only_six_hubs(
    spark, tmp_path, search, jaccard, rare
):
    def count_joined_rows(num_sets):
        rng = random.Random(num_sets)
        sets = [
            [*range(-6, 0), *rng.sample(range(num_sets), rare)] for _ in range(num_sets)
        ]
        rows = [
            (set_id, item)
            for set_id, items in enumerate([*sets, sets[0]])
            for item in items
        ]
        with measure(spark, tmp_path) as metrics:
            pairs_df = search(
                create_df(spark, rows, "id int, item int"),
                SimilarityThreshold(5, Fraction(jaccard)),
            )
            assert (0, num_sets, rare + 6, 1.0) in collect_rows(pairs_df)
        return metrics.joined

    assert count_joined_rows(8000) <= 2.5 * count_joined_rows(4000)


def generate_treatments_with_hubs(size):
    """Return a ``size`` x ``size`` disease-drug adjacency matrix and its edge list.

    Each disease is treated by 18 of the first 24 drugs (the hubs) and two other drugs.
    """
    rng = random.Random(size)
    adjacency = np.zeros((size, size))
    for row in adjacency:
        row[[*rng.sample(range(24), 18), *rng.sample(range(24, size), 2)]] = 1
    return adjacency, [tuple(pair) for pair in np.argwhere(adjacency).tolist()]


def test_path_count_ranking_is_exact_and_scales_linearly_with_varied_hubs(
    small_hubs, tmp_path
):
    def count_joined_rows(size):
        adjacency, pairs = generate_treatments_with_hubs(size)
        treatments_df = create_df(small_hubs, pairs, "disease int, drug int")
        with measure(small_hubs, tmp_path) as metrics:
            actual = collect_rows(rank_candidates_by_path_count(treatments_df, 8))
        path_counts = (adjacency @ adjacency.T @ adjacency * (1 - adjacency)).astype(
            int
        )
        top_drugs = np.argsort(-path_counts, axis=1, kind="stable")[:, :8].tolist()
        ranked = [
            (disease, rank, drug)
            for disease in range(size)
            for rank, drug in enumerate(top_drugs[disease], 1)
        ]
        assert sorted(actual) == [
            (disease, rank, drug, path_counts[disease, drug])
            for disease, rank, drug in ranked
        ]
        return metrics.joined

    assert count_joined_rows(1200) <= 2.5 * count_joined_rows(600)


def test_nearest_set_search_scales_linearly_with_twenty_shared_hubs(
    small_hubs, tmp_path
):
    def count_joined_rows(num_sets):
        sets = {n: [*range(-20 - n % 4, 0), n // 2] for n in range(num_sets)}
        membership_df = create_df(
            small_hubs,
            [(n, item) for n in sets for item in sets[n]],
            "id int, item int",
        )
        with measure(small_hubs, tmp_path) as metrics:
            nearest = collect_rows(
                find_nearest_sets(membership_df, 1), "id", "other_id"
            )
        assert sorted(nearest) == [(n, n ^ 1) for n in sets]
        return metrics.joined

    assert count_joined_rows(1000) <= 2.5 * count_joined_rows(500)


@pytest.mark.parametrize(
    ("direction", "lengths"),
    [("both", (1, 3)), ("out", (3, 3)), ("in", (1, 1)), ("both", (3, 4))],
)
def test_count_positions_matches_brute_force_path_enumeration(
    spark, direction, lengths
):
    rng = random.Random(9)
    pairs = {(rng.randrange(7), rng.randrange(7)) for _ in range(25)}
    vertices = [(vertex_id, int(vertex_id > 0), None) for vertex_id in range(7)]
    graph = Graph.from_rows(
        spark, vertices, [(*pair, INTERACTS) for pair in pairs]
    ).materialized()
    counts_df = count_positions(graph, [0, 1, 2], Hop(Direction(direction)), *lengths)
    expected = brute_force.count_path_occurrences(
        pairs, range(1, 7), [0, 1, 2], direction, *lengths
    )
    assert dict(collect_rows(counts_df)) == expected


def test_operators_converge_in_few_steps_on_chains_and_cycles(spark):
    lollipop_edges = [*pairwise(range(400, 540)), (539, 530), (470, 471), (471, 470)]
    pairs = [*CHAINS, *lollipop_edges]
    edges_df = create_edges_df(spark, pairs)
    adjacency = brute_force.neighbours(pairs)
    cores_df = compute_core_numbers(edges_df, max_steps=4)
    assert dict(collect_rows(cores_df, "id", "core")) == brute_force.core_numbers(
        adjacency
    )
    expected_components = brute_force.with_group_sizes(
        brute_force.strong_components(pairs)
    )
    assert_same_rows(
        collect_rows(strongly_connected_components(edges_df, max_steps=4)),
        expected_components,
    )
    colours = dict(
        collect_rows(compute_greedy_colouring(edges_df, max_steps=10), "id", "colour")
    )
    assert all(colours[src] != colours[dst] <= 3 for src, dst in pairs)


def test_nearest_origin_search_does_not_rewrite_visited_vertices(spark, tmp_path):
    adjacency = brute_force.neighbours(CHAINS)
    origins_df = create_df(spark, [(60,), (200,)], "id bigint")
    with measure(spark, tmp_path) as metrics:
        distances_df = traversal.find_nearest_origins(
            create_edges_df(spark, CHAINS), origins_df
        )
    expected = brute_force.distances(adjacency, 60) | brute_force.distances(
        adjacency, 200
    )
    assert dict(collect_rows(distances_df, "id", "hops")) == expected
    assert metrics.written == 2 * len(CHAINS) + 3 * len(adjacency)


def test_betweenness_matches_brute_force_on_chain_and_cycle(spark):
    origins_df = create_df(spark, [(60,), (200,)], "id bigint")
    betweenness_df = traversal.betweenness(create_edges_df(spark, CHAINS), origins_df)
    expected = brute_force.betweenness(brute_force.neighbours(CHAINS), [60, 200])
    assert_same_rows(collect_rows(betweenness_df), expected.items())


def test_message_propagation_does_not_rewrite_converged_vertices(spark, tmp_path):
    initial_peak = F.when(F.col("id") % 20 == 0, 1).otherwise(0)
    graph = Graph(
        spark.range(5000).withColumn("peak", initial_peak),
        create_edges_df(spark, CHAINS),
    )
    update_exprs = {"peak": F.greatest("peak", "message")}
    rules = MessageRules(
        F.col("source.peak"),
        F.max,
        update_exprs,
        ActiveDirection.SOURCE_CHANGED,
        reads_target=False,
    )
    with measure(spark, tmp_path) as metrics:
        reached_df = propagate_messages(graph, rules).filter("peak = 1")
    expected = {*range(0, 5000, 20), *range(140), *range(200, 340)}
    assert {vertex_id for (vertex_id,) in collect_rows(reached_df, "id")} == expected
    assert metrics.written < 1.5 * 5000
