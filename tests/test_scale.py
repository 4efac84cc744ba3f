"""Test code paths for large or skewed data, using small inputs and lowered thresholds."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxweave.errors import NotConvergedError
from rxweave.functions.forest import star_forests
from rxweave.operators.communities import build_louvain_hierarchy
from rxweave.operators.components import label_components
from rxweave.operators.cores import compute_core_numbers
from rxweave.operators.iteration import Adjacency, repeat
from rxweave.operators.ranking import (
    with_dense_index,
    rank_within,
    with_running_total,
    top_k,
)
from rxweave.operators.similarity import (
    SimilarityThreshold,
    likely_similar_pairs,
    find_nearest_sets,
    similar_pairs,
)
from rxweave.operators.skew import (
    repeat_rows,
    skew_join,
    min_task_rows,
    with_group_size,
)
from rxweave.operators.sketches import find_heavy_hitters
from rxweave.operators.strong_components import strongly_connected_components
from rxweave.operators.subgraphs import sample_outgoing_edges
from rxweave.operators.traversal import find_nearest_origins
from rxweave.operators.triangles import estimate_transitivity
from rxweave.operators.walks import find_top_walk_destinations
from rxweave.plans.scoring import raw_lists_to_flagged_drugs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_cluster_like_session,
    create_edges_df,
    create_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def cluster(spark):
    return create_cluster_like_session(spark)


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return 60,000 rows, a third of which share the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return cluster.range(0, 60_000, 1, 8).select(
        key.alias("src"), F.xxhash64("id").alias("dst")
    )


def largest_partition_fraction(df):
    partition_sizes = Counter(
        df.withColumn("p", F.spark_partition_id()).toArrow()["p"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def generate_sets_with_hubs(seed):
    rng = random.Random(seed)
    return {
        set_id: {hub for hub in range(4) if rng.random() < 0.6}
        | set(rng.sample(range(10, 150), rng.randint(1, 4)))
        for set_id in range(120)
    }


def create_membership_df(spark, sets):
    memberships = [(set_id, item) for set_id, items in sets.items() for item in items]
    return create_df(spark, memberships, "id int, item int")


def test_with_group_size_spreads_hot_key_across_partitions(skewed):
    baseline_df = skewed.join(skewed.groupBy("src").count(), "src")
    assert largest_partition_fraction(baseline_df) > 0.33
    assert largest_partition_fraction(with_group_size(skewed, "src", "rows")) < 0.15


def test_adjacency_spreads_hub_across_partitions(cluster, skewed):
    with Adjacency(skewed) as adjacency:
        expanded_df = adjacency.follow(cluster.range(60_000))
        assert expanded_df.count() == 60_000
        assert largest_partition_fraction(expanded_df) < 0.15


@pytest.mark.usefixtures("idle")
def test_iteration_recovers_from_lost_cached_blocks_and_shuffle_files(cluster, skewed):
    spark_env = cluster._jvm.org.apache.spark.SparkEnv.get()
    with Adjacency(skewed) as adjacency:

        def step(state_df):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in cluster._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return (
                adjacency.follow(state_df)
                .groupBy("src")
                .agg(F.sum("n"))
                .toDF("id", "n")
            )

        state_df = repeat(
            cluster.range(3).withColumn("n", F.lit(1)), step, steps=3, stride=1
        )
    assert sorted(collect_rows(state_df)) == [(0, 20_000**3), (1, 1), (2, 1)]


def test_many_to_many_skew_join_balances_partitions_without_losing_rows(cluster):
    left_df = create_df(
        cluster,
        [(0, n) for n in range(60)] + [(1, 1), (1, 1), (2, 2)],
        "key int, a int",
    )
    right_df = create_df(
        cluster, [(n % 2, n) for n in range(100)] + [(None, 0)], "key int, b int"
    )
    joined_df = skew_join(left_df, right_df, "key")
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )
    assert largest_partition_fraction(joined_df) < 0.25


def test_row_numbers_are_contiguous_across_partitions(cluster):
    df = cluster.range(3000).select(
        (F.col("id") % 5 > 0).alias("hot"), F.hash("id").alias("v")
    )
    sorted_rows = sorted(collect_rows(df))
    indexed_df = with_dense_index(df, ["hot", "v"], "n", start=10)
    assert sorted(collect_rows(indexed_df)) == [
        (*row, n) for n, row in enumerate(sorted_rows, 10)
    ]
    ranked_rows = sorted(collect_rows(rank_within(df, "hot", ["v"], "n")))
    assert [row[2] for row in ranked_rows] == [*range(1, 601), *range(1, 2401)]


def test_running_total_accumulates_across_partitions(cluster):
    totals_df = with_running_total(
        cluster.range(3000), [F.desc("id")], F.col("id") - 1000, "before"
    )
    expected = [(n, sum(range(n - 999, 2000))) for n in range(3000)]
    assert (
        sorted(collect_rows(totals_df)) == expected and len(totals_df.inputFiles()) > 1
    )


def test_top_k_applies_limit_before_shuffle(skewed, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_k(skewed, "src", ["dst"], 3), capsys
    )
    with pytest.raises(ValueError, match="rank_within"):
        top_k(skewed, "src", ["dst"], 5000)


def test_repeat_rows_indexes_across_block_boundaries(cluster):
    counts = [0, 1, min_task_rows(cluster), 2 * min_task_rows(cluster) + 1]
    repeated_df = repeat_rows(
        create_df(cluster, zip(counts), "total int"), F.col("total"), "n"
    )
    assert sorted(collect_rows(repeated_df)) == [
        (total, n) for total in counts for n in range(total)
    ]


def test_scoring_prunes_unused_columns(spark, datasets, capsys):
    dataset_dir = next(iter(datasets.values())).folder
    plan = get_query_plan(raw_lists_to_flagged_drugs(spark, str(dataset_dir)), capsys)
    assert "ReadSchema: struct<drug1:string,drug2:string>" in plan
    assert "note" not in plan


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-15, 15), st.integers(-15, 15)), min_size=1, max_size=40
    )
)
def test_star_forests_contracts_edge_chunk_to_connected_components(pairs):
    src, dst = np.array(pairs).T
    batch = pa.record_batch(
        [src, dst, src, dst], names=["src", "dst", "src_rank", "dst_rank"]
    )
    [forest] = star_forests(iter([batch]), chunk_rows=100)
    assert {
        row["id"]: row["root"] for row in forest.to_pylist()
    } == brute_force.components(pairs)


def test_long_chains_contract_in_few_levels_with_small_chunks(spark):
    rng = random.Random(2)
    pairs = [*pairwise(range(2000)), *pairwise(rng.sample(range(-900, -1), 300))]
    pairs += [(5000, leaf) for leaf in range(3000, 3500)] + [(7000, 7000)]
    rng.shuffle(pairs)
    labels_df = label_components(
        create_edges_df(spark, pairs), max_levels=16, chunk_rows=100
    )
    assert dict(collect_rows(labels_df)) == brute_force.components(pairs)


@pytest.mark.parametrize(
    "operator",
    [
        lambda edges_df: label_components(edges_df, max_levels=1, chunk_rows=2),
        lambda edges_df: compute_core_numbers(
            edges_df.union(edges_df.selectExpr("src", "-dst")), max_steps=2
        ),
        lambda edges_df: strongly_connected_components(
            edges_df.union(edges_df.selectExpr("dst", "src - 1")), 2
        ),
        lambda edges_df: build_louvain_hierarchy(edges_df, max_sweeps=1),
        lambda edges_df: find_nearest_origins(
            edges_df, edges_df.sparkSession.range(1), max_hops=1
        ),
    ],
    ids=["components", "cores", "strong components", "communities", "search"],
)
def test_operator_raises_when_not_converged(spark, operator):
    with pytest.raises(NotConvergedError):
        operator(create_edges_df(spark, pairwise(range(40))))


@pytest.mark.parametrize("carried_hubs", [2, 16])
def test_nearest_sets_are_exact_without_hub_expansion(cluster, carried_hubs):
    sets, expected = generate_sets_with_hubs(3), []
    for set_id, items in sets.items():
        candidates = [
            (other, len(items & sets[other]), len(items | sets[other]))
            for other in sets
            if other != set_id
        ]
        nearest = sorted(
            (-overlap / union, -overlap, other)
            for other, overlap, union in candidates
            if overlap
        )[:3]
        expected += [
            (set_id, other, -neg_overlap, -neg_jaccard, rank)
            for rank, (neg_jaccard, neg_overlap, other) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        collect_rows(
            find_nearest_sets(create_membership_df(cluster, sets), 3, carried_hubs)
        ),
        expected,
    )


def test_similar_pairs_include_large_sets_and_hub_only_overlaps(spark):
    rng = random.Random(4)
    sets = generate_sets_with_hubs(4)
    sets.update({200 + n: set(rng.sample(range(1000, 1600), 400)) for n in range(12)})
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    scored_pairs = [
        (a, b, overlap, overlap / len(sets[a] | sets[b])) for a, b, overlap in overlaps
    ]
    expected = [row for row in scored_pairs if row[2] >= 3 and row[3] >= 0.5]
    membership_df = create_membership_df(spark, sets)
    threshold = SimilarityThreshold(3, Fraction(1, 2))
    assert_same_rows(collect_rows(similar_pairs(membership_df, threshold)), expected)
    approx_pairs = set(collect_rows(likely_similar_pairs(membership_df, threshold)))
    assert approx_pairs <= set(expected) and len(approx_pairs) >= 0.95 * len(expected)


@pytest.mark.parametrize("search", [similar_pairs, likely_similar_pairs])
def test_similarity_search_finds_all_pairs_with_hub_dominated_overlap(spark, search):
    session = spark.newSession()
    session.conf.set("spark.rxweave.minTaskRows", "50")
    # Each set has 45 hubs and 55 non-hub items: two shared with one set, one with each of 53 others.
    sets = {n: {*range(-45, 0), 10_000 + n % 30, 20_000 + n % 30} for n in range(60)}
    for item, (a, b) in enumerate(combinations(range(60), 2)):
        distance, start = min((b - a, a), (60 + a - b, b))
        if distance <= 26 or (distance == 27 and start % 2):
            sets[a].add(item)
            sets[b].add(item)
    assert {len(items) for items in sets.values()} == {100}
    sets[60] = {item for item in sets[0] if item >= 0}
    overlaps = [(a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2)]
    scored_pairs = [
        (a, b, overlap, overlap / len(sets[a] | sets[b])) for a, b, overlap in overlaps
    ]
    actual = search(
        create_membership_df(session, sets), SimilarityThreshold(5, Fraction("0.3"))
    )
    actual = collect_rows(actual)
    expected = [row for row in scored_pairs if row[3] >= 0.3]
    assert len(actual) == len(expected) == 31
    assert_same_rows(actual, expected)


def test_top_walk_destinations_are_exact_without_hub_expansion(cluster):
    sets = {**generate_sets_with_hubs(5), 500: set(range(10, 110))}
    edge_weights = {
        (set_id, item): 1 + (set_id + item) % 2
        for set_id in sets
        for item in sets[set_id]
    }
    set_ids_by_item = brute_force.group_by_key(
        (item, set_id) for set_id, item in edge_weights
    )
    expected = []
    for set_id, items in sets.items():
        scores = Counter()
        for item in items:
            for other in set_ids_by_item[item]:
                for dst in sets[other] - items:
                    scores[dst] += edge_weights[set_id, item] * edge_weights[other, dst]
        top_destinations = sorted(
            scores, key=lambda dst, scores=scores: (-scores[dst], dst)
        )[:4]
        expected += [
            (set_id, dst, scores[dst], rank)
            for rank, dst in enumerate(top_destinations, 1)
        ]
    schema = "src bigint, dst bigint, weight bigint"
    forward_df = create_df(
        cluster, [(*pair, weight) for pair, weight in edge_weights.items()], schema
    )
    reverse_df = create_df(
        cluster, [(item, set_id, 1) for set_id, item in edge_weights], schema
    )
    assert_same_rows(
        collect_rows(
            find_top_walk_destinations(
                (forward_df, reverse_df, forward_df), forward_df, 4
            )
        ),
        expected,
    )


def test_sampled_triangle_estimate_is_within_tolerance(spark):
    clique_sizes = [4] * 3000 + [60]
    pairs = [
        (100 * clique + i, 100 * clique + j)
        for clique, size in enumerate(clique_sizes)
        for i, j in combinations(range(size), 2)
    ]
    exact_count = sum(size * (size - 1) * (size - 2) // 6 for size in clique_sizes)
    edges_df = create_edges_df(spark, pairs)
    estimate = estimate_transitivity(edges_df, relative_error=0.03).first().triangles
    assert 0 < abs(estimate - exact_count) < 0.1 * exact_count


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    id_col = F.col("id")
    frequent_item = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col % 498 == 1, -2)
        .when(id_col % 1002 == 2, -3)
    )
    items_df = spark.range(300_000).select(
        F.coalesce(frequent_item, id_col).cast("string").alias("item")
    )
    counts = dict(
        collect_rows(find_heavy_hitters(items_df, one_in=500), "item", "count")
    )
    assert counts == {
        "-1": pytest.approx(100_000, abs=300),
        "-2": pytest.approx(603, abs=300),
    }


def test_edge_sample_depends_on_seed_but_not_order_or_duplicates(spark):
    pairs = [(src, dst) for src in range(5) for dst in range(40)]
    sample = set(collect_rows(sample_outgoing_edges(create_edges_df(spark, pairs))))
    shuffled_df = create_edges_df(spark, pairs[::-1] + pairs[:50]).repartition(4)
    assert set(collect_rows(sample_outgoing_edges(shuffled_df))) == sample
    assert set(collect_rows(sample_outgoing_edges(shuffled_df, seed=1))) != sample
