"""Test that a vector is shuffled once per destination partition, regardless of the arc count."""

from itertools import combinations

from pyspark.sql import functions as F

from rxweave.learning.embeddings import embed_vertices
from rxweave.operators.edges import build_neighbour_arcs
from rxweave.operators.neighbourhoods import aggregate_neighbour_states
from rxweave.workspace import materialize
from tests import brute_force
from tests.event_log import measure
from tests.support import create_cluster_like_session, create_edges_df, collect_rows


def test_extra_smoothing_step_does_not_shuffle_one_row_per_arc(shuffling, tmp_path):
    pairs = [
        pair for n in range(0, 400, 20) for pair in combinations(range(n, n + 21), 2)
    ]
    arcs = materialize(build_neighbour_arcs(create_edges_df(shuffling, pairs)))
    shuffled_row_counts = []
    for steps in (1, 2):
        with measure(shuffling, tmp_path) as metrics:
            assert embed_vertices(arcs, dimensions=4, steps=steps).count() == 401
        shuffled_row_counts.append(sum(map(sum, metrics.shuffled.values())))
    assert shuffled_row_counts[1] - shuffled_row_counts[0] < len(pairs) / 5


def test_each_neighbour_is_aggregated_once_with_adjacent_hubs(spark):
    pairs = [(hub, n) for hub in (0, 1) for n in range(hub + 1, 60)]
    pairs += [(n, n + 1) for n in range(40, 80)]
    neighbours = brute_force.neighbours(pairs)
    session = create_cluster_like_session(spark)
    expected = {vertex: len(neighbours[vertex]) for vertex in neighbours}
    for _ in range(2):
        expected = {
            v: expected[v] + sum(expected[u] for u in neighbours[v]) for v in neighbours
        }
    steps = [
        lambda grouped_states: grouped_states.agg(F.sum("partners").alias("partners"))
    ] * 2
    sums = aggregate_neighbour_states(
        materialize(build_neighbour_arcs(create_edges_df(session, pairs))), steps
    )
    assert sorted(collect_rows(sums)) == sorted(expected.items())
    assert sums.sparkSession is session
