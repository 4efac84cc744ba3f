"""Test that the backward pass only carries vertices with a nonzero dependency between levels."""

from itertools import pairwise

from rxweave.operators.traversal import betweenness
from tests import brute_force
from tests.event_log import measure
from tests.support import assert_same_rows, create_edges_df, collect_rows


def test_shortest_path_endpoints_are_dropped_after_propagation(shuffling, tmp_path):
    broom_edges = [*pairwise(range(5)), *((4, leaf) for leaf in range(10, 1010))]
    with measure(shuffling, tmp_path) as metrics:
        scores = betweenness(
            create_edges_df(shuffling, broom_edges), shuffling.range(1)
        )
    expected = brute_force.betweenness(brute_force.neighbours(broom_edges), [0])
    assert_same_rows(collect_rows(scores), expected.items())
    assert metrics.written < 5.5 * 1000


def test_dependency_accumulation_ignores_same_level_neighbours(shuffling):
    ladder_edges = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (4, 6)]
    scores = betweenness(create_edges_df(shuffling, ladder_edges), shuffling.range(1))
    assert dict(collect_rows(scores)) == {0: 0, 1: 2, 2: 2, 3: 1, 4: 1, 5: 0, 6: 0}
