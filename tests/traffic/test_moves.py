"""Test that community detection shuffles only a few rows per arc."""

from itertools import combinations

from rxweave.operators import iteration
from rxweave.operators.communities import build_louvain_hierarchy
from tests import brute_force
from tests.event_log import measure
from tests.support import create_edges_df, collect_rows


def test_louvain_hierarchy_shuffles_few_rows_per_arc(shuffling, tmp_path, monkeypatch):
    monkeypatch.setattr(iteration, "MIN_CACHED_ARCS", 0)
    cliques = [list(range(start, start + 20)) for start in range(0, 200, 20)]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)]
    with measure(shuffling, tmp_path) as metrics:
        members = build_louvain_hierarchy(create_edges_df(shuffling, pairs))[-1].members
    communities = brute_force.group_by_key(
        collect_rows(members, "community", "id")
    ).values()
    assert sorted(map(sorted, communities)) == cliques
    assert sum(map(sum, metrics.shuffled.values())) / (2 * len(pairs)) < 8
