"""Test that a Louvain sweep only sends community changes and only scores viable candidates."""

import random

from rxweave.operators import communities
from rxweave.operators.edges import build_neighbour_arcs, with_self_loops
from rxweave.operators.iteration import Adjacency
from rxweave.operators.skew import MIN_TASK_ROWS_SETTING
from tests import brute_force
from tests.support import create_edges_df, collect_rows


def test_unchanged_vertices_send_no_messages_and_split_hub_is_counted_once(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = random.Random(3)
    sender_counts = []
    original_follow = Adjacency.follow
    session.conf.set(MIN_TASK_ROWS_SETTING, "4")

    def spy_follow(adjacency, state):
        sender_counts.append(state.select("id").distinct().count())
        return original_follow(adjacency, state)

    monkeypatch.setattr(Adjacency, "follow", spy_follow)
    pairs = [(0, leaf) for leaf in range(1, 12)] + [
        rng.sample(range(1, 20), 2) for _ in range(14)
    ]
    neighbours = brute_force.neighbours(pairs)
    arcs = build_neighbour_arcs(create_edges_df(session, pairs))
    weighted_arcs = with_self_loops(arcs).selectExpr(
        "*", "bigint(src != dst) AS weight"
    )
    level = communities._run_local_moving(
        communities._with_degrees(weighted_arcs), float(arcs.count()), 50
    )
    labels = dict(collect_rows(level.members))
    assert (
        abs(level.modularity - brute_force.modularity(neighbours, labels))
        < 1e-9
        < level.modularity
    )
    assert (
        sender_counts[0] == len(neighbours) and sender_counts[-1] < len(neighbours) / 2
    )
