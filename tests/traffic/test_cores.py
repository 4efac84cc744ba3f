"""Test that a vertex only receives updates that can affect its core number."""

from rxweave.operators import cores, iteration
from tests.support import create_edges_df, collect_rows


def test_leaves_are_not_recomputed_when_hub_estimate_decreases(shuffling, monkeypatch):
    active_vertex_counts = []

    def spy_settle(*args, prepare, **kwargs):
        def spy_prepare(counters):
            active_vertex_counts.append(counters.select("id").distinct().count())
            return prepare(counters)

        return iteration.settle(*args, prepare=spy_prepare, **kwargs)

    monkeypatch.setattr(cores, "settle", spy_settle)
    core_numbers = cores.compute_core_numbers(
        create_edges_df(shuffling, [(0, leaf) for leaf in range(1, 100)])
    )
    assert dict(collect_rows(core_numbers, "id", "core")) == dict.fromkeys(
        range(100), 1
    )
    assert active_vertex_counts == [100, 1]
