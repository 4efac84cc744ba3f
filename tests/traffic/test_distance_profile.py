"""Test that neighbourhood sketches are not shuffled where a hub's sketch already covers them."""

import numpy as np
import pyarrow as pa
import pytest

from rxweave.functions import registers
from rxweave.operators.sketches import estimate_neighbourhood_function
from tests.event_log import measure
from tests.support import create_edges_df, collect_rows


def test_hub_sketch_is_not_replicated_per_neighbour(shuffling, tmp_path):
    star_edges = create_edges_df(shuffling, [(0, leaf) for leaf in range(1, 5000)])
    with measure(shuffling, tmp_path) as metrics:
        profile = dict(
            collect_rows(estimate_neighbourhood_function(star_edges, max_hops=3))
        )
    total_pairs = pytest.approx(5000 * 4999, rel=0.1)
    assert profile == {1: 2 * 4999, 2: total_pairs, 3: total_pairs}
    assert metrics.moved_bytes < 500 * 5000


def test_size_estimate_is_independent_of_shared_sketches_and_batching():
    rng = np.random.default_rng(1)
    index_bits = rng.integers(registers.REGISTERS, size=9000) << registers.RANK_BITS
    entries = (index_bits | rng.geometric(0.5, 9000)).astype(">u2")

    def estimate_size(sparse_entries, shared_sketches):
        parts = [
            {"id": [7], "near": [1], "ball": [part.tobytes()]}
            for part in np.split(sparse_entries, 3)
        ]
        batches = registers.finish(
            map(pa.record_batch, parts), shared_sketches, exact=False
        )
        [estimate] = pa.Table.from_batches(batches)["size"].to_pylist()
        return estimate

    hub_ranks = registers.ranks_of({}, 0, np.sort(entries[:6000]).tobytes())
    assert (
        estimate_size(entries[3000:], {0: hub_ranks})
        == estimate_size(entries, {})
        == pytest.approx(9000, rel=0.1)
    )
