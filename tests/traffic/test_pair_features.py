"""Test that computing drug pair features does not shuffle a full vector per arc and step."""

import random

from rxweave.learning.link_prediction import with_pair_features
from tests.event_log import measure
from tests.support import create_edges_df, collect_rows


def test_vectors_are_packed_for_shuffle(shuffling, tmp_path):
    rng = random.Random(5)
    edges = create_edges_df(shuffling, [(n, rng.randrange(n)) for n in range(1, 4000)])
    with measure(shuffling, tmp_path) as metrics:
        [(_, _, features)] = collect_rows(
            with_pair_features(create_edges_df(shuffling, [(0, 1)]), edges)
        )
    assert features[0] == 1 and metrics.moved_bytes < 1800 * 4000
