"""Test that embeddings computed from packed vectors match a double-precision reference."""

import random

import numpy as np

from rxweave.functions.hashing import uniform
from rxweave.learning.embeddings import DIMENSIONS, SMOOTHING_STEPS, embed_vertices
from rxweave.operators.edges import build_neighbour_arcs
from rxweave.operators.skew import MIN_TASK_ROWS_SETTING
from rxweave.workspace import materialize
from tests.support import create_edges_df, collect_rows


def test_embeddings_with_split_hub_match_matrix_product(spark):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set(MIN_TASK_ROWS_SETTING, "20")
    pairs = [(0, n) for n in range(1, 60)] + [
        (n, rng.randrange(n)) for n in range(1, 90)
    ]
    arcs = materialize(build_neighbour_arcs(create_edges_df(session, pairs)))
    adjacency = np.eye(90)
    for src, dst in pairs:
        adjacency[src, dst] = adjacency[dst, src] = 1
    noise = [uniform("id", seed=axis) - 0.5 for axis in range(DIMENSIONS)]
    expected = np.array(session.range(90).select(noise).collect())
    for _ in range(SMOOTHING_STEPS):
        expected = adjacency / np.sqrt(adjacency.sum(axis=0)) @ expected
        expected /= np.linalg.norm(expected, axis=1, keepdims=True)
    _, degrees, actual = zip(
        *sorted(collect_rows(embed_vertices(arcs).drop("packed"))), strict=True
    )
    assert list(degrees) == (adjacency.sum(axis=0) - 1).tolist()
    assert np.abs(np.array(actual) - expected).max() < 1e-4
