"""Test that walks are shuffled once, partitioned by start vertex."""

import random

import numpy as np
import pytest

from rxweave.learning.recommendation import rank_candidates_by_path_count
from rxweave.operators.skew import MIN_TASK_ROWS_SETTING
from tests.support import create_df, collect_rows


@pytest.mark.parametrize(
    "min_task_rows", [20_000, 20], ids=["whole starts", "split starts"]
)
def test_walks_are_not_partitioned_by_end_vertex(spark, capsys, min_task_rows):
    session = spark.newSession()
    rng = random.Random(7)
    adjacency = np.zeros((8, 25), int)
    session.conf.set(MIN_TASK_ROWS_SETTING, min_task_rows)
    for row in adjacency:
        row[rng.sample(range(25), 6)] = 1
    pairs = create_df(session, np.argwhere(adjacency).tolist(), "disease int, drug int")
    actual = rank_candidates_by_path_count(pairs, 3)
    path_counts = adjacency @ adjacency.T @ adjacency * (1 - adjacency)
    actual.explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert not [line for line in shuffles if "dst" in line]
    top_drugs = np.argsort(-path_counts, axis=1, kind="stable")[:, :3].tolist()
    ranked = [
        (x, rank, drug) for x in range(8) for rank, drug in enumerate(top_drugs[x], 1)
    ]
    assert sorted(collect_rows(actual)) == [
        (x, rank, drug, path_counts[x, drug]) for x, rank, drug in ranked
    ]
