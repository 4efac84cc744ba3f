"""Tests for clustering, link prediction and ROC AUC, including label leakage checks."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxweave.learning.clustering import cluster_therapeutic_areas
from rxweave.learning.link_prediction import predict_pairs
from rxweave.learning.metrics import area_under_roc
from rxweave.operators.communities import build_louvain_hierarchy
from tests import brute_force
from tests.support import (
    create_cluster_like_session,
    create_edges_df,
    create_df,
    collect_rows,
)

ASSAY_SCHEMA = "assay_id int, src bigint, dst bigint, interacts int"


def ring_of_cliques(num_cliques, size):
    """Return the edges of a ring of cliques, with vertex ``v`` in clique ``v // size``."""
    n = num_cliques * size
    clique_edges = [
        pair for pair in combinations(range(n), 2) if pair[0] // size == pair[1] // size
    ]
    return clique_edges + [
        (start, (start + size + 1) % n) for start in range(0, n, size)
    ]


def test_planted_communities_are_recovered(spark):
    members_df = build_louvain_hierarchy(create_edges_df(spark, ring_of_cliques(8, 6)))[
        -1
    ].members
    communities = brute_force.group_by_key(
        collect_rows(members_df, "community", "id")
    ).values()
    assert sorted(map(sorted, communities)) == [
        list(range(n, n + 6)) for n in range(0, 48, 6)
    ]


def test_planted_therapeutic_areas_are_recovered(spark):
    pairs = [
        (f"{area}{disease}", f"{area}-drug{drug}")
        for area in "abcd"
        for disease in range(6)
        for drug in range(5)
        if drug == 0 or drug != disease
    ]
    pairs += [("a0", "b-drug1"), ("c0", "d-drug1")]
    areas_df = cluster_therapeutic_areas(
        create_df(spark, pairs, "disease string, drug string"), typical_drugs=1
    )
    rows = collect_rows(areas_df, "disease", "cluster_size", "typical_drugs")
    assert sorted(rows) == [
        (f"{a}{n}", 6, [f"{a}-drug0"]) for a in "abcd" for n in range(6)
    ]


def test_predictions_ignore_test_labels_and_pair_order(spark):
    rng = random.Random(6)
    pairs = [rng.sample(range(24), 2) for _ in range(100)]
    train_rows = [
        (-1 - n, a, b, int(a // 6 == b // 6)) for n, (a, b) in enumerate(pairs)
    ]
    test_rows = [(0, 2, 3, 1), (1, 3, 2, 0), (2, 2, 15, 1), (3, 15, 2, None)]
    test_rows += [(4, None, 2, 1), (5, 2, None, 0)]
    assays_df = create_df(spark, train_rows + test_rows, ASSAY_SCHEMA)
    edges_df = create_edges_df(spark, ring_of_cliques(4, 6))
    predictions_df = predict_pairs(assays_df, edges_df, F.col("assay_id") < 0)
    probabilities = dict(collect_rows(predictions_df, "assay_id", "probability"))
    assert (
        probabilities[0]
        == probabilities[1]
        > 0.5
        > probabilities[2]
        == probabilities[3]
    )
    assert probabilities[4] == probabilities[5]


def test_predictions_fall_back_to_prior_for_single_class_training_data(spark):
    assays_df = create_df(
        spark, [(-1, 1, 2, 1), (-2, 2, 3, 1), (0, 1, 3, 0)], ASSAY_SCHEMA
    )
    predictions_df = predict_pairs(
        assays_df, create_edges_df(spark, [(1, 2)]), F.col("assay_id") < 0
    )
    assert collect_rows(predictions_df, "assay_id", "probability") == [(0, 0.75)]


def test_area_under_roc_gives_ties_half_credit(spark):
    score_labels = [(0.9, 1), (0.5, 1), (0.5, 0), (-0.2, 0), (None, 1), (0.7, None)]
    df = create_df(spark, score_labels, "score double, label int")
    assert area_under_roc(df, "score", "label") == pytest.approx(3.5 / 4)
    assert area_under_roc(df.filter("label = 1"), "score", "label") is None


def test_area_under_roc_distinguishes_nearly_equal_scores(spark):
    rng = random.Random(8)
    score_labels = [
        (0.9999 + rng.randrange(900) * 1e-15, rng.randrange(2)) for _ in range(3000)
    ]
    df = create_df(
        create_cluster_like_session(spark), score_labels, "score double, label int"
    )
    assert area_under_roc(df, "score", "label") == brute_force.area_under_roc(
        score_labels
    )
