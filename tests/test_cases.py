"""Test that option pruning keeps results exact when cases share a disease with many drugs."""

import random
from collections import Counter
from itertools import permutations, product
from types import SimpleNamespace

import pytest

from rxweave import INTERACTS, TREATS
from rxweave.model import EDGE_SCHEMA
from rxweave.operators.case_options import CaseOptions
from rxweave.operators.cases import (
    find_cross_disease_conflicts,
    build_greedy_regimens,
    summarize_safe_options,
)
from rxweave.operators.formulary import Formulary
from rxweave.operators.skew import MIN_TASK_ROWS_SETTING
from rxweave.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, create_df, collect_rows


@pytest.fixture(scope="module")
def ward(spark):
    """Build a skewed case dataset.

    Disease 0 has 100 drugs and appears in every case. Disease 1 and three drugs are also hubs.
    """
    rng = random.Random(7)
    treatments = [(0, drug) for drug in range(100)] + [
        (1, drug) for drug in range(90, 110)
    ]
    treatments += [(rng.randrange(2, 15), rng.randrange(130)) for _ in range(40)] + [
        (2, 0)
    ]
    interactions = [rng.sample(range(130), 2) for _ in range(150)] + [
        (0, 1),
        (0, 2),
        (1, 3),
    ]
    treatments += [(3, 140), (4, 141), (5, 142)]
    interactions += [
        (139 + step, drug) for step in (1, 2, 3) for drug in range(0, 100, step)
    ]
    cases = {case: {0, *rng.sample(range(16), case % 4)} for case in range(40)}
    edges = [(*pair, TREATS) for pair in treatments] + [
        (*pair, INTERACTS) for pair in interactions
    ]
    session = spark.newSession()
    session.conf.set(MIN_TASK_ROWS_SETTING, "4")
    case_rows = [
        (case, disease) for case, diseases in cases.items() for disease in diseases
    ]
    return SimpleNamespace(
        cases=cases,
        drugs_for=brute_force.group_by_key(treatments),
        links=brute_force.neighbours(interactions),
        inputs=(
            create_df(session, case_rows, SCHEMAS["case_diseases"]),
            Formulary.from_edges(create_df(session, edges, EDGE_SCHEMA)),
        ),
    )


def clashes(dataset):
    return [
        (case, disease, drug, other_drug)
        for case, diseases in dataset.cases.items()
        for disease, other_disease in permutations(diseases, 2)
        for drug, other_drug in product(
            dataset.drugs_for[disease], dataset.drugs_for[other_disease]
        )
        if other_drug in dataset.links.get(drug, ())
    ]


def test_prunes_most_candidate_drugs_of_hub_disease(ward):
    assert CaseOptions.of(*ward.inputs).contenders().count() < 100 * len(ward.cases) / 3


def test_conflicts_match_brute_force(ward):
    counts = Counter(
        (case, drug, other_drug)
        for case, _, drug, other_drug in clashes(ward)
        if drug < other_drug
    )
    expected = [(*key, count) for key, count in counts.items()]
    assert_same_rows(collect_rows(find_cross_disease_conflicts(*ward.inputs)), expected)


def test_safe_options_match_brute_force(ward):
    unsafe = brute_force.group_by_key((row[:2], row[2]) for row in clashes(ward))
    expected = []
    for case, diseases in ward.cases.items():
        for disease in diseases:
            drugs = ward.drugs_for[disease]
            safe = drugs - unsafe[case, disease]
            expected.append(
                (case, disease, len(drugs), len(safe), min(safe, default=None))
            )
    assert_same_rows(collect_rows(summarize_safe_options(*ward.inputs)), expected)


def test_regimens_match_brute_force(ward):
    expected = []
    for case, diseases in ward.cases.items():
        regimen = brute_force.greedy_regimen(diseases, ward.drugs_for, ward.links)
        expected += [
            (case, step, *selection) for step, selection in enumerate(regimen, 1)
        ]
    assert_same_rows(collect_rows(build_greedy_regimens(*ward.inputs)), expected)
