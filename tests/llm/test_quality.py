"""Tests for co-training on synthetic pages whose feature views carry complementary signals."""

import numpy as np
import pytest

from rxweave.llm.logistic import fit_calibration, sigmoid
from rxweave.llm.quality import classify_quality, co_train, extract_views, score_quality
from rxweave.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, generate_text, table

PAGE_SCHEMA = "doc_id bigint, text string, source string, lang string"
LABEL_SCHEMA = "doc_id bigint, quality int"

# Low-quality pages share a source. Those with doc_id >= 200 use words absent from labelled pages.
GOOD = "ka lo mi"
BAD = "zu qe xo"
UNSEEN_BAD = "wa fy pi"


def page(doc_id):
    if doc_id % 2:
        return doc_id, generate_text(doc_id, 40, GOOD), "library", "aa"
    return (
        doc_id,
        generate_text(doc_id, 40, BAD if doc_id < 200 else UNSEEN_BAD),
        "farm",
        "aa",
    )


@pytest.fixture(scope="module")
def views(spark):
    return materialize(extract_views(table(spark, map(page, range(600)), PAGE_SCHEMA)))


@pytest.fixture(scope="module")
def labels(spark):
    return table(spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABEL_SCHEMA)


def test_content_view_learns_unseen_words_from_metadata_pseudo_labels(views, labels):
    def score_unseen_pages(model):
        scores = collect_by_doc_id(score_quality(views, model))
        return [scores[doc_id].content_score for doc_id in range(200, 600, 2)]

    baseline, co_trained = (
        co_train(views, labels, rounds, labels_per_round=60) for rounds in (0, 2)
    )
    assert (
        np.mean(score_unseen_pages(baseline)) > 0.2
        and max(score_unseen_pages(co_trained)) < 0.05
    )
    assert (
        co_trained.pseudo_labels["content"] > 0
        and co_trained.pseudo_labels["metadata"] > 0
    )


def test_model_is_independent_of_partitioning(views, labels):
    first, second = (
        co_train(views.repartition(n), labels.repartition(n), 1, max_labelled=40)
        for n in (1, 5)
    )
    assert np.array_equal(first.weights["content"], second.weights["content"])


def test_calibration_recovers_true_coefficients():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 4, (20_000, 1))
    outcomes = rng.random(len(scores)) < sigmoid(0.3 * scores[:, 0] - 1)
    assert fit_calibration(scores, outcomes) == pytest.approx([0.3, -1], abs=0.05)


def test_scores_all_rows_with_edge_case_pages_and_labels(spark):
    edge_case_rows = [
        (1000 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = table(
        spark,
        [*map(page, range(80)), page(1), *edge_case_rows, (None, "ka", "farm", None)],
        PAGE_SCHEMA,
    )
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(40)]
    label_rows += [(0, 1), (1, 1), (41, None), (42, 7), (None, 1), (5000, 0), (1000, 0)]
    scored = classify_quality(docs, table(spark, label_rows, LABEL_SCHEMA)).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert all(row.keep == row.doc_id % 2 for row in scored if row.doc_id in range(80))


def test_scores_default_to_one_half_without_labels(spark, labels):
    docs = table(spark, map(page, range(4)), PAGE_SCHEMA)
    assert {row[1:] for row in classify_quality(docs, labels.limit(0)).collect()} == {
        (0.5, 0.5, 0.5, True)
    }
