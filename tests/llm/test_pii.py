"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.llm import pii
from rxweave.llm.pii import crf
from rxweave.llm.pii.bilstm import BiLstm
from rxweave.llm.pii.patterns import Span, pattern_spans
from rxweave.llm.pii.tagger import CORE_CHARS, resolve_overlapping_spans
from rxweave.llm.pii.training import inject_synthetic_pii
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)

CARD_NUMBER = "4111 1111 1111 1111"
FRAGMENTS = [
    *"@. -+(_é",
    "a",
    "b.c",
    "1",
    "25",
    "300",
    "007",
    "1.2.3",
    "5551234",
    CARD_NUMBER,
]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.bootstrap_tagger(
        documents(spark, [None, *(generate_text(n, 80) for n in range(60))])
    )


def extract_span_text(text, spans):
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == brute_force.pattern_spans(text)


def test_patterns_take_linear_time_on_long_runs():
    text = "a" * 500_000 + " " + "1" * 500_000 + ".1.1.1 me@example.org"
    assert extract_span_text(text, pattern_spans(text)) == [("email", "me@example.org")]


def test_crf_matches_exhaustive_path_enumeration():
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(4, 3, 1))
    transitions = rng.normal(size=(3, 3))
    scores = {
        path: emissions[range(4), path, 0].sum()
        + transitions[path[:-1], path[1:]].sum()
        for path in product(range(3), repeat=4)
    }
    best_path = crf.viterbi(emissions, transitions)
    assert tuple(best_path[:, 0]) == max(scores, key=scores.get)
    expected = np.logaddexp.reduce(list(scores.values())) - max(scores.values())
    assert crf.loss_and_gradients(emissions, transitions, best_path)[
        0
    ] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    network = BiLstm(*(param.astype(float) for param in BiLstm.random(5, 2, 3, 3, rng)))
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(5, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))

    def evaluate():
        emissions = network.emissions(network.run(symbols), symbols.shape)
        return crf.loss_and_gradients(emissions, transitions, tags)

    loss, d_emissions, d_transitions = evaluate()
    gradients = network.gradients(symbols, list(network.run(symbols)), d_emissions)
    for param, gradient in zip(
        [*network, transitions], [*gradients, d_transitions], strict=True
    ):
        for index in np.ndindex(param.shape):
            param[index] += 1e-7
            assert (evaluate()[0] - loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-7


def test_tagger_precision_and_recall_on_held_out_spans(tagger):
    examples = [
        inject_synthetic_pii(generate_text(1000 + n, 40), Random(-n))
        for n in range(300)
    ]
    predictions = tagger.find([text.encode() for text, _ in examples])
    true_positives = sum(
        len(set(spans) & set(predicted))
        for (_, spans), predicted in zip(examples, predictions)
    )
    assert true_positives >= 0.95 * sum(map(len, predictions))
    assert true_positives >= 0.95 * sum(len(spans) for _, spans in examples)


def test_tagger_detects_full_span_across_window_boundaries(tagger):
    filler = "é " + generate_text(3, 200)
    texts = [
        f"{filler[:n]} {CARD_NUMBER} {filler}"
        for n in range(CORE_CHARS - 50, CORE_CHARS + 30)
    ]
    for text, spans in zip(texts, tagger.find([text.encode() for text in texts])):
        assert extract_span_text(text, spans) == [("card", CARD_NUMBER)]


def test_overlapping_spans_are_resolved_by_total_score():
    scored_spans = [
        (Span("card", 0, 8), 4.0),
        (Span("card", 5, 12), 5.0),
        (Span("ip", 14, 20), 5.0),
    ]
    merged_spans = [Span("card", 0, 12), Span("ip", 14, 20)]
    assert (
        resolve_overlapping_spans([*scored_spans, (Span("phone", 10, 16), 9.0)])
        == merged_spans
    )
    assert resolve_overlapping_spans(
        [*scored_spans, (Span("phone", 10, 16), 11.0)]
    ) == [Span("phone", 10, 16)]


def test_tagger_detects_spans_missed_by_patterns(spark, tagger):
    text = "🙂 ka lo@example.org mi (202) 555-0143 ter sun[at]example.com an 4111111111111112 de"
    [row] = pii.find_personal_data(documents(spark, [text]), tagger).collect()
    assert extract_span_text(text, row.pattern_spans) == [("email", "lo@example.org")]
    assert extract_span_text(text, row.spans) == [
        ("email", "lo@example.org"),
        ("email", "sun[at]example.com"),
        ("phone", "(202) 555-0143"),
    ]


def test_redact_preserves_edge_case_texts_and_masks_pii_at_end_of_long_text(
    spark, tagger
):
    long_text = generate_text(4, 30_000)
    texts = [*EDGE_CASE_TEXTS, f"{long_text} 192.0.2.7", "ka 10.0.0.1@example.org lo"]
    redacted = collect_by_doc_id(pii.redact(documents(spark, texts), tagger))
    expected = [*EDGE_CASE_TEXTS, f"{long_text} [IP]", "ka [EMAIL] lo"]
    assert [redacted[doc_id].text for doc_id in range(len(texts))] == expected


def test_tagger_learns_from_custom_labelled_spans(spark):
    rows = [
        (
            f"{generate_text(n, 6)} tel/{n:09} {generate_text(-n, 6)}",
            len(generate_text(n, 6)) + 5,
        )
        for n in range(200)
    ]
    edge_case_rows = [
        (None, None),
        ("ka lo", None),
        ("ka lo", [None, ("name", 0, 2), ("ip", None, 9)]),
    ]
    labelled = table(
        spark,
        [(text, [("phone", start, start + 9)]) for text, start in rows]
        + edge_case_rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    custom_tagger = pii.train_tagger(labelled, steps=80)
    assert custom_tagger.find([b"ka lo tel/202555014 mi"]) == [[Span("phone", 10, 19)]]
