"""Tests for language identification using synthetic languages."""

import numpy as np
import pyarrow as pa
import pytest

from rxweave.llm import language
from rxweave.llm.language import (
    bundle_trigrams,
    identify_languages,
    train_language_model,
    letter_vector,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)

SYLLABLES = {
    "aa": "ka lo mi ter sun",
    "bb": "sch ung ei öl berg",
    "cc": "да не ко ми сло",
}
LABELLED_TEXT_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(n, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(9)
    ]
    return table(
        spark, [*rows, *rows[:2], (None, "zzz qqq"), ("aa", None)], LABELLED_TEXT_SCHEMA
    )


def compute_reference_profile(text, dimensions):
    letters = "".join(c.lower()[0] if c.isalpha() else " " for c in text or "")
    padded = "".join(f" {word}" for word in letters.split()) + " "
    vectors = [letter_vector(ord(letter), dimensions).astype(int) for letter in padded]
    trigrams = zip(vectors, vectors[1:], vectors[2:])
    return sum(
        (np.roll(a, 2) * np.roll(b, 1) * c for a, b, c in trigrams),
        np.zeros(dimensions),
    )


@pytest.mark.parametrize("block", [5, 4096])
def test_profile_equals_sum_of_trigram_vectors(monkeypatch, block):
    monkeypatch.setattr(language, "_GRAMS_PER_BLOCK", block)
    texts = ["a", *EDGE_CASE_TEXTS[:7], "a b", "", generate_text(1, 30)]
    profiles = bundle_trigrams(pa.array(texts), np.arange(len(texts)), 64)
    assert np.array_equal(
        profiles, [compute_reference_profile(text, 64) for text in texts]
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, labelled):
    mixed_language_text = f"{generate_text(1, 300, SYLLABLES['aa'])} {generate_text(2, 20_000, SYLLABLES['bb'])}"
    texts = [
        *(generate_text(99, 8, syllables).upper() for syllables in SYLLABLES.values()),
        mixed_language_text,
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, texts), train_language_model(labelled))
    )
    assert [predictions[n].lang_pred for n in range(4)] == ["aa", "bb", "cc", "bb"]
    assert all(0.4 < row.score <= 1 for row in predictions.values())


def test_only_texts_without_letters_are_undetermined(spark, labelled):
    model = train_language_model(labelled)
    texts = [*EDGE_CASE_TEXTS, generate_text(5, 200, "αβ γδ εζ ηθ ικ")]
    predictions = collect_by_doc_id(identify_languages(documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        expected = SYLLABLES if any(map(str.isalpha, text or "")) else ["und"]
        assert (
            predictions[doc_id].lang_pred in expected
            and 0 <= predictions[doc_id].score <= 1
        )
    assert (
        predictions[0].score == 0
        and predictions[len(texts) - 1].score < model.chance_score
    )


def test_model_is_independent_of_partitioning(labelled):
    first, second = (train_language_model(labelled.repartition(n)) for n in (1, 7))
    assert first.languages == second.languages == ("aa", "bb", "cc")
    assert np.array_equal(first.prototypes, second.prototypes)


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, ["same words"])
    tied_examples = table(
        spark, [("zz", "same words"), ("yy", "same words")], LABELLED_TEXT_SCHEMA
    )
    assert (
        identify_languages(docs, train_language_model(tied_examples)).first().lang_pred
        == "yy"
    )
    assert (
        identify_languages(docs, train_language_model(tied_examples.limit(0)))
        .first()
        .lang_pred
        == "und"
    )
