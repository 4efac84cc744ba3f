"""Tests for Wu-Manber search and the contamination detection built on it."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.llm.decontamination import BenchmarkIndex, find_contamination
from rxweave.llm.wu_manber import Patterns, PatternSet, ShiftTable
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"
LONG_ITEM = generate_text(1, 30)


def two_letter_text_strategy(min_size, max_size):
    return st.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


@settings(deadline=None, database=None)
@given(
    st.lists(two_letter_text_strategy(1, 80), max_size=6),
    two_letter_text_strategy(0, 60),
    st.integers(0, 12),
)
def test_search_finds_each_occurrence_once(patterns, filler, repeats):
    text = filler.join(sorted(patterns)) * repeats + filler
    indexed_patterns = list(enumerate(patterns))
    pattern_set = PatternSet(Patterns.of(patterns))
    expected = [
        (pos, n)
        for pos in range(len(text))
        for n, p in indexed_patterns
        if text.startswith(p, pos)
    ]
    matches = [
        (pos, pattern_set.with_copies(np.array([pattern_id])))
        for pos, pattern_id in pattern_set.search(text)
    ]
    assert (
        sorted((pos, n) for pos, pattern_ids in matches for n in pattern_ids)
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(two_letter_text_strategy(0, 5), min_size=1, unique=True),
    two_letter_text_strategy(0, 6),
)
def test_search_finds_patterns_that_are_prefixes_of_others(
    pattern_suffixes, text_suffix
):
    prefix = b"c" * 70
    matches = PatternSet(
        Patterns.of([prefix + suffix for suffix in pattern_suffixes])
    ).search(prefix + text_suffix)
    assert sorted(matches) == [
        (0, n)
        for n, suffix in enumerate(pattern_suffixes)
        if text_suffix.startswith(suffix)
    ]


@settings(deadline=None, database=None)
@given(
    *[st.lists(st.text("aB  é.", max_size=40), min_size=n, max_size=6) for n in (0, 1)]
)
def test_index_matches_brute_force(benchmark, other_texts):
    items = list(enumerate(benchmark * 2))
    texts = other_texts + benchmark
    index = BenchmarkIndex([(str(item_id), text) for item_id, text in items], 13)
    word_counts, hits, item_ids = index.search(pa.array(texts))
    assert list(
        zip(word_counts, hits.to_pylist(), item_ids)
    ) == brute_force.contamination(texts, items)


def test_search_avoids_linear_scan_of_templated_items(monkeypatch):
    template = " ".join(f"wording{n}" for n in range(12))
    index = BenchmarkIndex([(str(n), f"{template} {n}") for n in range(20_000)], 13)
    original_at, compared_ids = Patterns.at, []
    monkeypatch.setattr(
        Patterns, "at", lambda self, n: compared_ids.append(n) or original_at(self, n)
    )
    assert index.search(pa.array([f"{template} 777", f"{template} x"]))[2] == [
        ["777"],
        [],
    ]
    assert len(compared_ids) < 200


def test_index_size_is_small_multiple_of_benchmark_size():
    rng = np.random.default_rng(1)
    words = rng.integers(10_000, 100_000, (3000, 200)).astype(str).tolist()
    items = [(str(n), " ".join(item)) for n, item in enumerate(words)]
    shift_table_bytes = 1 << 24
    text_bytes = sum(len(text) for _, text in items)
    assert (
        len(pickle.dumps(BenchmarkIndex(items, 13)))
        < shift_table_bytes + 5 * text_bytes
    )


def test_shift_table_skips_most_positions(monkeypatch):
    shift_table = ShiftTable(Patterns.of([LONG_ITEM.encode()]), np.arange(1))
    text = generate_text(2, 20_000).encode()
    hash_counts = []
    original_hash = shift_table._hash
    monkeypatch.setattr(
        shift_table,
        "_hash",
        lambda b: hash_counts.append(np.size(b)) or original_hash(b),
    )
    assert not list(shift_table.search(text))
    assert sum(hash_counts) < len(text) / 30


@pytest.mark.parametrize("shard_bytes", [150, 1 << 20])
def test_edge_case_texts_and_items_match_brute_force(spark, shard_bytes):
    words = LONG_ITEM.split()
    items = [
        (10, LONG_ITEM),
        (9, " ".join(words[5:20])),
        (10, LONG_ITEM),
        (3, "One!"),
        (4, None),
    ]
    items += [
        (5, " ... "),
        (None, "again again"),
        (6, "ünï ÇodÉ"),
        (7, "Ünï ÇodÉ"),
        (8, "on"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(3, 9000)} {LONG_ITEM.upper().replace(' ', ',  ')}",
        " ".join(words[:12]),
        " ".join(words[12:24]),
        f"x{' '.join(words[:13])} one",
        LONG_ITEM,
        LONG_ITEM,
    ]
    docs = documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    results = collect_by_doc_id(
        find_contamination(
            docs, table(spark, items, ITEM_SCHEMA), shard_bytes=shard_bytes
        )
    )
    actual = [
        (results[n].n_words, results[n].hit_words, results[n].item_ids)
        for n in range(len(texts))
    ]
    assert actual == brute_force.contamination(texts, items)
    assert actual[-1][2] == ["10", "9"]


def test_contamination_threshold_is_five_percent_of_words(spark):
    docs = documents(spark, [None, "key" + " ka" * 19, "key" + " ka" * 20])
    benchmark = table(spark, [(1, "key")], ITEM_SCHEMA)
    results = collect_by_doc_id(find_contamination(docs, benchmark))
    assert [results[n].contaminated for n in range(3)] == [False, True, False]
    assert find_contamination(docs, benchmark.limit(0)).filter("n_hit > 0").isEmpty()
