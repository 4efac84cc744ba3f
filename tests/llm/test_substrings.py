"""Test prefix-partitioned suffix trees against a brute-force enumeration of all windows."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxweave.llm.substrings import partition_prefixes, remove_repeats
from rxweave.llm.suffix_tree import Suffixes, find_nodes_at_min_depth
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)


def places(suffixes):
    return sorted(zip(suffixes.doc_ids.tolist(), suffixes.starts.tolist()))


def build_suffixes(texts, depth):
    ids = np.arange(len(texts))
    return Suffixes.of(
        [text.encode() for text in texts], ids, np.zeros_like(ids), depth
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2**20]), max_size=60), st.integers(1, 8))
def test_nodes_at_min_depth_group_suffixes_by_shared_window(symbols, depth):
    windows = defaultdict(list)
    leaves_by_node = defaultdict(list)
    for start in range(len(symbols) - depth + 1):
        windows[tuple(symbols[start : start + depth])].append(start)
    starts = np.arange(max(len(symbols) - depth + 1, 0))
    for leaf, node in zip(
        *find_nodes_at_min_depth(np.array(symbols, int), starts, depth)
    ):
        leaves_by_node[node].append(leaf)
    assert sorted(map(sorted, leaves_by_node.values())) == [
        w for w in windows.values() if len(w) > 1
    ]


def test_pack_round_trip_preserves_suffix_count_and_positions():
    suffixes = build_suffixes([generate_text(n, 30) for n in range(5)] + ["short"], 6)
    groups = np.arange(len(suffixes)) // 4 % 3
    for group, size, payload in suffixes.pack(groups):
        restored = Suffixes.unpack([payload], 6)
        assert len(restored) == size and places(restored) == places(
            suffixes.take(groups == group)
        )


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(20, 500_000), (20, 40), (5, 4), (1, 8)]
)
def test_removes_later_occurrences_regardless_of_group_size(
    spark, window, group_suffixes
):
    rng, passage = Random(1), generate_text(1, 55)
    texts = [
        f"{generate_text(n, n % 9)}\n{passage}\t{generate_text(-n, n % 5)}"
        for n in range(2, 30)
    ]
    texts += [" ".join(rng.choices("ab", weights=[9, 1], k=80)) for _ in range(10)]
    texts += [
        *EDGE_CASE_TEXTS,
        passage.upper(),
        " ".join(passage.split()[:19]),
        generate_text(40, 25) * 2,
    ]
    rng.shuffle(texts)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    actual = collect_by_doc_id(
        remove_repeats(documents(session, texts), window, group_suffixes)
    )
    for doc_id, kept_words in brute_force.remove_duplicate_spans(
        dict(enumerate(texts)), window
    ).items():
        row = actual[doc_id]
        assert (row.kept_text, row.n_words - row.n_removed) == (
            " ".join(kept_words),
            len(kept_words),
        )
        bounds = [bound for span in row.removed_spans for bound in span]
        assert bounds == sorted(set(bounds))
        assert sum(bounds[1::2]) - sum(bounds[::2]) == row.n_removed


def test_skewed_prefix_is_split_into_longer_prefixes(spark):
    texts = [
        f"{generate_text(n, 12)} {generate_text(0, 8)} {generate_text(-n, 12)}"
        for n in range(1, 400)
    ]
    prefix_table = partition_prefixes(
        documents(spark, texts), window=10, group_suffixes=200
    )
    prefixes, _, is_repeated = prefix_table.prefixes(build_suffixes(texts, 10))
    assert len(prefix_table.crowded) > 1
    assert max(Counter(prefixes[~is_repeated].tolist()).values()) <= 50


def test_handles_duplicate_and_null_ids(spark):
    text = generate_text(2, 25)
    rows = [(None, text), (4, text), (4, text), (6, text), (6, text), (6, "few words")]
    actual = remove_repeats(table(spark, rows, "doc_id int, text string")).collect()
    removed_counts = sorted((row.doc_id or 0, row.n_removed) for row in actual)
    assert removed_counts == [(0, 0), (4, 0), (4, 0), (6, 2), (6, 25), (6, 25)]
