"""Tests comparing distributed gap matching and multi-round packing with sequential best fit."""

from bisect import bisect_left
from random import Random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxweave.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    match_pieces_to_gaps,
    pack_pieces,
)
from rxweave.llm.queries import PACKING_VOCABULARY
from rxweave.llm.tokenizer import DocumentEncoder, tokenizer_path
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_sequences,
    documents,
    generate_text,
    table,
)
from tests.support import create_cluster_like_session

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


def create_pieces_df(spark, lengths, num_partitions=3):
    return table(
        spark,
        [(n, 0, length) for n, length in enumerate(lengths)],
        PIECE_SCHEMA,
        num_partitions,
    )


def test_matches_each_piece_to_smallest_available_gap_that_fits(spark):
    rng = Random(1)
    session = create_cluster_like_session(spark)
    pieces = [(key, rng.randint(1, 30), key) for key in range(500)]
    gaps = {sequence_id: rng.randint(1, 26) for sequence_id in range(480)}
    available_gaps = sorted(gaps.values())
    expected = {}
    unmatched_keys = []
    for key, size, _ in sorted(pieces, key=lambda piece: -piece[1]):
        if (index := bisect_left(available_gaps, size)) < len(available_gaps):
            expected[key] = available_gaps.pop(index)
        else:
            unmatched_keys.append(key)

    rows = match_pieces_to_gaps(
        table(session, pieces, "key bigint, size bigint, tie bigint"),
        table(session, gaps.items(), "sequence_id bigint, size bigint"),
    ).collect()
    matched_rows = [
        row for row in rows if row.key is not None and row.sequence_id is not None
    ]
    assert {row.key: gaps[row.sequence_id] for row in matched_rows} == expected
    unmatched_by_rank = {row.rank: row.key for row in rows if row.sequence_id is None}
    assert unmatched_by_rank == dict(enumerate(unmatched_keys))
    used_capacity = sorted((row.sequence_id, row.used) for row in rows if row.used)
    assert used_capacity == sorted((row.sequence_id, row.size) for row in matched_rows)


@pytest.mark.parametrize(
    "lengths",
    [
        [min(round(Random(n).lognormvariate(4, 1)) + 1, 256) for n in range(1500)],
        [130] * 40 + [3] * 1680,
        [85] * 900 + [256] * 50,
        [1],
    ],
    ids=["skewed", "crumbs for wide gaps", "ties", "single"],
)
def test_packing_is_within_one_sequence_of_sequential_best_fit(spark, lengths):
    packed = pack_pieces(create_pieces_df(spark, lengths), capacity=256).collect()
    assert sorted((row.doc_id, row.length) for row in packed) == list(
        enumerate(lengths)
    )
    assert (
        count_sequences(packed, 256)
        <= brute_force.best_fit_decreasing(lengths, 256) + 1
    )


def test_packing_is_independent_of_partitioning(spark):
    lengths = [Random(n).randint(5, 16) for n in range(300)]
    first = pack_pieces(create_pieces_df(spark, lengths, 1), capacity=16).collect()
    second = pack_pieces(
        create_pieces_df(create_cluster_like_session(spark), lengths, 5), capacity=16
    ).collect()
    assert sorted(first) == sorted(second)


def test_packing_preserves_duplicate_rows_and_passthrough_columns(spark):
    pieces = table(spark, [(1, 0, 5), (1, 0, 5), (None, None, 5)], PIECE_SCHEMA)
    pieces_with_conflicts = pieces.withColumns(
        dict.fromkeys(["key", "size", "offset"], F.lit("mine"))
    )
    packed = pack_pieces(pieces_with_conflicts, capacity=10).collect()
    assert count_sequences(packed, 10) == 2
    assert [(row.key, row.size) for row in packed] == [("mine", "mine")] * 3


@pytest.mark.parametrize("length", [None, 0, 11])
def test_packing_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_pieces_df(spark, [4, length]), capacity=10)


def test_sequences_preserve_all_tokens_of_edge_case_texts(spark):
    path = tokenizer_path(PACKING_VOCABULARY)
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(1, 40)]
    pieces = tokenize_and_split(
        documents(spark, texts), DocumentEncoder(path), capacity=64
    )
    packed = pack_pieces(pieces, capacity=64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    restored = [b""] * len(texts)
    for row in sorted(packed.collect()):
        assert row.start == 64 * row.piece == len(restored[row.doc_id]) / 4
        restored[row.doc_id] += sequences[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
    tokenizer = Tokenizer.from_file(path)
    assert restored == [
        brute_force.id_bytes([*tokenizer.encode(t or "").ids, 0]) for t in texts
    ]
