"""Tests for SimHash fingerprints and the range join on their segment popcounts."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from rxweave.llm import simhash
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)
from tests.support import create_cluster_like_session


def signed(value):
    return value - (value >> 63 << 64)


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def test_fingerprints_match_brute_force_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d e", "A  B\nc", generate_text(1, 70_000)]
    actual = collect_by_doc_id(simhash.add_fingerprints(documents(spark, texts)))
    expected = [signed(brute_force.simhash(text)) for text in texts]
    assert [actual[n].fingerprint for n in range(len(texts))] == expected


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts(spark):
    rng = Random(1)
    pairs = [
        (value := rng.getrandbits(64), flip_random_bits(value, n % 40, rng))
        for n in range(200)
    ]
    rows = [(n, *map(signed, pair)) for n, pair in enumerate(pairs)]
    pairs_df = table(spark, rows, "n int, a long, b long")
    points = [simhash.popcount_embedding(F.col(name)) for name in "ab"]
    distances = dict(
        pairs_df.select("n", F.bit_count(points[0].bitwiseXOR(points[1]))).collect()
    )
    for n, (a, b) in enumerate(pairs):
        counts = [
            [(value >> shift & 3).bit_count() for value in (a, b)]
            for shift in range(0, 64, 2)
        ]
        assert distances[n] == sum(abs(x - y) for x, y in counts) <= (a ^ b).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_at_least_one_grid_mask_excludes_all_differing_axes(radius):
    masks = simhash.grid_masks(radius)
    for axes in combinations(range(simhash.SEGMENTS), radius):
        diff_mask = sum(3 << 2 * axis for axis in axes)
        assert any(not mask & diff_mask for mask in masks)


@pytest.mark.parametrize(("distance", "shard_points"), [(4, 1024), (4, 16), (6, 64)])
def test_groups_match_brute_force_with_chains_and_skewed_cells(
    spark, distance, shard_points
):
    rng = Random(2)
    centre = rng.getrandbits(64)
    values = [centre] * 400 + [
        flip_random_bits(centre, rng.randint(2, 6), rng) for _ in range(400)
    ]
    for step in range(400):
        values.append(flip_random_bits(values[-1], distance + (step % 7 == 0), rng))
    rng.shuffle(values)
    session = create_cluster_like_session(spark)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    fingerprints = table(
        session, enumerate(map(signed, values)), "doc_id long, fingerprint long"
    )
    actual = collect_by_doc_id(
        simhash.group_fingerprints(fingerprints, distance, shard_points)
    )
    expected = brute_force.hamming_components(dict(enumerate(values)), distance)
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(3, 3000)
    other = generate_text(4, 50)
    rows = [
        (5, text),
        (5, text),
        (7, f"{text.upper()} end"),
        (2, None),
        (3, " "),
        (9, other),
    ]
    docs = table(
        spark, [*rows, (None, other), (None, other)], "doc_id long, text string"
    )
    deduped = simhash.drop_near_duplicates(
        docs.withColumn("component_id", F.lit("mine"))
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduped) == [0, 0, 2, 5, 9]
    assert {row.component_id for row in deduped} == {"mine"}


def test_duplicate_id_keeps_text_of_its_own_group_regardless_of_row_order(spark):
    shared_text = generate_text(5, 80)
    distinct_text = generate_text(6, 80)
    rows = [
        (1, shared_text, "a"),
        (5, shared_text, "a"),
        (5, distinct_text, "a"),
        (5, distinct_text, "b"),
    ]

    def deduplicate(input_rows):
        docs = spark.createDataFrame(
            input_rows, "doc_id long, text string, source string"
        )
        return sorted(simhash.drop_near_duplicates(docs.coalesce(1)).collect())

    deduped = deduplicate(rows)
    assert [row[:2] for row in deduped] == [(1, shared_text), (5, distinct_text)]
    assert deduplicate(rows[::-1]) == deduped
