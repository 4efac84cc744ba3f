"""Tests comparing pivot-table search with brute-force top-k search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxweave.llm.pivot_search import Block, PivotIndex, quantize, search_block
from tests.llm import brute_force
from tests.llm.support import table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize(("width", "spread"), [(2, 3), (3, 10**8), (40, 100)])
def test_search_is_exact_across_tiles_with_ties_and_duplicates(spark, width, spread):
    matrix = np.random.default_rng(width).integers(-spread, spread, (900, width))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    queries = {vec_id: vectors[vec_id] for vec_id in range(-100, 800, 20)}
    index = PivotIndex.build(
        table(spark, vectors.items(), VECTOR_SCHEMA), pivots=6, pivot_sample=50
    )
    results = index.search(
        table(spark, queries.items(), VECTOR_SCHEMA), 5, 400, query_block=20
    )
    assert collect_sorted_rows(results) == brute_force.exact_top_k(queries, vectors, 5)


def test_search_prunes_most_candidates_on_clustered_data(spark):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.integers(-200, 200, (20, 32)), 200, axis=0)
    vectors = dict(enumerate((matrix + rng.integers(-10, 10, matrix.shape)).tolist()))
    index_table = PivotIndex.build(
        table(spark, vectors.items(), VECTOR_SCHEMA)
    ).table.toArrow()
    results, num_scored = search_block(
        Block.of(index_table[:20]), Block.of(index_table), 5
    )
    queries = {
        vec_id: vectors[vec_id] for vec_id in index_table["vec_id"][:20].to_pylist()
    }
    expected = {
        (q, i, score) for q, _, i, score in brute_force.exact_top_k(queries, vectors, 5)
    }
    assert {tuple(row.values()) for row in results.to_pylist()} == expected
    assert num_scored < 0.1 * 20 * len(vectors)


def test_search_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (3, []),
        (4, [-1.0, 0.25, 9.0]),
    ]
    invalid_embeddings = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf")],
        [1e30],
        [1e9],
    ]
    rows = [*valid_rows, (None, [1.0]), *enumerate(invalid_embeddings, 5)]
    embeddings = table(spark, rows, "vec_id int, embedding array<float>")
    vectors = embeddings.withColumns(
        {"vector": quantize(F.col("embedding")), "score": F.lit(1)}
    )
    valid_vectors = {1: [128, -1], 2: [256], 3: [], 4: [-256, 64, 2304]}
    index = PivotIndex.build(vectors)
    assert collect_sorted_rows(index.search(vectors, 5)) == brute_force.exact_top_k(
        valid_vectors, valid_vectors, 5
    )
    assert index.search(vectors.limit(0), 5).isEmpty()
    assert PivotIndex.build(vectors.limit(0)).search(vectors, 5).isEmpty()
