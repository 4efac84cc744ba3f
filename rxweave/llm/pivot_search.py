"""Exact top-k inner product search, using a pivot table to prune candidates.

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the
largest difference between a query's and a candidate's pivot distances is a lower bound on the
distance between them (Mico, Oncina and Vidal, "LAESA", 1994). Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on the score. Candidates are scored
in descending bound order, and a query terminates once the next bound is below its k-th best score.

Queries and candidates are partitioned into blocks and cogrouped by tile (a pair of blocks), so
neither side is broadcast. Pruning is data-dependent: it skips most candidates in clustered data
and almost none in uniform noise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxweave.llm.batches import with_kernel_columns, sample_rows
from rxweave.operators.ranking import top_k
from rxweave.operators.skew import get_shuffle_partitions
from rxweave.workspace import materialize

PIVOTS = 32

# Sample size for pivot selection only; all vectors are still indexed.
PIVOT_SAMPLE = 2048

# Average number of candidate and query rows per tile.
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 4096

_QUERY_BATCH_SIZE = 16
_CANDIDATES_PER_STEP = 128

# Bounds are padded by this fraction of the squared norms involved, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9

# Squared norms below this limit guarantee that every score fits in 64 bits.
_MAX_SQUARED_LENGTH = 9e18
_NO_SCORE = -(2**63) + 1


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if it is not representable as int64."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotIndex:
    """Pivot vectors and the materialized ``(vec_id, vector, distances)`` candidate table."""

    pivots: np.ndarray
    table: DataFrame

    @classmethod
    def build(
        cls,
        vectors_df: DataFrame,
        pivots: int = PIVOTS,
        pivot_sample: int = PIVOT_SAMPLE,
    ) -> PivotIndex:
        """Index ``(vec_id, vector)`` rows of integer vectors, ignoring other columns.

        Candidate and query rows are dropped if the id, the vector or any component is null, or if
        the norm is large enough to overflow a score. Vectors with fewer dimensions are zero-padded.
        Rows are deduplicated by id, keeping the lexicographically smallest vector.
        """
        valid_df = materialize(_filter_and_deduplicate_vectors(vectors_df))
        sample = sample_rows(valid_df, "vec_id", pivot_sample).toArrow()["vector"]
        pivot_vectors = _select_farthest_first_pivots(
            _to_padded_matrix(sample.combine_chunks()), pivots
        )
        return cls(pivot_vectors, materialize(_with_distances(valid_df, pivot_vectors)))

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        candidate_block: int = CANDIDATE_BLOCK,
        query_block: int = QUERY_BLOCK,
    ) -> DataFrame:
        """Return the top ``k`` candidates for each ``(vec_id, vector)`` query.

        The output columns are ``(query_id, rank, vec_id, score)``. The candidate with the query's
        own id is excluded, and ties are broken by ascending ``vec_id``. A query with fewer than
        ``k`` candidates returns all of them, or no rows if there are none.
        """
        probes_df = materialize(
            _with_distances(_filter_and_deduplicate_vectors(queries_df), self.pivots)
        )
        num_query_blocks = max(math.ceil(probes_df.count() / query_block), 1)
        num_candidate_blocks = max(math.ceil(self.table.count() / candidate_block), 1)

        def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return search_block(Block.of(queries), Block.of(candidates), k)[0]

        tile_keys = ["row", "column"]
        num_partitions = get_shuffle_partitions(probes_df.sparkSession)
        grouped_queries, grouped_candidates = (
            df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
            for df in (
                _replicate_across_blocks(
                    probes_df, "row", num_query_blocks, "column", num_candidate_blocks
                ),
                _replicate_across_blocks(
                    self.table, "column", num_candidate_blocks, "row", num_query_blocks
                ),
            )
        )
        matches_df = grouped_queries.cogroup(grouped_candidates).applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score bigint"
        )
        top_k_df = top_k(matches_df, "query_id", [F.desc("score"), "vec_id"], k, "rank")
        return top_k_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Block:
    """An in-memory block of pivot table rows."""

    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Block:
        """Build a block from the ``vec_id``, ``vector`` and ``distances`` columns."""
        matrices = (
            _to_padded_matrix(table[name].combine_chunks())
            for name in ("vector", "distances")
        )
        return cls(table["vec_id"].to_numpy(), *matrices)

    def half_squares(self) -> np.ndarray:
        """Return each vector's score bound term: half its squared norm plus a rounding margin."""
        squared_norms = np.square(self.vectors, dtype=float).sum(axis=1)
        max_distances = self.distances.max(axis=1, initial=0)
        return squared_norms / 2 + _ROUNDING_TOLERANCE * (
            squared_norms + max_distances**2
        )


def search_block(queries: Block, candidates: Block, k: int) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` candidates in a block, and the number of scores computed."""
    num_dims = min(queries.vectors.shape[1], candidates.vectors.shape[1])
    vectors = np.ascontiguousarray(candidates.vectors[:, :num_dims])
    distances_by_pivot = np.ascontiguousarray(candidates.distances.T)
    query_terms = queries.half_squares()
    candidate_terms = candidates.half_squares()
    best_scores = np.full((len(queries.ids), k), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    num_scored = 0

    for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        distance_bounds = _compute_distance_lower_bounds(
            queries.distances[batch], distances_by_pivot
        )
        score_bounds = (
            query_terms[batch, None] + candidate_terms - distance_bounds**2 / 2
        )
        order = np.argsort(-score_bounds, axis=1)
        active = np.arange(len(score_bounds))
        for offset in range(0, len(candidates.ids), _CANDIDATES_PER_STEP):
            active = active[
                score_bounds[active, order[active, offset]]
                >= best_scores[batch_start + active, -1]
            ]
            if not len(active):
                break
            query_idx = batch_start + active
            candidate_idx = order[active, offset : offset + _CANDIDATES_PER_STEP]
            scores = np.einsum(
                "qcd,qd->qc",
                vectors[candidate_idx],
                queries.vectors[query_idx, :num_dims],
            )
            ids = candidates.ids[candidate_idx]
            scores[ids == queries.ids[query_idx, None]] = _NO_SCORE
            _update_top_k(best_scores, best_ids, query_idx, scores, ids)
            num_scored += scores.size

    has_score = best_scores != _NO_SCORE
    query_ids = np.repeat(queries.ids, has_score.sum(axis=1))
    matches = {
        "query_id": query_ids,
        "vec_id": best_ids[has_score],
        "score": best_scores[has_score],
    }
    return pa.table(matches), num_scored


def _compute_distance_lower_bounds(
    query_distances: np.ndarray, distances_by_pivot: np.ndarray
) -> np.ndarray:
    """Return the tightest distance lower bound over all pivots for each query-candidate pair."""
    bounds = np.zeros((len(query_distances), distances_by_pivot.shape[1]))
    difference = np.empty_like(bounds)
    for pivot_to_queries, pivot_to_candidates in zip(
        query_distances.T, distances_by_pivot
    ):
        np.subtract(pivot_to_queries[:, None], pivot_to_candidates, out=difference)
        np.maximum(bounds, np.abs(difference, out=difference), out=bounds)
    return bounds


def _update_top_k(
    best_scores: np.ndarray,
    best_ids: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    needs_update = scores.max(axis=1) >= best_scores[query_idx, -1]
    query_idx = query_idx[needs_update]
    scores = np.hstack([best_scores[query_idx], scores[needs_update]])
    ids = np.hstack([best_ids[query_idx], ids[needs_update]])
    order = np.lexsort((ids, -scores))[:, : best_ids.shape[1]]
    best_scores[query_idx] = np.take_along_axis(scores, order, axis=1)
    best_ids[query_idx] = np.take_along_axis(ids, order, axis=1)


def _filter_and_deduplicate_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _with_distances(vectors_df: DataFrame, pivots: np.ndarray) -> DataFrame:
    kernel = partial(_pivot_distances, pivots=pivots)
    return with_kernel_columns(
        vectors_df, kernel, "distances array<double>", F.col("vector")
    )


def _pivot_distances(lists: pa.Array, pivots: np.ndarray) -> tuple[list[np.ndarray]]:
    vectors = _to_padded_matrix(lists, pivots.shape[1]).astype(float)
    pivots = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return (
        list(
            np.stack([np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], 1)
        ),
    )


def _select_farthest_first_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, starting with the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.linalg.norm(sample, axis=1)
    while len(pivots) < max_pivots and min_distances.any():
        pivots.append(sample[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return np.stack(pivots)


def _replicate_across_blocks(
    df: DataFrame, block_col: str, num_blocks: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash each row into a block and replicate it for every block on the other side."""
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    return df.withColumn(block_col, block_id).withColumn(replica_col, replica_id)


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
