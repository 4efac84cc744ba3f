"""Map-side reduction of bounded edge chunks to star forests, ahead of any shuffle."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def star_forests(
    batches: Iterator[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Convert ``(src, dst, src_rank, dst_rank)`` edges to ``(id, root, root_rank)`` rows.

    A vertex's root is the lowest-ranked vertex in its connected component within the chunk.
    """
    pending: list[pa.RecordBatch] = []
    row_count = 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_rows):
            pending.append(batch.slice(start, chunk_rows))
            row_count += pending[-1].num_rows
            if row_count >= chunk_rows:
                yield _build_star_forest(pa.Table.from_batches(pending))
                pending, row_count = [], 0
    if pending:
        yield _build_star_forest(pa.Table.from_batches(pending))


def _build_star_forest(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [edges["src_rank"].to_numpy(), edges["dst_rank"].to_numpy()]
    )
    ranks, first_idx, vertex_idx = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    ids = endpoints[first_idx]
    roots = find_component_roots(*np.split(vertex_idx, 2), len(ids))
    return pa.record_batch(
        [ids, ids[roots], ranks[roots]], names=["id", "root", "root_rank"]
    )


def find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Run vectorised union-find, linking roots to lower-indexed roots and compressing paths."""
    parent = np.arange(size)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent
