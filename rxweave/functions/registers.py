"""Sparse HyperLogLog sketches that store only registers exceeding a baseline of shared sketches.

A row ``(id, near, ball)`` represents the union of the shared sketches selected by the ``near``
bitmask and the entries in ``ball``. Each entry is 16 bits: a register index followed by its rank.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REGISTER_BITS = 11
RANK_BITS = 5
REGISTERS = 1 << REGISTER_BITS
MAX_RANK = (1 << RANK_BITS) - 1

SCHEMA = "id bigint, near bigint, ball binary"

SharedSketches = Mapping[int, np.ndarray]
Batches = Iterator[pa.RecordBatch]

_ENTRY = np.dtype(">u2")
_ENTRY_BITS = REGISTER_BITS + RANK_BITS
_SLICE_BYTES = 2_000_000
_CACHED_UNIONS = 4096


def ranks_of(shared: SharedSketches, near: int, ball: bytes = b"") -> np.ndarray:
    """Expand one row's sketch into a dense array of register ranks."""
    ranks = np.zeros(REGISTERS, np.uint8)
    entries = np.frombuffer(ball, _ENTRY)
    ranks[entries >> RANK_BITS] = entries & MAX_RANK
    return np.maximum.reduce(
        [ranks, *(shared[bit] for bit in shared if near >> bit & 1)]
    )


def combine(batches: Batches, shared: SharedSketches) -> Batches:
    """Merge sketches by id within each batch, dropping entries already covered by ``near``."""
    get_baseline = lru_cache(_CACHED_UNIONS)(partial(ranks_of, shared))
    return (_merge_sketches(batch, get_baseline) for batch in _slice_batches(batches))


def finish(batches: Batches, shared: SharedSketches, exact: bool) -> Batches:
    """Merge rows sorted by id into one row per id, adding its cardinality as ``size``.

    ``exact`` assumes no two elements share a register and simply counts the non-zero registers.
    """
    get_baseline = lru_cache(_CACHED_UNIONS)(partial(ranks_of, shared))
    carryover = []
    for batch in _slice_batches(batches):
        [combined] = (
            pa.Table.from_batches([*carryover, batch]).combine_chunks().to_batches()
        )
        merged = _merge_sketches(combined, get_baseline)
        carryover = [merged.slice(merged.num_rows - 1)]
        yield _with_cardinality(merged, get_baseline, exact).slice(
            0, merged.num_rows - 1
        )
    for batch in carryover:
        yield _with_cardinality(batch, get_baseline, exact)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        step = max(batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _merge_sketches(
    batch: pa.RecordBatch, get_baseline: Callable[[int], np.ndarray]
) -> pa.RecordBatch:
    ids, first_idx, group_idx = np.unique(
        batch["id"].to_numpy(), return_index=True, return_inverse=True
    )
    (entries, lengths), (baselines, baseline_idx) = _decode_entries(
        batch
    ), _merge_shared_sketches(batch, get_baseline)
    above_baseline = (entries & MAX_RANK) > baselines[
        baseline_idx.repeat(lengths), entries >> RANK_BITS
    ]
    keys = np.sort(
        group_idx.repeat(lengths)[above_baseline] << _ENTRY_BITS
        | entries[above_baseline]
    )
    max_keys = keys[np.diff(keys >> RANK_BITS, append=-1) != 0]
    offsets = (
        np.searchsorted(max_keys >> _ENTRY_BITS, np.arange(len(ids) + 1))
        * _ENTRY.itemsize
    )
    buffers = [offsets.astype(np.int32).tobytes(), max_keys.astype(_ENTRY).tobytes()]
    sketches = pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
    columns = [
        pa.array(ids),
        batch["near"].take(first_idx),
        sketches.cast(batch["ball"].type),
    ]
    return pa.record_batch(columns, schema=batch.schema)


def _with_cardinality(
    batch: pa.RecordBatch, get_baseline: Callable[[int], np.ndarray], exact: bool
) -> pa.RecordBatch:
    (entries, lengths), (baselines, baseline_idx) = _decode_entries(
        batch
    ), _merge_shared_sketches(batch, get_baseline)
    row_idx = np.arange(batch.num_rows).repeat(lengths)
    powers = 0.5 ** np.arange(MAX_RANK + 1)
    baseline_ranks, powers[0] = (
        baselines[baseline_idx[row_idx], entries >> RANK_BITS],
        0,
    )

    def sum_registers(rank_weights: np.ndarray) -> np.ndarray:
        deltas = rank_weights[entries & MAX_RANK] - rank_weights[baseline_ranks]
        return rank_weights[baselines].sum(axis=1)[baseline_idx] + np.bincount(
            row_idx, deltas, batch.num_rows
        )

    nonzero_counts = sum_registers(np.sign(powers))
    cardinalities = (
        nonzero_counts
        if exact
        else _estimate_cardinality(nonzero_counts, sum_registers(powers))
    )
    return pa.record_batch(
        [*batch.columns, cardinalities], names=[*batch.schema.names, "size"]
    )


def _estimate_cardinality(
    nonzero_counts: np.ndarray, power_sums: np.ndarray
) -> np.ndarray:
    """Estimate each sketch's cardinality, correcting for empty registers.

    See Ertl, "New cardinality estimation algorithms for HyperLogLog sketches", 2017.
    """
    empty_fraction_power = correction = 1 - nonzero_counts / REGISTERS
    for term in range(2 * REGISTER_BITS):
        empty_fraction_power = empty_fraction_power * empty_fraction_power
        correction = correction + empty_fraction_power * 2**term
    return REGISTERS**2 / (2 * np.log(2) * (REGISTERS * correction + power_sums))


def _decode_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened entries of all rows and the entry count per row."""
    sketches = batch["ball"].cast(pa.binary())
    _, offsets, data = sketches.buffers()
    offsets = np.frombuffer(offsets, np.int32, sketches.offset + len(sketches) + 1)[
        sketches.offset :
    ]
    entries = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], _ENTRY)
    return entries.astype(np.uint16), np.diff(offsets) // _ENTRY.itemsize


def _merge_shared_sketches(
    batch: pa.RecordBatch, get_baseline: Callable[[int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct unions of shared sketches and each row's index into them."""
    masks, baseline_idx = np.unique(batch["near"].to_numpy(), return_inverse=True)
    return np.stack([get_baseline(mask) for mask in masks.tolist()]), baseline_idx
