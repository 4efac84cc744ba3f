"""Reassemble multiline records (line breaks inside quoted fields) within file splits.

The quote state at the end of a line depends on the state at its start, so the first pass summarises
each split for both initial states. Chaining the summaries gives the actual initial state of every
split. A second pass can then join each record's lines, processing all splits in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# (file path hash, starting byte offset of the split)
Split = tuple[int, int]

SUMMARY_SCHEMA = "file bigint, block bigint, first_line string, ends_inside array<boolean>, closes boolean"
RECORD_SCHEMA = (
    "file bigint, block bigint, layout bigint, begun_in bigint, record string"
)


def summarize_splits(
    batches: Iterator[pa.RecordBatch], open_patterns: tuple[str, str]
) -> Iterator[pa.RecordBatch]:
    """Summarise ``(file, block, line)`` rows into one row per split.

    ``ends_inside`` holds the final quote state when starting outside and inside quotes, in that
    order. ``closes`` indicates whether a record continued from an earlier split ends in this one.
    ``open_patterns`` match lines that end inside quotes, for the same two initial states.
    """
    for (file, block), chunks in _group_by_split(batches):
        first_line, in_quotes, closes = None, [False, True], False
        for lines in chunks:
            if block == 0 and first_line is None:
                first_line = next(iter(_drop_blank_lines(lines)[:1].to_pylist()), None)
            matches = _match_open_quotes(lines, open_patterns)
            states = [
                _compute_quote_states(matches, initial_state)
                for initial_state in in_quotes
            ]
            in_quotes, closes = [
                bool(state[-1]) for state in states
            ], closes or not states[1].all()
        values = [
            [file],
            [block],
            pa.array([first_line], pa.string()),
            [in_quotes],
            [closes],
        ]
        yield pa.record_batch(
            values, ["file", "block", "first_line", "ends_inside", "closes"]
        )


def assemble_records(
    batches: Iterator[pa.RecordBatch],
    open_patterns: tuple[str, str],
    continued: Mapping[Split, int],
    layouts: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    """Yield the records in each split, skipping blank lines and headers.

    ``continued`` maps each split that starts mid-record to the block where the record began.
    Fragments of that record store this block in ``begun_in``. Files missing from ``layouts``
    default to layout 0.
    """
    for (file, block), chunks in _group_by_split(batches):
        metadata = {"file": file, "block": block, "layout": layouts.get(file, 0)}
        start_block = continued.get((file, block))
        has_header = block == 0
        in_quotes = start_block is not None
        pending = pa.array([], pa.string())
        for lines in chunks:
            states = _compute_quote_states(
                _match_open_quotes(lines, open_patterns), in_quotes
            )
            offsets = np.append(0, np.flatnonzero(~states) + 1 + len(pending))
            lines = pa.concat_arrays([pending, lines])
            records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
            in_quotes = states[-1]
            pending = lines[offsets[-1] :]
            if start_block is not None and len(records):
                yield _build_record_batch(records[:1], **metadata, begun_in=start_block)
                records, start_block = records[1:], None
            records = _drop_blank_lines(records)
            if has_header and len(records):
                records, has_header = records[1:], False
            yield _build_record_batch(records, **metadata, begun_in=None)
        if len(pending):
            fragment = pa.array(["\n".join(pending.to_pylist())])
            yield _build_record_batch(
                fragment,
                **metadata,
                begun_in=block if start_block is None else start_block,
            )


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            files = batch["file"].to_numpy()
            blocks = batch["block"].to_numpy()
            boundaries = (
                np.flatnonzero((files[1:] != files[:-1]) | (blocks[1:] != blocks[:-1]))
                + 1
            )
            for start, end in zip([0, *boundaries], [*boundaries, len(batch)]):
                split = int(files[start]), int(blocks[start])
                yield split, batch["line"][start:end].cast(pa.string())

    for split, chunks in groupby(iter_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), chunks)


def _match_open_quotes(
    lines: pa.Array, open_patterns: tuple[str, str]
) -> list[np.ndarray]:
    matches = (
        pc.match_substring_regex(lines.cast(pa.binary()), p) for p in open_patterns
    )
    return [match.to_numpy(zero_copy_only=False) for match in matches]


def _compute_quote_states(matches: list[np.ndarray], in_quotes: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line sets, toggles or preserves that state."""
    from_outside, from_inside = (np.append(in_quotes, match) for match in matches)
    positions = np.arange(len(from_outside))
    last_set_idx = np.maximum.accumulate(
        np.where(from_outside == from_inside, positions, 0)
    )
    toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    return (from_outside[last_set_idx] ^ toggle_parity[last_set_idx] ^ toggle_parity)[
        1:
    ]


def _drop_blank_lines(lines: pa.Array) -> pa.Array:
    return lines.filter(pc.and_(pc.not_equal(lines, ""), pc.not_equal(lines, "\r")))


def _build_record_batch(records: pa.Array, **constants: int | None) -> pa.RecordBatch:
    columns = {
        k: pa.repeat(pa.scalar(v, pa.int64()), len(records))
        for k, v in constants.items()
    }
    return pa.record_batch({**columns, "record": records})
