"""Wu-Manber multi-pattern search over byte strings.

A cursor reads the last block of bytes in a window sized to the shortest pattern. The shift table
gives how far the window can advance before that block could be part of any pattern. Where the
shift is zero, the hashes of the block and of the window prefix select a bucket of candidate
patterns to verify (Wu and Manber, "A fast algorithm for multi-pattern searching", 1994).
The scan is vectorized with NumPy by splitting the text into lanes, each with its own cursor.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from os.path import commonprefix

import numpy as np

from rxweave.llm.batches import expand_runs, lengths_to_offsets

_MAX_BLOCK_BYTES = 8
_MAX_FRAME_BYTES = 64
_LANE_BYTES = 512
_MAX_TABLE_BITS = 24
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Pattern length boundaries, with one shift table per band. A table's shortest pattern caps all its
# shifts, and its longest determines how much text is sliced for each comparison.
_LENGTH_BANDS = (2, 4, 8, 16, 32, 1024)


@dataclass(frozen=True)
class Patterns:
    """Patterns stored as non-empty ranges of one buffer, so overlapping patterns share bytes."""

    source: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> Patterns:
        """Build patterns by concatenating byte strings into one buffer."""
        offsets = lengths_to_offsets([len(string) for string in strings])
        return cls(b"".join(strings), offsets[:-1], offsets[1:])

    def at(self, pattern_id: int) -> bytes:
        """Return the bytes of the pattern at index ``pattern_id``."""
        return self.source[self.starts[pattern_id] : self.ends[pattern_id]]


class PatternSet:
    """A search index over patterns. Duplicates are reported under the first one's id."""

    def __init__(self, patterns: Patterns) -> None:
        bands = np.digitize(patterns.ends - patterns.starts, _LENGTH_BANDS)
        ids_by_band = [np.flatnonzero(bands == band) for band in np.unique(bands)]
        self._tables = [
            ShiftTable(patterns, pattern_ids) for pattern_ids in ids_by_band
        ]

    def search(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(position, pattern_id)`` for all matches, including overlaps, unordered."""
        for table in self._tables:
            yield from table.search(text)

    def with_copies(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the given matched pattern ids plus the ids of their duplicates."""
        return np.concatenate(
            [pattern_ids, *[table.copies_of(pattern_ids) for table in self._tables]]
        )


class ShiftTable:
    """The shift table and hash buckets for patterns of similar length.

    All buckets are stored in one array, sorted by bucket key and then by pattern bytes.
    """

    def __init__(self, patterns: Patterns, pattern_ids: np.ndarray) -> None:
        starts = patterns.starts[pattern_ids].astype(np.int64)
        lengths = patterns.ends[pattern_ids] - starts
        self._patterns = patterns
        self._longest = int(lengths.max())
        self._frame = min(int(lengths.min()), _MAX_FRAME_BYTES)
        self._block = min(self._frame // 2 + 1, _MAX_BLOCK_BYTES)
        self._last_block = self._frame - self._block
        self._bits = min(
            (8 * len(pattern_ids) * self._frame).bit_length(), _MAX_TABLE_BITS
        )

        source = _eight_byte_view(patterns.source)
        self._shifts = np.full(1 << self._bits, self._last_block + 1, np.uint8)
        for offset in range(self._last_block + 1):
            self._shifts[self._hash(source[starts + offset])] = (
                self._last_block - offset
            )

        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        sorted_ids, canonical_ids = _sort_buckets(
            patterns, keys, pattern_ids[order].astype(np.uint32)
        )
        is_duplicate = sorted_ids != canonical_ids
        self._keys = keys[~is_duplicate]
        self._members = sorted_ids[~is_duplicate]
        order = np.argsort(canonical_ids[is_duplicate])
        self._originals = canonical_ids[is_duplicate][order]
        self._copies = sorted_ids[is_duplicate][order]

    def search(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield ``(position, pattern_id)`` for every match of this table's patterns."""
        view = _eight_byte_view(text)
        candidates = self._zero_shifts(view, len(text) - self._frame + 1)
        keys = self._bucket_keys(view, candidates)
        # Sort the lookup keys for better CPU cache locality on large tables.
        order = np.argsort(keys)
        candidates, keys = candidates[order], keys[order]
        lows = self._keys.searchsorted(keys)
        is_hit = self._keys.take(lows, mode="clip") == keys
        highs = self._keys.searchsorted(keys[is_hit], "right")
        for position, low, high in np.column_stack(
            [candidates[is_hit], lows[is_hit], highs]
        ).tolist():
            for pattern_id in self._compare(
                text[position : position + self._longest], low, high
            ):
                yield position, pattern_id

    def copies_of(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return the ids of this table's duplicates of the given patterns."""
        query_ids = pattern_ids.astype(self._originals.dtype)
        lows, highs = (
            self._originals.searchsorted(query_ids, side) for side in ("left", "right")
        )
        return self._copies[expand_runs(lows, highs - lows)]

    def _compare(self, text: bytes, low: int, high: int) -> Iterator[int]:
        """Yield the ids of the patterns in a bucket that are prefixes of ``text``.

        Uses binary search because texts generated from one template all hash to the same bucket.
        """
        pattern_ids = self._members
        pattern_at = self._patterns.at
        while (
            high := bisect_right(pattern_ids, text, low, high, key=pattern_at) - 1
        ) >= low:
            pattern = pattern_at(pattern_ids[high])
            if text.startswith(pattern):
                yield int(pattern_ids[high])
            else:
                text = commonprefix([text, pattern])

    def _zero_shifts(self, view: np.ndarray, num_positions: int) -> np.ndarray:
        """Return the candidate window positions, where the shift is zero."""
        cursors = np.arange(0, num_positions, _LANE_BYTES)
        ends = np.minimum(cursors + _LANE_BYTES, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(view[cursors + self._last_block])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < ends
            cursors = cursors[is_active]
            ends = ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, view: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(view[starts + self._last_block]) << self._bits | self._hash(
            view[starts]
        )

    def _hash(self, words: np.ndarray) -> np.ndarray:
        blocks = words & np.uint64(256**self._block - 1)
        return (blocks * _GOLDEN_RATIO >> np.uint64(64 - self._bits)).view(np.int64)


def _sort_buckets(
    patterns: Patterns, keys: np.ndarray, pattern_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids sorted by pattern bytes within each bucket, and their canonical ids.

    A pattern's canonical id is that of the first pattern with identical bytes.
    """
    sorted_ids = pattern_ids.copy()
    canonical_ids = pattern_ids.copy()
    bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
    collisions = np.flatnonzero(np.diff(bounds) > 1)
    for low, high in zip(bounds[collisions].tolist(), bounds[collisions + 1].tolist()):
        sorted_ids[low:high] = bucket = sorted(
            pattern_ids[low:high].tolist(), key=patterns.at
        )
        runs = [list(group) for _, group in groupby(bucket, patterns.at)]
        canonical_ids[low:high] = [run[0] for run in runs for _ in run]
    return sorted_ids, canonical_ids


def _eight_byte_view(text: bytes) -> np.ndarray:
    """Return a sliding view of the zero-padded text, with one little-endian uint64 per offset."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
