"""In-memory word-level suffixes and suffix tree search for repeated substrings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from rxweave.llm.batches import expand_runs
from rxweave.llm.words import WHITESPACE_TO_SPACE, Words

# Serialized suffixes: the compressed source locations of their spans, and the compressed text.
PackedSuffixes = tuple[bytes, bytes]


@dataclass(frozen=True)
class Suffixes:
    """A collection of suffixes whose first ``depth`` words are held in memory.

    Suffix ``i`` starts at word offset ``at[i]`` in ``words``, which corresponds to word offset
    ``starts[i]`` in document ``doc_ids[i]``.
    """

    words: Words
    depth: int
    at: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(
        cls, texts: Sequence[bytes], doc_ids: np.ndarray, starts: np.ndarray, depth: int
    ) -> Suffixes:
        """Build all suffixes of at least ``depth`` words, given each text's document and offset."""
        words = Words.split(texts, WHITESPACE_TO_SPACE)
        suffix_counts = np.maximum(words.counts - depth + 1, 0)
        positions = expand_runs(words.firsts[:-1], suffix_counts)
        return cls(
            words,
            depth,
            positions,
            np.repeat(doc_ids, suffix_counts),
            expand_runs(starts, suffix_counts),
        )

    @classmethod
    def unpack(cls, payloads: Sequence[PackedSuffixes], depth: int) -> Suffixes:
        """Deserialize packed payloads into a single collection of suffixes."""
        decompress = zstandard.ZstdDecompressor().decompress
        locations = np.hstack(
            [_from_byte_planes(decompress(locations)) for locations, _ in payloads]
        )
        texts = b"\n".join(decompress(text) for _, text in payloads).split(b"\n")
        return cls.of(texts, *locations, depth)

    def __len__(self) -> int:
        return len(self.at)

    def take(self, selection: np.ndarray) -> Suffixes:
        """Return the suffixes selected by an index array or boolean mask."""
        selected_arrays = (
            self.at[selection],
            self.doc_ids[selection],
            self.starts[selection],
        )
        return Suffixes(self.words, self.depth, *selected_arrays)

    def stretches(
        self, groups: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and span length in words of each run of consecutive suffixes.

        If ``groups`` is given, runs are also split wherever the group changes.
        """
        is_run_start = np.diff(self.at, prepend=-2) != 1
        is_run_start[1:] |= (np.diff(self.starts) != 1) | (np.diff(self.doc_ids) != 0)
        if groups is not None:
            is_run_start[1:] |= groups[1:] != groups[:-1]
        run_starts = np.flatnonzero(is_run_start)
        return run_starts, np.diff(run_starts, append=len(self)) + self.depth - 1

    def pack(self, groups: np.ndarray) -> Iterator[tuple[int, int, PackedSuffixes]]:
        """Yield ``(group, suffix count, payload)`` per group; consecutive suffixes share text."""
        run_starts, span_lengths = self.stretches(groups)
        order = np.argsort(groups[run_starts], kind="stable")
        run_starts = run_starts[order]
        span_lengths = span_lengths[order]
        texts = self.words.phrases(
            self.at[run_starts], self.at[run_starts] + span_lengths
        )
        locations = np.stack([self.doc_ids[run_starts], self.starts[run_starts]])
        group_ids, offsets = np.unique(groups[run_starts], return_index=True)
        compress = zstandard.ZstdCompressor().compress
        for group_id, start, end in zip(
            group_ids.tolist(), offsets, [*offsets[1:], len(run_starts)]
        ):
            payload = compress(_to_byte_planes(locations[:, start:end])), compress(
                b"\n".join(texts[start:end])
            )
            yield group_id, int(
                np.sum(span_lengths[start:end] - self.depth + 1)
            ), payload

    def repeats(self) -> np.ndarray:
        """Return a mask of the suffixes whose first ``depth`` words match an earlier suffix."""
        leaves, node_ids = find_nodes_at_min_depth(
            self.words.vocabulary()[0], self.at, self.depth
        )
        node_offsets = np.flatnonzero(np.diff(node_ids, prepend=-1))
        doc_ids = self.doc_ids[leaves]
        starts = self.starts[leaves]
        in_later_doc = doc_ids > np.minimum.reduceat(doc_ids, node_offsets)[node_ids]
        starts[in_later_doc] = np.iinfo(np.int64).max
        is_repeat = np.zeros(len(self), bool)
        is_repeat[leaves] = starts > np.minimum.reduceat(starts, node_offsets)[node_ids]
        return is_repeat


def find_nodes_at_min_depth(
    symbols: np.ndarray, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the topmost internal suffix tree nodes that are at least ``depth`` symbols deep.

    The tree contains the suffixes starting at ``positions``. Returns the leaves under those nodes,
    as indices into ``positions``, and their node ids in ascending order. The tree is built top-down,
    one level at a time. Each step splits the active nodes on as many symbols as can be packed into
    63 bits with the node id, so the stride grows as the node count shrinks. A branch with a single
    suffix is a leaf and is pruned.
    """
    symbol_bits = int(symbols.max(initial=1)).bit_length()
    leaves = np.arange(len(positions))
    node_ids = np.zeros(len(positions), np.int64)
    current_depth = 0
    while current_depth < depth and len(leaves):
        stride = min(
            (63 - int(node_ids[-1]).bit_length()) // symbol_bits, depth - current_depth
        )
        edge_keys = node_ids
        leaf_positions = positions[leaves]
        for offset in range(current_depth, current_depth + stride):
            edge_keys = edge_keys << symbol_bits | symbols[leaf_positions + offset]
        order = np.argsort(edge_keys)
        is_boundary = np.concatenate([[True], np.diff(edge_keys[order]) != 0, [True]])
        is_internal = ~(is_boundary[:-1] & is_boundary[1:])
        leaves = leaves[order[is_internal]]
        node_ids = np.cumsum(is_boundary[:-1][is_internal]) - 1
        current_depth += stride
    return leaves, node_ids


def _to_byte_planes(locations: np.ndarray) -> bytes:
    """Serialize a two-row integer array, grouping bytes by significance to improve compression."""
    return (
        np.ascontiguousarray(locations, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<i8")
        .reshape(2, -1)
    )
