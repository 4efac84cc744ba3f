"""Split a chunk of texts into words, stored as a single buffer with offsets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from rxweave.llm.batches import binary_array, expand_runs, lengths_to_offsets

SPACE = ord(" ")

_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables for word splitting: any byte mapped to a space is a delimiter.
WHITESPACE_TO_SPACE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWERCASE_WHITESPACE_TO_SPACE = WHITESPACE_TO_SPACE.lower()
LOWERCASE_PUNCTUATION_TO_SPACE = b"".join(
    b" " if byte.isascii() and not byte.isalnum() else byte.lower() for byte in _BYTES
)


@dataclass(frozen=True)
class Words:
    """Words from multiple texts, stored in ``text`` with exactly one space before and after each.

    Word ``i`` starts at byte offset ``starts[i]``, and text ``t`` starts at word index
    ``firsts[t]``. Both arrays include a final end offset.
    """

    text: bytes
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], translation_table: bytes) -> Words:
        """Split UTF-8 texts into words using one of this module's translation tables."""
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        word_boundaries = np.flatnonzero(in_word[1:] > in_word[:-1])
        text_offsets = np.searchsorted(
            word_boundaries, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        normalized = data[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        return cls(
            normalized.tobytes(), np.flatnonzero(normalized == SPACE) + 1, text_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of each ``size``-word sliding window, and the count per text.

        A text with at least one word but fewer than ``size`` produces a single shorter window.
        """
        widths = np.minimum(self.counts, size)
        window_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        window_starts = expand_runs(self.firsts[:-1], window_counts)
        return (
            window_starts,
            window_starts + np.repeat(widths, window_counts),
            window_counts,
        )

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each word range ``[starts[i], ends[i])``."""
        text = self.text
        byte_starts = self.starts[starts]
        byte_ends = self.starts[ends] - 1
        return [
            text[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def vocabulary(self) -> tuple[np.ndarray, pa.Array]:
        """Return each word's dictionary id, and the distinct words with their trailing space."""
        encoded = binary_array(self.text, self.starts).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        word_ids, distinct_words = self.vocabulary()
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words.to_pylist()), np.uint64
        )[word_ids]
