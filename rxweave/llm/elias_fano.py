"""Elias-Fano coding of a non-decreasing sequence, with access by position.

Of ``n`` values up to ``u``, the low ``log2(u / n)`` bits are stored side by side. The rest is
stored in unary: value ``i`` sets bit ``high + i`` of a bit vector. That takes about
``2 + log2(u / n)`` bits a value. A directory with a 32-bit count for every 512 bits finds the
``i``-th set bit, and so the ``i``-th value, without decoding any other.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_BLOCK_BYTES = 64

# Header fields: number of values, number of bit vector blocks, and number of low bits per value.
_HEADER = "<IIB"


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of fewer than 2**32 unsigned 64-bit values."""

    size: int
    low_bits: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing sequence."""
        values = np.asarray(values, np.uint64)
        if not len(values) or np.any(values[1:] < values[:-1]):
            raise ValueError(
                "Elias-Fano coding needs a non-empty, non-decreasing sequence"
            )
        low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        set_bits = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        unary = np.zeros(
            (set_bits[-1] // (8 * _BLOCK_BYTES) + 1, 8 * _BLOCK_BYTES), bool
        )
        unary.flat[set_bits] = True
        popcounts = unary.sum(axis=1)
        return cls(
            len(values),
            low_bits,
            np.packbits(lows, bitorder="little"),
            np.packbits(unary, axis=1, bitorder="little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of :meth:`to_bytes`, leaving the stream positioned after it."""
        size, num_blocks, low_bits = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        lows = np.frombuffer(stream.read((size * low_bits + 7) // 8), np.uint8)
        unary = np.frombuffer(stream.read(num_blocks * _BLOCK_BYTES), np.uint8)
        rank_directory = np.frombuffer(stream.read(num_blocks * 4), "<u4", num_blocks)
        return cls(
            size,
            low_bits,
            lows,
            unary.reshape(num_blocks, _BLOCK_BYTES),
            rank_directory,
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, bit vector and rank directory, in that order."""
        header = struct.pack(_HEADER, self.size, len(self.blocks), self.low_bits)
        return (
            header
            + self.lows.tobytes()
            + self.blocks.tobytes()
            + self.ones_before.tobytes()
        )

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        positions = np.asarray(positions, np.int64)
        if np.any((positions < 0) | (positions >= self.size)):
            raise IndexError(f"Positions must be from 0 to {self.size - 1}")
        values = (self._select_ones(positions) - positions).astype(np.uint64)
        for bit in reversed(range(self.low_bits)):
            bit_offset = positions * self.low_bits + bit
            low_bit = self.lows[bit_offset >> 3] >> (bit_offset & 7) & 1
            values = values << np.uint64(1) | low_bit.astype(np.uint64)
        return values

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, position: int) -> int:
        return int(self.select([position])[0])

    def _select_ones(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bit of each rank by block (via the rank directory), then byte and bit."""
        block = np.searchsorted(self.ones_before, ranks, "right") - 1
        ranks = ranks - self.ones_before[block]
        popcounts = np.bitwise_count(self.blocks[block])
        precedes_target = popcounts.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]
        byte = precedes_target.sum(axis=1)
        ranks = ranks - (popcounts * precedes_target).sum(axis=1, dtype=np.int64)
        bits = np.unpackbits(
            self.blocks[block, byte][:, None], axis=1, bitorder="little"
        )
        bit = (bits.cumsum(axis=1, dtype=np.int16) <= ranks[:, None]).sum(axis=1)
        return (block * _BLOCK_BYTES + byte) * 8 + bit
