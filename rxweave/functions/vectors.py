"""Arithmetic on short vectors of a known length, spelled out so that it is compiled."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPONENT_BITS = 16
_COMPONENTS_PER_WORD = 64 // _COMPONENT_BITS
_ZERO_POINT = 1 << _COMPONENT_BITS - 1


def dot(first: Sequence[Column], second: Sequence[Column]) -> Column:
    """The dot product of two vectors; null if any component is null."""
    return reduce(operator.add, (x * y for x, y in zip(first, second, strict=True)))


def euclidean_length(components: Sequence[str]) -> Column:
    """The length of a vector whose components are separate columns."""
    return F.sqrt(
        reduce(operator.add, (F.col(name) * F.col(name) for name in components))
    )


def pack(components: Sequence[str], scale: Column) -> list[Column]:
    """Components that lie between -1 and 1 once scaled, as 16-bit fixed point in 64-bit words."""
    levels = [
        F.floor(F.col(name) * scale * (_ZERO_POINT - 1.0) + (_ZERO_POINT + 0.5))
        for name in components
    ]
    words = []
    for first in range(0, len(levels), _COMPONENTS_PER_WORD):
        group = enumerate(levels[first : first + _COMPONENTS_PER_WORD])
        shifted = (F.shiftleft(level, n * _COMPONENT_BITS) for n, level in group)
        words.append(
            reduce(lambda a, b: a.bitwiseOR(b), shifted).alias(f"word{len(words)}")
        )
    return words


def unpack(length: int, prefix: str = "") -> list[Column]:
    """The components that :func:`pack` has stored, all multiplied by the same constant."""
    places = (divmod(axis, _COMPONENTS_PER_WORD) for axis in range(length))
    shifted = (
        F.shiftright(f"{prefix}word{word}", n * _COMPONENT_BITS) for word, n in places
    )
    return [
        bits.bitwiseAND(2 * _ZERO_POINT - 1) - float(_ZERO_POINT) for bits in shifted
    ]
