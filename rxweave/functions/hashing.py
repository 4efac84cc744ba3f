"""Deterministic hashing of row values, for reproducible results across retries and reruns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(*columns: str, seed: int | str = 0) -> Column:
    """Hash the column values and seed to a uniformly distributed number in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def set_signature(*columns: str) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit fingerprint string."""
    return F.concat_ws(
        "/", *[F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in range(2)]
    )
