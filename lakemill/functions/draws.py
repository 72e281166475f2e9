"""Seeded random draws that do not depend on partitioning.

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a different
cluster would give different rows.  These draws hash a row key with a salt instead:
the same key, seed and salt always give the same number, on any layout, and the work
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def hash_draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """A signed 64-bit hash of ``keys`` salted with ``seed`` and ``salt``."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A double uniform on [0, 1), from the top 53 bits of the salted hash."""
    bits = F.shiftrightunsigned(hash_draw(seed, salt, *keys), 11)
    return bits.cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, salt: str, low: int, high: int, *keys: Column | str) -> Column:
    """An integer uniform on [low, high], both ends included."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, salt, *keys) * F.lit(span))).cast("int")


def bernoulli(seed: int, salt: str, rate: float, *keys: Column | str) -> Column:
    """True with probability ``rate``."""
    return uniform(seed, salt, *keys) < F.lit(rate)
