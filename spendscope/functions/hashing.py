"""Seeded, reproducible pseudo-random values from built-in hashing.

``rand(seed)`` and ``uuid()`` change with the partitioning or each time a plan
is re-evaluated, so generated tables would differ between runs and between a
task and its retry. Every value here is a function of (seed, salt, key) only:
the first 32 bits of ``md5("seed:salt:key")``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = float(1 << 32)


def hash32(seed: str, salt: str, key: Column) -> Column:
    """A non-negative integer below 2^32 (a long); null when ``key`` is null."""
    text = F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def uniform(seed: str, salt: str, key: Column) -> Column:
    """A double in [0, 1)."""
    return hash32(seed, salt, key) / F.lit(TWO_32)


def cents_between(seed: str, salt: str, key: Column, low_cents: int, high_cents: int, dtype: str) -> Column:
    """A whole number of cents drawn uniformly from [low, high], as a decimal of ``dtype``."""
    span = high_cents - low_cents + 1
    drawn = F.lit(low_cents) + F.pmod(hash32(seed, salt, key), F.lit(span))
    return (drawn.cast("decimal(20,0)") / F.lit(100)).cast(dtype)


def uuid_from(seed: str, salt: str, key: Column) -> Column:
    """A lower-case 8-4-4-4-12 identifier derived from md5 of (seed, salt, key)."""
    m = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))
    parts = [F.substring(m, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat_ws("-", *parts)
