"""Seeded, partition-independent pseudo-random numbers.

Spark's ``rand(seed)`` depends on how rows fall into partitions.  These
values are a hash of the seed and the row's own keys, so a row gets the same
number whatever the partitioning, the row order or the other rows present.
The hash is MD5 so that other SQL engines can recompute it exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _md5_key(seed: int, *cols: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[c.cast("string") for c in cols]))


def seeded_u32(seed: int, *cols: Column) -> Column:
    """A 32-bit non-negative BIGINT from the first 8 hex digits of the MD5."""
    return F.conv(F.substring(_md5_key(seed, *cols), 1, 8), 16, 10).cast("bigint")


# Modulus and multipliers of the per-row scramble: the prime 2**31 - 1 and
# two odd constants below 2**31, so every product fits in a BIGINT.
SCRAMBLE_MODULUS = 2147483647
SCRAMBLE_A = 1103515245
SCRAMBLE_B = 1664525
SCRAMBLE_C = 12345


def seeded_scramble(seed: int, first: Column, second: Column) -> Column:
    """A seeded pseudo-random BIGINT in [0, 2**31 - 1) for a pair of BIGINT keys.

    ``h = (a*A + b*B + seed) mod p`` mixes the keys, and ``(h*h + C) mod p``
    breaks the affine pattern.  It is a few integer operations inside
    generated code, used where a value is needed for every candidate row.
    """
    p = F.lit(SCRAMBLE_MODULUS)
    a = F.pmod(first, p)
    b = F.pmod(second, p)
    h = F.pmod(a * F.lit(SCRAMBLE_A) + b * F.lit(SCRAMBLE_B) + F.lit(seed % SCRAMBLE_MODULUS), p)
    return F.pmod(h * h + F.lit(SCRAMBLE_C), p)


def scrambled_pairs(seed: int, first: int, second: np.ndarray) -> np.ndarray:
    """``seeded_scramble`` of one key with each of many, for Python functions that hold them as an array."""
    p = SCRAMBLE_MODULUS
    h = (first % p * SCRAMBLE_A % p + second % p * SCRAMBLE_B + seed % p) % p
    return (h * h + SCRAMBLE_C) % p
