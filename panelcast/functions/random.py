"""Repeatable random values from hashes.

``rand(seed)`` depends on how rows are partitioned, so generated tables would
change with the cluster layout. Hashing ``(seed, purpose, key...)`` instead gives
every row its own uniform draw, identical under any partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def hashed_uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in the open interval (0, 1) determined by its arguments."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    # keep 53 bits so the double is exact, then shift off zero
    bits = F.shiftrightunsigned(h, 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def hashed_normal(seed: int, purpose: str, mean: float, sd: float, *keys: Column) -> Column:
    """A Normal(mean, sd) draw via the Box-Muller transform of two hashed uniforms."""
    u1 = hashed_uniform(seed, purpose + "/u1", *keys)
    u2 = hashed_uniform(seed, purpose + "/u2", *keys)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(float(mean)) + F.lit(float(sd)) * z
