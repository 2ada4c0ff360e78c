"""Seeded, partition-independent random numbers derived from row keys.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on a
different cluster would draw different samples.  These helpers hash the seed,
a per-operator salt and the row's own keys instead: the same keys always give
the same draw, on any partitioning and in any row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A draw in [0, 1) from 53 bits of ``xxhash64(seed, salt, keys...)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """A standard normal draw by the Box-Muller transform of two hashed uniforms."""
    u1 = F.lit(1.0) - uniform(seed, salt + ":r", *keys)  # in (0, 1]
    u2 = uniform(seed, salt + ":t", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def _poisson1_steps(max_count: int) -> list[float]:
    steps = []
    cdf = 0.0
    p = math.exp(-1.0)
    for k in range(max_count):
        cdf += p
        steps.append(cdf)
        p /= k + 1
    return steps


#: CDF of a Poisson law with mean 1.  Beyond 20 the remaining mass is below the resolution of a 53-bit draw.
POISSON1_STEPS = _poisson1_steps(20)


def poisson1(u: Column) -> Column:
    """Inverse CDF of a Poisson law with mean 1 applied to a uniform ``u``."""
    terms = [F.when(u >= F.lit(step), 1).otherwise(0) for step in POISSON1_STEPS]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")
