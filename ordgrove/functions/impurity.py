"""Impurity algebra over (weighted) counts.

For a group with total ``n`` whose classes have counts ``c_i``::

    entropy (bits) = log2(n) - sum(c_i * log2(c_i)) / n
    gini           = 1 - sum(c_i ** 2) / n ** 2

Both need only the sums ``n``, ``sum c log2 c`` and ``sum c^2``, so a single
grouped aggregate of the class counts gives them, with no window or self-join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def xlog2x(c: Column) -> Column:
    """c * log2(c), with 0 for c = 0."""
    return F.when(c > 0, c * F.log2(c)).otherwise(F.lit(0.0))


def entropy_from_sums(n: Column, s: Column) -> Column:
    """Entropy in bits from n and s = sum c log2 c, clamped at 0."""
    return F.greatest(F.lit(0.0), F.when(n > 0, F.log2(n) - s / n))


def gini_from_sums(n: Column, q: Column) -> Column:
    """Gini impurity from n and q = sum c^2, clamped at 0."""
    return F.greatest(F.lit(0.0), F.when(n > 0, F.lit(1.0) - q / (n * n)))
