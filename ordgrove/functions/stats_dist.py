"""Tail probabilities of Student's t and Fisher's F for significance tests.

Both reduce to the regularised incomplete beta function I_x(a, b).  These are
scalar helpers for values computed by one Spark aggregate.
"""

from __future__ import annotations

import math


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b).

    Integrating the density by parts again and again leaves a sum of positive
    terms, each (a + b + n) x / (a + 1 + n) times the one before.  Beyond the
    mean the sum is taken from the other end, I_x(a, b) = 1 - I_{1-x}(b, a).
    """
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    if x * (a + b) > a + 1.0:
        return 1.0 - betainc(b, a, 1.0 - x)
    term = total = 1.0
    n = 0
    while term > 1e-17 * total:
        term *= (a + b + n) * x / (a + 1.0 + n)
        total += term
        n += 1
    log_first = math.lgamma(a + b) - math.lgamma(a + 1.0) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return total * math.exp(log_first)


def t_two_sided(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for Fisher's F with (d1, d2) degrees of freedom."""
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))
