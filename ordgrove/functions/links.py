"""Cumulative link functions of ordinal models as Spark Column expressions.

A link is a distribution F of the latent noise; P(Y = r) = F(b) - F(a) for the
interval (a, b] of level r shifted by the score.  Four links are supported:

========== ======================= ==========================
name       F(x)                    density f(x)
========== ======================= ==========================
norm       Phi(x)                  exp(-x^2/2) / sqrt(2 pi)
log        1 / (1 + exp(-x))       F (1 - F)
gumbel     exp(-exp(-x))           exp(-x - exp(-x))
r_gumbel   1 - exp(-exp(x))        exp(x - exp(x))
========== ======================= ==========================

Spark has no ``erf``, so Phi is evaluated with Hart's double-precision
rational approximation of the normal tail (Hart, *Computer Approximations*,
1968, as restated by West, 2005).  It returns the lower tail directly, with a
relative error near 1e-14 around the centre and below 1e-8 far in the tails,
which keeps log-probabilities of unlikely levels finite.
Interval probabilities in the upper tail are taken as differences of survival
functions so that they do not cancel to zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

LINKS = ("norm", "log", "gumbel", "r_gumbel")

# Hart's rational approximation of the standard normal lower tail Phi(-z), z >= 0:
# numerator coefficients, highest power first, then denominator coefficients.
HART_NUMERATOR = [
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
]
HART_DENOMINATOR = [
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
]
HART_SWITCH = 7.07106781186547  # below this the rational form, above it a continued fraction
HART_CUTOFF = 37.0  # beyond this the tail is below the smallest double
SQRT_2PI = 2.506628274631


def _horner(z: Column, coefs: list[float]) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * z + F.lit(c)
    return acc


def normal_lower_tail(z: Column) -> Column:
    """Phi(-|z|) for any z."""
    a = F.abs(z)
    e = F.exp(-(a * a) / F.lit(2.0))
    rational = e * _horner(a, HART_NUMERATOR) / _horner(a, HART_DENOMINATOR)
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    continued = e / cf / F.lit(SQRT_2PI)
    return (
        F.when(a > F.lit(HART_CUTOFF), F.lit(0.0))
        .when(a < F.lit(HART_SWITCH), rational)
        .otherwise(continued)
    )


def cdf(link: str, x: Column) -> Column:
    """F(x) under ``link``."""
    if link == "norm":
        t = normal_lower_tail(x)
        return F.when(x <= 0, t).otherwise(F.lit(1.0) - t)
    if link == "log":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))
    if link == "gumbel":
        return F.exp(-F.exp(-x))
    if link == "r_gumbel":
        return -F.expm1(-F.exp(x))
    raise ValueError(f"unknown link {link!r}; expected one of {LINKS}")


def survival(link: str, x: Column) -> Column:
    """1 - F(x) under ``link``, computed without cancellation."""
    if link == "norm":
        t = normal_lower_tail(x)
        return F.when(x >= 0, t).otherwise(F.lit(1.0) - t)
    if link == "log":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(x))
    if link == "gumbel":
        return -F.expm1(-F.exp(-x))
    if link == "r_gumbel":
        return F.exp(-F.exp(x))
    raise ValueError(f"unknown link {link!r}; expected one of {LINKS}")


def density(link: str, x: Column) -> Column:
    """f(x) = F'(x) under ``link``."""
    if link == "norm":
        return F.exp(-(x * x) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    if link == "log":
        p = cdf("log", x)
        return p * (F.lit(1.0) - p)
    if link == "gumbel":
        return F.exp(-x - F.exp(-x))
    if link == "r_gumbel":
        return F.exp(x - F.exp(x))
    raise ValueError(f"unknown link {link!r}; expected one of {LINKS}")


def density_slope(link: str, x: Column) -> Column:
    """f'(x) under ``link``, used by Newton steps."""
    f = density(link, x)
    if link == "norm":
        return -x * f
    if link == "log":
        return f * (F.lit(1.0) - F.lit(2.0) * cdf("log", x))
    if link == "gumbel":
        return f * (F.exp(-x) - F.lit(1.0))
    if link == "r_gumbel":
        return f * (F.lit(1.0) - F.exp(x))
    raise ValueError(f"unknown link {link!r}; expected one of {LINKS}")


def interval_probability(link: str, lower: Column | None, upper: Column | None) -> Column:
    """F(upper) - F(lower), where a null bound (or ``None``) is an open end.

    When both bounds lie above zero the difference of survival functions is
    used, so probabilities far in the upper tail keep their precision.
    """
    lo_open = lower is None
    hi_open = upper is None
    if lo_open and hi_open:
        return F.lit(1.0)
    if lo_open:
        return F.when(upper.isNull(), F.lit(1.0)).otherwise(cdf(link, upper))
    if hi_open:
        return F.when(lower.isNull(), F.lit(1.0)).otherwise(survival(link, lower))
    inner = F.when(
        lower >= 0, survival(link, lower) - survival(link, upper)
    ).otherwise(cdf(link, upper) - cdf(link, lower))
    return (
        F.when(lower.isNull() & upper.isNull(), F.lit(1.0))
        .when(lower.isNull(), cdf(link, upper))
        .when(upper.isNull(), survival(link, lower))
        .otherwise(inner)
    )


def bounded_density(link: str, x: Column | None) -> Column:
    """f(x), with 0 at an open end (null bound)."""
    if x is None:
        return F.lit(0.0)
    return F.when(x.isNull(), F.lit(0.0)).otherwise(density(link, x))


def bounded_density_slope(link: str, x: Column | None) -> Column:
    """f'(x), with 0 at an open end (null bound)."""
    if x is None:
        return F.lit(0.0)
    return F.when(x.isNull(), F.lit(0.0)).otherwise(density_slope(link, x))


def normal_lower_tail_sql(z: str) -> str:
    """The same approximation of Phi(-|z|) as SQL text (used by SQL references)."""
    a = f"abs({z})"
    e = f"exp(-({a})*({a})/2.0)"

    def horner(coefs: list[float]) -> str:
        acc = repr(coefs[0])
        for c in coefs[1:]:
            acc = f"(({acc})*{a} + {c!r})"
        return acc

    rational = f"({e})*{horner(HART_NUMERATOR)}/{horner(HART_DENOMINATOR)}"
    cf = f"({a} + 0.65)"
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = f"({a} + {k!r}/{cf})"
    continued = f"({e})/{cf}/{SQRT_2PI!r}"
    return (
        f"(CASE WHEN {a} > {HART_CUTOFF!r} THEN 0.0 WHEN {a} < {HART_SWITCH!r} "
        f"THEN {rational} ELSE {continued} END)"
    )


def normal_cdf_sql(x: str) -> str:
    t = normal_lower_tail_sql(x)
    return f"(CASE WHEN ({x}) <= 0 THEN {t} ELSE 1.0 - {t} END)"


def normal_survival_sql(x: str) -> str:
    t = normal_lower_tail_sql(x)
    return f"(CASE WHEN ({x}) >= 0 THEN {t} ELSE 1.0 - {t} END)"
