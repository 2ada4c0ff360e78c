"""Wald tests of the weights of a cumulative-link ordinal model."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordgrove.operators import cumulative, ordinal


def score_products(rows: DataFrame, fit: cumulative.Fit, features: list[str], group: str) -> np.ndarray:
    """Sum over groups of s s', where s is the gradient of ln P summed over a group's rows.

    ``rows`` has ``level``, ``n_levels``, the features and ``group``; the model has an
    intercept and fixed cut points.
    """
    x = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    chi = sum((F.lit(float(w)) * c for w, c in zip(fit.theta, x, strict=True)), F.lit(0.0))
    slopes = ordinal.with_score_q(rows.withColumn("chi", chi), fit.spec.link)
    totals = slopes.groupBy(group).agg(*[F.sum(F.col("q") * c).alias(f"s{i}") for i, c in enumerate(x)])
    cells = totals.agg(*[F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i in range(len(x)) for j in range(len(x))]).first()
    return np.array(cells, dtype=float).reshape(len(x), len(x))


def wald_tests(rows: DataFrame, features: list[str], n_levels: int, group: str, link: str = "log") -> list[tuple]:
    """Per weight: name, estimate, standard error, z and p, then standard error and p that allow for dependence within groups.

    The first errors come from the inverse of the information matrix H, the second
    from H^-1 M H^-1 with the products M of the groups' scores.
    """
    counts = cumulative.compress(rows, features).cache()
    fit = cumulative.fit_models(counts, features, n_levels, [cumulative.ModelSpec("model", link=link)])["model"]
    information = -cumulative.sums(counts, features, n_levels, [fit.spec], {"model": fit.theta})["model"]["hess"]
    counts.unpersist()
    if np.linalg.matrix_rank(information) < len(information):
        raise ValueError("the features depend on each other, so their weights have no standard errors")
    inverse = np.linalg.inv(information)
    clustered = inverse @ score_products(rows, fit, features, group) @ inverse

    def p_value(z: float) -> float:
        return math.erfc(abs(z) / math.sqrt(2))

    result = []
    for i, (name, estimate) in enumerate(zip(fit.names, fit.theta.tolist(), strict=True)):
        error, group_error = math.sqrt(inverse[i, i]), math.sqrt(clustered[i, i])
        result.append((name, estimate, error, estimate / error, p_value(estimate / error), group_error, p_value(estimate / group_error)))
    return result
