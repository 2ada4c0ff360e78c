"""Cumulative, sequential and adjacent-category models of a level, given one score.

With eta_k = c_k + w * chi for k = 1..R-1 and a function F that rises from 0 to 1::

    cumulative   P(level <= k)                     = F(eta_k)
    sequential   P(level = k | level >= k)         = F(eta_k)
    adjacent     P(level = k | level is k or k+1)  = F(eta_k)

F may be any function on numpy arrays; its slopes are found numerically.  Every Newton
step is one pass over the rows that serves all models being fitted and returns a few
dozen sums for each.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Link = Callable[[np.ndarray], np.ndarray]

SCHEMES = ("adjacent", "cumulative", "sequential")
#: Probabilities are kept above this, so that logarithms stay finite.
LEAST = 1e-300
#: A step this small is the last one; what Newton's method leaves after it is its square.
LAST_STEP = 1e-7

# Lets executors run this module's functions without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def logistic(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -x))


def with_slopes(link: Link, x: np.ndarray, h: float = 1e-3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """F, its slope and its second derivative at ``x``, from five points."""
    a, b, mid, c, d = (link(x + k * h) for k in (-2, -1, 0, 1, 2))
    return np.clip(mid, LEAST, 1 - 1e-16), (a - 8 * b + 8 * c - d) / (12 * h), (-a + 16 * b - 30 * mid + 16 * c - d) / (12 * h * h)


def log_probabilities(scheme: str, link: Link, eta: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ln P(level) per row with its first and second derivatives by the row's ``eta``."""
    k = np.arange(1, eta.shape[1] + 1)
    level = level[:, None]
    p, slope, bend = with_slopes(link, eta)
    if scheme == "adjacent":
        odds = np.log(p) - np.log1p(-p)
        sums = np.append(np.cumsum(odds[:, ::-1], axis=1)[:, ::-1], np.zeros((len(eta), 1)), axis=1)
        sums -= sums.max(axis=1, keepdims=True)
        each = np.exp(sums) / np.exp(sums).sum(axis=1, keepdims=True)
        value = np.log(np.maximum(np.take_along_axis(each, level - 1, axis=1)[:, 0], LEAST))
        up_to = np.cumsum(each, axis=1)[:, :-1]
        spread = p * (1 - p)
        odds_slope, odds_bend = slope / spread, bend / spread - slope**2 * (1 - 2 * p) / spread**2
        off = (level <= k) - up_to
        first, own = odds_slope * off, odds_bend * off
        lower = np.minimum(up_to[:, :, None], up_to[:, None, :])
        second = -odds_slope[:, :, None] * odds_slope[:, None, :] * (lower - up_to[:, :, None] * up_to[:, None, :])
    elif scheme == "cumulative":
        sign = (level == k) * 1.0 - (level == k + 1)
        chance = np.maximum((p * sign).sum(axis=1) + (level[:, 0] == len(k) + 1), LEAST)
        value = np.log(chance)
        first, own = slope * sign / chance[:, None], bend * sign / chance[:, None]
        second = -first[:, :, None] * first[:, None, :]
    elif scheme == "sequential":
        sign = (level == k) * 1.0 - (level > k)
        chance = np.where(sign > 0, p, np.where(sign < 0, 1 - p, 1.0))
        value = np.log(chance).sum(axis=1)
        first = slope * sign / chance
        own = bend * sign / chance - first**2
        second = np.zeros((len(eta), len(k), len(k)))
    else:
        raise ValueError(f"unknown scheme {scheme!r}; expected one of {SCHEMES}")
    second[:, k - 1, k - 1] += own
    return value, first, second


@dataclass(frozen=True)
class Model:
    """A scheme and the rows it sees: all (None), or those whose ``train`` has this value."""

    scheme: str
    train: bool | None = None


@dataclass
class Sums:
    n: float
    loglik: float
    gradient: np.ndarray
    hessian: np.ndarray


def sums(rows: DataFrame, parameters: dict[Model, np.ndarray], link: Link) -> dict[Model, Sums]:
    """Log-likelihood and its derivatives by (c_1..c_R-1, w) of every model, in one pass over ``level``, ``chi`` and ``train``."""
    models = list(parameters.items())
    size = len(models[0][1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(models), 2 + size + size * size))
        for batch in batches:
            level, chi, train = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            for at, (model, theta) in enumerate(models):
                seen = slice(None) if model.train is None else train == model.train
                x = chi[seen]
                value, first, second = log_probabilities(model.scheme, link, theta[:-1] + theta[-1] * x[:, None], level[seen])
                by_cut = second.sum(axis=2)
                hessian = np.empty((size, size))
                hessian[:-1, :-1] = second.sum(axis=0)
                hessian[-1, :-1] = hessian[:-1, -1] = x @ by_cut
                hessian[-1, -1] = x**2 @ by_cut.sum(axis=1)
                total[at] += np.concatenate(([len(x), value.sum()], first.sum(axis=0), [x @ first.sum(axis=1)], hessian.ravel()))
        place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(place[0].ravel()), pa.array(place[1].ravel()), pa.array(total.ravel())], ["model", "at", "value"])

    parts = rows.select("level", "chi", "train").mapInArrow(run, "model bigint, at bigint, value double")
    found = np.zeros((len(models), 2 + size + size * size))
    for r in parts.groupBy("model", "at").agg(F.sum("value").alias("value")).collect():
        found[r.model, r.at] = r.value
    return {m: Sums(v[0], v[1], v[2 : 2 + size], v[2 + size :].reshape(size, size)) for (m, _), v in zip(models, found, strict=True)}


def _start(scheme: str, link: Link, counts: np.ndarray) -> np.ndarray:
    """The best parameters with w = 0: cut points that give every level its share."""
    below = np.cumsum(counts)[:-1]
    share = {
        "cumulative": below / counts.sum(),
        "sequential": counts[:-1] / (counts.sum() - below + counts[:-1]),
        "adjacent": counts[:-1] / (counts[:-1] + counts[1:]),
    }[scheme]
    grid = np.linspace(-40, 40, 80_001)
    return np.append(np.interp(share, link(grid), grid), 0.0)


def _step(found: Sums) -> np.ndarray:
    """Newton's step, uphill also where the likelihood is not concave."""
    bend, axes = np.linalg.eigh(-found.hessian)
    return axes @ ((axes.T @ found.gradient) / np.maximum(np.abs(bend), 1e-9 * np.abs(bend).max()))


def fit(rows: DataFrame, models: list[Model], n_levels: int, link: Link = logistic, most_passes: int = 200) -> dict[Model, tuple[np.ndarray, float]]:
    """Parameters (c_1..c_R-1, w) and log-likelihood at the maximum, per model.

    ``rows`` has ``level`` in 1..n_levels, ``chi`` and ``train``.  A level without rows
    has no finite cut points, which raises a ValueError, as does a single level.
    """
    counts = {(r.level, r.train): r["count"] for r in rows.groupBy("level", "train").count().collect()}
    theta = {}
    for m in models:
        seen = [t for t in (True, False) if m.train in (None, t)]
        n = np.array([sum(counts.get((k, t), 0) for t in seen) for k in range(1, n_levels + 1)], dtype=float)
        if n_levels < 2 or not n.all():
            raise ValueError(f"a {m.scheme} model needs two levels or more and rows of each, but found {n.astype(int).tolist()}")
        theta[m] = _start(m.scheme, link, n)
    current = sums(rows, theta, link)
    steps = {m: _step(found) for m, found in current.items()}
    result: dict[Model, tuple[np.ndarray, float]] = {}
    for _ in range(most_passes):
        for m in [m for m in steps if np.abs(steps[m]).max() < LAST_STEP]:
            result[m] = theta[m] + steps[m], current[m].loglik
            del steps[m]
        if not steps:
            return result
        for m, found in sums(rows, {m: theta[m] + steps[m] for m in steps}, link).items():
            if found.loglik >= current[m].loglik - 1e-12 * abs(current[m].loglik):
                theta[m], current[m] = theta[m] + steps[m], found
                steps[m] = _step(found)
            elif np.abs(steps[m]).max() / 2 < LAST_STEP:
                raise RuntimeError(f"the {m.scheme} model stopped before its maximum")
            else:
                steps[m] = steps[m] / 2
    raise RuntimeError(f"no maximum within {most_passes} passes: {[m.scheme for m in steps]}")
