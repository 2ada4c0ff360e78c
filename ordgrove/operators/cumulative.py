"""Cumulative-link ordinal regression on feature columns, fitted by Newton steps.

For a row with features x and level r in 1..R::

    chi  = sum_j w_j x_j                      (x_0 = 1 when there is an intercept)
    P(r) = F(beta_r + chi) - F(beta_{r-1} + chi),  F(beta_0 + .) = 0, F(beta_R + .) = 1

with cut points either fixed at beta_r = r + 0.5 or free (then strictly
increasing).  The weights maximise sum ln P(r) - (lambda / 2) * sum of the
squared penalised weights (a Gaussian prior; lambda = 0 is maximum likelihood).
A Laplace prior takes lambda * sum of the absolute weights off instead, which
makes weights that earn less than that exactly 0.

Scale.  The input is first reduced to counts per distinct (level, features),
whose size is bounded by the distinct feature values rather than the rows.
Each Newton iteration is then one aggregate that returns the log-likelihood,
gradient and Hessian of every model being fitted - several models (links,
priors, cross-validation folds) share the same pass - and the Spark driver solves a
system as wide as the parameter list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgrove.functions import links

PROB_FLOOR = 1e-300


@dataclass(frozen=True)
class ModelSpec:
    """One model to fit: link, prior strength, cut points and training rows."""

    key: str
    link: str = "log"
    ridge: float = 0.0
    lasso: float = 0.0
    free_cuts: bool = False
    intercept: bool = True
    exclude_fold: int | None = None  # rows of this fold are held out


@dataclass
class Fit:
    spec: ModelSpec
    names: list[str]
    theta: np.ndarray
    loglik: float
    gradient: np.ndarray
    iterations: int
    converged: bool = False
    extra: dict = field(default_factory=dict)


def compress(df: DataFrame, features: list[str], extra_keys: list[str] | None = None) -> DataFrame:
    """Counts ``n`` per distinct (extra keys, level, features)."""
    keys = (extra_keys or []) + ["level"] + features
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("n"))


def _param_names(spec: ModelSpec, features: list[str], n_levels: int) -> list[str]:
    names = (["intercept"] if spec.intercept else []) + list(features)
    if spec.free_cuts:
        names += [f"cut_{k}" for k in range(1, n_levels)]
    return names


def _by_link(spec_link: Column, build, used: list[str]) -> Column:
    if len(used) == 1:
        return build(used[0])
    expr = None
    for name in used:
        v = build(name)
        expr = F.when(spec_link == F.lit(name), v) if expr is None else expr.when(spec_link == F.lit(name), v)
    return expr


def sums(
    data: DataFrame,
    features: list[str],
    n_levels: int,
    specs: list[ModelSpec],
    thetas: dict[str, np.ndarray],
    only_fold: bool = False,
    n_categories: int = 0,
) -> dict[str, dict]:
    """One pass: log-likelihood, gradient and Hessian entries per model.

    With ``n_categories`` the rows carry a ``category`` 1..n (0 for none), and
    every category has a weight after those of the features.  Two categories
    never meet in a row, so sums per category give all their Hessian entries.

    With ``only_fold`` each model sees just its ``exclude_fold`` rows (its
    held-out part) instead of all other rows.
    """
    nf = len(features)
    r = n_levels
    n_cuts = r - 1
    # per-model parameter arrays and settings as literal maps (bounded by the model count)
    spark = data.sparkSession
    # parameters enter as data (not literals) so generated code is reused across steps, and as
    # an Arrow table, which the JVM reads itself: a list of rows would start Python workers each step
    weights = [[float(v) for v in thetas[s.key]] for s in specs]
    if n_categories:  # category 0 reads a weight of zero, placed before those of the others
        weights = [w[: len(features) + 1] + [0.0] + w[len(features) + 1 :] for w in weights]
    theta_df = spark.createDataFrame(
        pa.table({"model": [s.key for s in specs], "_theta": pa.array(weights, pa.list_(pa.float64()))})
    )
    link_map = F.create_map(*[x for s in specs for x in (F.lit(s.key), F.lit(s.link))])
    fold_map = F.create_map(*[x for s in specs for x in (F.lit(s.key), F.lit(-1 if s.exclude_fold is None else s.exclude_fold))])
    rows = data.select("*", F.explode(F.array(*[F.lit(s.key) for s in specs])).alias("model"))
    if "fold" in data.columns:
        held = fold_map[F.col("model")]
        rows = rows.where(F.col("fold") == held) if only_fold else rows.where(F.col("fold") != held)
    rows = rows.join(F.broadcast(theta_df), "model").withColumn("_link", link_map[F.col("model")])
    # every model in one batch shares the intercept / cut layout
    proto = specs[0]
    off = 1 if proto.intercept else 0
    xs = ([F.lit(1.0)] if proto.intercept else []) + [F.col(f).cast("double") for f in features]
    chi = None
    for j, x in enumerate(xs):
        term = F.element_at("_theta", j + 1) * x
        chi = term if chi is None else chi + term
    if n_categories:
        chi = chi + F.element_at("_theta", F.col("category") + len(xs) + 1)
    level = F.col("level")
    if proto.free_cuts:
        base = off + nf
        cut_arr = F.slice("_theta", base + 1, n_cuts)
        upper_cut = F.element_at(cut_arr, F.least(level, F.lit(max(n_cuts, 1))))
        lower_cut = F.element_at(cut_arr, F.greatest(level - 1, F.lit(1)))
    else:
        upper_cut = level.cast("double") + F.lit(0.5)
        lower_cut = level.cast("double") - F.lit(0.5)
    staged = rows.withColumn("_chi", chi).withColumns(
        {
            "_U": F.when(level < r, upper_cut + F.col("_chi")),
            "_L": F.when(level > 1, lower_cut + F.col("_chi")),
        }
    )
    lk = F.col("_link")
    used = sorted({s.link for s in specs})
    staged = staged.withColumns(
        {
            "_P": _by_link(lk, lambda name: links.interval_probability(name, F.col("_L"), F.col("_U")), used),
            "_fU": _by_link(lk, lambda name: links.bounded_density(name, F.col("_U")), used),
            "_fL": _by_link(lk, lambda name: links.bounded_density(name, F.col("_L")), used),
            "_dU": _by_link(lk, lambda name: links.bounded_density_slope(name, F.col("_U")), used),
            "_dL": _by_link(lk, lambda name: links.bounded_density_slope(name, F.col("_L")), used),
        }
    )
    p = F.greatest(F.col("_P"), F.lit(PROB_FLOOR))
    staged = staged.withColumns(
        {
            "_ll": F.log(p),
            "_a": F.col("_fU") / p,
            "_b": -F.col("_fL") / p,
            "_cU": F.col("_dU") / p,
            "_cL": -F.col("_dL") / p,
        }
    )
    staged = staged.withColumn("_g", F.col("_a") + F.col("_b"))
    n = F.col("n")
    g, a, b, cU, cL = (F.col(c) for c in ("_g", "_a", "_b", "_cU", "_cL"))
    h_cc = cU + cL - g * g
    h_cu = cU - a * g
    h_cl = cL - b * g
    h_uu = cU - a * a
    h_ll = cL - b * b
    h_ul = -a * b
    n_w = off + nf
    n_params = n_w + (n_cuts if proto.free_cuts else 0)
    aggs = [F.sum(n * F.col("_ll")).alias("ll"), F.sum(n).alias("rows")]
    for j in range(n_w):
        aggs.append(F.sum(n * g * xs[j]).alias(f"g{j}"))
    if proto.free_cuts:
        for k in range(1, n_cuts + 1):
            is_u = F.when(level == k, 1.0).otherwise(0.0)
            is_l = F.when(level == k + 1, 1.0).otherwise(0.0)
            aggs.append(F.sum(n * (a * is_u + b * is_l)).alias(f"g{n_w + k - 1}"))
    for j in range(n_w):
        for l in range(j, n_w):
            aggs.append(F.sum(n * h_cc * xs[j] * xs[l]).alias(f"h{j}_{l}"))
    if proto.free_cuts:
        for j in range(n_w):
            for k in range(1, n_cuts + 1):
                is_u = F.when(level == k, 1.0).otherwise(0.0)
                is_l = F.when(level == k + 1, 1.0).otherwise(0.0)
                aggs.append(F.sum(n * xs[j] * (h_cu * is_u + h_cl * is_l)).alias(f"h{j}_{n_w + k - 1}"))
        for k in range(1, n_cuts + 1):
            is_u = F.when(level == k, 1.0).otherwise(0.0)
            is_l = F.when(level == k + 1, 1.0).otherwise(0.0)
            aggs.append(F.sum(n * (h_uu * is_u + h_ll * is_l)).alias(f"h{n_w + k - 1}_{n_w + k - 1}"))
            if k < n_cuts:
                is_mid = F.when(level == k + 1, 1.0).otherwise(0.0)
                aggs.append(F.sum(n * h_ul * is_mid).alias(f"h{n_w + k - 1}_{n_w + k}"))
    result = {}
    if n_categories:
        for row in staged.groupBy("model", "category").agg(*aggs).collect():
            total = result.setdefault(
                row["model"], {"ll": 0.0, "rows": 0.0, "grad": np.zeros(n_w + n_categories), "hess": np.zeros([n_w + n_categories] * 2)}
            )
            total["ll"] += row["ll"]
            total["rows"] += row["rows"]
            grad = np.array([row[f"g{j}"] for j in range(n_w)])
            hess = np.array([[row[f"h{min(j, l)}_{max(j, l)}"] for l in range(n_w)] for j in range(n_w)])
            total["grad"][:n_w] += grad
            total["hess"][:n_w, :n_w] += hess
            if row["category"]:  # an indicator equals the intercept's 1 on its own rows
                at = n_w + row["category"] - 1
                total["grad"][at] = grad[0]
                total["hess"][at, :n_w] = total["hess"][:n_w, at] = hess[0]
                total["hess"][at, at] = hess[0, 0]
        return result
    for row in staged.groupBy("model").agg(*aggs).collect():
        d = row.asDict()
        grad = np.array([d.get(f"g{j}") or 0.0 for j in range(n_params)])
        hess = np.zeros((n_params, n_params))
        for key, val in d.items():
            if key.startswith("h"):
                j, l = (int(t) for t in key[1:].split("_"))
                hess[j, l] = hess[l, j] = val or 0.0
        result[row["model"]] = {"ll": d["ll"] or 0.0, "grad": grad, "hess": hess, "rows": d["rows"]}
    return result


def _penalty(spec: ModelSpec, theta: np.ndarray, nf: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Value of both priors' penalties; gradient and Hessian of the Gaussian one."""
    k = len(theta)
    mask = np.zeros(k)
    off = 1 if spec.intercept else 0
    mask[off:off + nf] = 1.0
    lam = spec.ridge
    value = -0.5 * lam * float(np.sum(mask * theta * theta)) - spec.lasso * float(np.sum(mask * np.abs(theta)))
    return value, -lam * mask * theta, -lam * np.diag(mask)


def _sparse_direction(spec: ModelSpec, theta: np.ndarray, grad: np.ndarray, hess: np.ndarray, nf: int) -> np.ndarray:
    """Step to the maximum of the quadratic model minus ``lasso`` times the absolute feature weights.

    Turns of single coordinates find which weights stay and their signs; the
    rest of the way is one linear system, taken as soon as its solution is optimal.
    """
    off = 1 if spec.intercept else 0
    curvature = -hess
    target = grad + curvature @ theta
    penalty = np.zeros(len(theta))
    penalty[off : off + nf] = spec.lasso
    w = theta.copy()
    for turn in range(1, 10_001):
        for j in np.flatnonzero(np.diag(curvature) > 0):
            rest = target[j] - curvature[j] @ w + curvature[j, j] * w[j]
            w[j] = math.copysign(max(abs(rest) - penalty[j], 0.0), rest) / curvature[j, j]
        if turn % 10:
            continue
        kept = (w != 0) | (penalty == 0)
        exact = np.zeros(len(w))
        try:
            exact[kept] = np.linalg.solve(curvature[np.ix_(kept, kept)], (target - penalty * np.sign(w))[kept])
        except np.linalg.LinAlgError:
            continue
        slope = np.abs(target - curvature @ exact)
        if np.all((exact * w > 0) | ~kept | (penalty == 0)) and np.all(slope[~kept] <= penalty[~kept]):
            return exact - theta
    return w - theta


def _ordered(theta: np.ndarray, spec: ModelSpec, nf: int) -> bool:
    if not spec.free_cuts:
        return True
    off = (1 if spec.intercept else 0) + nf
    cuts = theta[off:]
    return bool(np.all(np.diff(cuts) > 0))


def initial_theta(spec: ModelSpec, nf: int, n_levels: int, level_counts: dict[int, float]) -> np.ndarray:
    theta = np.zeros((1 if spec.intercept else 0) + nf + (n_levels - 1 if spec.free_cuts else 0))
    if spec.free_cuts:
        total = sum(level_counts.values())
        cum = 0.0
        off = (1 if spec.intercept else 0) + nf
        for k in range(1, n_levels):
            cum += level_counts.get(k, 0.0)
            share = min(max(cum / total, 1e-6), 1 - 1e-6)
            theta[off + k - 1] = math.log(share / (1 - share))
    return theta


def fit_models(
    data: DataFrame,
    features: list[str],
    n_levels: int,
    specs: list[ModelSpec],
    *,
    max_iter: int = 50,
    tol: float = 1e-9,
    n_categories: int = 0,
) -> dict[str, Fit]:
    """Fit every model in ``specs`` (sharing intercept and cut layout) by Newton steps.

    ``data`` holds ``level``, ``n`` (row counts), the feature columns and,
    when specs hold folds out, ``fold``.  Each step is halved until the
    penalised log-likelihood does not fall and free cut points stay ordered.
    ``n_categories`` adds one weight per value 1..n of a column ``category``; it
    needs an intercept and fixed cut points.
    """
    if n_categories and (specs[0].free_cuts or not specs[0].intercept):
        raise ValueError("categories need an intercept and fixed cut points")
    nf = len(features) + n_categories
    level_counts = {r["level"]: r["c"] for r in data.groupBy("level").agg(F.sum("n").alias("c")).collect()}
    if specs[0].free_cuts:
        missing = [k for k in range(1, n_levels + 1) if level_counts.get(k, 0) == 0]
        if missing:
            raise ValueError(f"levels without ratings cannot have free cut points: {missing}")
    theta = {s.key: initial_theta(s, nf, n_levels, level_counts) for s in specs}
    step = {s.key: 1.0 for s in specs}
    fits: dict[str, Fit] = {}
    current = sums(data, features, n_levels, specs, theta, n_categories=n_categories)
    active = {s.key: s for s in specs}
    categories = [f"category_{k}" for k in range(1, n_categories + 1)]
    names = {s.key: _param_names(s, [*features, *categories], n_levels) for s in specs}
    it = 0
    while active and it < max_iter:
        it += 1
        proposals = {}
        for key, s in active.items():
            c = current[key]
            pv, pg, ph = _penalty(s, theta[key], nf)
            grad = c["grad"] + pg
            hess = c["hess"] + ph
            try:
                direction = _sparse_direction(s, theta[key], grad, hess, nf) if s.lasso else np.linalg.solve(hess, -grad)
            except np.linalg.LinAlgError:
                direction = grad * 1e-3
            if not s.lasso and grad @ direction < 0:  # not an ascent direction: fall back to the gradient
                direction = grad / max(1.0, np.abs(grad).max())
            t = 1.0
            cand = theta[key] + t * direction
            while not _ordered(cand, s, nf) and t > 1e-10:
                t /= 2
                cand = theta[key] + t * direction
            proposals[key] = (cand, direction, t, c["ll"] + pv, grad)
        for _ in range(40):
            specs_now = [active[k] for k in proposals]
            trial = sums(data, features, n_levels, specs_now, {k: v[0] for k, v in proposals.items()}, n_categories=n_categories)
            retry = {}
            for key, (cand, direction, t, old_obj, grad) in proposals.items():
                s = active[key]
                pv, _, _ = _penalty(s, cand, nf)
                new_obj = trial[key]["ll"] + pv
                if new_obj >= old_obj - 1e-12 * max(1.0, abs(old_obj)) or t < 1e-10:
                    theta[key] = cand
                    current[key] = trial[key]
                    step[key] = t
                    conv = np.max(np.abs(t * direction)) < tol * 10 or abs(new_obj - old_obj) < tol * max(1.0, abs(old_obj))
                    if conv:
                        _, pg2, _ = _penalty(s, cand, nf)
                        fits[key] = Fit(s, names[key], cand, trial[key]["ll"], trial[key]["grad"] + pg2, it, True)
                else:
                    retry[key] = (theta[key] + t / 2 * direction, direction, t / 2, old_obj, grad)
            if not retry:
                break
            proposals = retry
        for key in list(active):
            if key in fits:
                del active[key]
    if active:
        raise RuntimeError(f"no convergence within {max_iter} steps: {sorted(map(str, active))}")
    return fits


def heldout_loglik(data: DataFrame, features: list[str], n_levels: int, fits: dict[str, Fit]) -> dict[str, dict]:
    """Summed ln P and row count on each model's held-out fold, in one pass."""
    specs = [f.spec for f in fits.values()]
    res = sums(data, features, n_levels, specs, {k: f.theta for k, f in fits.items()}, only_fold=True)
    return {k: {"ll": v["ll"], "rows": v["rows"]} for k, v in res.items()}
