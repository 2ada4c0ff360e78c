"""Ordinal schemes against numeric derivatives and known laws."""

import math

import numpy as np
import pytest

from ordgrove.operators import schemes


def normal_cdf(x):
    return 0.5 * np.vectorize(math.erfc)(-x / math.sqrt(2))


@pytest.mark.parametrize("link", [schemes.logistic, normal_cdf])
@pytest.mark.parametrize("scheme", schemes.SCHEMES)
def test_probabilities_sum_to_one_and_derivatives_match(scheme, link):
    eta, h = np.array([[-1.3, -0.2, 0.9], [0.1, 0.4, 2.5]]), 1e-4

    def at(eta, r):
        return schemes.log_probabilities(scheme, link, eta, np.full(len(eta), r))

    assert sum(np.exp(at(eta, r)[0]) for r in range(1, 5)) == pytest.approx([1, 1])
    for r in range(1, 5):
        _, first, second = at(eta, r)
        for k, change in enumerate(np.eye(3) * h):
            up, down = at(eta + change, r), at(eta - change, r)
            assert first[:, k] == pytest.approx((up[0] - down[0]) / (2 * h), abs=1e-6)
            assert second[:, k] == pytest.approx((up[1] - down[1]) / (2 * h), abs=1e-6, rel=1e-6)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    chi = rng.standard_normal(900)
    # made for the test: levels drawn from a sequential model with w = -0.8
    level = np.ones(900, dtype=int)
    for k, cut in enumerate((-1.0, -0.3, 0.5), start=1):
        level[(level == k) & (rng.random(900) > schemes.logistic(cut - 0.8 * chi))] += 1
    data = [(int(r), float(x), bool(i % 3)) for i, (r, x) in enumerate(zip(level, chi))]
    return spark.createDataFrame(data, "level int, chi double, train boolean").repartition(3).cache()


@pytest.mark.parametrize("link", [schemes.logistic, normal_cdf])
def test_fits_are_at_the_maximum(rows, link):
    models = [schemes.Model(s, part) for s in schemes.SCHEMES for part in (None, True)]
    fits = schemes.fit(rows, models, 4, link)
    found = schemes.sums(rows, {m: theta for m, (theta, _) in fits.items()}, link)
    for m, (theta, loglik) in fits.items():
        assert found[m].n == (900 if m.train is None else 600)
        assert found[m].loglik == pytest.approx(loglik, abs=1e-8)
        assert np.abs(found[m].gradient).max() < 1e-6 and np.linalg.eigvalsh(found[m].hessian).max() < 0
    if link is schemes.logistic:
        assert fits[schemes.Model("sequential")][0] == pytest.approx([-1.0, -0.3, 0.5, -0.8], abs=0.3)


def test_levels_without_rows_are_refused(rows):
    for n_levels in (1, 5):
        with pytest.raises(ValueError):
            schemes.fit(rows.where(f"level <= {n_levels}"), [schemes.Model("cumulative")], n_levels)
