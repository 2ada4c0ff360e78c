"""Recommendations and sparse fits against plain calculations on rows made up for the test."""

import random

import numpy as np

from ordgrove.operators import cumulative
from ordgrove.operators.recommend import best_artists


def test_recommendations_equal_a_full_sort(spark):
    rng = random.Random(3)
    users = [(u, None if u == 0 else [rng.choice([-1.0, 0.5]), 1.0], 0.25) for u in range(12)]
    artists = [(a, None if a % 7 == 0 else [1.0, rng.choice([0.0, 0.5])], rng.choice([0.0, 0.5])) for a in range(30)]
    rated = {(u, a) for u in range(12) for a in range(30) if rng.random() < 0.3} | {(5, a) for a in range(27)}
    got = best_artists(
        spark.createDataFrame(users, "user_id long, u array<double>, a double"),
        spark.createDataFrame(artists, "artist_id long, v array<double>, b double"),
        spark.createDataFrame([(0.5,)], "g double"),
        spark.createDataFrame(sorted(rated), "user_id long, artist_id long"),
        4,
    )
    expected = []
    for u, p, bias in users:
        scores = [(sum(x * y for x, y in zip(p or [0, 0], q or [0, 0])) + bias + b + 0.5, a) for a, q, b in artists if (u, a) not in rated]
        expected += [(u, i, a, -chi) for i, (chi, a) in enumerate(sorted(scores)[:4], 1)]
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_sparse_step_is_optimal():
    rng = np.random.default_rng(0)
    x = np.column_stack([np.ones(400), rng.normal(size=(400, 5))])
    hess, grad = -(x.T @ x), x.T @ (2 + x[:, 1] + 0.01 * rng.normal(size=400))
    step = cumulative._sparse_direction(cumulative.ModelSpec("m", lasso=20.0), np.zeros(6), grad, hess, 5)
    slope = grad + hess @ step
    assert abs(slope[0]) < 1e-8 and step[1] > 0 and np.all(step[2:] == 0)
    assert np.all(np.abs(slope[1:]) <= 20 + 1e-8)
