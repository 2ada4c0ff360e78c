"""Wald tests, re-ratings and similar artists against independent calculations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordgrove.operators.wald import wald_tests
from ordgrove.plans.taste import nearest_points, rerating_agreement


def log_likelihood(w, x, level, top):
    chi = w[0] + x @ w[1:]
    cdf = lambda z: 1 / (1 + np.exp(-z))
    upper = np.where(level < top, cdf(level + 0.5 + chi), 1.0)
    return np.log(upper - np.where(level > 1, cdf(level - 0.5 + chi), 0.0))


def test_standard_errors_match_numeric_derivatives(spark):
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.random(400), rng.integers(0, 2, 400)])
    level = np.clip(np.rint(2.5 + x[:, 0] + rng.standard_normal(400)), 1, 4).astype(int)
    user = rng.integers(0, 60, 400)
    rows = spark.createDataFrame([(int(u), int(r), 4, float(a), int(b)) for u, r, (a, b) in zip(user, level, x)], "user_id int, level int, n_levels int, a double, b int")
    found = wald_tests(rows, ["a", "b"], 4, "user_id")
    w, h = np.array([t[1] for t in found]), 1e-4
    near = np.eye(3) * h

    def total(w):
        return log_likelihood(w, x, level, 4).sum()

    curve = np.array([[(total(w + a + b) - total(w + a - b) - total(w - a + b) + total(w - a - b)) / (4 * h * h) for b in near] for a in near])
    slopes = np.array([(log_likelihood(w + a, x, level, 4) - log_likelihood(w - a, x, level, 4)) / (2 * h) for a in near]).T
    per_user = np.array([slopes[user == u].sum(axis=0) for u in range(60)])
    inverse = np.linalg.inv(-curve)
    assert [t[2] for t in found] == pytest.approx(np.sqrt(np.diag(inverse)), rel=1e-4)
    assert [t[5] for t in found] == pytest.approx(np.sqrt(np.diag(inverse @ per_user.T @ per_user @ inverse)), rel=1e-4)
    with pytest.raises((ValueError, RuntimeError)):
        wald_tests(rows.withColumn("b", F.col("a")), ["a", "b"], 4, "user_id")


def test_nearest_points_in_blocks(spark):
    rng = np.random.default_rng(4)
    at = np.round(rng.random((60, 2)), 1)
    points = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(at)], "id bigint, at array<double>")
    found = {(r.id, r.position): (r.other, r.distance) for r in nearest_points(points, 5, block=13).collect()}
    for i in range(60):
        near = sorted((round(float(np.hypot(*(p - at[i]))), 9), j) for j, p in enumerate(at) if j != i)[:5]
        assert [found[i, k + 1] for k in range(5)] == [(j, pytest.approx(d)) for d, j in near]


def test_reratings_are_paired_in_order(spark, tmp_path):
    rows = [(1, 1, 1, 10, 1), (2, 1, 1, 50, 2), (3, 1, 1, 50, 3), (3, 1, 1, 50, 3), (4, 1, 2, 90, 1), (5, 2, 1, None, 1), (6, 2, 1, 100, 2)]
    table = spark.createDataFrame(rows, "rating_id bigint, user_id bigint, artist_id bigint, rating int, t int")
    table.select("*", F.timestamp_seconds("t").alias("rated_at"), F.timestamp_seconds("t").alias("received_at"), F.lit("web").alias("platform"), F.lit(None).cast("string").alias("review")).write.parquet(f"{tmp_path}/song_ratings.parquet")
    cells = {(r.level_before, r.level_after): (r.n, r.share) for r in rerating_agreement(spark, str(tmp_path)).collect()}
    assert len(cells) == 36 and {k: v for k, v in cells.items() if v[0]} == {(1, 3): (1, 1.0), (3, 3): (1, 1.0)}
    assert cells[2, 2] == (0, None)
