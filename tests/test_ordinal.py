"""Ordinal models: training raises the likelihood; fitted models satisfy their laws."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ordgrove.functions.links import LINKS
from ordgrove.operators import cumulative, ordinal, prepare
from ordgrove.plans import linear
from ordgrove.sources.tables import read_table


def _levels(spark, folder):
    return prepare.rating_levels(read_table(spark, folder, "song_ratings"))


def _loglik(levels, params, link="norm"):
    users, artists, glob = ordinal.params_as_tables(params)
    s = ordinal.with_params(levels, users, artists, glob).withColumn("chi", ordinal.chi())
    return ordinal.with_log_probability(s, link).agg(F.sum("log_p")).collect()[0][0]


def test_training_does_not_lower_the_likelihood(spark, sf_small):
    levels = _levels(spark, sf_small).select("rating_id", "user_id", "artist_id", "level", "n_levels")
    start = ordinal.init_params(levels, 2, seed=3)
    trained = ordinal.train(levels, ordinal.SgdConfig(), seed=3, rounds=2).params
    assert _loglik(levels, trained) >= _loglik(levels, start)


def test_init_factors_spread(spark, sf_small):
    params = ordinal.init_params(_levels(spark, sf_small), 2, seed=7)
    vals = [v for r in params.collect() for v in (r["factors"] or []) + [r["bias"]]]
    m = len(vals)
    assert abs(np.mean(vals)) < 5 * 0.1 / np.sqrt(m)
    assert abs(np.std(vals) - 0.1) < 0.01
    assert params.where(F.col("entity") == "global").count() == 1


def test_linear_fit_has_zero_gradient_and_prior_shrinks(spark, sf_small):
    comp, r = linear._compressed(spark, sf_small)
    fits = cumulative.fit_models(
        comp, linear.FEATURES, r,
        [cumulative.ModelSpec("ml", link="log"), cumulative.ModelSpec("map1", link="log", ridge=1.0),
         cumulative.ModelSpec("map10", link="log", ridge=10.0)],
    )
    assert np.max(np.abs(fits["ml"].gradient)) < 1e-4
    norms = [float(np.sum(fits[k].theta[1:] ** 2)) for k in ("ml", "map1", "map10")]
    assert norms[0] >= norms[1] >= norms[2]


def test_free_cut_points_increase(spark, sf_small):
    out = {r["name"]: r["value"] for r in linear.fit_thresholds(spark, sf_small).collect()}
    cuts = [out[f"cut_{k}"] for k in range(1, len(out) - 1)]
    assert all(b > a for a, b in zip(cuts, cuts[1:]))


def test_select_model_chooses_the_best_score(spark, sf_small):
    rows = linear.select_model(spark, sf_small).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(rows) == 12 and len(chosen) == 1
    assert chosen[0]["score"] == max(r["score"] for r in rows)


def test_shards_that_move_side_by_side_do_not_mix():
    draw = np.random.default_rng(4)
    n = 120
    rows = pd.DataFrame({
        "shard": np.sort(draw.integers(0, 5, n)), "_order": draw.random(n), "rating_id": np.arange(n), "user_id": draw.integers(0, 6, n),
        "artist_id": draw.integers(0, 4, n), "level": draw.integers(1, 6, n), "n_levels": 5, "g": 0.1, "w0": 0.2, "x0": draw.random(n),
    })
    for column, key in (("u0", "user_id"), ("u1", "user_id"), ("a", "user_id"), ("v0", "artist_id"), ("v1", "artist_id"), ("b", "artist_id")):
        rows[column] = draw.normal(0, 0.3, 6)[rows[key]]
    for link in LINKS:
        run = ordinal.shard_sgd(ordinal.SgdConfig(link=link, epochs=3, n_features=1))
        together = run(rows).set_index(["shard", "entity", "entity_id"])["d_bias"]
        alone = pd.concat([run(part) for _, part in rows.groupby("shard")]).set_index(["shard", "entity", "entity_id"])["d_bias"]
        assert np.allclose(together.sort_index(), alone.sort_index(), atol=1e-12)
        one = rows.head(1)
        c = sum(one[["a", "b", "g"]].iloc[0]) + one.u0[0] * one.v0[0] + one.u1[0] * one.v1[0] + one.w0[0] * one.x0[0]
        slope = ordinal.score_slopes(link, one.level.to_numpy(), one.n_levels.to_numpy(), np.array([c]))[0]
        moved = ordinal.shard_sgd(ordinal.SgdConfig(link=link, epochs=1, n_features=1))(one)
        assert np.allclose(moved["d_bias"], [0.05 * slope] * 3 + [0.05 * slope * one.x0[0]])


def test_start_values_need_no_join(spark, sf_small):
    levels = _levels(spark, sf_small).select("rating_id", "user_id", "artist_id")
    params = ordinal.params_as_tables(ordinal.init_params(levels, 2, seed=3))
    columns = ["rating_id", "u", "a", "v", "b", "g"]
    joined = ordinal.with_params(levels, *params).select(columns)
    started = ordinal.with_start(levels, 2, seed=3).select(columns)
    assert "Join" not in ordinal.with_start(spark.range(1).selectExpr("id AS user_id", "id AS artist_id"), 2, 3)._jdf.queryExecution().executedPlan().toString()
    assert sorted(started.collect()) == sorted(joined.collect())


def test_predicted_level_counts_the_cut_points_passed(spark):
    scores = [-9.0, -3.5, -3.4999, -2.5000001, -2.5, -1.5, -1.4999, 0.0, 7.0, float("-inf"), float("inf")]
    rows = spark.createDataFrame([(c, r) for c in scores for r in (1, 2, 4)], "chi double, r int")
    for row in rows.select("chi", "r", ordinal.predict_level(F.col("chi"), F.col("r")).alias("level")).collect():
        assert row.level == 1 + sum(k + 0.5 < -row.chi for k in range(1, row.r))
    undefined = spark.createDataFrame([(None,), (float("nan"),)], "chi double").select(ordinal.predict_level(F.col("chi"), F.lit(4)))
    assert [r[0] for r in undefined.collect()] == [1, 4]
