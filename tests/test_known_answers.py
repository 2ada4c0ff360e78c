"""Known answers: balance-scale impurities, binning edges, link probabilities."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from ordgrove.functions import binning, links
from ordgrove.functions.stats_dist import f_sf, t_two_sided
from ordgrove.operators import ordinal, prepare, stats

BALANCE = ["left_weight", "left_distance", "right_weight", "right_distance"]


def balance_grid(spark):
    """The full balance-scale grid {1..5}^4 with its rule-derived labels."""
    rows = []
    for i, (lw, ld, rw, rd) in enumerate(itertools.product(range(1, 6), repeat=4)):
        left, right = lw * ld, rw * rd
        label = "L" if left > right else ("R" if left < right else "B")
        rows.append((i, label, str(lw), str(ld), str(rw), str(rd)))
    return spark.createDataFrame(rows, "row_id long, label string, " + ", ".join(f"{c} string" for c in BALANCE))


def test_balance_impurities(spark):
    grid = balance_grid(spark)
    scores = stats.feature_scores(stats.cells(grid, BALANCE)).collect()
    assert len(scores) == 4
    for r in scores:
        assert r["label_entropy"] == pytest.approx(1.318116246, abs=1e-9)
        assert r["label_gini"] == pytest.approx(0.569180160, abs=1e-9)
        assert r["gain"] == pytest.approx(0.135354316, abs=1e-9)
        assert r["split_gini"] == pytest.approx(0.488704000, abs=1e-9)
    best = stats.best_feature(stats.feature_scores(stats.cells(grid, BALANCE)).withColumn("k", F.lit(1)), ["k"], "gain")
    assert best.collect()[0]["feature"] == "right_distance"


def test_bin_edges_known_answers(spark):
    edges = binning.edge_values(0.0, 9.0, 10)
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (8.5,), (9.0,), (None,)], "x double")
    got = [r[0] for r in df.select(binning.bin_index(F.col("x"), edges)).collect()]
    assert got == [0, 1, 2, 9, 10, None]
    edges = binning.edge_values(0.0, 0.1, 11)
    df = spark.createDataFrame([(0.03,), (0.06,), (0.09,)], "x double")
    assert [r[0] for r in df.select(binning.bin_index(F.col("x"), edges)).collect()] == [4, 7, 10]


def test_constant_column_gets_its_own_bin(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    bins = binning.fit_edges(df, ["x"], 10).collect()[0]
    assert bins["edges"] == [5.0] * 10 and bins["n_null"] == 1
    got = [r[0] for r in df.select(binning.bin_index(F.col("x"), bins["edges"])).collect()]
    assert got == [10, 10, None]


def test_rating_rescale_boundaries(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(range(0, 101))], "rating_id long, rating int")
    lv = {r["rating"]: r["level"] for r in prepare.with_levels(df).collect()}
    bounds = [(0, 11, 1), (12, 30, 2), (31, 51, 3), (52, 70, 4), (71, 91, 5), (92, 100, 6)]
    for lo, hi, level in bounds:
        assert all(lv[r] == level for r in range(lo, hi + 1))


LINK_TABLE = {
    "norm": ([0.096800, 0.285288, 0.375948, 0.197398, 0.044565], -0.183892),
    "log": ([0.214165, 0.211392, 0.242630, 0.177347, 0.154465], -0.093745),
    "gumbel": ([0.025494, 0.233782, 0.349328, 0.224426, 0.166968], -0.136727),
    "r_gumbel": ([0.238551, 0.284726, 0.343237, 0.129292, 0.004195], -0.245767),
}


@pytest.mark.parametrize("link", list(LINK_TABLE))
def test_link_probabilities(spark, link):
    df = spark.createDataFrame([(i, lv, 5, -2.8) for i, lv in enumerate(range(1, 6))], "rating_id long, level int, n_levels int, chi double")
    out = ordinal.with_score_q(ordinal.with_level_probability(df, link), link).orderBy("level").collect()
    probs, q3 = LINK_TABLE[link]
    assert [round(r["p"], 6) for r in out] == pytest.approx(probs, abs=2e-6)
    assert sum(r["p"] for r in out) == pytest.approx(1.0, abs=1e-12)
    assert out[2]["q"] == pytest.approx(q3, abs=2e-6)


def test_prediction_ignores_the_link(spark):
    df = spark.createDataFrame([(-2.8,), (-2.5,), (-40.0,), (40.0,)], "chi double")
    got = [r[0] for r in df.select(ordinal.predict_level(F.col("chi"), F.lit(5))).collect()]
    assert got == [3, 2, 5, 1]


def test_normal_cdf_matches_erfc(spark):
    xs = [x / 4 for x in range(-60, 61)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select("x", links.cdf("norm", F.col("x")).alias("c")).collect()
    for r in rows:
        exact = 0.5 * math.erfc(-r["x"] / math.sqrt(2))
        # relative error is about 1e-14 near the centre and stays below 1e-8 in the tails
        assert r["c"] == pytest.approx(exact, rel=1e-12 if abs(r["x"]) < 3 else 1e-8, abs=1e-300)


@pytest.mark.parametrize("link", list(LINK_TABLE))
def test_q_matches_finite_differences(spark, link):
    h = 1e-6
    rows = []
    for i, (lv, chi) in enumerate([(1, -1.3), (3, 0.4), (5, 2.2), (2, -3.0)]):
        for k, c in enumerate((chi - h, chi, chi + h)):
            rows.append((i * 3 + k, lv, 5, c, i, k))
    df = spark.createDataFrame(rows, "rating_id long, level int, n_levels int, chi double, g int, k int")
    out = ordinal.with_score_q(ordinal.with_log_probability(df, link), link).collect()
    by = {(r["g"], r["k"]): r for r in out}
    for g in range(4):
        fd = (by[(g, 2)]["log_p"] - by[(g, 0)]["log_p"]) / (2 * h)
        assert by[(g, 1)]["q"] == pytest.approx(fd, rel=1e-5, abs=1e-7)


def test_student_and_fisher_tails():
    assert t_two_sided(2.0, 10) == pytest.approx(0.0733880347707, rel=1e-9)
    assert f_sf(4.0, 1, 10) == pytest.approx(t_two_sided(2.0, 10), rel=1e-12)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)
