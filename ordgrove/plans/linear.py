"""Ordinal and baseline regressions of rating level on artist features.

Features are the artist's popularity and whether the rating carries a
review.  All fits first reduce the ratings to counts per distinct (level,
popularity, has_review), so the iterative work does not grow with the number
of ratings.
"""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.functions.hashing import uniform
from ordgrove.functions.links import LINKS
from ordgrove.functions.stats_dist import f_sf, t_two_sided
from ordgrove.operators import cumulative, prepare, wald
from ordgrove.session import new_table_path, write_table
from ordgrove.sources.tables import read_table

FEATURES = ["popularity", "has_review"]
SEED = 42


def _levels_with_features(spark: SparkSession, folder: str) -> DataFrame:
    levels = prepare.rating_levels(read_table(spark, folder, "song_ratings"))
    return prepare.with_artist_features(levels, read_table(spark, folder, "artists"))


def _compressed(spark: SparkSession, folder: str, folds: int | None = None, seed: int = SEED):
    df = _levels_with_features(spark, folder)
    extra = []
    if folds:
        df = df.withColumn("fold", F.least(F.floor(uniform(seed, "cv-fold", "rating_id") * folds), F.lit(folds - 1)).cast("int"))
        extra = ["fold"]
    comp = cumulative.compress(df, FEATURES, extra).cache()
    n_levels = df.agg(F.max("n_levels")).collect()[0][0]
    return comp, n_levels


def _weights_frame(spark: SparkSession, fit: cumulative.Fit, value_col: str = "weight") -> DataFrame:
    rows = [(n, float(v)) for n, v in zip(fit.names, fit.theta)]
    return spark.createDataFrame(rows, f"name string, {value_col} double")


def fit_ordinal_linear(spark: SparkSession, folder: str, link: str = "log") -> DataFrame:
    """Maximum-likelihood cumulative-link model with an intercept and fixed cuts."""
    comp, r = _compressed(spark, folder)
    fit = cumulative.fit_models(comp, FEATURES, r, [cumulative.ModelSpec("m", link=link)])["m"]
    comp.unpersist()
    return _weights_frame(spark, fit)


def fit_ordinal_map(spark: SparkSession, folder: str, strength: float = 1.0, link: str = "log") -> DataFrame:
    """MAP fit with a Gaussian prior of strength lambda on the feature weights."""
    comp, r = _compressed(spark, folder)
    fit = cumulative.fit_models(comp, FEATURES, r, [cumulative.ModelSpec("m", link=link, ridge=strength)])["m"]
    comp.unpersist()
    return _weights_frame(spark, fit)


def fit_ordinal_lasso(spark: SparkSession, folder: str, strengths: tuple[float, ...] = (1.0, 10.0, 100.0)) -> DataFrame:
    """Which artist features matter: fits under Laplace priors of growing strength.

    Features are popularity, the presence of a review and one indicator per
    genre.  A weight of exactly 0 means that the prior removed the feature.
    """
    levels = prepare.rating_levels(read_table(spark, folder, "song_ratings"))
    artists = read_table(spark, folder, "artists").select("artist_id", "popularity", "genre")
    counts = write_table(
        cumulative.compress(levels.join(artists, "artist_id"), [*FEATURES, "genre"], ["n_levels"]), new_table_path(spark, "lasso_counts")
    )
    genres = [r[0] for r in counts.where("genre IS NOT NULL").select("genre").distinct().orderBy("genre").collect()]
    numbers = spark.createDataFrame([(g, i) for i, g in enumerate(genres, 1)], "genre string, category int")
    data = counts.join(F.broadcast(numbers), "genre", "left").fillna(0, ["category"]).cache()
    specs = [cumulative.ModelSpec(str(s), lasso=s) for s in strengths]
    fits = cumulative.fit_models(data, FEATURES, counts.first()["n_levels"], specs, n_categories=len(genres))
    data.unpersist()
    names = ["intercept", *FEATURES, *[f"genre={g}" for g in genres]]
    rows = [(float(s), name, float(w)) for s in strengths for name, w in zip(names, fits[str(s)].theta)]
    return spark.createDataFrame(rows, "strength double, name string, weight double")


def fit_thresholds(spark: SparkSession, folder: str, link: str = "log") -> DataFrame:
    """Free, ordered cut points learned with the feature weights (no intercept)."""
    comp, r = _compressed(spark, folder)
    spec = cumulative.ModelSpec("m", link=link, free_cuts=True, intercept=False)
    fit = cumulative.fit_models(comp, FEATURES, r, [spec])["m"]
    comp.unpersist()
    return _weights_frame(spark, fit, "value")


def select_model(
    spark: SparkSession, folder: str, strengths: tuple[float, ...] = (0.0, 1.0, 10.0), folds: int = 3, seed: int = SEED
) -> DataFrame:
    """Choose link and prior strength by cross-validated held-out log-likelihood.

    All link x strength x fold fits run together, one aggregate per Newton
    step; the chosen candidate is refitted on all ratings and saved.
    """
    comp, r = _compressed(spark, folder, folds, seed)
    specs = []
    for link in LINKS:
        for lam in strengths:
            for k in range(folds):
                specs.append(cumulative.ModelSpec(f"{link}|{lam}|{k}", link=link, ridge=lam, exclude_fold=k))
    fits = cumulative.fit_models(comp, FEATURES, r, specs)
    held = cumulative.heldout_loglik(comp, FEATURES, r, fits)
    rows = []
    for link in LINKS:
        for lam in strengths:
            keys = [f"{link}|{lam}|{k}" for k in range(folds)]
            ll = sum(held[k]["ll"] for k in keys if k in held)
            n = sum(held[k]["rows"] for k in keys if k in held)
            rows.append((link, float(lam), ll / n if n else None))
    best = max(rows, key=lambda t: (t[2] if t[2] is not None else -math.inf))
    out = spark.createDataFrame(
        [(a, b, c, (a, b) == (best[0], best[1])) for a, b, c in rows],
        "link string, strength double, score double, chosen boolean",
    )
    final = cumulative.fit_models(comp.drop("fold").groupBy("level", *FEATURES).agg(F.sum("n").alias("n")), FEATURES, r,
                                  [cumulative.ModelSpec("m", link=best[0], ridge=best[1])])["m"]
    path = new_table_path(spark, "selected_ordinal_model")
    _weights_frame(spark, final).withColumn("link", F.lit(best[0])).withColumn("strength", F.lit(best[1])).write.parquet(path)
    comp.unpersist()
    return out


def feature_vectors(df: DataFrame) -> DataFrame:
    """Add the vector ``features`` and the zero-based ``label`` that Spark ML fits."""
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return assembler.transform(df.withColumn("label", (F.col("level") - 1).cast("double")))


def fit_multinomial(counts: DataFrame):
    """Unpenalised multinomial logistic model of level on counted feature combinations."""
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(
        family="multinomial", regParam=0.0, maxIter=1000, tol=1e-12, weightCol="n", standardization=False
    )
    model = lr.fit(feature_vectors(counts))
    if model.summary.totalIterations >= lr.getMaxIter():
        raise RuntimeError(f"the fit did not converge within {lr.getMaxIter()} iterations")
    return model


def multinomial_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Order-blind multinomial logistic model, coefficients relative to level 1."""
    comp, _ = _compressed(spark, folder)
    model = fit_multinomial(comp)
    coef = model.coefficientMatrix.toArray()
    icpt = model.interceptVector.toArray()
    labels = int(coef.shape[0])
    rows = []
    for c in range(1, labels):
        rows.append((c + 1, "intercept", float(icpt[c] - icpt[0])))
        for j, name in enumerate(FEATURES):
            rows.append((c + 1, name, float(coef[c, j] - coef[0, j])))
    comp.unpersist()
    return spark.createDataFrame(rows, "level int, name string, coef double")


def linear_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of level on popularity, treating levels as numbers."""
    df = _levels_with_features(spark, folder)
    y, x = F.col("level").cast("double"), F.col("popularity")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.coalesce(F.regr_intercept(y, x), F.avg(y)).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
        F.var_pop(x).alias("_vx"),
    ).select(
        "n",
        F.when(F.col("_vx") > 0, F.col("slope")).alias("slope"),
        F.when(F.col("_vx") > 0, F.col("intercept")).otherwise(F.col("intercept")).alias("intercept"),
        F.when(F.col("_vx") > 0, F.col("r2")).alias("r2"),
    )


def model_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Standard errors, t tests and the F test of the least-squares line."""
    df = _levels_with_features(spark, folder)
    y, x = F.col("level").cast("double"), F.col("popularity")
    s = df.agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.sum(x * x).alias("sxx0"), F.sum(x * y).alias("sxy0"), F.sum(y * y).alias("syy0"),
    ).collect()[0]
    n = s["n"]
    if n < 3:
        raise ValueError("the significance test needs at least three ratings")
    sxx = s["sxx0"] - n * s["mx"] ** 2
    sxy = s["sxy0"] - n * s["mx"] * s["my"]
    syy = s["syy0"] - n * s["my"] ** 2
    slope = sxy / sxx
    icpt = s["my"] - slope * s["mx"]
    rss = max(syy - slope * sxy, 0.0)
    dof = n - 2
    sigma2 = rss / dof
    se_slope = math.sqrt(sigma2 / sxx)
    se_icpt = math.sqrt(sigma2 * (1.0 / n + s["mx"] ** 2 / sxx))
    f_stat = (syy - rss) / sigma2 if sigma2 > 0 else math.inf
    f_p = f_sf(f_stat, 1, dof)
    rows = []
    for term, est, se in (("intercept", icpt, se_icpt), ("popularity", slope, se_slope)):
        t = est / se
        rows.append((term, float(est), float(se), float(t), float(t_two_sided(t, dof)), float(f_stat), float(f_p)))
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t double, p_value double, f_stat double, f_p_value double"
    )


def class_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Histogram of artist popularity within each rating level (empty bins kept)."""
    df = _levels_with_features(spark, folder)
    ext = df.groupBy("level").agg(F.min("popularity").alias("lo"), F.max("popularity").alias("hi"))
    edges = F.array(
        *[F.col("lo") + F.lit(float(i)) * ((F.col("hi") - F.col("lo")) / F.lit(float(bins))) for i in range(bins)],
        F.col("hi"),
    )
    ext = ext.withColumn("edges", edges)
    x = F.col("popularity")
    count_le = None
    for i in range(bins + 1):
        term = F.when(x >= F.element_at("edges", i + 1), 1).otherwise(0)
        count_le = term if count_le is None else count_le + term
    binned = df.join(F.broadcast(ext), "level").withColumn("bin", F.least(count_le, F.lit(bins)))
    counts = binned.groupBy("level", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ext.select("level", "edges", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["level", "bin"], "left").select(
        F.col("level").cast("int"),
        F.col("bin").cast("int"),
        F.element_at("edges", F.col("bin")).alias("lower"),
        F.element_at("edges", F.col("bin") + 1).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def ordinal_wald_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Which features matter in the ordinal model of rating level, also if ratings by one user depend on each other."""
    rows = _levels_with_features(spark, folder).select("user_id", "level", "n_levels", *FEATURES)
    rows = write_table(rows, new_table_path(spark, "wald_rows"))
    tests = wald.wald_tests(rows, FEATURES, rows.agg(F.max("n_levels")).first()[0], "user_id")
    columns = "estimate double, std_error double, z double, p_value double, user_std_error double, user_p_value double"
    return spark.createDataFrame(tests, f"name string, {columns}")
