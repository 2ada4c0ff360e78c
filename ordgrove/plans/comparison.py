"""Rating-level models compared and tried on held-out ratings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.functions.hashing import uniform
from ordgrove.operators import cumulative, ordinal, prepare
from ordgrove.operators.word_weights import INTERCEPT, fit_word_weights
from ordgrove.plans.linear import FEATURES, feature_vectors, fit_multinomial
from ordgrove.plans.ratings import WORD_SPLIT
from ordgrove.session import new_table_path, write_table
from ordgrove.sources.tables import read_table

SEED = 42


def _in_training(seed: int, salt: str) -> Column:
    return uniform(seed, salt, "rating_id") < F.lit(0.7)


def compare_rating_models(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """Accuracy and RMSE of four models of rating level on the same held-out ratings.

    The ordinal, multinomial and least-squares models see the artist's
    popularity and whether there is a review; the factor model sees who rated whom.
    """
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.regression import LinearRegression

    levels = prepare.rating_levels(read_table(spark, folder, "song_ratings"))
    rows = prepare.with_artist_features(levels, read_table(spark, folder, "artists"))
    rows = rows.select("rating_id", "user_id", "artist_id", "level", "n_levels", *FEATURES)
    out = new_table_path(spark, "rating_model_comparison")
    rows = write_table(rows.withColumn("train", _in_training(seed, "compare")), os.path.join(out, "ratings"))
    train, test = rows.where("train"), rows.where("NOT train")
    n_levels = rows.agg(F.max("n_levels")).first()[0]
    counts = cumulative.compress(train, FEATURES).cache()

    weights = cumulative.fit_models(counts, FEATURES, n_levels, [cumulative.ModelSpec("m")])["m"].theta
    chi = sum((F.lit(float(w)) * F.col(f) for w, f in zip(weights[1:], FEATURES)), F.lit(float(weights[0])))
    multinomial = fit_multinomial(counts)
    line = LinearRegression(weightCol="n", labelCol="level", solver="normal").fit(feature_vectors(counts))
    params = ordinal.train(train, ordinal.SgdConfig(), seed=seed).params
    counts.unpersist()

    scored = multinomial.transform(feature_vectors(test)).withColumn("features", vector_to_array("features"))
    straight = sum((F.lit(float(w)) * F.element_at("features", j + 1) for j, w in enumerate(line.coefficients)), F.lit(float(line.intercept)))
    predictions = {
        "ordinal": ordinal.predict_level(chi, F.col("n_levels")),
        "multinomial": (F.col("prediction") + 1).cast("int"),
        "linear": F.least(F.greatest(F.round(straight), F.lit(1)), F.col("n_levels")).cast("int"),
        "factors": ordinal.predict_level(ordinal.chi(), F.col("n_levels")),
    }
    scored = ordinal.with_params(scored, *ordinal.params_as_tables(params))
    each = F.array(*[F.struct(F.lit(name).alias("model"), p.alias("predicted")) for name, p in predictions.items()])
    error = (F.col("predicted") - F.col("level")).cast("double")
    result = scored.select("level", F.inline(each)).groupBy("model").agg(
        F.count("*").alias("n_test"), F.avg((error == 0).cast("double")).alias("accuracy"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    return write_table(result, os.path.join(out, "summary"))


def predict_review_levels(spark: SparkSession, folder: str, n_words: int = 1 << 18, seed: int = SEED) -> DataFrame:
    """Predict the levels of held-out ratings from the words of their reviews.

    A multinomial naive Bayes model learns how often each word occurs in reviews
    of each level.  Words are hashed into ``n_words`` counters, so the model has
    a fixed size whatever the vocabulary.  Held-out accuracy, next to the share
    of the most frequent level, is saved with the predictions.
    """
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import HashingTF

    levels = prepare.rating_levels(read_table(spark, folder, "song_ratings")).where("has_review = 1")
    words = F.filter(F.split(F.lower("review"), WORD_SPLIT), lambda w: w != "")
    rows = levels.select("rating_id", "level", (F.col("level") - 1).cast("double").alias("label"), words.alias("words"))
    rows = HashingTF(inputCol="words", outputCol="features", numFeatures=n_words).transform(rows)
    is_train = _in_training(seed, "reviews")
    out = new_table_path(spark, "review_levels")
    model = NaiveBayes(smoothing=1.0).fit(rows.where(is_train))
    model.write().save(os.path.join(out, "model"))
    scored = model.transform(rows.where(~is_train)).select("rating_id", "level", (F.col("prediction") + 1).cast("int").alias("prediction"))
    scored = write_table(scored, os.path.join(out, "predictions"))
    per_level = scored.groupBy("level").agg(F.count("*").alias("n"), F.count_if(F.col("level") == F.col("prediction")).alias("right"))
    shares = per_level.agg((F.sum("right") / F.sum("n")).alias("accuracy"), (F.max("n") / F.sum("n")).alias("majority_share"))
    write_table(shares, os.path.join(out, "metrics"))
    return scored


def review_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Which words in reviews go with high ratings (a positive effect) and which with low ones.

    An ordinal model weighs all words together, so a word gets no credit for those it
    often stands with.  The model is saved with its intercept, under an empty word.
    """
    levels = prepare.rating_levels(read_table(spark, folder, "song_ratings")).where("has_review = 1")
    words = F.filter(F.split(F.lower("review"), WORD_SPLIT), lambda w: w != "")
    weights = fit_word_weights(levels.select(F.col("rating_id").alias("id"), "level", "n_levels", words.alias("words")))
    model = write_table(weights, os.path.join(new_table_path(spark, "review_words"), "model"))
    return model.where(F.col("word") != INTERCEPT).select("word", F.col("n").alias("n_reviews"), (-F.col("weight")).alias("effect"))
