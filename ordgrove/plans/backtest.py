"""The latent-factor rating model as it would run in production, retrained every month."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.operators import ordinal_prior, prepare
from ordgrove.session import new_table_path, write_table
from ordgrove.sources.tables import read_table

#: Levels of the whole 0-100 range, and the strength of the prior on factors and biases.
N_LEVELS, STRENGTH = 6, 1.0


def month_of(time: Column) -> Column:
    """First day of a time's month in UTC, whatever the session's time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))
    return F.trunc(day, "month")


def backtest_rating_model(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Predict the ratings received in each month but the first by a model of all earlier ones.

    A month's model starts from the month before and learns its cut points.  It is
    saved and read again before it predicts.  Accuracy, RMSE and mean log-likelihood
    per month are written beside the models.
    """
    out = new_table_path(spark, "rating_backtest")
    valid = prepare.valid_ratings(read_table(spark, folder, "song_ratings"))
    levels = valid.select(
        "rating_id", "user_id", "artist_id", month_of(F.col("received_at").cast("timestamp")).alias("month"), prepare.fixed_level(F.col("rating")).alias("level")
    )
    levels = ordinal_prior.by_user(write_table(levels, os.path.join(out, "levels")))
    months = [r["month"] for r in levels.select("month").distinct().orderBy("month").collect()]
    model = None
    for month in months[1:]:
        earlier = levels.where(F.col("month") < F.lit(month))
        trained = ordinal_prior.train(earlier, (STRENGTH,), seed=seed, n_levels=N_LEVELS, free_cuts=True, start=model)
        model = write_table(trained, os.path.join(out, "models", f"{month:%Y-%m}"))
        rated = ordinal_prior.log_probability(ordinal_prior.scored(levels.where(F.col("month") == F.lit(month)), model, (STRENGTH,)))
        scores = rated.select("rating_id", "month", "level", ordinal_prior.predicted(F.col("cuts"), F.col("chi")).alias("prediction"), "log_p")
        write_table(scores, os.path.join(out, "scores"), "append")
    levels.unpersist()
    if model is None:  # a single month leaves nothing to predict
        return levels.select("rating_id", "month", "level", F.col("level").alias("prediction")).where(F.lit(False))
    scores = spark.read.parquet(os.path.join(out, "scores"))
    wrong = F.col("prediction") - F.col("level")
    fit = scores.groupBy("month").agg(
        F.avg((wrong == 0).cast("double")).alias("accuracy"), F.sqrt(F.avg(wrong * wrong)).alias("rmse"), F.avg("log_p").alias("loglik")
    )
    write_table(fit, os.path.join(out, "metrics"))
    return scores.drop("log_p")
