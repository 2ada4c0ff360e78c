"""Score rating messages as they arrive with a saved ordinal factor model.

The model is a fixed table, split once into usable user and artist
parameters and joined to each micro-batch (a stream-static join).  The level
scale is the fixed 0-100 mapping, since a stream cannot learn its minimum.
Each batch overwrites its own folder when it is repeated, so every prediction is
written exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.operators import ordinal, prepare
from ordgrove.streaming.source import batch_folder, first_arrivals, rating_stream, run_to_end

N_LEVELS = 6


def scored(messages: DataFrame, model: DataFrame) -> DataFrame:
    """Level, latent score and predicted level of every valid message."""
    users, artists, glob = ordinal.usable_params(model)
    valid = messages.where(F.col("rating").between(0, 100)).withColumn("level", prepare.fixed_level(F.col("rating")))
    with_p = ordinal.with_params(valid, users, artists, glob).withColumn("chi", ordinal.chi())
    return with_p.select(
        "rating_id",
        "level",
        "chi",
        ordinal.predict_level(F.col("chi"), F.lit(N_LEVELS)).alias("prediction"),
    )


def run_stream_scoring(spark: SparkSession, source: str, model: DataFrame, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    def process(df: DataFrame, batch_id: int) -> None:
        messages = first_arrivals(df, os.path.join(out_dir, "seen"), batch_id)
        scored(messages, model).write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "predictions"), batch_id))

    writer = rating_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)
    run_to_end(writer, os.path.join(out_dir, "_checkpoint"))


def predictions(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "predictions")).drop("batch_id")
