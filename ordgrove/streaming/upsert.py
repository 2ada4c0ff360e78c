"""Current rating per (user, artist), merged batch by batch from the message stream.

Each micro-batch keeps one message per rating_id, quarantines invalid ones,
and merges the valid ones into the per-pair state: the set of rating_ids seen
for the pair (so a resend in a later batch changes nothing) and the current
message, the one with the latest rated_at (ties to the larger rating_id).
The state is a log of changed pairs, one folder per batch id; a replayed
batch rewrites its own folder, so a restart neither loses nor double counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.streaming.source import batch_folder, rating_stream, read_batches, run_to_end

PAIR = ["user_id", "artist_id"]


def current_from_log(log: DataFrame) -> DataFrame:
    """Latest state row per pair from the batch log."""
    latest = log.groupBy(*PAIR).agg(F.max_by(F.struct("ids", "cur"), F.col("batch_id")).alias("s"))
    return latest.select(*PAIR, F.col("s.ids").alias("ids"), F.col("s.cur").alias("cur"))


def merge_batch(out_dir: str):
    def merge(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        msgs = df.dropDuplicates(["rating_id"])
        valid = msgs.where(F.col("rating").between(0, 100))
        invalid = msgs.where(F.col("rating").isNull() | ~F.col("rating").between(0, 100)).withColumn(
            "reason", F.when(F.col("rating").isNull(), F.lit("null rating")).otherwise(F.lit("out of range"))
        )
        invalid.write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "quarantine"), batch_id))
        new = valid.groupBy(*PAIR).agg(
            F.collect_set("rating_id").alias("ids"),
            F.max(F.struct("rated_at", "rating_id", "rating")).alias("cur"),
        )
        log = read_batches(spark, os.path.join(out_dir, "log"), before=batch_id)
        if log is not None:
            prev = current_from_log(log.join(new.select(*PAIR), PAIR, "left_semi"))
            merged = new.alias("n").join(prev.alias("p"), PAIR, "left").select(
                *PAIR,
                F.array_union(F.coalesce(F.col("p.ids"), F.array().cast("array<bigint>")), F.col("n.ids")).alias("ids"),
                F.when(F.col("p.cur").isNull(), F.col("n.cur")).otherwise(F.greatest(F.col("p.cur"), F.col("n.cur"))).alias("cur"),
            )
        else:
            merged = new
        merged.write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "log"), batch_id))

    return merge


def run_rating_upsert(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    stream = rating_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch(out_dir))
    run_to_end(writer, os.path.join(out_dir, "_checkpoint"))


def current_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """(user_id, artist_id, rating_id, rating, rated_at, n_ratings) as of the last batch."""
    log = read_batches(spark, os.path.join(out_dir, "log"))
    if log is None:
        return spark.createDataFrame(
            [], "user_id bigint, artist_id bigint, rating_id bigint, rating int, rated_at timestamp, n_ratings bigint"
        )
    cur = current_from_log(log)
    return cur.select(
        *PAIR,
        F.col("cur.rating_id").alias("rating_id"),
        F.col("cur.rating").alias("rating"),
        F.col("cur.rated_at").alias("rated_at"),
        F.size("ids").cast("long").alias("n_ratings"),
    )
