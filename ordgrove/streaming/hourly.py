"""Hourly rating counts per artist from the stream, with a ten-day lateness allowance.

A message is too late when a message that arrived before it was rated more
than ten days after it.  Each micro-batch finds, for every message, the latest
rated_at among earlier arrivals: the maximum carried from earlier batches and
a running maximum within the batch.  The running maximum is computed per
minute of arrival and offset by the maxima of earlier minutes, so no window
holds a whole batch.  Kept messages are added to per-(artist, hour) partial
sums; an hour is emitted once the carried maximum is ten days past its end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordgrove.streaming.source import batch_folder, first_arrivals, rating_stream, read_batches, run_to_end

ALLOWANCE = "INTERVAL 10 DAYS"


def utc_floor(ts, seconds: int):
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC, any session zone)."""
    secs = F.unix_micros(ts) / F.lit(1_000_000)
    return F.timestamp_seconds(F.floor(secs / F.lit(seconds)) * F.lit(seconds))



def latest_before(df: DataFrame, order: list[str], value: str, bucket: str) -> DataFrame:
    """Add ``_before`` = max(value) over rows strictly earlier in ``order``.

    ``bucket`` must be non-decreasing in ``order``.
    """
    per_bucket = df.groupBy(bucket).agg(F.max(value).alias("_bmax"))
    # one row per bucket: the running maximum is over a table as small as the bucket count
    prefix = per_bucket.withColumn(
        "_prior", F.max("_bmax").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1))
    ).select(bucket, "_prior")
    inner = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_inner = df.withColumn("_within", F.max(value).over(inner))
    return with_inner.join(prefix, bucket).withColumn("_before", F.greatest("_within", "_prior")).drop("_within", "_prior")


def hourly_batch(out_dir: str):
    def process(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        valid = first_arrivals(df, os.path.join(out_dir, "seen"), batch_id).where(F.col("rating").between(0, 100))
        maxes = read_batches(spark, os.path.join(out_dir, "max"), before=batch_id)
        carried = maxes.agg(F.max("max_rated").alias("m")).collect()[0]["m"] if maxes is not None else None
        valid = valid.withColumn("_minute", utc_floor(F.col("received_at"), 60))
        ordered = latest_before(valid, ["received_at", "rating_id"], "rated_at", "_minute")
        if carried is not None:
            ordered = ordered.withColumn("_before", F.greatest(F.col("_before"), F.lit(carried)))
        late = F.coalesce(F.col("_before") > F.col("rated_at") + F.expr(ALLOWANCE), F.lit(False))
        flagged = ordered.withColumn("_late", late).cache()
        kept = flagged.where(~F.col("_late"))
        (
            kept.groupBy("artist_id", utc_floor(F.col("rated_at"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").cast("double").alias("total"))
            .write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "partials"), batch_id))
        )
        stats = flagged.agg(F.count_if(F.col("_late")).alias("dropped"), F.max("rated_at").alias("max_rated"))
        new_max = stats.select(
            F.col("dropped").cast("long"),
            F.greatest(F.col("max_rated"), F.lit(carried).cast("timestamp")).alias("max_rated"),
        )
        new_max.write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "max"), batch_id))
        flagged.unpersist()
        _emit_complete_hours(spark, out_dir, batch_id)

    return process


def _emit_complete_hours(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Write the hours that no later message can change and that were not emitted yet."""
    maxes = read_batches(spark, os.path.join(out_dir, "max"), before=batch_id + 1)
    horizon = maxes.agg(F.max("max_rated")).collect()[0][0]
    if horizon is None:
        return
    partials = read_batches(spark, os.path.join(out_dir, "partials"), before=batch_id + 1)
    emitted = read_batches(spark, os.path.join(out_dir, "hourly"), before=batch_id)
    complete = partials.where(F.col("hour") + F.expr("INTERVAL 1 HOUR") + F.expr(ALLOWANCE) <= F.lit(horizon))
    if emitted is not None:
        complete = complete.join(emitted.select("artist_id", "hour").distinct(), ["artist_id", "hour"], "left_anti")
    final = complete.groupBy("artist_id", "hour").agg(
        F.sum("n").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )
    final.write.mode("overwrite").parquet(batch_folder(os.path.join(out_dir, "hourly"), batch_id))


def run_artist_hourly(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    stream = rating_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(hourly_batch(out_dir))
    run_to_end(writer, os.path.join(out_dir, "_checkpoint"))


def artist_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (artist, hour): kept ratings and their mean, complete and pending hours alike."""
    partials = read_batches(spark, os.path.join(out_dir, "partials"))
    if partials is None:
        return spark.createDataFrame([], "artist_id bigint, hour timestamp, n_ratings bigint, mean_rating double")
    return partials.groupBy("artist_id", "hour").agg(
        F.sum("n").cast("long").alias("n_ratings"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def dropped_late(spark: SparkSession, out_dir: str) -> int:
    maxes = read_batches(spark, os.path.join(out_dir, "max"))
    return 0 if maxes is None else int(maxes.agg(F.sum("dropped")).collect()[0][0] or 0)
