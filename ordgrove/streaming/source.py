"""The rating message stream and batch-versioned output folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.sources.tables import SONG_RATINGS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_glob(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    if _is_dir(spark, path):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def rating_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating messages as a stream, read with the declared schema."""
    reader = spark.readStream.schema(SONG_RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_glob(spark, path))


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Every batch folder written under ``root`` (optionally only earlier batches)."""
    if not exists(spark, root):
        return None
    df = spark.read.parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def first_arrivals(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The messages of a batch that did not arrive before, each once, however late they come.

    A resent message repeats its whole row, so it has the arrival day of the first
    one.  Ids are stored by that day under ``root`` and a batch reads only the days
    that it touches.
    """
    spark = df.sparkSession
    day = F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")
    fresh = df.dropDuplicates(["rating_id"]).withColumn("_day", day)
    earlier = read_batches(spark, root, before=batch_id)
    if earlier is not None:
        days = [r[0] for r in fresh.select("_day").distinct().collect()]
        fresh = fresh.join(earlier.where(F.col("_day").isin(days)).select("rating_id"), "rating_id", "left_anti")
    fresh.select("rating_id", "_day").write.mode("overwrite").partitionBy("_day").parquet(batch_folder(root, batch_id))
    return fresh.drop("_day")


def run_to_end(writer, checkpoint: str):
    """Start a stream that processes everything available, then stops."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
