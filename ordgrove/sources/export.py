"""Writers that export tables for other tools and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row and line, every column by name, nulls written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines folder back with the table's own schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def ingest_gzip_csv(spark: SparkSession, src: str, dst: str, schema: T.StructType, partitions: int | None = None) -> DataFrame:
    """Turn headerless gzipped CSV, which cannot be split, into a Parquet dataset that can.

    Rows are spread anew before writing: into ``partitions`` files or, by
    default, into as many as Spark finds right for their size.  A row that does
    not fit ``schema`` fails the job.
    """
    df = spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(src)
    df = df.repartition(partitions) if partitions else df.hint("rebalance")
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)
