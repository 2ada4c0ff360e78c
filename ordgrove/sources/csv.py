"""Readers for the delimited text files the modelling data ships in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_CSV = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
    ]
)


def read_labeled_csv(spark: SparkSession, path: str, schema: T.StructType, label_col: str = "label") -> DataFrame:
    """Headerless CSV (plain or gzipped) read with a declared schema.

    The label may be the first or last column; the result always ends with it.
    Surrounding quotes are stripped by the CSV reader.
    """
    df = spark.read.schema(schema).option("header", "false").option("quote", "'").csv(path)
    others = [c for c in df.columns if c != label_col]
    return df.select(*others, label_col)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``user, item, rating`` rows."""
    return spark.read.schema(RATINGS_CSV).option("header", "false").csv(path)


def read_experiments(spark: SparkSession, path: str) -> DataFrame:
    """A ';'-separated experiment log with a header and decimal commas.

    Columns Function, Epochs, Time taken and Accuracy become function,
    epochs, seconds and accuracy; unreadable numbers become null.
    """
    raw = spark.read.option("header", "true").option("sep", ";").csv(path)

    def number(c: str):
        text = F.translate(F.trim(F.col(f"`{c}`")), ",", ".")
        return F.when(text == "", F.lit(None)).otherwise(text).try_cast("double")

    return raw.select(
        F.lower(F.trim(F.col("Function"))).alias("function"),
        F.col("Epochs").try_cast("int").alias("epochs"),
        number("Time taken").alias("seconds"),
        number("Accuracy").alias("accuracy"),
    )
