"""The ordinal experiment log: parse logged numbers and summarise runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordgrove.functions.links import LINKS
from ordgrove.operators import prepare
from ordgrove.session import new_table_path, write_table
from ordgrove.sources.tables import read_table


def parse_decimal(text: Column) -> Column:
    """A logged number with a decimal comma or point; empty or unreadable -> null."""
    cleaned = F.translate(F.trim(text), ",", ".")
    return F.when(cleaned == "", F.lit(None)).otherwise(cleaned).try_cast("double")


def unreadable(text: Column) -> Column:
    """1 when the text is present and not empty but does not parse as a number."""
    present = text.isNotNull() & (F.trim(text) != "")
    return F.when(present & parse_decimal(text).isNull(), 1).otherwise(0)


def ordinal_link_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """Time, time per epoch and accuracy by link function and epoch count.

    The counts of unreadable logged numbers are written as a side table.
    """
    runs = prepare.one_per_key(read_table(spark, folder, "training_runs"), "run_id")
    parsed = runs.select(
        F.lower(F.trim(F.col("function"))).alias("function"),
        "epochs",
        parse_decimal(F.col("time_taken")).alias("seconds"),
        parse_decimal(F.col("accuracy")).alias("acc"),
        unreadable(F.col("time_taken")).alias("bad_time"),
        unreadable(F.col("accuracy")).alias("bad_accuracy"),
    )
    write_table(
        parsed.agg(
            F.sum("bad_time").cast("long").alias("unreadable_time_taken"),
            F.sum("bad_accuracy").cast("long").alias("unreadable_accuracy"),
        ),
        new_table_path(spark, "experiment_parse_report"),
    )
    kept = parsed.where(F.col("function").isin(*LINKS) & F.col("epochs").isNotNull())
    per_epoch = F.when(F.col("epochs") > 0, F.col("seconds") / F.col("epochs"))
    return kept.groupBy("function", "epochs").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("seconds").alias("mean_seconds"),
        F.avg(per_epoch).alias("seconds_per_epoch"),
        F.avg("acc").alias("mean_accuracy"),
    )
